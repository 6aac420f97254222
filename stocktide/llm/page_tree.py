"""Parse web pages into trees of block elements and text blocks, with features for boilerplate detection."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Block-level elements, grouped by similar behavior. All other standard elements are inline.
TAG_GROUPS = (
    "#text",
    "#page",
    "div center",
    "article",
    "main",
    "section",
    "nav menu",
    "header hgroup",
    "footer address",
    "aside dialog",
    "form fieldset legend",
    "h1",
    "h2",
    "h3 h4 h5 h6",
    "p",
    "blockquote pre details summary",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tfoot tr caption",
    "td th",
    "figure figcaption",
)
# Keywords in a class, id or role that suggest boilerplate (grouped by category) or content.
BOILERPLATE_HINTS = (
    "comment comments commentlist reply replies respond discussion disqus responses reviews",
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promotion banner",
    "cookie cookies consent gdpr notice alert dialog modal popup newsletter subscribe signup paywall disclaimer",
    "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar topbar skip search",
    "sidebar side aside rail widget related recommended popular trending complementary share sharing social tags",
    "footer foot contentinfo copyright legal colophon bottom",
    "header head masthead logo brand top byline meta",
)
CONTENT_HINTS = "article content main post entry story text body prose"
# Words that sites concatenate with a hint, as in "adbox" or "pagefooter".
LAYOUT_WORDS = "area bar block box container left links list page panel right section site slot unit user wrap wrapper"
# Phrases common in short boilerplate blocks.
BOILERPLATE_CUES = re.compile(
    r"©|cookie|privacy|subscribe|newsletter|advertis|sponsored|sign (?:in|up)|log ?in|comments?\b|repl(?:y|ies)\b"
    r"|(?:says|wrote):|share (?:this|on)|related|read more|posted (?:by|on)"
)

_TAG_TO_GROUP = {
    tag: group_id for group_id, group in enumerate(TAG_GROUPS) for tag in group.split()
}
_WORD_TO_HINT_GROUP = {
    word: group_id
    for group_id, group in enumerate(BOILERPLATE_HINTS, 1)
    for word in group.split()
}
_TEXT, _HEADLINE = _TAG_TO_GROUP["#text"], _TAG_TO_GROUP["h1"]
_BOILERPLATE_TAG_GROUPS = [_TAG_TO_GROUP[tag] for tag in ("nav", "footer", "aside")]
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z) | [!?][^>]*+>?
      | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_KNOWN_WORD_PATTERN = "|".join(
    [*_WORD_TO_HINT_GROUP, *CONTENT_HINTS.split(), *LAYOUT_WORDS.split()]
)
_COMPOUND_WORD_PATTERN = re.compile(f"({_KNOWN_WORD_PATTERN})({_KNOWN_WORD_PATTERN})")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CUE_CHARS = 200

FEATURE_VALUES = 64
N_EDGE_KINDS = 3


@dataclass(frozen=True)
class PageForest:
    """The nodes of multiple pages in document order. Roots have parent -1, and only leaves have text.

    ``features`` holds, per node, one value below ``FEATURE_VALUES`` for each categorical feature.
    """

    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray
    features: np.ndarray
    ends: np.ndarray
    texts: list[str | None]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> PageForest:
        builder = _TreeBuilder()
        for page in pages:
            builder.add_page(page)
        parents, depths, tag_groups, *raw_features = np.array(builder.nodes, np.int64).T
        ends = np.array(builder.ends)
        edge_kinds = np.where(
            tag_groups == _TEXT, 0, np.where(tag_groups >= _HEADLINE, 1, 2)
        )
        features = _build_node_features(
            _ForestTopology(parents, ends), tag_groups, *raw_features
        )
        return cls(parents, depths, edge_kinds, features, ends, builder.texts)

    @property
    def pages(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.parents < 0) - 1


def subtree_sums(ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    prefix_sums = np.concatenate(([0], np.cumsum(values)))
    return prefix_sums[ends] - prefix_sums[:-1]


class _TreeBuilder:
    """Lenient HTML parser. As in a browser, an end tag also closes any unclosed elements nested inside it."""

    def __init__(self):
        self.nodes: list[tuple] = []
        self.ends: list[int] = []
        self.texts: list[str | None] = []
        self._open: list[tuple[str, bool, bool]] = []
        self._blocks: list[tuple[str, int]] = []
        self._n_open: Counter[str] = Counter()
        self._n_hiding = 0
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_page(self, page: str) -> None:
        self._start("#page", "")
        parts = _MARKUP_PATTERN.split(page.removeprefix("\ufeff"))
        self._read(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._read(text)
        self._end("#page")

    def _read(self, text: str) -> None:
        if not self._n_hiding and (self._pieces or not text.isspace()):
            self._pieces.append(html.unescape(text))
            if self._n_open["a"]:
                self._link_chars += len(self._pieces[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        hint, hidden = _parse_attributes(attributes)
        is_block = tag in _TAG_TO_GROUP or (
            ("-" in tag or hint >= 2) and self._between_blocks()
        )
        if is_block or tag in ("br", "hr"):
            self._finish_text()
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        while (
            is_block
            and self._blocks
            and (
                self._blocks[-1][0] == "p"
                or self._blocks[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
            )
        ):
            self._end(self._blocks[-1][0])
        hidden = hidden or tag in _SKIPPED_TAGS
        if is_block:
            self._add_node(
                None,
                _TAG_TO_GROUP.get(tag, _TAG_TO_GROUP["div"]),
                hint,
                0,
                0,
                False,
                False,
            )
            self._blocks.append((tag, len(self.nodes) - 1))
        self._open.append((tag, is_block, hidden))
        self._n_open[tag] += 1
        self._n_hiding += hidden

    def _between_blocks(self) -> bool:
        """Return whether a custom element, or an inline one with a boilerplate hint, may start a block here."""
        in_container = _TAG_TO_GROUP.get(self._blocks[-1][0], _TEXT) < _HEADLINE
        return in_container and not self._pieces

    def _end(self, tag: str) -> None:
        if tag in _TAG_TO_GROUP:
            self._finish_text()
        target_open_count = self._n_open[tag] - 1
        while 0 <= target_open_count < self._n_open[tag]:
            open_tag, is_block, hidden = self._open[-1]
            if is_block:
                if (
                    tag != open_tag
                    and tag not in _TAG_TO_GROUP
                    and "-" not in tag
                    and tag not in _SKIPPED_TAGS
                ):
                    return
                self._finish_text()
                self.ends[self._blocks.pop()[1]] = len(self.nodes)
            self._open.pop()
            self._n_open[open_tag] -= 1
            self._n_hiding -= hidden

    def _finish_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            has_cue = len(text) < _CUE_CHARS and bool(
                BOILERPLATE_CUES.search(text.lower())
            )
            is_sentence = text[-1] in '.!?"”。'
            self._add_node(
                text,
                _TEXT,
                0,
                len(text),
                min(self._link_chars, len(text)),
                is_sentence,
                has_cue,
            )
        self._pieces, self._link_chars = [], 0

    def _add_node(self, text: str | None, *raw_features: int) -> None:
        self.nodes.append(
            (
                self._blocks[-1][1] if self._blocks else -1,
                len(self._blocks),
                *raw_features,
            )
        )
        self.ends.append(len(self.nodes))
        self.texts.append(text)


@lru_cache(maxsize=256)
def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return ``(hint, hidden)``, where ``hint`` is 2 * the strongest boilerplate group, plus 1 for a content hint."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = set(_tokenize_names(names))
    hint_group = min(
        (_WORD_TO_HINT_GROUP[word] for word in words if word in _WORD_TO_HINT_GROUP),
        default=0,
    )
    hidden_by_style = bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    hidden = hidden_by_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"
    return 2 * hint_group + (not words.isdisjoint(CONTENT_HINTS.split())), hidden


def _tokenize_names(names: str) -> Iterator[str]:
    for part in map(str.lower, _NAME_PART_PATTERN.findall(names)):
        compound = part not in _WORD_TO_HINT_GROUP and _COMPOUND_WORD_PATTERN.fullmatch(
            part
        )
        yield from compound.groups() if compound else [part]


class _ForestTopology:
    """Vectorized structural queries over all nodes of a forest."""

    def __init__(self, parents: np.ndarray, ends: np.ndarray):
        self.nodes = np.arange(len(parents))
        self.ends = ends
        self.pages = np.cumsum(parents < 0) - 1
        self.roots = np.flatnonzero(parents < 0)[self.pages]
        self.parents = np.maximum(parents, self.roots)

    def inside(self, mask: np.ndarray) -> np.ndarray:
        return (
            np.cumsum(mask - np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1])
            > 0
        )

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        return np.lexsort((-scores, self.pages))[self.roots]

    def relation(self, target: np.ndarray) -> np.ndarray:
        """Encode each node's relation to ``target``: 0 preceding, 1 ancestor, 2 self, 3 descendant, 4 following."""
        return np.select(
            [
                self.ends <= target,
                self.nodes < target,
                self.nodes == target,
                self.nodes < self.ends[target],
            ],
            range(4),
            4,
        )


def _build_node_features(
    topology: _ForestTopology,
    tag_groups: np.ndarray,
    hints: np.ndarray,
    *text_stats: np.ndarray,
) -> np.ndarray:
    nodes = topology.nodes
    parents = topology.parents
    roots = topology.roots
    is_text = tag_groups == _TEXT
    chars, link_chars, sentences, cues, blocks, headlines = (
        subtree_sums(topology.ends, values)
        for values in (*text_stats, is_text, tag_groups == _HEADLINE)
    )
    # Prose is text outside links. Down-weight it where the markup suggests boilerplate.
    has_boilerplate_hint = (hints >= 2) & (hints % 2 == 0) | (
        hints // 2 == _WORD_TO_HINT_GROUP["comment"]
    )
    is_small_form = (tag_groups == _TAG_TO_GROUP["form"]) & (chars < 0.8 * chars[roots])
    in_boilerplate = topology.inside(
        (
            has_boilerplate_hint
            | is_small_form
            | np.isin(tag_groups, _BOILERPLATE_TAG_GROUPS)
        )
        & (headlines == 0)
    )
    node_prose = is_text * (chars - link_chars) * np.where(in_boilerplate, 1, 50)
    prose = subtree_sums(topology.ends, node_prose)
    prose_before = np.cumsum(node_prose) - node_prose
    _, sibling_groups = np.unique(
        parents * len(TAG_GROUPS) + tag_groups, return_inverse=True
    )

    in_paragraph = (blocks[parents] == 1) | (tag_groups[parents] == _TAG_TO_GROUP["p"])
    direct_prose = np.bincount(
        np.where(in_paragraph, parents[parents], parents), node_prose, len(nodes)
    )
    densest_node = topology.best_of_page(direct_prose)
    # Pick the headline by length, level and nearby prose. The content root is its lowest ancestor with enough other prose.
    heading_weight = np.select(
        [tag_groups == _HEADLINE, tag_groups == _TAG_TO_GROUP["h2"]], [4, 1], 0
    )
    headline = topology.best_of_page(
        heading_weight
        * np.sqrt(prose + 1)
        * np.sqrt(prose[parents] + 0.05 * prose[roots])
    )
    has_body_text = prose - prose[headline] > 0.1 * prose[roots]
    content_root = topology.best_of_page(
        nodes * ((topology.relation(headline) == 1) & has_body_text)
    )
    in_article = topology.inside(tag_groups == _TAG_TO_GROUP["article"])
    article_prose = subtree_sums(
        topology.ends, node_prose * in_article * ~in_boilerplate
    )

    def bin_ratio(
        numerator: np.ndarray, denominator: np.ndarray, *bin_edges: float
    ) -> np.ndarray:
        return np.digitize(numerator / np.maximum(denominator, 1), bin_edges)

    # Cross features with node type: most mean different things for a text block and an element with 0, 1 or 2+ blocks.
    node_type = np.minimum(blocks, 2) + is_text * 2
    content_features = (
        bin_ratio(link_chars, chars, 0.01, 0.2, 0.4, 0.6, 0.9),
        bin_ratio(chars, blocks, 12, 25, 50, 100, 200, 400),
        bin_ratio(sentences, blocks, 0.01, 0.55),
        bin_ratio(cues, blocks, 0.01, 0.3),
        bin_ratio(prose, prose[roots], 0.02, 0.1, 0.3, 0.6, 0.9),
        bin_ratio(prose_before - prose_before[roots], prose[roots], 0.05, 0.3, 0.7),
        bin_ratio(
            np.bincount(sibling_groups, blocks)[sibling_groups],
            blocks[parents],
            0.25,
            0.5,
            0.99,
        ),
        topology.relation(densest_node),
        np.where(heading_weight[headline], topology.relation(content_root), 5),
        np.where(heading_weight[headline], topology.relation(headline), 5),
        np.select(
            [in_article, article_prose > 0, article_prose[roots] > 0], [1, 2, 3], 0
        ),
    )
    markup_features = (
        tag_groups,
        tag_groups * 2 + in_article[parents],
        hints * 2 + (headlines > 0),
        in_boilerplate * 2 + in_boilerplate[parents],
    )
    return np.stack(
        (*markup_features, *(feature * 4 + node_type for feature in content_features)),
        axis=1,
    ).astype(np.int8)
