"""Detect personal identifiers (PII) in a text: known formats and other candidates, along with their context words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple


class Mention(NamedTuple):
    """A candidate identifier. ``kind`` is None unless it matches a known format; offsets are in code points."""

    kind: str | None
    start: int
    end: int
    value: str
    patterns: list[str]


def _is_ip_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The regex and validator for each known format. To keep matching linear in the text length, the email pattern
# also consumes words that have no domain, and the IP pattern never starts inside a number.
FORMATS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda match: match[1],
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 8 <= sum(map(str.isdigit, match[0])) <= 15,
    ),
}

_CANDIDATE_PATTERN = re.compile(
    r"""(?<![\w@+-])(?:
        \(?\d{1,6}\)?(?:[ ./-]\(?\d{2,8}\)?){0,5}[ ./-]\d{2,8}(?![\w@])                        # groups of digits
      | [\w.+-]{1,64}+\ ?[\[(]at[\])]\ ?[\w-]++(?:(?:\ ?[\[(]dot[\])]\ ?|\.)[\w-]++)++         # a spelled-out address
      | (?=[\w.+-]{0,64}[\d@])[\w@]++(?:[.+-][\w@]++)*+                                        # a code or a handle
    )""",
    re.VERBOSE,
)
_PREFILTER_MARKERS = (*"0123456789@", "[at]", "(at)")
_MIN_CANDIDATE_LENGTH = 6
_CONTEXT_TOKEN_PATTERN = re.compile(r"[^\W\d_]+|[:=#]")
_CONTEXT_CHARS = 60


def find_mentions(text: str) -> list[Mention]:
    """Return each known format's leftmost non-overlapping matches, then the candidates that overlap none of them."""
    if not any(marker in text for marker in _PREFILTER_MARKERS):
        return []
    matches = []
    for kind, (pattern, is_valid) in FORMATS.items():
        matches += [
            (kind, match) for match in pattern.finditer(text) if is_valid(match)
        ]
    matched_mask = bytearray(len(text))
    for _, match in matches:
        matched_mask[match.start() : match.end()] = b"\1" * len(match[0])
    for match in _CANDIDATE_PATTERN.finditer(text):
        if (
            len(match[0]) >= _MIN_CANDIDATE_LENGTH
            and matched_mask.find(1, *match.span()) < 0
        ):
            matches.append((None, match))
    return [
        Mention(
            kind, *match.span(), match[0].lower(), list(_iter_context_patterns(match))
        )
        for kind, match in matches
    ]


def _iter_context_patterns(match: re.Match) -> Iterator[str]:
    """Yield same-line context windows of several sizes around a match, with ``_`` as a placeholder for the match."""
    text, (start, end) = match.string, match.span()
    left_tokens = _CONTEXT_TOKEN_PATTERN.findall(
        text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2].lower()
    )
    right_tokens = _CONTEXT_TOKEN_PATTERN.findall(
        text[end : end + _CONTEXT_CHARS].partition("\n")[0].lower()
    )
    for n_left, n_right in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2)):
        if n_left <= len(left_tokens) and n_right <= len(right_tokens):
            yield " ".join(
                [
                    *left_tokens[len(left_tokens) - n_left :],
                    "_",
                    *right_tokens[:n_right],
                ]
            )
