"""Tests for HTML main text extraction. All pages and malformed markup are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from stocktide.llm.html_extraction import (
    STATES,
    ContentModel,
    extract_main_text,
    fit_content_model,
)
from stocktide.llm.page_tree import FEATURE_VALUES, N_EDGE_KINDS, PageForest
from stocktide.sources.tables import create_small_df
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal

LABELLED_HTML_SCHEMA = "html string, main_text string"


def labelled_page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    title, *paragraphs = [
        generate_text(rng, 4),
        *(
            f"{generate_text(rng, rng.randint(1, 40))}."
            for _ in range(rng.randint(1, 6))
        ),
    ]

    def generate_boilerplate(tag: str, class_name: str) -> str:
        return (
            f"<{tag} class={class_name}><div><p>{generate_text(rng, rng.randint(5, 60))}.</p></div></{tag}>"
            * rng.randint(0, 1)
        )

    body = generate_boilerplate("div", "ad").join(f"<p>{text}" for text in paragraphs)
    tag = rng.choice(["article", "div"])
    sections = [
        f"<{tag}><h1>{title}</h1>{body}</{tag}>",
        generate_boilerplate("aside", "x"),
        generate_boilerplate("div", "comments"),
        generate_boilerplate("footer", "x"),
    ]
    menu = "".join(f"<li><a href=/>{generate_text(rng, 2)}</a>" for _ in range(5))
    return f"<ul>{menu}</ul>{''.join(rng.sample(sections, 4))}", "\n".join(
        [title, *paragraphs]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(
        create_small_df(
            spark,
            [*map(labelled_page, range(150)), (None, "x"), ("", "")],
            LABELLED_HTML_SCHEMA,
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</B>c\n &amp;lt; &#233;<p>d<br>e</p>f",
            ["a bc &lt; é", "d", "e", "f"],
        ),
        (
            '<script>var t="</p>"</script><style>p{}</style><!-- <p>x --><title>t</title>a < b',
            ["a < b"],
        ),
        (
            '<div title="a>b">x<span hidden>y</span><button>z</button></div><p style="display: none">w',
            ["x"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul></div></b><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        ("<b><p>a</b>b</p><a href=/x/>c</a><div class='never closed", ["ab", "c"]),
    ],
)
def test_parsed_text_matches_browser_rendering(html, blocks):
    assert list(filter(None, PageForest.parse([html]).texts)) == blocks


@pytest.mark.parametrize(
    ("name", "same_as"),
    [
        ("adbox", "ad-box"),
        ("usercomments", "comments"),
        ("maincontent", "main"),
        ("address", "x"),
    ],
)
def test_class_names_are_split_only_into_known_words(name, same_as):
    actual, expected = (
        PageForest.parse([f"<div class={class_name}>text</div>"]).features
        for class_name in (name, same_as)
    )
    assert (actual == expected).all()


def test_message_passing_matches_brute_force_marginals():
    forest = PageForest.parse(["<div>a<p>b</p></div>c", ""])
    rng = np.random.default_rng(0)
    model = ContentModel(
        rng.normal(size=(forest.features.shape[1], FEATURE_VALUES, 3)),
        rng.normal(size=(N_EDGE_KINDS, 3, 3)),
    )
    nodes = np.arange(len(forest.parents))
    has_parent = forest.parents >= 0
    node_scores = model.node_weights[
        np.arange(forest.features.shape[1]), forest.features
    ].sum(1)
    expected = np.zeros((len(nodes), 3))
    for states in map(np.array, product(STATES, repeat=len(nodes))):
        edge_scores = model.edge_weights[
            forest.edge_kinds, states[forest.parents], states
        ][has_parent]
        expected[nodes, states] += np.exp(
            node_scores[nodes, states].sum() + edge_scores.sum()
        )
    assert model.marginals(forest)[0] == pytest.approx(
        expected / expected.sum(1, keepdims=True)
    )


def test_extracts_main_text_from_held_out_pages(spark, model):
    result_rows = extract_main_text(
        create_small_df(
            spark, map(labelled_page, range(500, 600)), LABELLED_HTML_SCHEMA
        ),
        model,
    ).collect()
    assert sum(row.text == row.main_text for row in result_rows) >= 97


def test_handles_edge_case_rows(spark, model):
    long_text = "\n".join(f"Paragraph {i} of a very long article." for i in range(5000))
    article = "<article><h1>Title</h1><p>" + long_text.replace("\n", "<p>")
    rows = [
        (None, ""),
        ("", ""),
        ("<p> </p>", ""),
        *[labelled_page(1)] * 2,
        ("<div>" * 3000 + article, f"Title\n{long_text}"),
    ]
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, LABELLED_HTML_SCHEMA)
    ).selectExpr("*", "1 AS text")
    assert_rows_equal(extract_main_text(pages_df, model).select("html", "text"), rows)


def test_empty_input_returns_no_rows_and_fails_to_fit(spark, model):
    assert (
        extract_main_text(
            create_small_df(spark, [], LABELLED_HTML_SCHEMA), model
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_content_model(create_small_df(spark, [], LABELLED_HTML_SCHEMA))
