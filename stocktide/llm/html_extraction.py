"""Extract the main text of web pages with a tree-structured conditional random field (CRF) over their elements.

Each node is labelled as boilerplate, content, or a frame that wraps the content. A node's features determine its
unary potential, and pairwise potentials link it to its parent. Sum-product belief propagation computes exact
marginals, which are used both to select text blocks and to compute the gradient when training on labelled pages.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.batches import with_arrow_columns, group_into_lists, run_start_mask
from stocktide.llm.fitting import AdamOptimizer, softmax
from stocktide.llm.frames import text_or_empty
from stocktide.llm.page_tree import (
    FEATURE_VALUES,
    N_EDGE_KINDS,
    PageForest,
    subtree_sums,
)

BOILERPLATE, CONTENT, FRAME = STATES = range(3)
_SLICE_BYTES = 1 << 20
_PAGES_PER_STEP = 48
_LEARNING_RATE, _WEIGHT_DECAY = 0.2, 0.0003
_LABELLED_TREE_SCHEMA = "parents array<int>, depths array<int>, kinds array<byte>, features array<byte>, states array<byte>"


class TreeBatch(NamedTuple):
    """The fields of a ``PageForest`` that the model takes as input."""

    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ContentModel:
    """CRF log potentials: ``node_weights`` (feature, value, state) and ``edge_weights`` (kind, parent, child)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, trees: TreeBatch | PageForest) -> tuple[np.ndarray, np.ndarray]:
        """Return unary (node, state) and pairwise (node, parent state, state) marginals. The latter are zero at roots."""
        order = np.argsort(trees.depths, kind="stable")
        roots, *levels = np.split(
            order, np.flatnonzero(run_start_mask(trees.depths[order]))[1:]
        )
        beliefs = sum(
            weights[values]
            for weights, values in zip(self.node_weights, trees.features.T, strict=True)
        )
        potentials = np.exp(self.edge_weights)
        pairwise = np.zeros((len(order), len(STATES), len(STATES)))
        for level in reversed(levels):
            joint = (
                potentials[trees.edge_kinds[level]]
                * softmax(beliefs[level], 1)[:, None]
            )
            messages = joint.sum(2)
            pairwise[level] = joint / messages[:, :, None]
            np.add.at(beliefs, trees.parents[level], np.log(messages))
        beliefs[roots] = softmax(beliefs[roots], 1)
        for level in levels:
            pairwise[level] *= beliefs[trees.parents[level], :, None]
            beliefs[level] = pairwise[level].sum(1)
        return beliefs, pairwise

    def gradients(self, trees: TreeBatch, states: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the negative log-likelihood of ``states``: expected minus observed counts."""
        unary, pairwise = self.marginals(trees)
        children = np.flatnonzero(trees.parents >= 0)
        unary[np.arange(len(states)), states] -= 1
        pairwise[children, states[trees.parents[children]], states[children]] -= 1
        node_grads = [
            [np.bincount(values, errors, FEATURE_VALUES) for errors in unary.T]
            for values in trees.features.T
        ]
        edge_grads = [
            pairwise[trees.edge_kinds == kind].sum(0) for kind in range(N_EDGE_KINDS)
        ]
        return [np.array(node_grads).swapaxes(1, 2), np.array(edge_grads)]


def fit_content_model(
    labelled_pages: DataFrame, max_pages: int = 2000, steps: int = 300
) -> ContentModel:
    """Train on a sample of at most ``max_pages`` pages with ``html`` and ``main_text`` (one text block per line).

    Rows where either column is null are dropped. Raises ``ValueError`` if no rows remain.
    """
    sample = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .orderBy(F.xxhash64("html", "main_text"))
        .limit(max_pages)
    )
    n_partitions = labelled_pages.sparkSession.sparkContext.defaultParallelism
    repartitioned = sample.withColumn("draw", F.xxhash64("html")).repartition(
        n_partitions
    )
    parsed = with_arrow_columns(
        repartitioned,
        _build_labelled_trees,
        _LABELLED_TREE_SCHEMA,
        *map(F.col, sample.columns),
        slice_bytes=_SLICE_BYTES,
    )
    pages = (
        parsed.drop("html", "main_text")
        .toArrow()
        .sort_by("draw")
        .drop_columns("draw")
        .combine_chunks()
    )
    if not len(pages):
        raise ValueError("there are no labelled pages to train on")
    return _train(
        [_to_tree_batch(batch) for batch in pages.to_batches(_PAGES_PER_STEP)], steps
    )


def _train(batches: list[tuple[TreeBatch, np.ndarray]], steps: int) -> ContentModel:
    n_features = batches[0][0].features.shape[1]
    weights = [
        np.zeros((n_features, FEATURE_VALUES, len(STATES))),
        np.zeros((N_EDGE_KINDS, len(STATES), len(STATES))),
    ]
    model = ContentModel(*weights)
    optimizer = AdamOptimizer(weights, _LEARNING_RATE, steps)
    for trees, states in islice(cycle(batches), steps):
        grads_and_weights = zip(model.gradients(trees, states), weights, strict=True)
        optimizer.descend(
            [
                grad / _PAGES_PER_STEP + _WEIGHT_DECAY * weight
                for grad, weight in grads_and_weights
            ]
        )
    return model


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Add a ``text`` column with the blocks of the full ``html`` whose content probability exceeds 0.5.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by newlines
    in document order. A ``<br>`` ends a block. Scripts, styles, form controls and hidden elements yield no text.

    A null or empty page yields an empty string, and malformed or deeply nested markup is parsed in full. Returns one
    row per input row, including duplicates, and no rows for empty input. An existing ``text`` column is replaced.
    """

    def extract_batch(htmls: pa.Array) -> list[list[str]]:
        forest = PageForest.parse(htmls.to_pylist())
        content_nodes = np.flatnonzero(model.marginals(forest)[0][:, CONTENT] > 0.5)
        blocks = [[] for _ in range(len(htmls))]
        for node, page in zip(
            content_nodes.tolist(), forest.pages[content_nodes].tolist(), strict=True
        ):
            blocks[page].append(forest.texts[node])
        return [["\n".join(filter(None, texts)) for texts in blocks]]

    return with_arrow_columns(
        pages,
        extract_batch,
        "text string",
        text_or_empty("html"),
        slice_bytes=_SLICE_BYTES,
    )


def _build_labelled_trees(htmls: pa.Array, main_texts: pa.Array) -> list[pa.ListArray]:
    """Return each page's ``TreeBatch`` fields and true states. Parents are encoded as relative offsets, 0 at the root."""
    forest = PageForest.parse(htmls.to_pylist())
    pages = forest.pages
    nodes = np.arange(len(forest.parents))
    content_blocks = [
        {" ".join(line.split()) for line in text.split("\n")}
        for text in main_texts.to_pylist()
    ]
    n_content = subtree_sums(
        forest.ends,
        [
            text in content_blocks[page]
            for text, page in zip(forest.texts, pages, strict=True)
        ],
    )
    states = np.where(n_content > 0, CONTENT, BOILERPLATE)
    # A node is a frame if one of its child elements contains all of the page's content.
    is_child = forest.parents >= 0
    has_all_content = (
        is_child
        & (forest.edge_kinds > 0)
        & (n_content > 0)
        & (n_content == n_content[~is_child][pages])
    )
    states[forest.parents[has_all_content]] = FRAME

    def group_by_page(values: np.ndarray) -> pa.ListArray:
        return group_into_lists(
            np.repeat(pages, values[0].size), values.ravel(), len(htmls)
        )

    parent_offsets = (nodes - forest.parents) * is_child
    return [
        group_by_page(values)
        for values in (
            parent_offsets,
            forest.depths,
            forest.edge_kinds,
            forest.features,
            states,
        )
    ]


def _to_tree_batch(pages: pa.RecordBatch) -> tuple[TreeBatch, np.ndarray]:
    parent_offsets, depths, edge_kinds, features, states = (
        column.flatten().to_numpy() for column in pages.columns
    )
    parents = np.where(parent_offsets > 0, np.arange(len(states)) - parent_offsets, -1)
    return (
        TreeBatch(parents, depths, edge_kinds, features.reshape(len(states), -1)),
        states,
    )
