"""Weighted PageRank by power iteration, run until the error bound is within tolerance."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.joins import join_dimension
from stocktide.operators.tiled_matrix import (
    Axis,
    TiledMatrix,
    compute_block_count,
    sum_partial_vectors,
    tiled,
)
from stocktide.sources.scratch import IterationCheckpoint, materialize, observe_metrics
from stocktide.sources.tables import union_by_name

# The ranks of this many nodes take under 20 MB as a broadcast table.
MAX_BROADCAST_NODES = 250_000

_CHECKPOINT_INTERVAL = 4


@dataclass(frozen=True)
class NodeGroups:
    """A compact representation of dense subgraphs. ``members`` maps each grouped ``node`` to one ``group``.

    Each row of ``edges`` adds its ``weight`` from every member of group ``source`` to every member of
    group ``target``, excluding self-loops.
    """

    members: DataFrame
    edges: DataFrame

    def outgoing(self, explicit_edges: DataFrame) -> DataFrame:
        """Return the out-weight and out-degree that the groups add to each ``source``.

        A target also reached through ``explicit_edges`` counts only once towards the degree.
        """
        group_sizes = self.members.groupBy("group").count().toDF("target", "size")
        group_outgoing = join_dimension(self.edges, group_sizes, "target").withColumn(
            "others", F.expr("size - IF(source = target, 1, 0)")
        )
        group_outgoing = group_outgoing.groupBy(F.expr("source AS group")).agg(
            F.expr("sum(weight * others) AS weight"), F.expr("sum(others) AS degree")
        )
        member_edges = join_dimension(
            explicit_edges, self.members.toDF("source", "from_group"), "source"
        )
        member_edges = join_dimension(
            member_edges, self.members.toDF("target", "to_group"), "target"
        )
        group_pairs = self.edges.selectExpr(
            "source AS from_group", "target AS to_group"
        )
        duplicate_edges = join_dimension(
            member_edges, group_pairs, group_pairs.columns, "left_semi"
        )
        member_outgoing = join_dimension(
            self.members, group_outgoing, "group"
        ).selectExpr("node AS source", "weight", "degree")
        return member_outgoing.unionByName(
            duplicate_edges.selectExpr("source", "0L AS weight", "-1L AS degree")
        )

    def entries(self) -> DataFrame:
        """Return member-to-group edges, plus negative self-loops that cancel a member's contribution to itself."""
        self_loops = self.edges.filter("source = target").selectExpr(
            "source AS group", "-weight AS weight"
        )
        corrections = join_dimension(self.members, self_loops, "group").selectExpr(
            "node AS source", "node AS target", "weight"
        )
        return union_by_name(
            [
                self.members.selectExpr("node AS source", "group", "1L AS weight"),
                corrections,
            ]
        )

    def relays(self) -> list[DataFrame]:
        """Return the edges for the two remaining hops: group to ``next_group``, then group to ``member``."""
        group_edges = self.edges.selectExpr(
            "source AS group", "target AS next_group", "NULL AS member", "weight"
        )
        return [
            group_edges,
            self.members.selectExpr(
                "group", "NULL AS next_group", "node AS member", "1L AS weight"
            ),
        ]


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
    twins: NodeGroups | None = None,
) -> DataFrame:
    """Return each ``node`` with its ``score`` and ``out_degree``, to an L1 score error of about ``tolerance``.

    ``nodes`` lists each ``node`` once; ``edges`` has one positive ``weight`` per ``source`` and
    ``target``. The random walk follows an edge with probability ``damping``. Otherwise, or at a
    dangling node, it teleports to a node chosen uniformly at random.

    The node count determines the strategy. Up to ``max_broadcast_nodes``, ranks are broadcast to avoid shuffling
    the edges. Above that, the edges are packed into matrix tiles once and rank blocks are shuffled to them.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    edges = materialize(edges, "edges")
    outgoing = edges.selectExpr("source", "weight", "1L AS degree")
    group_hops = []
    if twins:
        outgoing = outgoing.unionByName(twins.outgoing(edges))
        group_hops = twins.relays()
        edges = union_by_name([edges, materialize(twins.entries(), "group-entries")])
    outgoing = outgoing.groupBy("source").agg(
        F.expr("sum(weight) AS out_weight"), F.expr("sum(degree) AS out_degree")
    )
    checkpoint = IterationCheckpoint("pagerank")

    def checkpoint_ranks(ranks: DataFrame) -> tuple[DataFrame, dict]:
        ranks, observation = observe_metrics(
            ranks,
            nodes=F.expr("count(*)"),
            mass=F.expr("sum(rank)"),
            jumping=F.expr(f"sum(rank * IF(out_degree = 0, 1, 1 - {damping}D))"),
            change=F.expr("sum(abs(rank - previous))"),
        )
        return checkpoint.advance(ranks.drop("previous")), observation.get

    node_degrees = nodes.join(
        outgoing.withColumnRenamed("source", "node"), "node", "left"
    ).fillna(0, ["out_degree"])
    ranks, metrics = checkpoint_ranks(
        node_degrees.selectExpr("*", "1D AS rank", "0D AS previous")
    )
    if not metrics["nodes"]:
        return ranks.selectExpr("node", "rank AS score", "out_degree")

    contraction_factor = damping**_CHECKPOINT_INTERVAL

    def has_converged(total_mass: float, l1_delta: float) -> bool:
        return (
            l1_delta / total_mass * contraction_factor / (1 - contraction_factor)
            <= tolerance
        )

    if metrics["nodes"] > max_broadcast_nodes:
        return _compute_tiled_pagerank(
            ranks, metrics, edges, twins, damping, has_converged
        )
    while not has_converged(metrics["mass"], metrics["change"]):
        # Holding the teleport term constant between checkpoints only rescales the converged ranks.
        teleports = ranks.withColumns(
            {
                "previous": F.col("rank"),
                "rank": F.lit(metrics["jumping"] / metrics["nodes"]),
            }
        )
        for _ in range(_CHECKPOINT_INTERVAL):
            ranks = _step(ranks, edges, group_hops, teleports, damping)
        ranks, metrics = checkpoint_ranks(ranks)
    return ranks.select(
        "node", (F.col("rank") / metrics["mass"]).alias("score"), "out_degree"
    )


def _compute_tiled_pagerank(
    initial_ranks: DataFrame,
    metrics: dict,
    edges: DataFrame,
    twins: NodeGroups | None,
    damping: float,
    has_converged: Callable[[float, float], bool],
) -> DataFrame:
    """Run power iteration as tiled matrix-vector products, without joining or shuffling edges after tiling."""
    node_count = metrics["nodes"]
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    block_count = compute_block_count(node_count, edges.count(), parallelism)
    node_axis = Axis.of(
        initial_ranks.selectExpr(
            "node AS key", f"IF(out_degree > 0, {damping}D / out_weight, 0) AS scale"
        ),
        block_count,
    )
    paths = [[(edges.filter("target IS NOT NULL"), node_axis, node_axis)]]
    if twins:
        group_axis = Axis.of(
            twins.members.selectExpr("group AS key", "1 AS scale").distinct(),
            block_count,
        )
        node_to_group = edges.filter("group IS NOT NULL").selectExpr(
            "source", "group AS target", "weight"
        )
        group_to_node = twins.members.selectExpr(
            "group AS source", "node AS target", "1 AS weight"
        )
        paths.append(
            [
                (node_to_group, node_axis, group_axis),
                (twins.edges, group_axis, group_axis),
                (group_to_node, group_axis, node_axis),
            ]
        )

    # Alternate between two checkpoints so the previous ranks stay readable for the convergence check.
    checkpoints = cycle(
        [IterationCheckpoint("pagerank"), IterationCheckpoint("pagerank")]
    )
    step_checkpoint = IterationCheckpoint("pagerank-step")
    ranks, teleport_mass, total_mass, l1_delta = (
        node_axis.filled(1),
        metrics["jumping"],
        metrics["mass"],
        metrics["change"],
    )
    with ExitStack() as stack:
        matrix_chains = [
            [stack.enter_context(tiled(*hop)) for hop in path] for path in paths
        ]
        while not has_converged(total_mass, l1_delta):
            previous_ranks, teleports = ranks, node_axis.filled(
                teleport_mass / node_count
            )
            for _ in range(_CHECKPOINT_INTERVAL):
                ranks = sum_partial_vectors(
                    union_by_name(
                        [
                            teleports,
                            *(
                                _propagate_ranks(chain, ranks)
                                for chain in matrix_chains
                            ),
                        ]
                    )
                )
                if twins:
                    # Truncate the lineage: both paths read the ranks, which would double the plan at every step.
                    ranks = step_checkpoint.advance(ranks)
            ranks = next(checkpoints).advance(ranks)
            teleport_mass, total_mass, l1_delta = _compute_rank_totals(
                node_axis, ranks, previous_ranks, damping
            )
    scores = node_axis.listed(ranks).select(
        F.col("key").alias("node"), (F.col("value") / total_mass).alias("score")
    )
    return scores.join(initial_ranks.select("node", "out_degree"), "node")


def _compute_rank_totals(
    node_axis: Axis, ranks: DataFrame, previous_ranks: DataFrame, damping: float
) -> tuple[float, float, float]:
    """Return the next teleport mass, the total rank mass and the L1 distance from ``previous_ranks``."""

    def compute_block_totals(block: pa.Table) -> pa.Table:
        current, previous = (
            np.frombuffer(block[name][0].as_buffer()) for name in ("values", "previous")
        )
        propagated_mass = (
            damping * current[block["scales"][0].values.to_numpy() > 0].sum()
        )
        return pa.table(
            {
                "jumping": [current.sum() - propagated_mass],
                "mass": [current.sum()],
                "change": [np.abs(current - previous).sum()],
            }
        )

    blocks = ranks.join(previous_ranks.toDF("block", "previous").hint("merge"), "block")
    blocks = blocks.join(
        node_axis.rows.select("block", "scales").hint("merge"), "block"
    )
    block_totals = blocks.groupBy("block").applyInArrow(
        compute_block_totals, "jumping double, mass double, change double"
    )
    return tuple(block_totals.groupBy().sum().first())


def _propagate_ranks(matrices: Sequence[TiledMatrix], ranks: DataFrame) -> DataFrame:
    partial_vectors = matrices[0].times(ranks)
    for matrix in matrices[1:]:
        partial_vectors = matrix.times(sum_partial_vectors(partial_vectors))
    return partial_vectors


def _step(
    ranks: DataFrame,
    edges: DataFrame,
    group_hops: Sequence[DataFrame],
    teleports: DataFrame,
    damping: float,
) -> DataFrame:
    """Run one iteration, adding each node's incoming rank contributions to its teleport term."""
    source_ranks = ranks.filter("out_degree > 0").select(
        F.col("node").alias("source"),
        (F.col("rank") / F.col("out_weight") * damping).alias("per_weight"),
    )
    contributions = join_dimension(edges, F.broadcast(source_ranks), "source")
    contributions = contributions.withColumns(
        {"node": F.col("target"), "rank": F.expr("weight * per_weight")}
    )
    for hop in group_hops:
        aggregated = contributions.groupBy("node", "group").agg(
            F.sum("rank").alias("rank")
        )
        # Contributions already at their target pass through unmatched, keyed by node id to avoid null-key skew.
        join_condition = F.expr(
            "coalesce(group, node) = from_group AND group IS NOT NULL"
        )
        contributions = aggregated.join(
            hop.withColumnRenamed("group", "from_group"), join_condition, "left"
        ).selectExpr(
            "coalesce(node, member) AS node",
            "next_group AS group",
            "rank * coalesce(weight, 1) AS rank",
        )
    passthrough_cols = (
        F.max(column).alias(column)
        for column in ("out_weight", "out_degree", "previous")
    )
    return (
        union_by_name([contributions.select("node", "rank").dropna(), teleports])
        .groupBy("node")
        .agg(F.sum("rank").alias("rank"), *passthrough_cols)
    )
