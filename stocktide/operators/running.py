"""Running totals, minima and maxima over ordered groups of any size.

A window partitioned only by the group key processes each group in a single task. To avoid that skew,
groups are split into consecutive blocks that are aggregated separately. Each row then combines the
aggregate of all preceding blocks with a window aggregate within its own block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.sources.scratch import materialize

_BLOCK = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results over adjacent row ranges can be combined."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum over the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Define a minimum over the preceding rows. A struct starting with the sort keys selects the first row."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column | str) -> RunningAggregate:
    """Define a maximum over the preceding rows. A struct starting with the sort keys selects the previous row."""
    return RunningAggregate(value, F.max, F.greatest)


def aggregate_preceding_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    folds: Mapping[str, RunningAggregate],
    block: Column | None = None,
) -> DataFrame:
    """Add one column per aggregate in ``folds``, computed over the strictly preceding rows of the same group.

    ``group`` columns must be non-null, and ``order`` must be unique within a group. ``block`` is a
    non-null expression that is non-decreasing in ``order``, such as the hour of a timestamp. Omit it
    if no such expression distributes the rows evenly: blocks are then balanced range partitions on
    ``group`` and ``order``, at the cost of materialising the rows once.
    """
    blocked_df = (
        _assign_range_blocks(df, [*group, *order])
        if block is None
        else df.withColumn(_BLOCK, block)
    )
    partition_keys = [*group, _BLOCK]
    prefix_aggregates = _aggregate_preceding_blocks(blocked_df, group, folds)
    if block is None:
        # Safe to broadcast: only groups crossing a range boundary appear, so under one row per shuffle partition.
        prefix_aggregates = F.broadcast(prefix_aggregates)

    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_cols = {
        name: agg.combine(
            F.col(f"_carried_{name}"), agg.aggregate(agg.value).over(preceding_window)
        )
        for name, agg in folds.items()
    }
    return (
        blocked_df.join(prefix_aggregates, partition_keys, "left")
        .withColumns(running_cols)
        .select(*df.columns, *folds)
    )


def _assign_range_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Assign block ids by range partition. Boundaries are sampled, so materialise to keep both reads consistent."""
    partitioned_df = df.repartitionByRange(*order).withColumn(
        _BLOCK, F.spark_partition_id()
    )
    return materialize(partitioned_df, "ranges")


def _aggregate_preceding_blocks(
    blocked_df: DataFrame, group: Sequence[str], folds: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute each block's aggregates over the preceding blocks of its group, omitting the group's first block."""
    block_aggregates = blocked_df.groupBy(*group, _BLOCK).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in folds.items())
    )
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return block_aggregates.select(
        *group,
        _BLOCK,
        F.count(_BLOCK).over(preceding_window).alias("_earlier_blocks"),
        *(
            agg.aggregate(name).over(preceding_window).alias(f"_carried_{name}")
            for name, agg in folds.items()
        ),
    ).filter("_earlier_blocks > 0")
