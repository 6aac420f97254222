"""Exact quantiles of integers, computed from a histogram instead of sorting the raw values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_histogram(
    histogram: DataFrame, group_col: str, value_col: str, frequency_col: str
) -> DataFrame:
    """Add the cumulative and total counts required by ``percentile`` and ``median``.

    ``histogram`` has one row per group and value, so the window only sorts distinct values. Nulls are not counted.
    """
    non_null_count = F.expr(f"sum(IF({value_col} IS NULL, 0, {frequency_col}))")
    cumulative_window = Window.partitionBy(group_col).orderBy(value_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "_at_or_below": non_null_count.over(cumulative_window),
            "_values": non_null_count.over(group_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value whose cumulative percentage is at least ``percent``."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE _at_or_below * 100 >= _values * {percent})"
    )


def median(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values when the count is even."""
    upper_median = F.expr(f"min({value_col}) FILTER (WHERE _at_or_below * 2 > _values)")
    return (percentile(value_col, 50).cast("double") + upper_median) / 2
