"""Exact column statistics for multiple tables, computed in a single scan per table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.clock import epoch_micros_sql
from stocktide.sources.tables import create_small_df, create_empty_df, union_by_name

# (number, text) SQL templates per data type. Adding zero normalises -0.0 to 0.0.
_NUMERIC_AND_TEXT_EXPRS = {
    **dict.fromkeys(("byte", "short", "integer", "long"), ("{}", "NULL")),
    "date": ("unix_date({})", "NULL"),
    "timestamp_ntz": (epoch_micros_sql("{0}"), "NULL"),
    "double": ("NULL", "{} + 0D"),
}


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per table and column, including for empty tables.

    The counts are ``row_count``, ``null_values`` and ``distinct_values``. ``min_value``, ``max_value`` and
    ``value_total`` use the value for integers, epoch days for dates, epoch microseconds for ``timestamp_ntz``,
    and string length for all other types.
    ``top_value`` is the most frequent value (the smallest on ties), and ``top_count`` is its frequency.
    Values are pre-aggregated before the shuffle, and statistics that the caller drops are not computed.
    """
    columns = [(name, column) for name, df in tables.items() for column in df.columns]
    cell_dfs = [create_empty_df(spark, "column_id int, number bigint, text string")]
    first_column_id = 0
    for df in tables.values():
        cell_dfs.append(_cells(df, first_column_id))
        first_column_id += len(df.columns)

    frequencies = (
        union_by_name(cell_dfs)
        .groupBy("column_id", "number", "text")
        .agg(F.expr("count(*) AS frequency"))
    )
    statistics = (
        frequencies.withColumn("measure", F.expr("coalesce(number, length(text))"))
        .groupBy("column_id")
        .agg(
            F.expr("sum(frequency) AS row_count"),
            F.expr("sum(frequency) FILTER (WHERE measure IS NULL) AS null_values"),
            F.expr("count(measure) AS distinct_values"),
            F.expr("min(measure) AS min_value"),
            F.expr("max(measure) AS max_value"),
            F.expr("sum(CAST(measure AS DECIMAL(38, 0)) * frequency) AS value_total"),
            F.expr(
                "min(struct(-frequency AS rarity, number, text)) FILTER (WHERE measure IS NOT NULL) AS top"
            ),
        )
    )
    column_lookup = create_small_df(
        spark,
        [(column_id, *names) for column_id, names in enumerate(columns)],
        "column_id int, table_name string, column_name string",
    )
    return column_lookup.join(statistics, "column_id", "left").selectExpr(
        "table_name",
        "column_name",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(null_values, 0) AS null_values",
        "coalesce(distinct_values, 0) AS distinct_values",
        "min_value",
        "max_value",
        "coalesce(value_total, 0) AS value_total",
        "coalesce(CAST(top.number AS STRING), top.text) AS top_value",
        "coalesce(-top.rarity, 0) AS top_count",
    )


def _cells(df: DataFrame, first_column_id: int) -> DataFrame:
    """Unpivot to one row per cell, with its ``column_id`` and its value as ``number`` or ``text``."""
    stack_args = []
    for position, field in enumerate(df.schema):
        column_alias = f"c{position}"
        number_expr, text_expr = (
            template.format(column_alias)
            for template in _NUMERIC_AND_TEXT_EXPRS.get(
                field.dataType.typeName(), ("NULL", "{}")
            )
        )
        stack_args.append(
            f"{first_column_id + position}, CAST({number_expr} AS BIGINT), CAST({text_expr} AS STRING)"
        )
    aliased_df = df.toDF(*(f"c{position}" for position in range(len(stack_args))))
    return aliased_df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_id, number, text)"
    )


def count_null_cells(columns: Sequence[str]) -> Column:
    """Return an expression that counts the nulls across ``columns`` in each row."""
    return F.expr(" + ".join(f"CAST({column} IS NULL AS INT)" for column in columns))


def profile_rows(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count``, ``distinct_rows`` (treating nulls as equal) and ``null_cells``."""
    return (
        df.groupBy(*df.columns)
        .agg(F.expr("count(*) AS _copies"))
        .select("_copies", count_null_cells(df.columns).alias("_nulls"))
        .agg(
            F.expr("coalesce(sum(_copies), 0) AS row_count"),
            F.expr("count(*) AS distinct_rows"),
            F.expr("coalesce(sum(_copies * _nulls), 0) AS null_cells"),
        )
    )
