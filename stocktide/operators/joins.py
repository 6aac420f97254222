"""Join helpers that handle duplicate dimension rows and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.sources.scratch import materialize_with_metrics

_MAX_PARTITIONS = 2**31 - 1


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per non-null ``key``, taking each column's minimum non-null value independently.

    Source tables contain duplicate keys, sometimes with conflicting values; deduplicating prevents join fan-out.
    """
    min_exprs = [F.expr(f"min({column}) AS {column}") for column in columns]
    return df.filter(f"{key} IS NOT NULL").groupBy(key).agg(*min_exprs)


def clear_output_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without moving any rows.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
    shuffle and nothing downstream depends on the join's partitioning. This removes that dependency.
    """
    return df.coalesce(_MAX_PARTITIONS)


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``facts`` to a dimension with few rows per key.

    Spark broadcasts a side that is small enough, and otherwise shuffles both. A dimension that was
    just aggregated on the join key would reuse its partitioning, which prevents AQE from splitting
    skewed partitions. One extra, cheap shuffle of the dimension keeps that optimisation available.
    """
    return facts.join(
        clear_output_partitioning(dimension),
        on if isinstance(on, str) else list(on),
        how,
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], rows_per_salt: int = 256
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys. ``left`` is read twice.

    AQE does not detect keys with small input but large join output. For each skewed key, left rows
    are hashed across as many salts as needed, and right rows are replicated to every salt.
    """
    salt_counts = left.groupBy(*on).agg(
        F.expr(f"ceil(count(*) / {rows_per_salt}) AS _salts")
    )
    skewed_keys, metrics = materialize_with_metrics(
        salt_counts.filter("_salts > 1"), "crowded-keys", keys=F.count(F.lit(1))
    )
    if not metrics["keys"]:
        return left.join(right, list(on))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = (
            join_dimension(df, skewed_keys, on, "left")
            .fillna(1, ["_salts"])
            .withColumn("_salt", salt)
        )
        return repartition_without_coalescing(df.drop("_salts"), *on, "_salt")

    salted_left = add_salt(left, F.pmod(F.xxhash64(*left.columns), "_salts"))
    replicated_right = add_salt(right, F.expr("explode(sequence(0, _salts - 1))"))
    return salted_left.join(replicated_right, [*on, "_salt"]).drop("_salt")


def repartition_without_coalescing(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` with an explicit shuffle partition count, so AQE cannot coalesce small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
