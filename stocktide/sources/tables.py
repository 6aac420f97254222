"""Load input tables stored as ``NAME.parquet`` in a data folder, and build small constant DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocktide.session import clone_session_for_narrow_rows, clone_session
from stocktide.sources.schemas import (
    LAKE_TABLES,
    SCHEMAS,
    LakeTable,
    resolve_lake_tables,
)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table with its explicit schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream. ``NAME.parquet`` must be a folder that receives new files."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def get_sized_session(spark: SparkSession, data_dir: str, *names: str) -> SparkSession:
    """Return a session with parallelism sized for sorting or grouping the unaggregated rows of these tables."""
    plans = (
        df._jdf.queryExecution().optimizedPlan()
        for df in load_tables(spark, data_dir, *names)
    )
    return clone_session_for_narrow_rows(
        spark, sum(int(str(plan.stats().sizeInBytes())) for plan in plans)
    )


def load_tables_in_sized_session(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Load tables in the session from ``get_sized_session``. Downstream transformations also run in that session."""
    return load_tables(get_sized_session(spark, data_dir, *names), data_dir, *names)


def with_shuffle_partitions(df: DataFrame, min_partitions: int) -> DataFrame:
    """Bind ``df`` and its downstream queries to a session with at least ``min_partitions`` shuffle partitions."""
    spark = df.sparkSession
    config_key = "spark.sql.shuffle.partitions"
    if int(spark.conf.get(config_key)) >= min_partitions:
        return df
    # A union or join runs in the session of its left DataFrame.
    return create_empty_df(
        clone_session(spark, {config_key: str(min_partitions)}), df.schema
    ).union(df)


def load_sources(
    spark: SparkSession, data_dir: str, tables: Iterable[str | LakeTable] = LAKE_TABLES
) -> dict[str, DataFrame]:
    """Load the source tables, keyed by lake table name."""
    return {
        name: spark.read.schema(table.schema).parquet(
            f"{data_dir}/{table.source_name}.parquet"
        )
        for name, table in resolve_lake_tables(tables).items()
    }


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return create_small_df(spark, [], schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
