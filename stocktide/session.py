"""SparkSession setup for the CLI, and configuration overrides for individual steps."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins on a hot key rely on adaptive query execution to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when every build-side partition fits this limit, to avoid sorting the larger side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # An order line takes about three bytes in Parquet, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Streaming and iterative jobs run the same plans repeatedly; these settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression costs milliseconds each.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes tasks by compressed bytes. An order line takes about four bytes in Parquet and ten in a shuffle, but
# around 200 during sorting and aggregation. These limits give each task about a million such rows.
_NARROW_FILE_BYTES = 4 << 20
_NARROW_ROW_LIMITS = {
    "spark.sql.files.maxPartitionBytes": _NARROW_FILE_BYTES,
    "spark.sql.files.openCostInBytes": 512 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 12 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 << 20,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The defaults are tuned for the jobs but do not affect their results.

    ``settings`` take precedence over spark-submit and cluster configuration, which in turn override the defaults.
    """
    overrides = list(
        {**(settings or {}), **({"spark.master": master} if master else {})}.items()
    )
    # SparkConf only loads spark-submit settings once the JVM is connected.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = (
        SparkConf()
        .setAll(overrides)
        .setAppName("stocktide")
        .set("spark.ui.showConsoleProgress", "false")
    )
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings``. Files opened by the clone are read with them in any query."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def clone_session_for_narrow_rows(
    spark: SparkSession, input_bytes: int
) -> SparkSession:
    """Clone the session so task count, not task size, scales with Parquet input. Stricter settings are preserved."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        key: min(limit, parse_bytes(spark.conf.get(key)))
        for key, limit in _NARROW_ROW_LIMITS.items()
    }
    partitions_key = "spark.sql.shuffle.partitions"
    settings[partitions_key] = max(
        int(spark.conf.get(partitions_key)), input_bytes // _NARROW_FILE_BYTES
    )
    return clone_session(spark, {key: str(value) for key, value in settings.items()})


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply the ``settings`` that are not already set in the session."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return changed_settings(spark, missing_settings)
