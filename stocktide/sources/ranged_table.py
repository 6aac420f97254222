"""A static lookup table, range-partitioned so small batches can look up keys without a full scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.ranges import find_range_index
from stocktide.sources.scratch import materialize

_RANGE = "key_range"


class RangePartitionedTable:
    """Materializes ``rows`` in the shared folder, with one balanced integer ``key`` range per shuffle partition."""

    def __init__(self, rows: DataFrame, key: str):
        partitioned_df = (
            rows.dropna(subset=[key])
            .repartitionByRange(key)
            .withColumn(_RANGE, F.spark_partition_id())
        )
        self._rows = materialize(partitioned_df, "key-ranges", partition_by=_RANGE)
        self._key = key
        self._ranges = sorted(
            self._rows.groupBy(_RANGE).agg(F.min(key).alias("start")).collect()
        )

    def around(self, keys: DataFrame) -> DataFrame:
        """Return all rows from the range partitions that cover ``keys``."""
        if len(self._ranges) <= 1:
            return self._rows.drop(_RANGE)
        range_indices = (
            keys.select(
                find_range_index(
                    [key_range.start for key_range in self._ranges], F.col(self._key)
                )
            )
            .distinct()
            .collect()
        )
        return self._rows.filter(
            F.col(_RANGE).isin(
                [self._ranges[index][_RANGE] for (index,) in range_indices]
            )
        ).drop(_RANGE)
