"""Helpers for processing Arrow batches of text on executors, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocktide.llm.frames import unique_column_name
from stocktide.llm.shipping import ship_library


def with_arrow_columns(
    df: DataFrame,
    compute_fn: Callable[..., Sequence],
    schema_ddl: str,
    *input_cols: Column,
    slice_bytes: int = 4 << 20,
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl`` using an Arrow UDF, without a shuffle.

    ``compute_fn`` receives ``input_cols`` as Arrow arrays, the first holding text, and returns one sequence per
    field. Each call gets about ``slice_bytes`` of text, or a single longer text. Other columns stay in the JVM.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def compute_slice(columns: Sequence[pa.Array]) -> pa.StructArray:
        results = zip(compute_fn(*columns), arrow_fields, strict=True)
        arrays = [pa.array(values, field.type) for values, field in results]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        chunks = iter_bounded_slices(byte_lengths(columns[0]), slice_bytes)
        return pa.concat_arrays(
            [compute_slice([column[chunk] for column in columns]) for chunk in chunks]
        )

    # Mark as nondeterministic so the optimizer can't inline the UDF into a later filter and evaluate it twice.
    compute_udf = F.arrow_udf(compute_batch, schema).asNondeterministic()
    result_col = unique_column_name(df, "annotation")
    output_cols = {name: F.col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, compute_udf(*input_cols))
        .withColumns(output_cols)
        .drop(result_col)
    )


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. A larger element gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def concat_bytes(texts: pa.Array, separator: bytes = b"") -> bytes:
    """Concatenate the UTF-8 bytes of ``texts``, which must not contain nulls."""
    text_list = pa.LargeListArray.from_arrays(
        [0, len(texts)], texts.cast(pa.large_binary())
    )
    return pc.binary_join(text_list, pa.scalar(separator, pa.large_binary()))[0].as_py()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with these lengths, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the value of every element in the given ranges."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask


def group_into_lists(
    group_ids: np.ndarray, values: pa.Array | np.ndarray, n_groups: int
) -> pa.ListArray:
    """Collect ``values`` into one list per group. ``group_ids`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)), values
    )
