"""Date and time helpers for store-local timestamps (TIMESTAMP_NTZ), independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the start of the hour.

    ``date_trunc`` would convert through the session time zone and shift the hour skipped by daylight saving time.
    """
    midnight = f"CAST(CAST({column} AS DATE) AS TIMESTAMP_NTZ)"
    return F.expr(f"{midnight} + make_dt_interval(0, hour({column}))")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def period_index_sql(column: str, days: int) -> str:
    """Return SQL for the index of the ``days``-day period that contains a date or local timestamp."""
    return f"floor(unix_date(CAST({column} AS DATE)) / {days})"


def epoch_micros_sql(column: str) -> str:
    """Return SQL for a local timestamp in epoch microseconds. ``timestampdiff`` would use the session time zone."""
    minutes = f"(unix_date(CAST({column} AS DATE)) * 24L + hour({column})) * 60 + minute({column})"
    return f"({minutes}) * 60000000 + CAST(extract(SECOND FROM {column}) * 1000000 AS BIGINT)"
