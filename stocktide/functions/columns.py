"""Helpers for referencing and casting columns with arbitrary names and types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, TimestampType


def quote_identifier(name: str) -> str:
    """Quote a string as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks, as CSV headers can."""
    return F.col(quote_identifier(name))


def cast_to_string(field: StructField, keep_nan: bool = False) -> Column:
    """Cast a column to string. Zoned timestamps include their UTC offset, and NaN becomes null unless ``keep_nan``."""
    value = named(field.name)
    if isinstance(field.dataType, TimestampType):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX")
    if isinstance(field.dataType, (FloatType, DoubleType)) and not keep_nan:
        value = F.when(~F.isnan(value), value)
    return value.cast("string")


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, however many downstream filters reference it. Use at most once per ``select``.

    The optimizer inlines a projected expression into every predicate that references it, but does not inline
    generator output. This matters for a record split that every cell depends on.
    """
    return F.explode_outer(F.array(expr))
