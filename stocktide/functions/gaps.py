"""Reading ``days_since_prior_order``, which silver keeps as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MISSING_PATTERN = r"\A *+(?:[Nn][Aa][Nn])? *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?[0-9]{1,15}(?:\.[0-9]++)? *+\z"
_WHOLE_DAYS_PATTERN = r"\A *+([0-9]{1,4})(?:\.0)? *+\z"


def classify_gap(text: Column) -> Column:
    """Classify a gap as 'missing' (null, blank or NaN), 'number' (a plain decimal) or 'invalid' (anything else)."""
    return (
        F.when(text.isNull() | text.rlike(_MISSING_PATTERN), "missing")
        .when(text.rlike(_NUMBER_PATTERN), "number")
        .otherwise("invalid")
    )


def parse_gap_number(text: Column) -> Column:
    """Parse a plain decimal, possibly signed or fractional, as a double. Other input returns null, never NaN."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_gap_days(text: Column | str) -> Column:
    """Parse a gap as whole days ('7', '7.0', ' 7.0'). Values such as '2.5', '-1.0' and '30+' return null."""
    return F.nullif(F.regexp_extract(text, _WHOLE_DAYS_PATTERN, 1), F.lit("")).cast(
        "int"
    )
