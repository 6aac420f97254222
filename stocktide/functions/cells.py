"""Split CSV records into cells and cast the cells to typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

# Null markers written by spreadsheets, databases and DataFrame libraries.
# Matching is exact, so strings such as 'none' or ' NA' are ordinary text.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_CSV_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


def split_record(record: Column | str) -> Column:
    """Split a CSV record into an array of unquoted cells. A trailing comma adds an empty cell."""
    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(
        F.contains(record, F.lit('"')), F.transform(raw_cells, _unquote)
    ).otherwise(F.split(record, ","))


def _unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes."""
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        F.startswith(cell, F.lit('"')), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def get_cell(cells_col: str, index: int) -> Column:
    """Return the cell at a zero-based index of an array column, or null if it is missing or empty."""
    return F.expr(f"nullif(get({cells_col}, {index}), '')")


def cast_cell(cell: str, data_type: DataType) -> Column:
    """Cast the string column named ``cell`` to ``data_type``.

    An integer must be an optional sign followed by digits and fit the type; anything else, such as ' 5' or '5.0',
    becomes null. ``try_cast`` follows that rule except that it trims, so checking the first and last characters
    is enough. That is cheaper than a regular expression, and this runs for every cell of every load.
    """
    if isinstance(data_type, StringType):
        return F.col(cell)
    if not isinstance(data_type, IntegralType):
        return F.col(cell).try_cast(data_type)
    has_no_padding = f"{cell} >= '+' AND {cell} < ':' AND contains('0123456789', substring({cell}, -1))"
    return F.when(F.expr(has_no_padding), F.col(cell).try_cast(data_type))
