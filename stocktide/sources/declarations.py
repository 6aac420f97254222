"""Table definitions loaded from TOML, so users can add tables without changing the library."""

from __future__ import annotations

import re
import tomllib
from pathlib import Path

from pyspark.sql.types import StructType

from stocktide.sources.schemas import LakeTable

PLANNING_TABLES = Path(__file__).with_name("planning_tables.toml")


def read_declared_tables(path: Path | str) -> list[LakeTable]:
    """Read the ``[[table]]`` entries from a TOML file. See ``planning_tables.toml`` for the format."""
    tables = [
        declare_table(**entry)
        for entry in tomllib.loads(Path(path).read_text("utf-8")).get("table", [])
    ]
    if not tables or len({table.name for table in tables}) < len(tables):
        raise ValueError(
            f"{path} has to declare at least one table, and each with a folder of its own"
        )
    return tables


def declare_table(
    source: str,
    schema: str,
    folder: str | None = None,
    rows_per_file: int | None = None,
    key: str | None = None,
) -> LakeTable:
    """Build a table definition. ``folder`` defaults to the source name and ``key`` to the first column."""
    name = folder or source
    parsed_schema = StructType.fromDDL(schema)
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name, re.ASCII):
        raise ValueError(
            f"a folder is named with letters, digits, '_' and '-', got {name!r}"
        )
    return LakeTable(
        name, source, (key or parsed_schema.names[0],), parsed_schema, rows_per_file
    )
