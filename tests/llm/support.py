"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.llm.tables import CORPUS_SCHEMAS
from stocktide.sources.tables import create_small_df
from tests.support import assert_rows_equal

# Intermediate and output column names that could collide with an input table's columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "annotation",
        "block",
        "content",
        "digest",
        "key",
        "length",
        "name",
        "part",
        "row",
        "size",
        "sort_key",
    ),
    *(
        "slot",
        "shard",
        "score",
        "spans",
        "n_words",
        "items",
        "count",
        "width",
        "node",
        "toxic",
        "kept",
    ),
)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows, with optional trailing ``lang`` and ``source``."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_small_df(spark, padded_rows, CORPUS_SCHEMAS["documents"]).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 500) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, a duplicate row and a duplicate id."""
    long_text = generate_text(random.Random(1), 30_000)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n"),
        (-4, long_text),
        (-5, "Twice the same row"),
        (-5, "Twice the same row"),
        (-6, "one id"),
        (-6, "with two texts"),
        (None, "no id at all"),
        (None, None),
        (-7, "Äpfel ☃ 😀\x00İ"),
    ]


def assert_matches_corpus_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected_table = connection.sql(query).to_arrow_table()
    actual_table = actual.toArrow()
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    assert_rows_equal(actual_table, expected_table)


def find_reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Find PII spans in the supported formats with simple regexes and validators, as a reference implementation."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        doubled = "".join(
            str(digit * (1 + index % 2))
            for index, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(extract_digits(doubled)) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
