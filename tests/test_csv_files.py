"""Tests for CSV record boundaries, field splitting and type casting. The malformed input is synthetic."""

from __future__ import annotations

import csv
import random
import re
from itertools import pairwise, product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from stocktide.functions.cells import split_record, cast_cell
from stocktide.sources.csv_files import SPLIT_ABOVE_BYTES, read_records
from stocktide.sources.tables import create_small_df
from tests.awkward import csv_record
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    collect_sorted_rows,
    override_sql_conf,
    write_csv,
)

PARAMETRIZE_CSV_READERS = pytest.mark.parametrize(
    "split_above", [SPLIT_ABOVE_BYTES, 509], ids=["one task", "many tasks"]
)


def generate_csv_rows(num_rows: int) -> list[list[str]]:
    rng = random.Random(3)
    return [
        [
            "".join(rng.choices('a,"\n\r\\ é\U0001f375', k=rng.randint(0, 6)))
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(num_rows)
    ]


def read_ordered_record_texts(spark, path, split_above: int) -> list[str]:
    records = collect_sorted_rows(
        read_records(spark, [str(path)], "*", split_above).select(
            "record_number", "record_text"
        )
    )
    assert records[0][0] == 0
    return [text for _, text in records]


def test_split_record_round_trips_quoted_fields(spark):
    cases = [
        (csv_record(fields, quote_all), fields)
        for fields in generate_csv_rows(400)
        for quote_all in (False, True)
    ]
    records_df = create_small_df(spark, cases, "text string, cells array<string>")
    assert records_df.filter(split_record("text") != F.col("cells")).collect() == []


@PARAMETRIZE_CSV_READERS
def test_records_round_trip_unchanged(spark, tmp_path, split_above):
    multi_split_record = csv_record(["line\n" * 400, "end"])
    record_texts = [
        "id,name",
        *map(csv_record, generate_csv_rows(300)),
        multi_split_record,
        "last,record",
    ]
    write_csv(tmp_path / "any.csv", record_texts)
    assert read_ordered_record_texts(spark, tmp_path, split_above) == record_texts


@pytest.mark.parametrize("split_above", [SPLIT_ABOVE_BYTES, 7])
def test_strips_bom_crlf_terminators_and_blank_lines(spark, tmp_path, split_above):
    (tmp_path / "sheet.csv").write_bytes(
        'id,name\r\n1,"a\r\nb"\r\n\r\n\n2,c'.encode("utf-8-sig")
    )
    assert read_ordered_record_texts(spark, tmp_path, split_above) == [
        "id,name",
        '1,"a\r\nb"',
        "2,c",
    ]


def test_preserves_order_across_splits_with_and_without_multiline_fields(
    spark, tmp_path
):
    single_line_records = [f'{number},"a, b"' for number in range(300)]
    record_texts = [
        "id,name",
        *single_line_records,
        '0,"two\nlines"',
        *single_line_records,
    ]
    write_csv(tmp_path / "any.csv", record_texts)
    assert read_ordered_record_texts(spark, tmp_path, split_above=509) == record_texts


@PARAMETRIZE_CSV_READERS
def test_mid_field_quotes_are_literal_and_multiline_records_are_numbered_consecutively(
    spark, tmp_path, split_above
):
    single_line_records = [f"{number},plain" for number in range(100)]
    record_texts = [
        "id,name",
        '1,5" Pie',
        '2,"three\n""\nlines"',
        *single_line_records,
        '3,9" Pie',
        '4,7","x\ny"',
        "5,last",
    ]
    write_csv(tmp_path / "any.csv", record_texts)
    records_df = read_records(spark, [str(tmp_path)], split_above_bytes=split_above)
    assert_rows_equal(
        records_df.select("record_number", "record_text"), enumerate(record_texts)
    )


@PARAMETRIZE_CSV_READERS
def test_record_boundaries_match_stdlib_csv_on_random_input(
    spark, tmp_path, split_above
):
    rng = random.Random(8)
    lines = [
        "id\n",
        *(
            "".join(rng.choices('a,""', k=rng.randint(0, 5))) + "\n"
            for _ in range(1500)
        ),
        'a"\n',
    ]
    (tmp_path / "any.csv").write_text("".join(lines))
    parser = csv.reader(lines)
    record_texts = [
        "".join(lines[start:end])[:-1]
        for start, end in pairwise([0, *(parser.line_num for _ in parser)])
    ]
    records_df = read_records(spark, [str(tmp_path)], split_above_bytes=split_above)
    assert_rows_equal(
        records_df.select("record_number", "record_text"),
        enumerate(filter(None, record_texts)),
    )


@PARAMETRIZE_CSV_READERS
def test_unclosed_quote_raises(spark, tmp_path, split_above):
    write_csv(tmp_path / "broken.csv", ["id,name", '1,"open', *["2,next"] * 200])
    with pytest.raises(
        SparkRuntimeException, match="broken.csv has a quote that is never closed"
    ):
        read_records(spark, [str(tmp_path)], split_above_bytes=split_above).collect()


def test_long_field_is_not_truncated(spark, tmp_path):
    long_field = 'say "hi", ' * 100_000
    write_csv(tmp_path / "long.csv", [["1", long_field]])
    assert read_records(spark, [str(tmp_path)]).select(
        split_record("record_text")
    ).first()[0] == ["1", long_field]


def test_small_and_large_files_are_each_read_once(spark, tmp_path):
    write_csv(tmp_path / "small.csv", ["id", "s"])
    write_csv(tmp_path / "large.csv", ["id", *["l"] * 100])
    records_df = read_records(spark, [str(tmp_path)], split_above_bytes=50)
    assert_rows_equal(
        records_df.groupBy("record_text").count(), [("id", 2), ("s", 1), ("l", 100)]
    )


def test_part_files_are_read_without_a_shuffle(spark, tmp_path):
    write_csv(tmp_path / "part.csv", ["id", '"two\nlines"'])
    assert "Exchange" not in get_final_plan(read_records(spark, [str(tmp_path)]))


def test_integer_cast_accepts_only_optionally_signed_digits_in_range(spark):
    expected = [
        ("5", 5, 5),
        ("+5", 5, 5),
        ("-005", -5, -5),
        ("2147483648", None, 2**31),
        ("9223372036854775808", None, None),
        *(
            (text, None, None)
            for text in ("5.0", " 5", "5\n", "5x", "1e3", "-", "٥", None)
        ),
    ]
    cells_df = create_small_df(spark, [row[:1] for row in expected], "cell string")
    assert_rows_equal(
        cells_df.select(
            "cell", cast_cell("cell", IntegerType()), cast_cell("cell", LongType())
        ),
        expected,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_cast_matches_reference_regex_on_short_strings(spark, ansi):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("07+-., \t\x7feL/", repeat=length)
    ]
    expected = [
        (text, int(text) if re.fullmatch("[+-]?[0-9]+", text) else None)
        for text in texts
    ]
    cells_df = create_small_df(spark, zip(texts), "cell string").repartition(2)
    with override_sql_conf(spark, ansi_enabled=ansi):
        assert_rows_equal(
            cells_df.select("cell", cast_cell("cell", LongType())), expected
        )
