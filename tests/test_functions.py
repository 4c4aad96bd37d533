"""Test column expressions on individual values. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import UTC, date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from stratafit.functions.csv import parse_csv_fields, split_csv_records
from stratafit.functions.dates import epoch_year, utc_month
from stratafit.functions.numbers import parse_decimal, parse_id
from stratafit.functions.sql import double, quoted, text
from stratafit.functions.text import split_distinct, split_fixed, extract_title_year
from stratafit.session import create_local_dataframe
from tests.support import as_tuples


def assert_column_results(spark, data_type, column, cases):
    df = create_local_dataframe(
        spark, [(value,) for value in cases], f"value {data_type}"
    )
    assert [result for (result,) in as_tuples(df.select(column))] == list(
        cases.values()
    )


def test_extract_title_year_returns_first_four_digit_year_in_parentheses(spark):
    cases = {
        "2001: A (1968)": 1968,
        "A (1984) (1956)": 1984,
        "x": None,
        "(19999) (199)": None,
        None: None,
    }
    assert_column_results(spark, "string", extract_title_year("value"), cases)


def test_epoch_year_uses_utc_and_returns_null_out_of_range(spark):
    cases = {
        946684799: 1999,
        946684800: 2000,
        0: 1970,
        -1: None,
        253402300799: 9999,
        253402300800: None,
    }
    assert_column_results(spark, "bigint", epoch_year("value"), cases)


def test_utc_month_ignores_session_time_zone(spark):
    cases = {
        datetime(2024, 1, 31, 23, 59, tzinfo=UTC): date(2024, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC): date(1969, 12, 1),
    }
    assert_column_results(spark, "timestamp", utc_month("value"), cases)


def test_parse_id_accepts_only_ascii_digits(spark):
    cases = {
        " 007 ": 7,
        "9" * 18: int("9" * 18),
        "1" * 19: None,
        "+1": None,
        "1\n": None,
        "١": None,
        "": None,
    }
    assert_column_results(spark, "string", parse_id("value"), cases)


def test_parse_decimal_accepts_only_finite_ascii_numbers(spark):
    cases = {
        " -1.5e+2 ": -150.0,
        "1.": 1.0,
        ".5": 0.5,
        ".": None,
        "4f": None,
        "NaN": None,
        "1e999": None,
        "1,5": None,
    }
    assert_column_results(spark, "string", parse_decimal("value"), cases)


def test_split_distinct_deduplicates_by_exact_match(spark):
    assert_column_results(
        spark,
        "string",
        split_distinct("value", "|"),
        {"A||A|a |": ["A", "a "], "": [], None: None},
    )


def test_split_fixed_keeps_remainder_and_pads_missing_fields(spark):
    lines_df = create_local_dataframe(
        spark, [("2::T (2000)::G::H",), ("3::Only",), (None,)], "line string"
    )
    assert as_tuples(lines_df.select(split_fixed("line", "::", ["a", "b", "c"]))) == [
        ("2", "T (2000)", "G::H"),
        ("3", "Only", ""),
        ("", "", ""),
    ]


def test_sql_identifiers_and_literals_round_trip(spark):
    name, value = "a`b.c", "it's \\n"
    row = (
        spark.range(1)
        .selectExpr(
            f"{text(value)} AS {quoted(name)}", f"{double(0.1 + 0.2)} AS number"
        )
        .first()
    )
    assert row.asDict() == {name: value, "number": 0.1 + 0.2}


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a", \r\né', max_size=6), min_size=1, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_csv_text_round_trips(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    content_df = create_local_dataframe(spark, [(buffer.getvalue(),)], "content string")
    records_df = content_df.select(
        split_csv_records("content").alias("records")
    ).selectExpr("explode(records) AS record")
    assert [
        fields for (fields,) in as_tuples(records_df.select(parse_csv_fields("record")))
    ] == records


def test_csv_field_with_many_quotes_does_not_overflow_stack(spark):
    record_df = create_local_dataframe(
        spark, [('"' + 'x""' * 200_000 + '",1',)], "record string"
    )
    [(records, fields)] = as_tuples(
        record_df.select(split_csv_records("record"), parse_csv_fields("record"))
    )
    assert len(records) == 1
    assert fields == ['x"' * 200_000, "1"]
