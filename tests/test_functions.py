"""Tests for column expressions against examples and plain Python. Malformed text is synthetic."""

import csv
import io
import math
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import BYTE_ORDER_MARK, NO_BREAK_SPACE
from tierhouse import runtime
from tierhouse.functions import csv_text, text
from tierhouse.functions.names import column, sql_string
from tierhouse.functions.numbers import sum_non_missing, parse_double, parse_int

FEW_EXAMPLES = settings(max_examples=15, deadline=None, database=None)


def apply(spark, column_fn, inputs):
    df = runtime.create_local_dataframe(
        spark, [(value,) for value in inputs], "text string"
    )
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def assert_function_outputs(spark, column_fn, expected):
    assert (
        dict(zip(expected, apply(spark, column_fn, expected), strict=True)) == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_is_independent_of_ansi_mode(spark, ansi):
    invalid_cases = dict.fromkeys(
        [None, "", " ", ".", "-", "n/a", "NaN", "Infinity", "$9.50", "9,50", "1d"]
    )
    invalid_cases |= dict.fromkeys(
        ["7 months", "0x1p3", "\x015", f"5{NO_BREAK_SPACE}", "5\x85", "١٢"]
    )
    int_cases = {
        " 12 ": 12,
        "\t12\n": 12,
        "12.7": 12,
        "-1.5": -1,
        "-0.5": 0,
        ".5": 0,
        "5.": 5,
        "+7": 7,
    }
    int_cases |= {"007": 7, "2147483647.9": 2**31 - 1, "0.99999999999999999999": 0}
    double_cases = {
        " 9.5 ": 9.5,
        "950E-2": 9.5,
        "-.5": -0.5,
        "5.": 5.0,
        "1e-999": 0.0,
        "1e999": None,
    }
    with runtime.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_function_outputs(
            spark,
            parse_int,
            invalid_cases | int_cases | {"1e1": None, "2147483648": None},
        )
        assert_function_outputs(spark, parse_double, invalid_cases | double_cases)


def _parse_decimal(value):
    try:
        return Decimal(value)
    except ArithmeticError:
        return None


@FEW_EXAMPLES
@given(st.lists(st.text("0123456789+-.e ", max_size=12), min_size=30))
def test_number_parsing_matches_python_decimal(spark, inputs):
    def expected_int(value):
        number = None if "e" in value else _parse_decimal(value)
        return (
            int(number)
            if number is not None and -(2**31) <= int(number) < 2**31
            else None
        )

    def expected_double(value):
        return (
            float(value)
            if _parse_decimal(value) is not None and math.isfinite(float(value))
            else None
        )

    assert apply(spark, parse_int, inputs) == [expected_int(value) for value in inputs]
    assert apply(spark, parse_double, inputs) == [
        expected_double(value) for value in inputs
    ]


def test_sum_non_missing_skips_null_and_nan(frame):
    df = frame([("a", 1.5), ("a", math.nan), ("b", None)], "name string, amount double")
    totals_df = df.groupBy("name").agg(sum_non_missing(F.col("amount")))
    assert dict(totals_df.collect()) == {"a": 1.5, "b": 0.0}


def test_only_spaces_count_as_blank_or_padding(spark):
    assert_function_outputs(
        spark, text.is_blank, {"": True, "  ": True, "\t": False, None: None}
    )
    assert_function_outputs(
        spark, text.is_padded, {" a": True, "a ": True, "\ta": False, " ": False}
    )
    assert_function_outputs(spark, text.null_if_blank, {" ": None, " a ": " a "})


def test_parse_yes_no_ignores_only_case_and_surrounding_spaces(spark):
    invalid_cases = dict.fromkeys([None, "", "Pending", "\tYes", "yes\n", "yes no"])
    assert_function_outputs(
        spark, text.parse_yes_no, {" YES ": True, "no": False} | invalid_cases
    )


def test_spelling_variants_normalize_to_same_key(spark):
    spellings = [
        "Chèque",
        "CHE\N{COMBINING GRAVE ACCENT}QUE",
        f"\tchèque{NO_BREAK_SPACE}",
    ]
    assert apply(spark, text.spelling_key, [*spellings, None]) == ["chèque"] * 3 + [
        None
    ]


@FEW_EXAMPLES
@given(
    st.lists(
        st.lists(st.text('ab ,"\\$1é', max_size=5), min_size=1, max_size=5), min_size=10
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    assert apply(spark, csv_text.split_fields, buffer.getvalue().splitlines()) == rows


def test_header_is_first_non_blank_line(spark):
    no_header_cases = dict.fromkeys([None, "", BYTE_ORDER_MARK, " \r\n  "])
    header_cases = {
        f"{BYTE_ORDER_MARK} \r\n a,b\r\n1": " a,b",
        "a": "a",
        "\n" * 50_000 + "a\n": "a",
    }
    assert_function_outputs(spark, csv_text.header_line, no_header_cases | header_cases)
    assert_function_outputs(
        spark,
        csv_text.has_data_line,
        {"a\n \r\n": False, "\n\na": False, "a\r\n\n 1": True},
    )


def test_split_fields_handles_very_long_quoted_field(spark):
    long_field = 'a, ""b"" ' * 50_000
    assert apply(spark, csv_text.split_fields, [f'1,"{long_field}"']) == [
        ["1", long_field.replace('""', '"')]
    ]


def test_column_names_and_sql_literals_are_escaped(spark):
    assert spark.range(1).toDF("a.`b").select(column("a.`b")).first()[0] == 0
    assert spark.sql("SELECT " + sql_string("it's a \\n")).first()[0] == "it's a \\n"
