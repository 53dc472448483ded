"""Tests for cleansing and deduplication."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import delivered
from tests.support import collect_multiset, values
from tierhouse.operators import cleanse as steps
from tierhouse.operators.cleanse import CleanseSpec, cleanse
from tierhouse.operators.dedupe import first_per_key
from tierhouse.plans.subscribers import CLEANSE_SPEC, COLUMNS, RAW_SCHEMA, SILVER_SCHEMA
from tierhouse.runtime import create_local_dataframe


@pytest.mark.parametrize(
    ("rows", "name", "expected"),
    [
        ([delivered(" A "), delivered("A")], "customerid", ["A"]),
        ([delivered("a"), delivered("A")], "customerid", ["A", "a"]),
        ([delivered(None), delivered("  ")], "customerid", [""]),
        ([delivered(tenure=10), delivered(tenure=9)], "tenure", [9]),
        ([delivered(tenure=-1), delivered(tenure=6)], "tenure", [6]),
        ([delivered(gender=None), delivered(gender="Male")], "gender", ["Male"]),
        ([delivered(gender="\tMale ")], "gender", ["\tMale"]),
        ([delivered(churn="No ")], "churn", ["No "]),
        ([delivered(tenure="-0.5"), delivered("B", tenure="1e3")], "tenure", [0]),
        (
            [delivered(totalcharges=text) for text in ("", " ", "n/a", "NaN")],
            "customerid",
            [],
        ),
        ([delivered(totalcharges="-5.00")], "totalcharges", [-5.0]),
        (
            [delivered(seniorcitizen=None), delivered("B", seniorcitizen=2)],
            "issenior",
            [False] * 2,
        ),
        ([delivered(seniorcitizen="1.0")], "issenior", [True]),
    ],
)
def test_cleansing_rules(frame, rows, name, expected):
    assert values(cleanse(frame(rows, RAW_SCHEMA), CLEANSE_SPEC), name) == expected


_BRONZE_ROW_STRATEGY = st.builds(
    delivered,
    st.sampled_from([None, "A", " A", "B"]),
    gender=st.sampled_from([None, "Male", " Female"]),
    tenure=st.sampled_from([None, "-1", "2", "10.5", "x"]),
)


@settings(max_examples=6, deadline=None, database=None)
@given(st.lists(_BRONZE_ROW_STRATEGY, min_size=5, max_size=20))
def test_cleanse_is_order_independent_idempotent_and_keeps_rows_intact(spark, rows):
    def make_bronze_df(records):
        return create_local_dataframe(
            spark, [[row[name] for name in COLUMNS] for row in records], RAW_SCHEMA
        )

    silver_df = cleanse(make_bronze_df(rows), CLEANSE_SPEC)
    cleansed_rows = collect_multiset(silver_df)
    assert cleansed_rows == collect_multiset(
        cleanse(make_bronze_df(rows[::-1] * 2).repartition(3), CLEANSE_SPEC)
    )
    assert cleansed_rows == collect_multiset(cleanse(silver_df, CLEANSE_SPEC))
    assert cleansed_rows <= collect_multiset(
        steps.standardize(make_bronze_df(rows), CLEANSE_SPEC)
    )
    assert silver_df.schema.simpleString() == SILVER_SCHEMA.simpleString()


def test_cleanse_accepts_typed_columns_and_case_insensitive_names(frame):
    df = frame(
        [("A", 12.7, 1), ("B", math.nan, 1), ("C", 3e9, 1)],
        "ID string, Months double, x int",
    )
    spec = CleanseSpec(
        key=("id",), casts={"months": "int", "x": "double"}, required=("months",)
    )
    assert [tuple(row) for row in cleanse(df, spec).collect()] == [("A", 12, 1.0)]


def test_supports_column_names_with_dots_and_spaces(frame):
    df = frame([(" A", "1"), ("A", "x")], "`an id` string, `a.b` string")
    spec = CleanseSpec(
        key=("an id",), trim=("an id",), casts={"a.b": "int"}, required=("a.b",)
    )
    assert collect_multiset(cleanse(df, spec)) == {("A", 1): 1}
    assert values(steps.with_rejection_reason(df, spec), "reason") == [
        None,
        "missing_a.b",
    ]
    assert values(steps.reconcile(df, spec), "rows_kept") == [1, 1, 1, 2]


def test_normalize_names_strips_lowercases_and_rejects_collisions(frame):
    df = frame([], "` Tenure ` int, ID int")
    assert steps.normalize_names(df, strip=True).columns == ["Tenure", "ID"]
    assert steps.normalize_names(df, lower=True).columns == [" tenure ", "id"]
    with pytest.raises(ValueError, match="collide"):
        steps.normalize_names(frame([], "`id ` int, ID int"), strip=True)


def test_range_filter_includes_bounds_and_drops_nulls(frame):
    df = frame([(None,), (-1,), (0,), (5,), (6,)], "n int")
    assert values(steps.keep_in_range(df, "n", 0, 5), "n") == [0, 5]


def test_first_per_key_uses_sort_order_and_breaks_ties_on_other_columns(frame):
    df = frame(
        [(None, 1, "b"), (None, 2, None), (None, 2, "z")], "k string, n int, s string"
    )
    assert collect_multiset(first_per_key(df, ["k"], [F.desc("n")])) == {
        (None, 2, "z"): 1
    }
