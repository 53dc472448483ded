"""Comparing rows column by column. All rows here are made up for the tests."""

from collections import Counter
from itertools import combinations_with_replacement, product

import pytest
from pyspark.sql import functions as F

from tests.builders import customer, delivered
from tests.support import collect_multiset, measure_shuffle_bytes
from tierhouse.operators.merge import diff_snapshots
from tierhouse.operators.profile import conflicting_duplicates
from tierhouse.plans.subscribers import KEY, RAW_SCHEMA, SILVER_SCHEMA

# Values that could be mistaken for each other, null or a field delimiter in a serialized row.
ESCAPING_EDGE_CASES = [None, "", "\t", "\\", r"\t", r"\N", "\\\t", "N"]
ROW_PAIRS = list(
    combinations_with_replacement(product(ESCAPING_EDGE_CASES, repeat=2), 2)
)


def expected_diff_columns(left: tuple, right: tuple) -> str:
    return ",".join(
        name for name, x, y in zip("ab", left, right, strict=True) if x != y
    )


@pytest.fixture
def odd_texts(frame):
    """Per key, two corrupted texts made up for the test, or two that a collation makes equal."""
    rows = [(1, b"\xfe", "no"), (2, b"", "yes"), (1, b"\xff", "no"), (2, b"", "YES")]
    column_exprs = {
        "raw": F.col("raw").cast("string"),
        "answer": F.collate("answer", "UTF8_LCASE"),
    }
    return frame(rows, "k int, raw binary, answer string").withColumns(column_exprs)


@pytest.mark.parametrize("hot_rows", [0, 500])
def test_conflicting_duplicates_shuffles_less_than_full_repartition(
    frame, as_if_large, hot_rows
):
    rows = [delivered(f"C{n % 1_900}", tenure=n) for n in range(2_000)]
    df = frame(
        rows + [delivered("HOT", tenure=n % 50) for n in range(hot_rows)], RAW_SCHEMA
    )
    full_shuffle_bytes = measure_shuffle_bytes(df.repartition(KEY))
    assert measure_shuffle_bytes(conflicting_duplicates(df, KEY)) < full_shuffle_bytes


def test_conflicting_duplicates_reports_exactly_the_differing_columns(
    frame, as_if_large
):
    rows = [(key, *row) for key, pair in enumerate(ROW_PAIRS) for row in pair]
    conflicts_df = conflicting_duplicates(frame(rows, "k int, a string, b string"), "k")
    assert collect_multiset(conflicts_df) == Counter(
        (key, 2, len(set(pair)), expected_diff_columns(*pair))
        for key, pair in enumerate(ROW_PAIRS)
    )


def test_conflicting_duplicates_handles_null_keys_identical_rows_and_mixed_types(frame):
    rows = [
        (None, 1.0, "x", 1),
        (None, 2.0, "y", 2),
        ("single", 1.0, "x", 1),
        ("", None, None, None),
        ("", None, None, None),
        ("zero", 0.0, "x", 1),
        ("zero", -0.0, "x", 1),
        ("many", 1.0, "x", 1),
        ("many", 1.0, "x", 1),
        ("many", 2.0, "", 1),
        ("many", 3.0, "x", None),
    ]
    df = frame(rows, "k string, x double, t string, n int").withColumnRenamed(
        "t", "a.b"
    )
    assert collect_multiset(conflicting_duplicates(df, "K")) == Counter(
        [("", 2, 1, ""), ("zero", 2, 1, ""), ("many", 4, 3, "x,a.b,n")]
    )
    assert collect_multiset(conflicting_duplicates(df.select("k"), "k")) == Counter(
        [("", 2, 1, ""), ("zero", 2, 1, ""), ("many", 4, 1, "")]
    )
    assert conflicting_duplicates(df.limit(0), "k").isEmpty()


def test_conflicting_duplicates_compares_strings_by_bytes_or_collation(odd_texts):
    conflicts_df = conflicting_duplicates(odd_texts, "k")
    assert collect_multiset(conflicts_df) == Counter([(1, 2, 2, "raw"), (2, 2, 1, "")])


def test_diff_snapshots_shuffles_much_less_than_full_repartition(frame, as_if_large):
    old_df = frame([customer(f"C{n}") for n in range(1_000)], SILVER_SCHEMA)
    new_df = frame(
        [customer(f"C{n}", churn="Yes") for n in range(100, 1_100)], SILVER_SCHEMA
    )
    full_shuffle_bytes = measure_shuffle_bytes(old_df.union(new_df).repartition(KEY))
    assert (
        measure_shuffle_bytes(diff_snapshots(old_df, new_df, [KEY]))
        < 0.6 * full_shuffle_bytes
    )


def test_diff_snapshots_reports_exactly_the_changed_columns(frame):
    old_df, new_df = (
        frame(
            [(key, *row) for key, row in enumerate(snapshot_rows)],
            "k int, a string, b string",
        )
        for snapshot_rows in zip(*ROW_PAIRS, strict=True)
    )
    assert collect_multiset(diff_snapshots(old_df, new_df, ["k"])) == Counter(
        (key, "changed", expected_diff_columns(old_row, new_row))
        for key, (old_row, new_row) in enumerate(ROW_PAIRS)
        if old_row != new_row
    )


def test_diff_snapshots_handles_null_keys_duplicate_keys_and_null_values(frame):
    schema = "k string, x double, t string, n int"
    common_rows = [(None, 1.0, "x", 1), ("", None, None, None), ("twice", 1.0, "x", 1)]
    old_df = frame(
        [*common_rows, ("zero", 0.0, "x", 1), ("gone", None, None, None)], schema
    )
    new_df = frame(
        [*common_rows, ("zero", -0.0, "x", 1), ("twice", 2.0, "x ", None)], schema
    )
    unmatched = [
        (None, "added", None),
        (None, "removed", None),
        ("gone", "removed", None),
    ]
    assert collect_multiset(diff_snapshots(old_df, new_df, ["K"])) == Counter(
        [*unmatched, ("twice", "changed", "x,t,n")]
    )
    assert collect_multiset(diff_snapshots(old_df.drop("t"), new_df, ["k"])) == Counter(
        [*unmatched, ("twice", "changed", "x,n")]
    )
    assert collect_multiset(diff_snapshots(old_df.limit(0), new_df, ["k"])) == Counter(
        (row.k, "added", None) for row in new_df.collect()
    )


def test_diff_snapshots_compares_strings_by_bytes_or_collation(odd_texts):
    diff_df = diff_snapshots(odd_texts.limit(2), odd_texts.offset(2), ["k"])
    assert collect_multiset(diff_df) == Counter([(1, "changed", "raw")])
