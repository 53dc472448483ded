"""Tests for data quality rules and quality gates."""

import math

import pytest

from tests.support import values
from tierhouse.operators.foreign_keys import ForeignKeysExist
from tierhouse.operators.lookups import Lookup
from tierhouse.operators.quality import (
    Between,
    QualityGate,
    QualityGateError,
    NotEmpty,
    NotNull,
    OneOf,
    Unique,
    enforce_gates,
    enforce_not_empty,
    compute_rule_counts,
    validate,
    violations,
)


@pytest.fixture
def table(frame):
    rows = [("A", 0.0), ("A", -1.0), (None, math.nan), (None, None), ("", 9.0)]
    return frame(rows, "id string, amount double")


def test_computes_expected_count_for_each_rule(table, frame):
    expected = {
        NotEmpty(): 5,
        NotNull("id"): 2,
        NotNull("amount"): 1,
        Unique(("id",)): 2,
        Unique(("id", "amount")): 0,
        Between("amount", low=0): 1,
        Between("amount", -1, 9): 1,
        Between("amount"): 0,
        OneOf("id", ("A", None)): 1,
        OneOf("id", ()): 3,
        ForeignKeysExist(
            (Lookup("id", frame([("A",), ("A",), (None,)], "id string")),)
        ): 3,
    }
    assert compute_rule_counts(table, list(expected)) == expected


def test_gate_reports_every_failed_rule(table):
    with pytest.raises(
        QualityGateError, match=r"silver: not_null\(id\) observed 2"
    ) as exc_info:
        enforce_gates(table, QualityGate.requiring("silver", ["id", "amount"]))
    assert [failure.rule.column for failure in exc_info.value.failures] == [
        "id",
        "amount",
    ]


def test_empty_table_fails_and_non_empty_table_passes(table):
    assert enforce_gates(table, QualityGate.requiring("bronze")) == {NotEmpty(): 5}
    enforce_not_empty(table, "raw")
    with pytest.raises(QualityGateError):
        enforce_gates(table.limit(0), QualityGate.requiring("bronze"))
    with pytest.raises(QualityGateError):
        enforce_not_empty(table.limit(0), "raw")


def test_gates_pass_or_fail_independently(table):
    report = validate(
        table, QualityGate.requiring("loose"), QualityGate.requiring("strict", ["id"])
    )
    assert [
        (row.gate_name, row.passed, row.gate_passed) for row in report.collect()
    ] == [
        ("loose", True, True),
        ("strict", True, False),
        ("strict", False, False),
    ]


def test_row_violating_multiple_rules_is_listed_once(table):
    invalid_df = violations(table, [Between("amount", low=0), OneOf("id", ("",))])
    assert values(invalid_df, "amount") == [-1.0, 0.0]
