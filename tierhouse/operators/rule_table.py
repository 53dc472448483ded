"""Run data quality rules defined in an analyst-maintained table."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StringType

from tierhouse.operators.quality import (
    Between,
    NotNull,
    OneOf,
    Rule,
    Unique,
    compute_rule_counts,
)
from tierhouse.runtime import collect_bounded, create_local_dataframe


def _parse_bound(value: float | None) -> float | None:
    return None if value is None or math.isnan(value) else value


def _parse_rule(
    row: Mapping[str, Any], col_types: Mapping[str, DataType]
) -> Rule | None:
    """Parse a row into a rule. Return None for an unknown column or kind, or a type mismatch."""
    col_name = row["target_column"]
    kind = row["rule_kind"]
    if col_name not in col_types:
        return None
    if kind == NotNull.kind:
        return NotNull(col_name)
    if kind == Unique.kind:
        return Unique((col_name,))
    if kind == Between.kind and isinstance(col_types[col_name], NumericType):
        return Between(
            col_name, _parse_bound(row["low_bound"]), _parse_bound(row["high_bound"])
        )
    if kind == OneOf.kind and isinstance(col_types[col_name], StringType):
        return OneOf(col_name, tuple(row["allowed_values"] or ()))
    return None


def run_rule_table(
    df: DataFrame, rules_df: DataFrame, max_rules: int = 10_000
) -> DataFrame:
    """Return each rule's status (``passed``, ``failed`` or ``invalid``) and violation count.

    ``rules_df`` has the columns ``rule_id``, ``target_column``, ``rule_kind``, ``low_bound``,
    ``high_bound`` and ``allowed_values``. It is treated as configuration: its rows are compiled
    into one aggregation, so ``df`` is scanned once rather than once per rule. Raises an error if
    there are more than ``max_rules`` rules.
    """
    col_types = {field.name: field.dataType for field in df.schema}
    rule_rows = collect_bounded(rules_df, max_rules, "rules").to_pylist()
    rules = [(row["rule_id"], _parse_rule(row, col_types)) for row in rule_rows]
    observed = compute_rule_counts(df, [rule for _, rule in rules if rule is not None])

    def get_result(rule: Rule | None) -> tuple[str, int | None]:
        if rule is None:
            return "invalid", None
        return "passed" if rule.passes(observed[rule]) else "failed", observed[rule]

    report_rows = [(rule_id, *get_result(rule)) for rule_id, rule in rules]
    return create_local_dataframe(
        df.sparkSession, report_rows, "rule_id bigint, status string, violations bigint"
    )
