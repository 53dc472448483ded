"""Data quality rules, and quality gates that stop a load when a rule fails.

All rules on a table are evaluated in one aggregation, so a gate costs one scan of the columns it
references. Only a uniqueness rule adds work: one shuffle of the distinct keys.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.functions.logic import all_of, any_of
from tierhouse.functions.names import column, columns
from tierhouse.runtime import create_local_dataframe

logger = logging.getLogger(__name__)


class Rule(ABC):
    """A data quality rule, defined by a count over a table and a pass condition on that count."""

    kind: ClassVar[str]
    column: str

    @abstractmethod
    def observe(self, df: DataFrame) -> Column:
        """Return the aggregate expression that computes the rule's count."""

    def passes(self, observed):
        """Check whether a count, given as a number or a column, passes. By default it must be 0."""
        return observed == 0


class RowRule(Rule):
    """A row-level rule that counts the rows violating it."""

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate that is true for rows violating the rule."""

    def observe(self, df: DataFrame) -> Column:
        return F.count_if(self.broken())


@dataclass(frozen=True)
class NotEmpty(Rule):
    """Require at least one row. The observed value is the row count."""

    kind = "not_empty"
    column = ""

    def observe(self, df: DataFrame) -> Column:
        return F.count("*")

    def passes(self, observed):
        return observed > 0


@dataclass(frozen=True)
class NotNull(RowRule):
    """Require non-null values. NaN and blank strings do not count as null."""

    kind = "not_null"
    column: str

    def broken(self) -> Column:
        return column(self.column).isNull()


@dataclass(frozen=True)
class Between(RowRule):
    """Require values within inclusive bounds, where None means unbounded. Nulls pass."""

    kind = "between"
    column: str
    low: float | None = None
    high: float | None = None

    def broken(self) -> Column:
        value = column(self.column)
        below = [] if self.low is None else [value < self.low]
        above = [] if self.high is None else [value > self.high]
        return any_of(below + above)


@dataclass(frozen=True)
class OneOf(RowRule):
    """Require an exact match with one of the allowed values. Nulls pass."""

    kind = "one_of"
    column: str
    allowed: tuple[object, ...]

    def broken(self) -> Column:
        value = column(self.column)
        allowed_values = [item for item in self.allowed if item is not None]
        return ~value.isin(allowed_values) if allowed_values else value.isNotNull()


@dataclass(frozen=True)
class Unique(Rule):
    """Require unique keys, treating null as a value. Counts the rows beyond the first per key."""

    kind = "unique"
    keys: tuple[str, ...]

    @property
    def column(self) -> str:
        """The key column names, comma-separated."""
        return ",".join(self.keys)

    def observe(self, df: DataFrame) -> Column:
        return F.count("*") - distinct_count(df, self.keys).scalar()


@dataclass(frozen=True)
class QualityGate:
    """A named set of rules that must all pass."""

    name: str
    rules: tuple[Rule, ...]

    @classmethod
    def requiring(cls, name: str, not_null_cols: Iterable[str] = ()) -> QualityGate:
        """Create a gate that requires a non-empty table with no nulls in ``not_null_cols``."""
        return cls(name, (NotEmpty(), *map(NotNull, not_null_cols)))

    def plus(self, *rules: Rule) -> QualityGate:
        """Return a copy of this gate with additional rules."""
        return QualityGate(self.name, (*self.rules, *rules))


class RuleResult(NamedTuple):
    """The result of evaluating one rule in a gate."""

    gate: str
    rule: Rule
    observed: int

    @property
    def passed(self) -> bool:
        """True if the rule passed."""
        return self.rule.passes(self.observed)

    def __str__(self) -> str:
        return f"{self.gate}: {self.rule.kind}({self.rule.column}) observed {self.observed}"


class QualityGateError(Exception):
    """Raised when a table fails a quality gate. ``failures`` holds each failed rule's result."""

    def __init__(self, failures: Sequence[RuleResult]) -> None:
        super().__init__("; ".join(map(str, failures)))
        self.failures = list(failures)


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the table's ``row_count``."""
    return df.agg(F.count("*").alias("row_count"))


def distinct_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single-row DataFrame with the keys' exact ``distinct_count``, including null."""
    return (
        df.select(*columns(keys)).distinct().agg(F.count("*").alias("distinct_count"))
    )


def _aggregate_rule_counts(
    df: DataFrame, rules: Iterable[Rule]
) -> tuple[DataFrame, dict[Rule, str]]:
    """Return a single-row DataFrame with a count per distinct rule, and each rule's alias in it."""
    aliases = {rule: f"rule_{index}" for index, rule in enumerate(dict.fromkeys(rules))}
    return (
        df.agg(*[rule.observe(df).alias(alias) for rule, alias in aliases.items()]),
        aliases,
    )


def compute_rule_counts(df: DataFrame, rules: Sequence[Rule]) -> dict[Rule, int]:
    """Return the observed count for each rule."""
    if not rules:
        return {}
    counts_df, aliases = _aggregate_rule_counts(df, rules)
    (row,) = counts_df.collect()
    return {rule: row[alias] for rule, alias in aliases.items()}


def enforce_gates(df: DataFrame, *gates: QualityGate) -> dict[Rule, int]:
    """Evaluate all rules and return their counts, raising :class:`QualityGateError` if any fail."""
    observed = compute_rule_counts(df, [rule for gate in gates for rule in gate.rules])
    results = [
        RuleResult(gate.name, rule, observed[rule])
        for gate in gates
        for rule in gate.rules
    ]
    failures = [result for result in results if not result.passed]
    if failures:
        raise QualityGateError(failures)
    gate_names = ", ".join(gate.name for gate in gates)
    logger.info("%s rows passed: %s", observed.get(NotEmpty(), "All"), gate_names)
    return observed


def enforce_not_empty(df: DataFrame, gate_name: str) -> None:
    """Raise :class:`QualityGateError` if the table is empty. Stops reading at the first row."""
    if df.isEmpty():
        raise QualityGateError([RuleResult(gate_name, NotEmpty(), 0)])


def load_or_empty(
    spark: SparkSession, load: Callable[[], DataFrame], schema: StructType
) -> DataFrame:
    """Call ``load``; if a quality gate fails, log a warning and return an empty DataFrame."""
    try:
        return load()
    except QualityGateError as error:
        logger.warning("Refused: %s", error)
        return create_local_dataframe(spark, [], schema)


def validate(df: DataFrame, *gates: QualityGate) -> DataFrame:
    """Report each rule's count and whether it and its gate passed, without raising on failure."""
    counts_df, aliases = _aggregate_rule_counts(
        df, [rule for gate in gates for rule in gate.rules]
    )
    rule_passed = {rule: rule.passes(F.col(alias)) for rule, alias in aliases.items()}
    gate_passed = {
        gate: all_of(rule_passed[rule] for rule in gate.rules) for gate in gates
    }
    report_rows = [
        F.struct(
            F.lit(gate.name).alias("gate_name"),
            F.lit(rule.kind).alias("rule_name"),
            F.lit(rule.column).alias("column_name"),
            F.col(aliases[rule]).alias("observed"),
            rule_passed[rule].alias("passed"),
            gate_passed[gate].alias("gate_passed"),
        )
        for gate in gates
        for rule in gate.rules
    ]
    return counts_df.select(F.inline(F.array(*report_rows)))


def violations(df: DataFrame, rules: Iterable[RowRule]) -> DataFrame:
    """Return the rows that violate at least one rule."""
    return df.filter(any_of(rule.broken() for rule in rules))
