"""Cast, validate and deduplicate raw rows, and report on the rows that are dropped."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.logic import all_of, any_of, is_true
from tierhouse.functions.names import column, columns, first_matching_name, quoted
from tierhouse.functions.numbers import is_missing, parse_double, parse_int
from tierhouse.functions.text import is_blank, null_if_blank
from tierhouse.operators.dedupe import first_per_key
from tierhouse.operators.quality import RowRule
from tierhouse.operators.reshape import fill_missing_labels, with_computed_once

_TEXT_PARSERS = {"int": parse_int, "double": parse_double}
_RAW = "_delivered"


@dataclass(frozen=True)
class CleanseSpec:
    """Cleansing configuration for a table. Unlisted columns pass through unchanged.

    Attributes:
        key: Deduplication key columns; one row per key is kept.
        trim: String columns to trim of leading and trailing spaces.
        casts: Target type for each column to cast; invalid values become null.
        required: Columns that must not be null or NaN after casting.
        checks: Row-level validation rules, keyed by rejection reason.
        flags: SQL conditions, keyed by the name of the non-null boolean column to add.
    """

    key: tuple[str, ...] = ()
    trim: tuple[str, ...] = ()
    casts: Mapping[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    checks: Mapping[str, RowRule] = field(default_factory=dict)
    flags: Mapping[str, str] = field(default_factory=dict)


def _column_types(df: DataFrame) -> dict[str, str]:
    """Return column types keyed by lower-case name, as Spark resolves names case-insensitively."""
    return {name.lower(): data_type for name, data_type in df.dtypes}


def normalize_names(
    df: DataFrame, *, lower: bool = False, strip: bool = False
) -> DataFrame:
    """Lower-case and/or strip whitespace from column names; raise ``ValueError`` if any collide."""
    names = [name.strip() if strip else name for name in df.columns]
    names = [name.lower() if lower else name for name in names]
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"Column names collide once normalised: {duplicates}")
    return df.toDF(*names)


def trim_columns(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Trim surrounding spaces in the given columns. Tabs and non-breaking spaces are preserved."""
    return df.withColumns({name: F.trim(column(name)) for name in col_names})


def blanks_to_null(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Replace empty and space-only values in the given columns with null."""
    return df.withColumns({name: null_if_blank(column(name)) for name in col_names})


def cast_expressions(df: DataFrame, casts: Mapping[str, str]) -> dict[str, Column]:
    """Build a cast expression for each column that evaluates to null if the cast fails."""
    types = _column_types(df)

    def safe_cast(name: str, target_type: str) -> Column:
        if types[name.lower()] == "string" and target_type in _TEXT_PARSERS:
            return _TEXT_PARSERS[target_type](column(name))
        return column(name).try_cast(target_type)

    return {name: safe_cast(name, target_type) for name, target_type in casts.items()}


def cast_columns(df: DataFrame, casts: Mapping[str, str]) -> DataFrame:
    """Cast columns to their target types; values that cannot be cast become null."""
    types = _column_types(df)
    cast_exprs = cast_expressions(df, casts)
    parses_text = any(types[name.lower()] == "string" for name in casts)
    return (
        with_computed_once(df, cast_exprs)
        if parses_text
        else df.withColumns(cast_exprs)
    )


def require(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of the given columns."""
    return df.dropna(subset=[quoted(name) for name in col_names])


def keep_in_range(
    df: DataFrame, col_name: str, low: float | None = None, high: float | None = None
) -> DataFrame:
    """Keep rows whose value is within the inclusive bounds. Nulls are always dropped."""
    value = column(col_name)
    lower_checks = [] if low is None else [value >= low]
    upper_checks = [] if high is None else [value <= high]
    return df.filter(all_of([value.isNotNull(), *lower_checks, *upper_checks]))


def add_flags(df: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    """Add a boolean column for each SQL condition, treating null as false."""
    return df.withColumns(
        {name: is_true(F.expr(condition)) for name, condition in flags.items()}
    )


def standardize(df: DataFrame, spec: CleanseSpec) -> DataFrame:
    """Trim, cast and add flag columns without dropping any rows."""
    return add_flags(cast_columns(trim_columns(df, spec.trim), spec.casts), spec.flags)


def _missing_conditions(
    standardized: DataFrame, spec: CleanseSpec
) -> dict[str, Column]:
    types = _column_types(standardized)

    def is_null_or_nan(name: str) -> Column:
        may_be_nan = types[name.lower()] in ("float", "double")
        return is_missing(column(name)) if may_be_nan else column(name).isNull()

    return {f"missing_{name}": is_null_or_nan(name) for name in spec.required}


def _violation_conditions(spec: CleanseSpec) -> dict[str, Column]:
    return {reason: is_true(rule.broken()) for reason, rule in spec.checks.items()}


def rejection_reason(standardized: DataFrame, spec: CleanseSpec) -> Column:
    """Return the rejection reason for a standardised row, or null if it is valid.

    The first matching reason is used: ``missing_<column>``, then the names of the checks.
    """
    return first_matching_name(
        _missing_conditions(standardized, spec) | _violation_conditions(spec)
    )


def valid_rows(df: DataFrame, spec: CleanseSpec) -> DataFrame:
    """Return standardised rows that have all required values and pass all checks, without a shuffle."""
    return require(standardize(df, spec), spec.required).filter(
        ~any_of(_violation_conditions(spec).values())
    )


def cleanse(df: DataFrame, spec: CleanseSpec) -> DataFrame:
    """Validate rows and deduplicate them by key in a single shuffle.

    Keys are trimmed before they are compared. Validation runs before deduplication, so an invalid
    duplicate can never displace a valid row.
    """
    valid_df = valid_rows(df, spec)
    return first_per_key(valid_df, spec.key) if spec.key else valid_df


def with_rejection_reason(
    df: DataFrame, spec: CleanseSpec, reason_col: str = "reason"
) -> DataFrame:
    """Return the raw rows with a rejection reason column, which is null for valid rows."""
    standardized = standardize(df.withColumn(_RAW, F.struct("*")), spec)
    reason = rejection_reason(standardized, spec)
    return standardized.select(f"{_RAW}.*", reason.alias(reason_col))


def reconcile(df: DataFrame, spec: CleanseSpec, first_step: str = "input") -> DataFrame:
    """Count the rows kept and removed by each cleansing step, in a single scan."""
    standardized = standardize(df, spec)
    flagged = standardized.select(
        *columns(spec.key),
        (~any_of(_missing_conditions(standardized, spec).values())).alias("_complete"),
        (~any_of(_violation_conditions(spec).values())).alias("_in_range"),
    )
    counts_by_key = flagged.groupBy(*columns(spec.key)).agg(
        F.count("*").alias("_rows"),
        F.count_if("_complete").alias("_complete"),
        F.count_if(F.col("_complete") & F.col("_in_range")).alias("_valid"),
    )
    counts_by_step = {
        first_step: F.zeroifnull(F.sum("_rows")),
        "complete": F.zeroifnull(F.sum("_complete")),
        "in_range": F.zeroifnull(F.sum("_valid")),
    }
    if spec.key:
        counts_by_step["deduplicated"] = F.count_if(F.col("_valid") > 0)
    counts = list(counts_by_step.values())
    steps = [
        F.struct(
            F.lit(index + 1).alias("step_no"),
            F.lit(name).alias("step_name"),
            counts[index].alias("rows_kept"),
            (counts[max(index - 1, 0)] - counts[index]).alias("rows_removed"),
        )
        for index, name in enumerate(counts_by_step)
    ]
    return counts_by_key.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def conversion_report(df: DataFrame, casts: Mapping[str, str]) -> DataFrame:
    """Count the null, blank, converted and malformed values in each numeric string column."""
    cast_results = [
        F.struct(
            F.lit(name).alias("column_name"),
            column(name).alias("text"),
            cast_expr.cast("double").alias("number"),
        )
        for name, cast_expr in cast_expressions(df, casts).items()
    ]
    text, number = F.col("text"), F.col("number")
    column_stats = (
        df.select(F.inline(F.array(*cast_results)))
        .groupBy("column_name")
        .agg(
            F.count_if(text.isNull()).alias("null_count"),
            F.count_if(is_blank(text)).alias("blank_count"),
            F.count(number).alias("converted_count"),
            F.count_if(~is_blank(text) & number.isNull()).alias("malformed_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            F.sum(number).alias("sum_value"),
        )
    )
    count_cols = ["null_count", "blank_count", "converted_count", "malformed_count"]
    return fill_missing_labels(column_stats, "column_name", casts, zero=count_cols)
