"""Data profiling jobs: exact profiles, approximate statistics for very large tables, and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.jobs.inputs import (
    BRONZE_INPUT_TABLE,
    CHANGES_TABLE,
    SILVER_INPUT_TABLE,
    read_input,
)
from tierhouse.operators import profile, sketches
from tierhouse.operators.cleanse import trim_columns
from tierhouse.operators.reshape import union_with_label
from tierhouse.operators.sampling import preview, stratified_sample
from tierhouse.plans.subscribers import (
    CATEGORICAL_COLUMNS,
    COLUMNS,
    CHANGE_FEED,
    KEY,
    LABEL_COLUMN,
    MEASURE_COLUMNS,
)


def preview_rows(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return a deterministic preview of silver: the first ``size`` customers by ID."""
    return preview(
        read_input(spark, data_dir, SILVER_INPUT_TABLE), size, order_by=[KEY]
    )


def review_sample(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Draw an equal-sized random sample per contract and internet service for manual review."""
    customers_df = read_input(spark, data_dir, SILVER_INPUT_TABLE)
    return stratified_sample(customers_df, ["contract", "internetservice"], KEY, size)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows per raw value of each categorical column to surface unexpected codes."""
    columns = [*CATEGORICAL_COLUMNS, "seniorcitizen", LABEL_COLUMN]
    counts_df = profile.value_counts(
        read_input(spark, data_dir, BRONZE_INPUT_TABLE), columns
    )
    return counts_df.withColumnRenamed("value", "raw_value")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bronze columns: null, blank, padded and distinct counts, max length and mode."""
    return profile.text_profile(
        read_input(spark, data_dir, BRONZE_INPUT_TABLE), COLUMNS
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate customer IDs in bronze and the columns that conflict after trimming."""
    trimmed_df = trim_columns(read_input(spark, data_dir, BRONZE_INPUT_TABLE), COLUMNS)
    return profile.conflicting_duplicates(trimmed_df, KEY)


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map silver category variants to the most common spelling, to avoid duplicate dimension rows."""
    variants_df = profile.variant_spellings(
        read_input(spark, data_dir, SILVER_INPUT_TABLE), CATEGORICAL_COLUMNS
    )
    return variants_df.withColumnsRenamed(
        {"row_count": "customers", "usual_row_count": "usual_customers"}
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift per categorical column between silver and the new extract."""
    baseline_df = trim_columns(
        read_input(spark, data_dir, SILVER_INPUT_TABLE), CATEGORICAL_COLUMNS
    )
    current_df = trim_columns(
        read_input(spark, data_dir, BRONZE_INPUT_TABLE), CATEGORICAL_COLUMNS
    )
    return profile.value_drift(baseline_df, current_df, CATEGORICAL_COLUMNS)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each bronze column without shuffling its values."""
    return sketches.distinct_estimates(
        read_input(spark, data_dir, BRONZE_INPUT_TABLE), COLUMNS
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles, p1 and p99 of tenure, monthly and total charges per contract."""
    customers_df = read_input(spark, data_dir, SILVER_INPUT_TABLE)
    quantiles_df = sketches.quantile_estimates(
        customers_df, "contract", MEASURE_COLUMNS, [1, 25, 50, 75, 99]
    )
    return quantiles_df.withColumnRenamed("row_count", "customers")


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter customer IDs, such as shared accounts, in bronze and the change feed."""

    def find_heavy_hitters(table: str) -> DataFrame:
        trimmed_df = trim_columns(read_input(spark, data_dir, table), [KEY])
        return sketches.heavy_hitters(trimmed_df, KEY, share)

    return union_with_label(
        {
            table: find_heavy_hitters(table)
            for table in (BRONZE_INPUT_TABLE, CHANGES_TABLE)
        }
    )


def approx_rolling_customers(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Estimate distinct customers with changes per day and over a rolling ``days``-day window."""
    changes_df = trim_columns(
        CHANGE_FEED.placeable(read_input(spark, data_dir, CHANGES_TABLE)), [KEY]
    )
    dated_df = changes_df.withColumn(
        "change_date", F.col(CHANGE_FEED.time).cast("date")
    )
    return sketches.rolling_distinct(dated_df, KEY, "change_date", days)
