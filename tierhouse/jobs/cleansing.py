"""Bronze-to-silver cleansing jobs: the full pipeline and its individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.jobs.inputs import (
    BRONZE_INPUT_TABLE,
    CHANGES_TABLE,
    SILVER_INPUT_TABLE,
    input_path,
    read_input,
)
from tierhouse.operators import cleanse
from tierhouse.operators.dedupe import count_duplicates, first_per_key
from tierhouse.operators.profile import normalize_spellings
from tierhouse.operators.quality import load_or_empty
from tierhouse.plans.lakehouse import Lakehouse
from tierhouse.plans.merges import quarantine_rejects
from tierhouse.plans.stages import load_silver
from tierhouse.plans.subscribers import (
    CATEGORICAL_COLUMNS,
    CHARGE_COLUMNS,
    CLEANSE_SPEC,
    KEY,
    SILVER_SCHEMA,
    SUBSCRIBERS,
)


def silver_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one trimmed, typed and valid row per customer to silver, chosen deterministically.

    If bronze has no valid rows, the quality gate fails and the result is empty.
    """
    lake = Lakehouse.scratch(spark)
    lake.bronze.register(SUBSCRIBERS.table, input_path(data_dir, BRONZE_INPUT_TABLE))
    return load_or_empty(spark, lambda: load_silver(lake, SUBSCRIBERS), SILVER_SCHEMA)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze rows that fail cleansing, along with their rejection reason."""
    bronze = read_input(spark, data_dir, BRONZE_INPUT_TABLE)
    return quarantine_rejects(Lakehouse.scratch(spark).silver, SUBSCRIBERS, bronze)


def unify_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize silver categories to their canonical spelling to avoid duplicate dimension rows.

    Spellings are equivalent if they differ only in case, invisible padding or Unicode composition.
    """
    return normalize_spellings(
        read_input(spark, data_dir, SILVER_INPUT_TABLE), CATEGORICAL_COLUMNS
    )


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the bronze ID and categorical columns."""
    return cleanse.trim_columns(
        read_input(spark, data_dir, BRONZE_INPUT_TABLE), CLEANSE_SPEC.trim
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blank total charges in bronze (customers not yet billed) with null."""
    return cleanse.blanks_to_null(
        read_input(spark, data_dir, BRONZE_INPUT_TABLE), ["totalcharges"]
    )


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the bronze senior flag and tenure to integers; non-numeric values become null."""
    casts = {"seniorcitizen": "int", "tenure": "int"}
    return cleanse.cast_columns(read_input(spark, data_dir, BRONZE_INPUT_TABLE), casts)


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast both bronze charge columns to doubles; non-numeric values become null."""
    return cleanse.cast_columns(
        read_input(spark, data_dir, BRONZE_INPUT_TABLE),
        dict.fromkeys(CHARGE_COLUMNS, "double"),
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop change records with a null customer ID or a null or NaN in any of the three measures."""
    return cleanse.require(
        read_input(spark, data_dir, CHANGES_TABLE), CLEANSE_SPEC.required
    )


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change records with a non-null, non-negative tenure."""
    return cleanse.keep_in_range(
        read_input(spark, data_dir, CHANGES_TABLE), "tenure", low=0
    )


def derive_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``issenior`` to the change records, true only where the senior flag is 1."""
    return cleanse.add_flags(
        read_input(spark, data_dir, CHANGES_TABLE), CLEANSE_SPEC.flags
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze by raw customer ID, deterministically keeping one entire row per key."""
    return first_per_key(read_input(spark, data_dir, BRONZE_INPUT_TABLE), [KEY])


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct bronze rows with their occurrence counts."""
    return count_duplicates(read_input(spark, data_dir, BRONZE_INPUT_TABLE))


def dedup_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines by composite key, keeping the row with the latest ship date."""
    order_lines = read_input(spark, data_dir, "lineitem")
    order_by = [F.col("l_shipdate").desc_nulls_last()]
    return first_per_key(order_lines, ["l_orderkey", "l_linenumber"], order_by)
