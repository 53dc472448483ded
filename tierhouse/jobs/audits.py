"""Non-blocking data quality checks that report results without failing a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.logic import all_of, any_of
from tierhouse.functions.names import first_matching_name
from tierhouse.jobs.inputs import (
    BRONZE_INPUT_TABLE,
    CHANGES_TABLE,
    QUALITY_RULES_TABLE,
    SERVING_TABLE_KEYS,
    SILVER_INPUT_TABLE,
    read_input,
)
from tierhouse.operators import quality
from tierhouse.operators.cleanse import (
    cleanse,
    conversion_report,
    cast_expressions,
    reconcile,
)
from tierhouse.operators.profile import key_counts
from tierhouse.operators.quality import (
    Between,
    QualityGate,
    NotNull,
    validate,
    violations,
)
from tierhouse.operators.ranks import find_outliers
from tierhouse.operators.reshape import union_with_label
from tierhouse.operators.rule_table import run_rule_table
from tierhouse.plans.lakehouse import Lakehouse
from tierhouse.plans.subscribers import (
    CHARGE_BOUNDS,
    CLEANSE_SPEC,
    KEY,
    STAR,
    SUBSCRIBERS,
    TENURE_BOUND,
)
from tierhouse.sources.snapshots import replace_snapshot, write_snapshot


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the bronze table."""
    return quality.row_count(read_input(spark, data_dir, BRONZE_INPUT_TABLE))


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of bronze customer IDs, counting null as one value."""
    return quality.distinct_count(
        read_input(spark, data_dir, BRONZE_INPUT_TABLE), [KEY]
    )


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the bronze quality gate, which only checks that the table is not empty."""
    return validate(
        read_input(spark, data_dir, BRONZE_INPUT_TABLE), SUBSCRIBERS.bronze_gate
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each bronze column that silver requires."""
    gate = QualityGate("required", tuple(map(NotNull, CLEANSE_SPEC.required)))
    report = validate(read_input(spark, data_dir, BRONZE_INPUT_TABLE), gate)
    return report.select("column_name", F.col("observed").alias("null_count"), "passed")


def layer_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze, silver and fact quality gates on each of bronze, silver and the change feed."""
    gates = (
        SUBSCRIBERS.bronze_gate,
        SUBSCRIBERS.silver_gate,
        QualityGate("fact", STAR.fact_gate.rules),
    )
    tables = (BRONZE_INPUT_TABLE, SILVER_INPUT_TABLE, CHANGES_TABLE)
    return union_with_label(
        {
            table: validate(read_input(spark, data_dir, table), *gates)
            for table in tables
        }
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count, distinct keys, maximum rows per key and pass/fail for each keyed table."""

    def check_uniqueness(table: str, key: str) -> DataFrame:
        counts = key_counts(read_input(spark, data_dir, table), [key])
        return counts.select(F.lit(key).alias("key_column"), "*")

    table_keys = {
        BRONZE_INPUT_TABLE: KEY,
        SILVER_INPUT_TABLE: KEY,
        CHANGES_TABLE: "change_id",
        **SERVING_TABLE_KEYS,
    }
    return union_with_label(
        {table: check_uniqueness(table, key) for table, key in table_keys.items()}
    )


def negative_tenure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bronze rows whose tenure is negative when cast to an integer."""
    bronze = read_input(spark, data_dir, BRONZE_INPUT_TABLE)
    tenure_months = cast_expressions(bronze, {"tenure": "int"})["tenure"]
    return violations(
        bronze.withColumn("tenure_months", tenure_months),
        [Between("tenure_months", low=0)],
    )


def negative_charges_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver customers with a negative charge, labelled with the column name or ``both``."""
    violation_conditions = {bound.column: bound.broken() for bound in CHARGE_BOUNDS}
    violation_label = first_matching_name(
        {"both": all_of(violation_conditions.values()), **violation_conditions}
    )
    customers = read_input(spark, data_dir, SILVER_INPUT_TABLE)
    return violations(customers, CHARGE_BOUNDS).withColumn(
        "broken_bound", violation_label
    )


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained and dropped by each bronze-to-silver cleansing step."""
    return reconcile(
        read_input(spark, data_dir, BRONZE_INPUT_TABLE),
        CLEANSE_SPEC,
        first_step="bronze",
    )


def cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful and failed string-to-numeric casts per bronze column."""
    return conversion_report(
        read_input(spark, data_dir, BRONZE_INPUT_TABLE), CLEANSE_SPEC.casts
    )


def rule_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate silver against the analyst-defined quality rules table."""
    rules = read_input(spark, data_dir, QUALITY_RULES_TABLE)
    return run_rule_table(read_input(spark, data_dir, SILVER_INPUT_TABLE), rules)


def charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose monthly charge is outside the Tukey fences for their internet service."""
    customers = read_input(spark, data_dir, SILVER_INPUT_TABLE).select(
        KEY, "internetservice", "monthlycharges"
    )
    return find_outliers(customers, "internetservice", "monthlycharges")


def silver_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse bronze, write it to silver and return audit metrics for verifying the load.

    The metrics are row counts before and after cleansing, distinct customers, out-of-bounds rows
    and rows per senior flag value. Out-of-bounds rows are also written alongside the silver table.
    """
    bronze = read_input(spark, data_dir, BRONZE_INPUT_TABLE)
    layer = Lakehouse.scratch(spark).silver
    silver = replace_snapshot(
        cleanse(bronze, CLEANSE_SPEC), layer.folder_of(SUBSCRIBERS.table)
    )
    out_of_bounds = violations(silver, [TENURE_BOUND, *CHARGE_BOUNDS])
    write_snapshot(out_of_bounds, layer.folder_of("out_of_bounds"))

    totals = silver.agg(
        quality.row_count(bronze).scalar().alias("rows_before"),
        F.count("*").alias("rows_after"),
        quality.distinct_count(silver, [KEY]).scalar().alias("distinct_customers"),
        F.count_if(TENURE_BOUND.broken()).alias("negative_tenure"),
        F.count_if(any_of(bound.broken() for bound in CHARGE_BOUNDS)).alias(
            "negative_charges"
        ),
    )
    flag_label = F.coalesce(F.col("seniorcitizen").cast("string"), F.lit("null"))
    flag_counts = silver.groupBy("seniorcitizen").agg(F.count("*").alias("observed"))
    return totals.unpivot([], None, "measure", "observed").unionByName(
        flag_counts.select(
            F.concat(F.lit("seniorcitizen="), flag_label).alias("measure"), "observed"
        )
    )
