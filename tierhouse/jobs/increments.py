"""Incremental silver and gold loads from extracts and the change feed, plus historical reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierhouse.jobs.inputs import (
    BRONZE_INPUT_TABLE,
    CHANGES_TABLE,
    SILVER_INPUT_TABLE,
    read_input,
)
from tierhouse.operators import changes
from tierhouse.operators.cleanse import cleanse, require, trim_columns
from tierhouse.operators.foreign_keys import with_unresolved_keys
from tierhouse.operators.merge import diff_snapshots
from tierhouse.operators.quality import load_or_empty
from tierhouse.plans.event_log import EventLog
from tierhouse.plans.lakehouse import Lakehouse
from tierhouse.plans.merges import MERGE_ACTION, apply_changes, merge_extract
from tierhouse.plans.stars import refresh_star, write_star
from tierhouse.plans.subscribers import (
    CLEANSE_SPEC,
    CHANGE_FEED,
    KEY,
    PLAN_COLUMNS,
    SILVER_SCHEMA,
    STAR,
    SUBSCRIBERS,
    get_valid_changes,
)
from tierhouse.sources.catalog import Layer
from tierhouse.sources.definitions import Buckets, TableDefinition


def _create_silver_layer(spark: SparkSession, data_dir: str) -> Layer:
    layer = Lakehouse.scratch(spark).silver
    customers = read_input(spark, data_dir, SILVER_INPUT_TABLE)
    bucket_spec = Buckets.suiting(customers, [KEY], SUBSCRIBERS.buckets)
    layer.save(
        SUBSCRIBERS.table,
        customers,
        TableDefinition(customers.schema, buckets=bucket_spec),
    )
    return layer


def _read_trimmed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trim_columns(
        read_input(spark, data_dir, CHANGES_TABLE), [KEY, *PLAN_COLUMNS]
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the cleansed extract against silver and return added, removed and changed customers."""
    extract = cleanse(read_input(spark, data_dir, BRONZE_INPUT_TABLE), CLEANSE_SPEC)
    return diff_snapshots(
        read_input(spark, data_dir, SILVER_INPUT_TABLE), extract, [KEY]
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new extract into silver, retaining customers absent from the extract.

    If the merged rows fail the quality gate, the table is unchanged and the result is empty.
    """
    layer = _create_silver_layer(spark, data_dir)
    extract = read_input(spark, data_dir, BRONZE_INPUT_TABLE)
    schema = StructType([*SILVER_SCHEMA, StructField(MERGE_ACTION, StringType())])
    return load_or_empty(
        spark, lambda: merge_extract(layer, SUBSCRIBERS, extract), schema
    )


def silver_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each customer's latest valid change (insert, update or delete) to the silver table."""
    valid_changes = get_valid_changes(read_input(spark, data_dir, CHANGES_TABLE))
    return apply_changes(
        _create_silver_layer(spark, data_dir),
        SUBSCRIBERS.table,
        valid_changes,
        CHANGE_FEED,
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the star schema using only the change feed and return the fact table.

    ``new_keys`` counts how many of a row's four foreign keys the refresh added to their dimensions.
    """
    gold = Lakehouse.scratch(spark).gold
    star = STAR.without_attributes()
    write_star(
        gold,
        require(read_input(spark, data_dir, SILVER_INPUT_TABLE), PLAN_COLUMNS),
        star,
    )
    inserted_keys = refresh_star(
        gold,
        star,
        get_valid_changes(read_input(spark, data_dir, CHANGES_TABLE)),
        CHANGE_FEED,
    )
    fact = with_unresolved_keys(
        gold.read(star.fact), star.lookups(inserted_keys), "older_keys"
    )
    return fact.withColumn("new_keys", len(inserted_keys) - F.size("older_keys")).drop(
        "older_keys"
    )


def plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's plan history as an SCD Type 2 dimension."""
    history = changes.build_scd2_history(
        _read_trimmed_changes(spark, data_dir), CHANGE_FEED, PLAN_COLUMNS
    )
    definition = TableDefinition(history.schema, {"primary_key": CHANGE_FEED.change_id})
    return Lakehouse.scratch(spark).gold.save("dim_plan_history", history, definition)


def contract_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from each contract to the same contract, another contract or churn."""
    transitions = changes.count_transitions(
        _read_trimmed_changes(spark, data_dir), CHANGE_FEED, "contract"
    )
    column_mapping = {
        "from_value": "from_contract",
        "to_value": "to_contract",
        "deleted": "left_provider",
    }
    return transitions.withColumnsRenamed(column_mapping)


def month_end_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and monthly revenue per contract as of each month end."""
    initial_snapshot = read_input(spark, data_dir, SILVER_INPUT_TABLE)
    feed = _read_trimmed_changes(spark, data_dir)
    totals = changes.month_end_totals(
        initial_snapshot, feed, CHANGE_FEED, "contract", "monthlycharges"
    )
    return totals.withColumnsRenamed({"records": "customers", "total": "monthly_total"})


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month revenue change by customers gained, lost and repriced."""
    initial_snapshot = read_input(spark, data_dir, SILVER_INPUT_TABLE)
    feed = _read_trimmed_changes(spark, data_dir)
    movements = changes.monthly_movements(
        initial_snapshot, feed, CHANGE_FEED, "monthlycharges"
    )
    return movements.withColumnsRenamed(
        {"records": "customers", "change": "monthly_change"}
    )


def late_changes_backfill(
    spark: SparkSession, data_dir: str, first_load_at: str = "2024-06-01"
) -> DataFrame:
    """Load the change feed in two batches and report how the second affected each date partition.

    The first batch contains changes received before ``first_load_at``; the second has the rest.
    """
    timestamped_changes = read_input(spark, data_dir, CHANGES_TABLE).filter(
        F.col(CHANGE_FEED.time).isNotNull()
    )
    layer = Lakehouse.scratch(spark).bronze
    event_log = EventLog(
        layer,
        "changes_by_day",
        CHANGE_FEED.change_id,
        CHANGE_FEED.time,
        partition="change_date",
    )
    event_log.open(timestamped_changes.schema)
    is_second_batch = F.col("received_at") >= first_load_at
    event_log.append(timestamped_changes.filter(~is_second_batch))
    event_log.append(timestamped_changes.filter(is_second_batch))

    total_count = F.count("*")
    added_count = F.count_if(is_second_batch)
    outcome = (
        F.when(added_count == 0, "untouched")
        .when(added_count == total_count, "new")
        .otherwise("backfilled")
    )
    return (
        event_log.read()
        .groupBy("change_date")
        .agg(
            total_count.alias("stored_rows"),
            added_count.alias("added_rows"),
            outcome.alias("outcome"),
        )
    )
