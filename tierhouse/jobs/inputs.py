"""Input table names and readers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.lookups import Lookup
from tierhouse.plans.lakehouse import Lakehouse
from tierhouse.sources import filesystem
from tierhouse.sources.raw_zone import land_texts
from tierhouse.sources.snapshots import read_snapshot

ARCHIVES_TABLE = "landing_archives"
EXTRACTS_TABLE = "raw_extracts"
RESELLER_EXTRACTS_TABLE = "reseller_extracts"
BRONZE_INPUT_TABLE = "bronze_subscribers"
SILVER_INPUT_TABLE = "silver_subscribers"
CHANGES_TABLE = "subscriber_changes"
QUALITY_RULES_TABLE = "quality_rules"

# Maps each reporting lookup table to its key column.
SERVING_TABLE_KEYS = {
    "served_contracts": "contract",
    "served_services": "internetservice",
    "served_payments": "paymentmethod",
}


def input_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of an input table."""
    return filesystem.join(data_dir, f"{table}.parquet")


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the full snapshot of an input table."""
    return read_snapshot(spark, input_path(data_dir, table))


def build_serving_lookups(spark: SparkSession, data_dir: str) -> list[Lookup]:
    """Build a lookup for each customer plan column against its serving table."""
    return [
        Lookup(key, read_input(spark, data_dir, table))
        for table, key in SERVING_TABLE_KEYS.items()
    ]


def build_fact_lookups(spark: SparkSession, data_dir: str) -> list[Lookup]:
    """Build the four fact table foreign key lookups: customer in silver, plan in the serving tables."""
    return [
        Lookup("customerid", read_input(spark, data_dir, SILVER_INPUT_TABLE)),
        *build_serving_lookups(spark, data_dir),
    ]


def create_lakehouse_with_extracts(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a scratch lakehouse and write the source extracts to its raw zone as CSV files."""
    lake = Lakehouse.scratch(spark)
    land_texts(read_input(spark, data_dir, EXTRACTS_TABLE), lake.raw_files)
    return lake
