"""Jobs that ingest source archives and CSV files into bronze."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.jobs.inputs import (
    ARCHIVES_TABLE,
    EXTRACTS_TABLE,
    RESELLER_EXTRACTS_TABLE,
    create_lakehouse_with_extracts,
    read_input,
)
from tierhouse.operators import extracts
from tierhouse.operators.cleanse import with_rejection_reason
from tierhouse.operators.quality import load_or_empty
from tierhouse.plans import stages
from tierhouse.plans.file_ledger import FileLedger
from tierhouse.plans.lakehouse import Lakehouse
from tierhouse.plans.subscribers import CLEANSE_SPEC, COLUMNS, RAW_SCHEMA, SUBSCRIBERS
from tierhouse.sources.csv_files import balanced_csv, read_csv
from tierhouse.sources.raw_zone import land_texts

logger = logging.getLogger(__name__)


def landing_unzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the source archives into the raw zone and return the status of each member.

    The extracted files are then read once as CSV to verify that the next stage can use them.
    """
    lake = Lakehouse.scratch(spark)
    manifest = stages.land(
        lake, read_input(spark, data_dir, ARCHIVES_TABLE), gated=False
    )
    with balanced_csv(spark, lake.raw_files, RAW_SCHEMA) as lines:
        logger.info("The raw zone holds %d data lines", lines.count())
    return manifest.drop("file_path")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all source CSV files, taking column names from a header and inferring types."""
    raw_dir = Lakehouse.scratch(spark).raw_files
    landed = land_texts(read_input(spark, data_dir, EXTRACTS_TABLE), raw_dir)
    return read_csv(spark, raw_dir, schema=None if landed else RAW_SCHEMA)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every data row from the source files into the bronze table, unmodified.

    If the files contain no rows, the quality gate fails and the result is empty.
    """
    lake = create_lakehouse_with_extracts(spark, data_dir)
    return load_or_empty(
        spark, lambda: stages.load_bronze(lake, SUBSCRIBERS), RAW_SCHEMA
    )


def bronze_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union reseller files with differing headers into a single bronze table.

    Columns are matched by name, and each row records its source file and row number.
    """
    reseller_rows = extracts.rows_by_name(
        read_input(spark, data_dir, RESELLER_EXTRACTS_TABLE), COLUMNS
    )
    return Lakehouse.scratch(spark).bronze.save("reseller_subscribers", reseller_rows)


def bronze_append_new_files(
    spark: SparkSession, data_dir: str, first_run_at: str = "2024-04-01"
) -> DataFrame:
    """Load bronze incrementally in two runs and report each file as loaded, a duplicate or empty.

    The first run considers files received before ``first_run_at``; the second considers all files.
    """
    files = read_input(spark, data_dir, EXTRACTS_TABLE)
    ledger = FileLedger(Lakehouse.scratch(spark).bronze, SUBSCRIBERS.table, COLUMNS)
    ledger.append_new(files.filter(F.col("received_at") < first_run_at))
    row_counts = (
        ledger.append_new(files)
        .groupBy("file_id")
        .agg(F.count("*").alias("bronze_rows"))
    )
    return (
        ledger.entries()
        .drop("digest")
        .join(row_counts, "file_id", "left")
        .fillna(0, "bronze_rows")
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each reseller file from all of its values."""
    return extracts.infer_types(read_input(spark, data_dir, RESELLER_EXTRACTS_TABLE))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra, empty and duplicate column names for each reseller file."""
    return extracts.header_drift(
        read_input(spark, data_dir, RESELLER_EXTRACTS_TABLE), COLUMNS
    )


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV lines that have too few or too many fields, or that repeat the header."""
    malformed_lines = extracts.malformed_lines(
        read_input(spark, data_dir, EXTRACTS_TABLE), len(COLUMNS)
    )
    return Lakehouse.scratch(spark).bronze.save("malformed_lines", malformed_lines)


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass or fail cleansing, by source file and rejection reason.

    This traces dropped rows back to their source files.
    """
    raw_rows = extracts.rows_by_position(
        read_input(spark, data_dir, EXTRACTS_TABLE), COLUMNS
    )
    status = F.coalesce("reason", F.lit("accepted")).alias("verdict")
    grouped = with_rejection_reason(raw_rows, CLEANSE_SPEC).groupBy("file_id", status)
    return grouped.agg(F.count("*").alias("row_count"))
