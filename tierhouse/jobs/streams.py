"""Streaming jobs, each backfilled from its input table in batches with a restart between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.jobs.inputs import (
    CHANGES_TABLE,
    EXTRACTS_TABLE,
    SILVER_INPUT_TABLE,
    build_fact_lookups,
    read_input,
)
from tierhouse.learning.churn_model import ChurnModel
from tierhouse.learning.scoring import load_current_model, save_model
from tierhouse.learning.traits import build_training_profiles
from tierhouse.plans.lakehouse import Lakehouse
from tierhouse.plans.subscribers import SUBSCRIBERS
from tierhouse.sources.raw_zone import land_texts
from tierhouse.sources.snapshots import append_snapshot
from tierhouse.streaming import sinks
from tierhouse.streaming.bronze import build_bronze_writer
from tierhouse.streaming.feeds import backfill_stream

# Backfill batches span weeks or months, so the logs are partitioned by month.
_PERIOD = "month"


def _backfill_and_read(sink: sinks.ChangeSink, data_dir: str) -> DataFrame:
    changes_df = read_input(sink.lake.spark, data_dir, CHANGES_TABLE)
    landing_dir = sink.lake.raw.folder_of("changes")
    stream = sink.stream_from(landing_dir)
    backfill_stream(
        changes_df,
        "received_at",
        lambda batch_df: append_snapshot(batch_df, landing_dir),
        stream,
    )
    return sink.read()


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file into bronze exactly once as it lands, and return the bronze table."""
    lake = Lakehouse.scratch(spark)
    files_df = read_input(spark, data_dir, EXTRACTS_TABLE)
    stream = build_bronze_writer(lake, SUBSCRIBERS)
    backfill_stream(
        files_df,
        "received_at",
        lambda batch_df: land_texts(batch_df, lake.raw_files),
        stream,
    )
    return lake.bronze.read(SUBSCRIBERS.table)


def stream_dedup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once change feed into a change log."""
    return _backfill_and_read(
        sinks.ChangeLogSink(Lakehouse.scratch(spark), _PERIOD), data_dir
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change stream into silver. Late-arriving changes never overwrite newer ones."""
    initial_df = read_input(spark, data_dir, SILVER_INPUT_TABLE)
    return _backfill_and_read(
        sinks.LiveSilverSink(Lakehouse.scratch(spark), initial_df), data_dir
    )


def stream_daily_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a daily data quality report of null IDs, invalid measures and late changes."""
    return _backfill_and_read(
        sinks.DailyQualitySink(Lakehouse.scratch(spark), _PERIOD), data_dir
    )


def stream_fact_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each streamed fact row to the fact table, or to quarantine if a key is unknown."""
    sink = sinks.FactRoutingSink(
        Lakehouse.scratch(spark), build_fact_lookups(spark, data_dir), _PERIOD
    )
    return _backfill_and_read(sink, data_dir)


def stream_contract_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain customer counts and monthly revenue per contract as customers switch or leave."""
    return _backfill_and_read(
        sinks.ContractTotalsSink(Lakehouse.scratch(spark)), data_dir
    )


def stream_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a churn model on silver and save it, then score each streamed change exactly once."""
    lake = Lakehouse.scratch(spark)
    profiles_df = build_training_profiles(
        read_input(spark, data_dir, SILVER_INPUT_TABLE)
    )
    save_model(lake.gold, ChurnModel.train(profiles_df))
    return _backfill_and_read(
        sinks.ChurnScoringSink(lake, load_current_model(lake.gold), _PERIOD), data_dir
    )
