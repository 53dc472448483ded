"""CLI command handlers. A handler raises :class:`QualityGateError` if a quality gate fails."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from tierhouse.jobs.registry import get_all_jobs
from tierhouse.learning.scoring import load_current_model, train_and_score
from tierhouse.operators.lookups import Lookup
from tierhouse.operators.sampling import preview
from tierhouse.plans import merges
from tierhouse.plans.compaction import compact
from tierhouse.plans.inventory import describe_schema
from tierhouse.plans.lakehouse import Lakehouse
from tierhouse.plans.medallion import STAGES, MedallionPipeline, get_stage_steps
from tierhouse.plans.publish import publish
from tierhouse.plans.stages import load_files_only
from tierhouse.plans.stars import read_dimensions, refresh_star
from tierhouse.plans.subscribers import (
    CHANGE_SCHEMA,
    CHANGE_FEED,
    STAR,
    SUBSCRIBERS,
    get_valid_changes,
)
from tierhouse.session import start_session
from tierhouse.sources import filesystem
from tierhouse.sources.jdbc import SqlDatabase
from tierhouse.sources.raw_zone import read_archives
from tierhouse.sources.snapshots import read_snapshot
from tierhouse.streaming import feeds, sinks


class UsageError(Exception):
    """Raised when arguments parse successfully but are invalid for the command."""


def _open_lakehouse(args: Namespace, **default_folders: str) -> Lakehouse:
    folders = default_folders | dict(args.folder)
    return Lakehouse.at(start_session(), args.root, dict(args.database), folders)


def _show(df: DataFrame, num_rows: int = 100) -> None:
    df.show(num_rows, truncate=60)


def _build_fact_router(lake: Lakehouse) -> sinks.FactRoutingSink:
    dimensions = read_dimensions(lake.gold, STAR)
    lookups = [Lookup(dim.key, dimensions[dim.table]) for dim in STAR.dimensions]
    return sinks.FactRoutingSink(lake, lookups)


SINKS: dict[str, Callable[[Lakehouse], sinks.ChangeSink]] = {
    "log": sinks.ChangeLogSink,
    "silver": lambda lake: sinks.LiveSilverSink(
        lake, lake.silver.open(SUBSCRIBERS.table)
    ),
    "facts": _build_fact_router,
    "totals": sinks.ContractTotalsSink,
    "quality": sinks.DailyQualitySink,
    "scores": lambda lake: sinks.ChurnScoringSink(lake, load_current_model(lake.gold)),
}


def run(args: Namespace) -> None:
    """Process archives through the landing, bronze, silver and gold stages."""
    spec = replace(SUBSCRIBERS, buckets=args.buckets)
    pipeline = MedallionPipeline(
        _open_lakehouse(args), spec, gated=not args.lenient, accumulate=args.accumulate
    )
    selected_steps = [
        step for stage in args.stage or STAGES for step in get_stage_steps(stage)
    ]
    steps = pipeline.remaining_steps() if args.resume else selected_steps
    if "landing" in steps and not args.archives:
        raise UsageError("the landing stage needs --archives")
    archives_df = (
        read_archives(pipeline.lake.spark, args.archives) if args.archives else None
    )
    result = pipeline.run(archives_df, steps)
    _show(pipeline.report(result, "monthlycharges"))
    if result.failure:
        raise result.failure


def export(args: Namespace) -> None:
    """Export landed files as a star schema in Parquet folders, separate from the catalog tables."""
    export_folders = {
        layer: filesystem.join(args.root, "export", layer)
        for layer in ("silver", "gold")
    }
    lake = _open_lakehouse(args, **export_folders)
    for table in load_files_only(lake, SUBSCRIBERS):
        print(lake.gold.folder_of(table))


def merge(args: Namespace) -> None:
    """Upsert bronze into silver, keeping customers that are missing from bronze."""
    lake = _open_lakehouse(args)
    merged_df = merges.merge_extract(
        lake.silver, SUBSCRIBERS, lake.bronze.open(SUBSCRIBERS.table)
    )
    _show(merged_df.groupBy(merges.MERGE_ACTION).count())


def apply_changes(args: Namespace) -> None:
    """Apply a folder of change records to silver and the star schema."""
    lake = _open_lakehouse(args)
    changes_df = get_valid_changes(
        read_snapshot(lake.spark, args.changes, schema=CHANGE_SCHEMA)
    )
    merges.apply_changes(lake.silver, SUBSCRIBERS.table, changes_df, CHANGE_FEED)
    refresh_star(lake.gold, STAR, changes_df, CHANGE_FEED)


def stream(args: Namespace) -> None:
    """Stream change files from a folder into a table."""
    lake = _open_lakehouse(args)
    writer = SINKS[args.sink](lake).stream_from(args.changes)
    if args.every:
        feeds.run(lake.spark, writer.trigger(processingTime=args.every))
    else:
        feeds.process_available(lake.spark, writer)


def compact_table(args: Namespace) -> None:
    """Compact a partitioned table's small files. No load or stream may write to it concurrently."""
    _show(compact(_open_lakehouse(args).layers[args.layer], args.table))


def train(args: Namespace) -> None:
    """Train a new version of the churn model on silver and save each customer's score."""
    lake = _open_lakehouse(args)
    train_and_score(lake.gold, lake.silver.open(SUBSCRIBERS.table))


def publish_gold(args: Namespace) -> None:
    """Copy gold tables to a SQL database."""
    lake = _open_lakehouse(args)
    database = SqlDatabase.from_session(lake.spark)
    if database is None:
        raise UsageError("set spark.tierhouse.jdbc.url to the database to publish to")
    _show(publish(lake.spark, lake.gold.folder, args.table or STAR.tables, database))


def preview_table(args: Namespace) -> None:
    """Show a stored table's schema and sample rows."""
    df = _open_lakehouse(args).layers[args.layer].open(args.table)
    _show(describe_schema(df), len(df.columns))
    _show(preview(df, args.rows), args.rows)


def list_jobs(_args: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in get_all_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def run_job(args: Namespace) -> None:
    """Run a built-in job."""
    job = get_all_jobs().get(args.name)
    if job is None:
        raise UsageError(f"no job is named {args.name}; 'tierhouse jobs' lists them")
    result_df = job(start_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df, args.rows)
