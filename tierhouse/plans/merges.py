"""Alternatives to overwriting silver: upsert an extract, apply a change feed, quarantine rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns
from tierhouse.operators.changes import (
    ChangeFeed,
    apply_latest_changes,
    merge_latest_changes,
)
from tierhouse.operators.cleanse import cleanse, with_rejection_reason
from tierhouse.operators.merge import upsert
from tierhouse.operators.quality import Unique, enforce_gates
from tierhouse.operators.reshape import with_columns_of
from tierhouse.plans.lakehouse import LoadSpec
from tierhouse.runtime import run_concurrently
from tierhouse.sources import filesystem
from tierhouse.sources.catalog import Layer
from tierhouse.sources.definitions import TableDefinition
from tierhouse.sources.snapshots import write_snapshot

MERGE_ACTION = "merge_action"


def merge_extract(layer: Layer, spec: LoadSpec, extract: DataFrame) -> DataFrame:
    """Cleanse an extract and upsert it into the target table, retaining unmatched target rows.

    ``merge_action`` records the action applied to each row. The table is left unchanged unless the
    merged result passes the silver quality gate and has unique keys.
    """
    merge_keys = spec.cleanse.key
    target_df = layer.open(spec.table).drop(MERGE_ACTION)
    source_df = with_columns_of(cleanse(extract, spec.cleanse), target_df)
    gate = spec.silver_gate.plus(Unique(merge_keys))
    merged_df = upsert(target_df, source_df, merge_keys, MERGE_ACTION)
    return layer.swap(
        spec.table, merged_df, check=lambda staged_df: enforce_gates(staged_df, gate)
    )


def get_latest_applicable_changes(
    layer: Layer, table: str, changes: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Return the latest change per key, skipping keys that already have a newer change applied.

    The state table ``<table>_changes`` tracks each key's high-water mark, including deleted keys.
    It also stores the returned changes, bucketed like the target table, so the feed is read and
    shuffled only once. Replaying the same feed returns the same changes, so an interrupted load is
    safe to retry.
    """
    state_table = f"{table}_changes"
    latest_df = feed.latest(changes)
    if layer.is_stored(state_table):
        high_water_marks = layer.open(state_table).select(
            *columns([feed.key, *feed.sequence])
        )
        latest_df = merge_latest_changes(
            with_columns_of(high_water_marks, latest_df), latest_df, feed
        )
    definition = TableDefinition(
        latest_df.schema, buckets=layer.definition(table).buckets
    )
    return layer.save(state_table, latest_df, definition).filter(
        column(feed.deleted).isNotNull()
    )


def apply_changes(
    layer: Layer, table: str, changes: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Apply validated changes to a table. Feeds may arrive out of order or be replayed.

    Each written row records the ID of the change that produced it. The table is rewritten bucket by
    bucket; for frequent small feeds, use :class:`~tierhouse.plans.live_table.LiveTable`.
    """
    target_df = with_columns_of(
        layer.open(table), changes.select(column(feed.change_id))
    )
    latest_df = with_columns_of(
        get_latest_applicable_changes(layer, table, changes, feed), target_df
    )
    return layer.swap(table, apply_latest_changes(target_df, latest_df, feed))


def quarantine_rejects(layer: Layer, spec: LoadSpec, extract: DataFrame) -> DataFrame:
    """Split an extract's unmodified rows into ``<table>_accepted`` and ``<table>_quarantine``.

    Both tables are written in a single scan. Returns the quarantined rows with their ``reason``.
    """
    labelled_df = with_rejection_reason(extract, spec.cleanse)
    verdict = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine")
    output_path = layer.folder_of(f"{spec.table}_by_verdict")
    write_snapshot(
        labelled_df.withColumn("verdict", verdict),
        output_path,
        partition_by=["verdict"],
    )

    partition_dfs = []
    for name, schema in {
        "accepted": extract.schema,
        "quarantine": labelled_df.schema,
    }.items():
        partition_path = filesystem.join(output_path, f"verdict={name}")
        layer.register(f"{spec.table}_{name}", partition_path, TableDefinition(schema))
        partition_dfs.append(layer.read(f"{spec.table}_{name}"))
    input_count, accepted_count, rejected_count = run_concurrently(
        layer.spark, lambda df: df.count(), [extract, *partition_dfs]
    )
    if accepted_count + rejected_count != input_count:
        raise RuntimeError(
            f"{accepted_count} accepted and {rejected_count} rejected rows, of {input_count}"
        )
    return partition_dfs[-1]
