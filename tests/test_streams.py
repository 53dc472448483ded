"""Tests that streaming results are independent of batching, batch order, replays and restarts."""

import math

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import change, make_csv, make_delete_change, delivered
from tests.support import (
    Crash,
    assert_matches_sql,
    collect_multiset,
    crash,
    values,
    with_empty_catalog,
)
from tierhouse.jobs import streams_sql
from tierhouse.jobs.inputs import (
    CHANGES_TABLE,
    SILVER_INPUT_TABLE,
    build_fact_lookups,
    read_input,
)
from tierhouse.plans.subscribers import CHANGE_SCHEMA, SUBSCRIBERS
from tierhouse.sources.catalog import Layer
from tierhouse.sources.raw_zone import land_texts
from tierhouse.sources.snapshots import append_snapshot
from tierhouse.streaming import sinks
from tierhouse.streaming.bronze import build_bronze_writer
from tierhouse.streaming.feeds import process_available

SQL_BY_SINK = {
    sinks.ChangeLogSink: streams_sql.DISTINCT_CHANGES,
    sinks.LiveSilverSink: streams_sql.CURRENT_SILVER,
    sinks.ContractTotalsSink: streams_sql.CONTRACT_TOTALS,
    sinks.DailyQualitySink: streams_sql.DAILY_FINDINGS,
    sinks.FactRoutingSink: streams_sql.ROUTED_FACTS,
}


@pytest.mark.parametrize("kind", SQL_BY_SINK, ids=lambda sink_class: sink_class.name)
def test_sink_handles_overlapping_out_of_order_batches_and_restart(
    spark, lake, awkward_dir, kind
):
    sink_args = {
        sinks.LiveSilverSink: [read_input(spark, awkward_dir, SILVER_INPUT_TABLE)],
        sinks.FactRoutingSink: [build_fact_lookups(spark, awkward_dir)],
    }.get(kind, [])
    changes_df = read_input(spark, awkward_dir, CHANGES_TABLE)
    bucket = F.pmod(F.xxhash64("change_id"), F.lit(4))
    kind(lake, *sink_args).load(changes_df.filter(bucket >= 2))
    restarted_sink = kind(with_empty_catalog(lake), *sink_args)
    for batch_filter in (bucket < 0, bucket <= 2, bucket == 3):
        restarted_sink.load(changes_df.filter(batch_filter))
    assert_matches_sql(restarted_sink.read(), SQL_BY_SINK[kind], awkward_dir)


def test_batch_failing_after_write_is_replayed_without_duplicates(spark, lake, frame):
    class CrashingLog(sinks.ChangeLogSink):
        def load(self, changes):
            super().load(changes)
            raise Crash

    source_folder = lake.raw.folder_of("changes")
    append_snapshot(
        frame([change(1, "A", 1), change(2, None, None)], CHANGE_SCHEMA), source_folder
    )
    with pytest.raises(StreamingQueryException):
        process_available(spark, CrashingLog(lake).stream_from(source_folder))

    append_snapshot(
        frame([change(1, "A", 1), change(3, "A", -400)], CHANGE_SCHEMA), source_folder
    )
    log_sink = sinks.ChangeLogSink(with_empty_catalog(lake))
    process_available(spark, log_sink.stream_from(source_folder))
    assert values(log_sink.read(), "change_id") == [1, 2, 3]


@pytest.mark.parametrize("crashing", ["save", "point_at"])
def test_totals_sink_applies_batch_exactly_once_after_crash(
    lake, frame, monkeypatch, crashing
):
    totals_sink = sinks.ContractTotalsSink(lake)
    initial_changes = [
        change(1, "A", 1, monthlycharges=math.inf),
        change(2, "B", 1),
        change(3, "C", 1),
    ]
    totals_sink.load(frame(initial_changes, CHANGE_SCHEMA))
    batch_df = frame(
        [change(4, "A", 2, contract="Prepaid"), make_delete_change(5, "B", 2)],
        CHANGE_SCHEMA,
    )
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Layer, crashing, crash)
        totals_sink.load(batch_df)
    for _ in range(2):
        totals_sink.load(batch_df)
        assert collect_multiset(totals_sink.read()) == {
            ("Monthly", 1, 50.0): 1,
            ("Prepaid", 1, 50.0): 1,
        }


def test_bronze_stream_resumes_without_reprocessing_files(spark, lake, frame):
    def land_files(*file_ids):
        files = [(file_id, make_csv(delivered("A"))) for file_id in file_ids]
        land_texts(frame(files, "file_id long, csv_text string"), lake.raw_files)

    land_files(1, 2)
    process_available(spark, build_bronze_writer(lake, SUBSCRIBERS))
    assert lake.bronze.read(SUBSCRIBERS.table).count() == 2
    land_files(2, 3)
    restarted_lake = with_empty_catalog(lake)
    process_available(spark, build_bronze_writer(restarted_lake, SUBSCRIBERS))
    bronze_df = restarted_lake.bronze.read(SUBSCRIBERS.table).select(
        "file_id", "customerid"
    )
    assert collect_multiset(bronze_df) == {(1, "A"): 1, (2, "A"): 1, (3, "A"): 1}
