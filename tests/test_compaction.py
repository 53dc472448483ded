"""Tests that compaction rewrites files but preserves rows across failures and later loads."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from tests.support import (
    Crash,
    collect_multiset,
    crash,
    read_data_files,
    with_empty_catalog,
)
from tierhouse.plans.compaction import compact
from tierhouse.plans.event_log import EventLog
from tierhouse.sources import filesystem
from tierhouse.sources.catalog import Layer
from tierhouse.sources.definitions import TableDefinition

SALES_SCHEMA = "amount int, shop string, year int"
FRAGMENTED_PARTITIONS = [(None, 2024), ("a b/c=50%'", 2024), ("north", None)]


@pytest.fixture
def layer(lake, frame):
    """Return a layer whose sales table has three files per fragmented partition, one in another."""
    definition = TableDefinition(
        StructType.fromDDL(SALES_SCHEMA), partition_by=("shop", "year")
    )
    lake.bronze.save("sales", frame([(1, "south", 2024)], SALES_SCHEMA), definition)
    for amount in (5, 5, None):
        lake.bronze.append(
            "sales",
            frame(
                [(amount, *partition) for partition in FRAGMENTED_PARTITIONS],
                SALES_SCHEMA,
            ),
        )
    return lake.bronze


def list_sales_files(layer):
    return set(layer.read("sales").inputFiles())


def test_compact_rewrites_only_fragmented_partitions_and_is_idempotent(lake, layer):
    rows_before = collect_multiset(layer.read("sales"))
    files_before = list_sales_files(layer)
    files_on_disk = read_data_files(layer.folder_of("sales"))
    report_df = compact(layer, "sales").drop("bytes_before")
    expected = [
        ("south", 2024, 1, 1, 1),
        *[(*partition, 3, 1, 3) for partition in FRAGMENTED_PARTITIONS],
    ]
    assert collect_multiset(report_df) == dict.fromkeys(expected, 1)
    files_after = list_sales_files(layer)
    assert (len(files_after), len(files_after & files_before)) == (4, 1)
    assert files_on_disk.items() <= read_data_files(layer.folder_of("sales")).items()

    reopened_layer = with_empty_catalog(lake).bronze
    compact(reopened_layer, "sales")
    assert list_sales_files(reopened_layer) == files_after
    assert (
        collect_multiset(reopened_layer.read("sales"))
        == collect_multiset(layer.read("sales"))
        == rows_before
    )


def test_compact_skips_files_that_meet_target_size(layer):
    files_before = list_sales_files(layer)
    compact(layer, "sales", target_bytes=100)
    assert list_sales_files(layer) == files_before


@pytest.mark.parametrize("step", [(filesystem, "commit"), (Layer, "switch_partition")])
def test_failed_compaction_does_not_lose_or_duplicate_rows(
    lake, layer, monkeypatch, step
):
    rows_before = collect_multiset(layer.read("sales"))
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(*step, crash)
        compact(layer, "sales")
    assert (
        collect_multiset(layer.read("sales"))
        == collect_multiset(with_empty_catalog(lake).bronze.open("sales"))
        == rows_before
    )
    compact(layer, "sales")
    assert (collect_multiset(layer.read("sales")), len(list_sales_files(layer))) == (
        rows_before,
        4,
    )


def test_compact_aborts_on_row_count_mismatch(spark, layer, monkeypatch):
    files_before = list_sales_files(layer)
    monkeypatch.setattr(type(spark.range(1)), "coalesce", lambda df, _: df.limit(2))
    with pytest.raises(RuntimeError, match="Wrote 2 rows"):
        compact(layer, "sales")
    assert list_sales_files(layer) == files_before


def test_event_log_appends_and_deduplicates_after_compaction(lake, frame):
    schema = StructType.fromDDL("id long, at date")
    day = date(2024, 3, 1)

    def open_log(layer):
        return EventLog(layer, "events", "id", "at").open(schema)

    log = open_log(lake.bronze)
    for event_ids in ([1, 2], [2, 3], [1, 4]):
        log.append(frame([(event_id, day) for event_id in event_ids], schema))
        compact(lake.bronze, "events")
    reopened_layer = with_empty_catalog(lake).bronze
    assert reopened_layer.open("events").count() == 4
    log = open_log(reopened_layer)
    log.append(frame([(4, day), (5, day)], schema))
    assert collect_multiset(log.read().select("id")) == {
        (event_id,): 1 for event_id in range(1, 6)
    }
    assert len(log.read().inputFiles()) == 2


def test_compact_rejects_unpartitioned_table(lake, frame):
    lake.bronze.save("sales", frame([], SALES_SCHEMA))
    with pytest.raises(ValueError, match="must have partitions"):
        compact(lake.bronze, "sales")
