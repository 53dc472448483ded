"""Tests for incrementally updated tables: merges, the file ledger, event logs and live tables."""

from datetime import date

import pytest

from tests.builders import START_TIME, change, customer, make_delete_change, delivered
from tests.support import (
    Crash,
    collect_multiset,
    crash,
    read_data_files,
    values,
    with_empty_catalog,
)
from tierhouse.operators.quality import QualityGateError
from tierhouse.plans.event_log import EventLog
from tierhouse.plans.file_ledger import FileLedger
from tierhouse.plans.live_table import LiveTable
from tierhouse.plans.merges import apply_changes, merge_extract, quarantine_rejects
from tierhouse.plans.subscribers import (
    CHANGE_SCHEMA,
    CHANGE_FEED,
    RAW_SCHEMA,
    SILVER_SCHEMA,
    SUBSCRIBERS,
    get_valid_changes,
)
from tierhouse.sources import filesystem

TABLE = SUBSCRIBERS.table
FILE_SCHEMA = "file_id long, received_at timestamp_ntz, csv_text string"


def test_merge_extract_is_idempotent(lake, frame):
    lake.silver.save(TABLE, frame([customer(key) for key in "ABC"], SILVER_SCHEMA))
    rows = [
        delivered("A"),
        delivered("B", gender=None),
        delivered("C", tenure=-1),
        delivered("D"),
    ]
    first_df = merge_extract(lake.silver, SUBSCRIBERS, frame(rows, RAW_SCHEMA))
    second_df = merge_extract(lake.silver, SUBSCRIBERS, frame(rows, RAW_SCHEMA))
    expected_actions = {"A": "unchanged", "B": "updated", "C": "kept", "D": "inserted"}
    assert (
        dict(first_df.select("customerid", "merge_action").collect())
        == expected_actions
    )
    assert collect_multiset(second_df.drop("merge_action")) == collect_multiset(
        first_df.drop("merge_action")
    )


def test_merge_leaves_table_unchanged_when_quality_gate_fails(lake, frame):
    rows_before = collect_multiset(
        lake.silver.save(TABLE, frame([customer("A")] * 2, SILVER_SCHEMA))
    )
    with pytest.raises(QualityGateError, match="unique"):
        merge_extract(lake.silver, SUBSCRIBERS, frame([delivered("B")], RAW_SCHEMA))
    assert collect_multiset(lake.silver.read(TABLE)) == rows_before


def test_change_feeds_and_extract_merges_can_be_interleaved(lake, frame):
    lake.silver.save(TABLE, frame([customer("A"), customer("B")], SILVER_SCHEMA))
    changes_df = get_valid_changes(
        frame([make_delete_change(1, "A", 1), change(2, " C ", 1)], CHANGE_SCHEMA)
    )
    first_result = collect_multiset(
        apply_changes(lake.silver, TABLE, changes_df, CHANGE_FEED)
    )
    assert (
        collect_multiset(apply_changes(lake.silver, TABLE, changes_df, CHANGE_FEED))
        == first_result
    )
    merge_extract(lake.silver, SUBSCRIBERS, frame([delivered("D")], RAW_SCHEMA))
    assert values(
        apply_changes(lake.silver, TABLE, changes_df, CHANGE_FEED), "customerid"
    ) == ["B", "C", "D"]


def test_accepted_and_rejected_rows_reconcile_with_extract(lake, frame):
    extract_df = frame(
        [delivered(" A", tenure=" 1.5"), *[delivered(None, tenure="x")] * 2], RAW_SCHEMA
    )
    rejected_df = quarantine_rejects(lake.silver, SUBSCRIBERS, extract_df)
    assert values(rejected_df, "reason") == ["missing_customerid"] * 2
    assert collect_multiset(rejected_df.drop("reason")) + collect_multiset(
        lake.silver.read(f"{TABLE}_accepted")
    ) == collect_multiset(extract_df)


def test_file_ledger_loads_content_exactly_once_despite_crash(lake, frame, monkeypatch):
    first_batch = [(5, START_TIME, "h\na\na"), (6, START_TIME, "h\n")]
    source_files_df = frame(
        [
            *first_batch,
            (1, START_TIME, "h\na\na"),
            (7, START_TIME, "h\nb"),
            (8, START_TIME, "h\nb"),
        ],
        FILE_SCHEMA,
    )
    FileLedger(lake.bronze, "t", ["x"]).append_new(frame(first_batch, FILE_SCHEMA))
    initial_data_files = read_data_files(lake.bronze.folder_of("t"))
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(filesystem, "commit", crash)
        FileLedger(lake.bronze, "t", ["x"]).append_new(source_files_df)

    ledger = FileLedger(with_empty_catalog(lake).bronze, "t", ["x"])
    assert values(ledger.rows(), "x") == ["a", "a"]
    assert collect_multiset(ledger.append_new(source_files_df)) == {
        ("a", 5, 1): 2,
        ("b", 7, 2): 1,
    }
    all_data_files = read_data_files(lake.bronze.folder)
    ledger.append_new(source_files_df)
    assert read_data_files(lake.bronze.folder) == all_data_files
    assert (
        initial_data_files.items() < read_data_files(lake.bronze.folder_of("t")).items()
    )
    assert sorted(collect_multiset(ledger.entries().drop("digest"))) == [
        (1, "repeat", 5),
        (5, "loaded", 5),
        (6, "empty", None),
        (7, "loaded", 7),
        (8, "repeat", 7),
    ]


def _open_daily_log(layer):
    return EventLog(layer, "log", "change_id", "changed_at", "day").open(CHANGE_SCHEMA)


def test_event_log_writes_only_affected_partitions_and_deduplicates(lake, frame):
    _open_daily_log(lake.bronze).append(
        frame([change(1, "A", 0), change(2, "A", 1)], CHANGE_SCHEMA)
    )
    files_before = read_data_files(lake.bronze.folder_of("log"))
    log = _open_daily_log(with_empty_catalog(lake).bronze)
    next_batch_df = frame(
        [change(2, "A", 1), change(3, "B", 1), change(3, "B", 1)], CHANGE_SCHEMA
    )
    assert log.append(next_batch_df) == log.append(next_batch_df) == [date(2024, 1, 2)]
    files_after = read_data_files(lake.bronze.folder_of("log"))
    assert files_before.items() < files_after.items()
    assert [
        path.split("/")[0] for path in files_after.keys() - files_before.keys()
    ] == ["day=2024-01-02"]
    assert values(log.read(), "change_id") == [1, 2, 3]


def test_event_log_rejects_null_timestamps(lake, frame):
    with pytest.raises(ValueError, match="changed_at is null"):
        _open_daily_log(lake.bronze).append(
            frame([change(1, "A", None)], CHANGE_SCHEMA)
        )


@pytest.mark.parametrize("compacting", [False, True])
def test_late_changes_do_not_overwrite_newer_live_table_state(lake, frame, compacting):
    compaction_thresholds = (
        {"compact_share": 0, "compact_bytes": 0} if compacting else {}
    )
    initial_df = frame([("A", 1), ("B", 1), ("C", 1)], "customerid string, tenure int")

    def open_table(layer):
        return LiveTable(layer, "t", CHANGE_FEED, **compaction_thresholds).open(
            initial_df, CHANGE_SCHEMA
        )

    open_table(lake.silver).apply(
        frame(
            [change(5, "A", 9, tenure=9), make_delete_change(6, "B", 9)], CHANGE_SCHEMA
        )
    )
    table = open_table(with_empty_catalog(lake).silver)
    late_changes = [
        change(4, "A", 9, tenure=2),
        change(8, "B", 2),
        change(9, "D", 2, tenure=2),
    ]
    for _ in range(2):
        table.apply(frame(late_changes, CHANGE_SCHEMA))
        assert dict(table.read().collect()) == {"A": 9, "C": 1, "D": 2}
    assert lake.silver.versions("t_base").current() == (4 if compacting else 1)
