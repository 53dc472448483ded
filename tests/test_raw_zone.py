"""Tests for landing archives and reading CSV files. Corrupt archives and unsafe names are synthetic."""

import csv
import hashlib
import zipfile
from collections import Counter

import pytest

from tests.builders import BYTE_ORDER_MARK, HEADER, START_TIME, write_tables, make_zip
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    read_data_files,
    largest_partition_share,
)
from tierhouse.jobs.ingestion import bronze_ingest, csv_scan
from tierhouse.jobs.ingestion_sql import DELIVERED_ROWS
from tierhouse.jobs.inputs import EXTRACTS_TABLE, read_input
from tierhouse.jobs.streams import stream_bronze_ingest
from tierhouse.operators import extracts
from tierhouse.operators.cleanse import normalize_names
from tierhouse.plans.file_ledger import FileLedger
from tierhouse.plans.subscribers import COLUMNS
from tierhouse.runtime import settings
from tierhouse.sources.csv_files import read_csv
from tierhouse.sources.raw_zone import (
    land_archives,
    land_texts,
    landed_file_id,
    read_archives,
)

FILE_SCHEMA = "file_id long, csv_text string"


@pytest.fixture
def land(frame, tmp_path):
    """Land archives with IDs from 0 and return the manifest keyed by archive ID and member name."""

    def run(*archives):
        archives_df = frame(
            list(enumerate(archives)), "archive_id long, zip_bytes binary"
        )
        manifest = land_archives(archives_df, str(tmp_path / "raw zone é")).collect()
        return {(row.archive_id, row.member_name): row for row in manifest}

    return run


def test_lands_only_csv_members_and_rejects_path_traversal(land, tmp_path):
    expected = {"a.CSV": "landed", "x..y/b.csv": "landed", "notes.txt": "ignored"}
    expected |= dict.fromkeys(
        ["../a.csv", "x/../../a.csv", f"{tmp_path}/a.csv"], "rejected"
    )
    manifest = land(make_zip(("folder/", ""), *[(name, "h\n1") for name in expected]))
    assert {name: row.status for (_, name), row in manifest.items()} == expected
    assert [path.split("/")[0] for path in read_data_files(tmp_path)] == [
        "raw zone é"
    ] * 2


def test_landing_preserves_bytes_and_keeps_last_duplicate_member(land, tmp_path):
    content = b"\xef\xbb\xbfh\r\n\xff\x00" * 400_000
    row = land(make_zip(("a.csv", "old"), ("a.csv", content)))[0, "a.csv"]
    assert read_data_files(tmp_path / "raw zone é") == {row.file_path: content}
    assert (row.byte_count, row.sha256) == (
        len(content),
        hashlib.sha256(content).hexdigest(),
    )


def test_member_names_never_produce_hidden_or_colliding_files(spark, land, tmp_path):
    names = [
        "a.csv",
        "A.csv",
        "a.csv/b.csv",
        "a//b.csv",
        "_a.csv",
        ".csv",
        "k=v/[*]:.csv",
    ]
    names += ["é" * 400 + ".csv", "a.gz.csv"]
    archive = make_zip(*[(name, "h\n1") for name in names])
    land(archive, archive)
    first_run_files = read_data_files(tmp_path)
    land(archive, archive)
    assert read_data_files(tmp_path) == first_run_files
    assert read_csv(spark, str(tmp_path / "raw zone é")).count() == 2 * len(names)


def test_corrupt_archive_lands_no_files(land, tmp_path):
    members = [("a.csv", "fine"), ("b.txt", "payload"), ("b.txt", "other")]
    valid = make_zip(*members, compression=zipfile.ZIP_STORED)
    corrupt = [
        None,
        b"",
        b"no zip",
        valid[:-10],
        valid[20:],
        valid.replace(b"payload", b"payl0ad"),
    ]
    manifest = land(*corrupt, make_zip())
    assert {key: row.status for key, row in manifest.items()} == {
        (archive_id, ""): "unreadable" for archive_id in range(len(corrupt))
    }
    assert not read_data_files(tmp_path)


def test_archive_ids_are_stable_across_runs(spark, tmp_path):
    (tmp_path / "march").mkdir()
    for name in ("a.zip", "march/a.ZIP", "a.txt"):
        (tmp_path / name).write_bytes(make_zip())
    ids = collect_multiset(read_archives(spark, str(tmp_path)).select("archive_id"))
    assert len(ids) == 2
    assert ids == collect_multiset(
        read_archives(spark, str(tmp_path)).select("archive_id")
    )


def test_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Id,Months,Total\nA,007,1.5\nB,, \n")
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [("Id", "string"), ("Months", "int"), ("Total", "string")]
    assert collect_multiset(df) == {("A", 7, "1.5"): 1, ("B", None, " "): 1}


def test_csv_scan_preserves_header_names_and_reads_dirty_columns_as_strings(
    spark, data_dir, empty_dir
):
    scanned_df = csv_scan(spark, data_dir)
    assert scanned_df.columns[0] == "customerID"
    assert_matches_sql(
        normalize_names(scanned_df, lower=True), DELIVERED_ROWS, data_dir
    )
    assert csv_scan(spark, empty_dir).isEmpty()


def test_large_file_is_partitioned_and_parsed_identically_from_folder_and_column(
    spark, frame, tmp_path, as_if_large
):
    lines = [f'{i}," x, y ",extra' if i % 7 else "a,b" for i in range(30_000)]
    files_df = frame(
        [(-5, f"{BYTE_ORDER_MARK}\r\na,b\r\n  \r\n" + "\r\n".join(lines))], FILE_SCHEMA
    )
    column_df = extracts.rows_by_position(files_df, ["a", "b"])
    assert sorted(row.row_no for row in column_df.collect()) == list(range(1, 30_001))
    assert largest_partition_share(column_df) < 0.3

    assert land_texts(files_df, str(tmp_path)) == 1
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        folder_df = read_csv(spark, str(tmp_path), column_df.select("a", "b").schema)
        assert largest_partition_share(folder_df) < 0.3
        assert collect_multiset(folder_df) == collect_multiset(
            column_df.select("a", "b")
        )


def test_all_loaders_parse_tab_only_and_very_wide_lines_as_single_rows(
    spark, lake, tmp_path, data_dir
):
    text = "\n".join(
        ["", " ", HEADER, "A,Male", "\t", "  ", "W,x" + ",y" * 21_000, "B,Female"]
    )
    files = [
        {"file_id": n, "received_at": START_TIME, "csv_text": text + "\n" * n}
        for n in (1, 2)
    ]
    folder = write_tables(tmp_path, {EXTRACTS_TABLE: files}, data_dir)
    ledger = FileLedger(lake.bronze, "t", COLUMNS)
    appended_df = ledger.append_new(read_input(spark, folder, EXTRACTS_TABLE))
    expected = dict.fromkeys(
        [("A", "Male"), ("\t", None), ("W", "x"), ("B", "Female")], 2
    )
    for loaded_df in (
        bronze_ingest(spark, folder),
        stream_bronze_ingest(spark, folder),
        appended_df,
    ):
        assert collect_multiset(loaded_df.select("customerid", "gender")) == expected


def test_landed_file_id_returns_source_file_or_archive_id(spark, frame, land, tmp_path):
    folder = str(tmp_path / "raw zone é")
    land(None, make_zip(("2024-01.csv", "h")))
    land_texts(frame([(-5, "h")], FILE_SCHEMA), folder)
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    assert collect_multiset(lines_df.select(landed_file_id())) == {(1,): 1, (-5,): 1}


def test_csv_scan_infers_types_of_clean_columns(spark, tmp_path, data_dir):
    files = [
        {"file_id": 1, "csv_text": "Id,Months,Total,Paid\nA,007,1.5,true\nB,,2,false"}
    ]
    scanned_df = csv_scan(
        spark, write_tables(tmp_path, {EXTRACTS_TABLE: files}, data_dir)
    )
    assert [dtype for _, dtype in scanned_df.dtypes] == [
        "string",
        "int",
        "double",
        "boolean",
    ]
    assert collect_multiset(scanned_df) == {
        ("A", 7, 1.5, True): 1,
        ("B", None, 2.0, False): 1,
    }


def test_lines_longer_than_read_buffer_are_not_truncated(spark, frame, tmp_path):
    buffer_size = 1 << 15
    long_values = [
        "x" * (multiple * buffer_size + offset)
        for multiple in (1, 2)
        for offset in range(-9, 3)
    ]
    templates = ['"{}, ", b ', "{} ,", 'a,"{}"', "a,{}  ", '{},""', '{}," b,"']
    lines = [template.format(value) for value in long_values for template in templates]
    files_df = frame([(1, "\n".join(["a,b", *lines]))], FILE_SCHEMA)
    land_texts(files_df, str(tmp_path))
    expected = Counter(
        tuple(field or None for field in row) for row in csv.reader(lines)
    )
    assert collect_multiset(read_csv(spark, str(tmp_path))) == expected


def test_line_numbers_are_correct_across_blocks(frame):
    valid_lines = ["1,2"] * extracts.LINES_PER_BLOCK
    files_df = frame(
        [(1, "\n".join(["", "a,b", *valid_lines, "1", "", *valid_lines, "a,b"]))],
        FILE_SCHEMA,
    )
    malformed_df = extracts.malformed_lines(files_df, 2).select("line_no", "problem")
    assert dict(malformed_df.collect()) == {
        len(valid_lines) + 3: "too_few",
        2 * len(valid_lines) + 5: "repeated_header",
    }
