"""End-to-end tests for medallion pipeline outputs, quality gates and restarts."""

import io
import zipfile
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.builders import HEADER, make_csv, delivered, write_tables, make_zip
from tests.support import (
    Crash,
    assert_matches_sql,
    collect_multiset,
    crash,
    run_sql,
    values,
    with_empty_catalog,
)
from tierhouse.jobs.ingestion import landing_unzip
from tierhouse.jobs.inputs import ARCHIVES_TABLE, read_input
from tierhouse.jobs.runs import medallion_reload, medallion_restart, medallion_run
from tierhouse.jobs.shared_sql import FACT_SELECT_LIST, RAW_ROWS, cleanse_sql
from tierhouse.plans import stages
from tierhouse.plans.medallion import STAGES, STEPS, MedallionPipeline
from tierhouse.plans.subscribers import STAR, SUBSCRIBERS
from tierhouse.sources.catalog import Layer

VALID_CSV = make_csv(
    delivered("A"), delivered(" A "), delivered("B", paymentmethod="Cash, in store")
)
FUNCTION_BY_STEP = dict(
    zip(
        STEPS,
        ["land", "load_bronze", "load_silver", "load_dimensions", "load_fact"],
        strict=True,
    )
)


@pytest.fixture
def delivery(frame):
    def build_delivery(text, name="subscribers.csv"):
        return frame(
            [(1, make_zip((name, text))), (2, None)],
            "archive_id long, zip_bytes binary",
        )

    return build_delivery


@pytest.fixture(scope="module")
def unzipped_dir(tmp_path_factory, data_dir):
    """Extract the CSV members of valid archives locally and write them to a raw_extracts table."""
    csv_texts = []
    for content in pq.read_table(f"{data_dir}/landing_archives.parquet")[
        "zip_bytes"
    ].to_pylist():
        if not zipfile.is_zipfile(io.BytesIO(content or b"")):
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = set() if archive.testzip() else set(archive.namelist())
        safe_names = (name for name in names if not name.startswith(("/", "../")))
        csv_texts += [
            archive.read(name).decode()
            for name in safe_names
            if name.lower().endswith(".csv")
        ]
    files = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(csv_texts)
    ]
    return write_tables(
        tmp_path_factory.mktemp("unzipped"), {"raw_extracts": files}, data_dir
    )


def test_landed_files_match_archive_members(spark, data_dir, unzipped_dir):
    manifest = landing_unzip(spark, data_dir)
    landed = manifest.filter("status = 'landed'").select("byte_count", "sha256")
    digests_sql = "SELECT strlen(csv_text) AS byte_count, sha256(csv_text) AS sha256 FROM raw_extracts"
    assert_matches_sql(landed, digests_sql, unzipped_dir)


def test_run_reports_stored_row_counts_and_totals(spark, data_dir, unzipped_dir):
    counts_sql = f"""
        SELECT (SELECT count(*) FROM raw_extracts) AS raw,
            (SELECT count(*) FROM ({RAW_ROWS})) AS bronze,
            count(*) AS silver, count(*) AS dim_customer, count(DISTINCT contract) AS dim_contract,
            count(DISTINCT internetservice) AS dim_services,
            count(DISTINCT paymentmethod) AS dim_payment,
            count(*) AS fact_churn, sum(monthlycharges) AS monthly
        FROM ({cleanse_sql(f"({RAW_ROWS})")})"""
    (expected,) = run_sql(counts_sql, unzipped_dir).to_pylist()
    totals = dict.fromkeys(
        ["silver", "fact_churn"], pytest.approx(expected.pop("monthly"))
    )
    assert {
        row.dataset: row[2:] for row in medallion_run(spark, data_dir).collect()
    } == {
        dataset: ("ok", count, totals.get(dataset))
        for dataset, count in expected.items()
    }


def test_restarted_run_writes_complete_fact_table(spark, data_dir, unzipped_dir):
    fact_sql = f"SELECT {FACT_SELECT_LIST} FROM ({cleanse_sql(f'({RAW_ROWS})')})"
    assert_matches_sql(medallion_restart(spark, data_dir), fact_sql, unzipped_dir)


def test_quality_gate_failure_returns_empty_fact_table(spark, awkward_dir, empty_dir):
    assert medallion_restart(spark, awkward_dir).isEmpty()
    assert medallion_restart(spark, empty_dir).columns == list(STAR.fact_columns)


@pytest.mark.parametrize(
    ("name", "text", "failing"),
    [
        ("notes.txt", VALID_CSV, "landing"),
        ("a.csv", HEADER, "bronze"),
        ("a.csv", make_csv(delivered(tenure=-1)), "silver"),
        ("a.csv", make_csv(delivered(contract=None)), "gold"),
    ],
    ids=STAGES,
)
def test_run_stops_at_first_failed_stage(lake, delivery, name, text, failing):
    pipeline = MedallionPipeline(lake, SUBSCRIBERS)
    outcome = pipeline.run(delivery(text, name))
    failed_idx = STAGES.index(failing)
    statuses = dict(
        zip(
            STAGES,
            ["ok"] * failed_idx + ["failed"] + ["skipped"] * (3 - failed_idx),
            strict=True,
        )
    )
    report = pipeline.report(outcome, "monthlycharges").collect()
    assert len(report) == 8
    assert {row.stage: row.status for row in report} == statuses
    assert all((row.stored_count is None) == (row.status != "ok") for row in report)
    assert not any(layer.tables() for layer in list(lake.layers.values())[failed_idx:])


def test_rerun_is_idempotent_and_failed_run_preserves_existing_tables(lake, delivery):
    pipeline = MedallionPipeline(lake, SUBSCRIBERS)
    first_report = collect_multiset(
        pipeline.report(pipeline.run(delivery(VALID_CSV)), "monthlycharges")
    )
    assert (
        collect_multiset(
            pipeline.report(pipeline.run(delivery(VALID_CSV)), "monthlycharges")
        )
        == first_report
    )
    assert (
        pipeline.run(delivery(make_csv(delivered(tenure="n/a")))).failed_stage
        == "silver"
    )
    assert values(lake.silver.read(SUBSCRIBERS.table), "customerid") == ["A", "B"]
    assert values(lake.gold.read(STAR.fact), "customerid") == ["A", "B"]
    assert pipeline.remaining_steps() == ("silver", "dimensions", "fact")


@pytest.mark.parametrize(
    ("accumulate", "files", "tenures"),
    [(False, 1, {"A": 2}), (True, 2, {"A": 1, "GONE": 5})],
)
def test_delivery_overwrites_previous_unless_it_accumulates_or_fails(
    lake, delivery, accumulate, files, tenures
):
    pipeline = MedallionPipeline(lake, SUBSCRIBERS, accumulate=accumulate)
    pipeline.run(
        delivery(make_csv(delivered("A", tenure=1), delivered("GONE")), "jan.csv")
    )
    pipeline.run(delivery(make_csv(delivered("A", tenure=2)), "feb.csv"))
    assert (
        dict(lake.gold.read(STAR.fact).select("customerid", "tenure").collect())
        == tenures
    )
    manifest = collect_multiset(stages.read_landed_manifest(lake))
    raw_dir = lake.raw_files
    assert len(manifest) == files

    assert pipeline.run(delivery(VALID_CSV, "notes.txt")).failed_stage == "landing"
    assert (collect_multiset(stages.read_landed_manifest(lake)), lake.raw_files) == (
        manifest,
        raw_dir,
    )


def test_reload_matches_standalone_run_of_same_delivery(
    spark, lake, data_dir, empty_dir
):
    report = medallion_reload(spark, data_dir).collect()
    metrics_by_run = {
        run: {row.dataset: row[3:] for row in report if row.run_no == run}
        for run in (2, 3)
    }
    recent_archives = read_input(spark, data_dir, ARCHIVES_TABLE).filter(
        "received_at >= '2024-04-01'"
    )
    pipeline = MedallionPipeline(lake, SUBSCRIBERS)
    expected = pipeline.report(
        pipeline.run(recent_archives), "monthlycharges"
    ).collect()
    assert (
        metrics_by_run[2]
        == metrics_by_run[3]
        == {row.dataset: pytest.approx(row[3:]) for row in expected}
    )
    assert [row.status for row in report] == ["ok"] * 16 + ["failed"] + ["skipped"] * 7
    assert values(medallion_reload(spark, empty_dir), "stored_count") == [None] * 24


@pytest.mark.parametrize("done", range(len(STEPS) + 1))
def test_run_resumes_using_only_persisted_state(lake, delivery, monkeypatch, done):
    MedallionPipeline(lake, SUBSCRIBERS).run(delivery(VALID_CSV), STEPS[:done])
    for step in STEPS[:done]:
        monkeypatch.setattr(stages, FUNCTION_BY_STEP[step], crash)
    restarted_lake = with_empty_catalog(lake)
    assert (
        MedallionPipeline(restarted_lake, SUBSCRIBERS)
        .resume(delivery(VALID_CSV))
        .finished
        == STEPS
    )
    assert values(restarted_lake.gold.read(STAR.fact), "customerid") == ["A", "B"]
    assert sum(len(layer.tables()) for layer in restarted_lake.layers.values()) == 7
    assert restarted_lake.gold.properties("dim_contract") == {"primary_key": "contract"}


def test_stale_output_does_not_mark_step_as_finished(lake, delivery, monkeypatch):
    pipeline = MedallionPipeline(lake, SUBSCRIBERS)
    pipeline.run(delivery(VALID_CSV))
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Layer, "point_at", crash)
        pipeline.run(delivery(make_csv(delivered("C"))))
    assert pipeline.finished_steps() == ("landing",)
    pipeline.resume()
    assert values(lake.gold.read(STAR.fact), "customerid") == ["C"]


def test_inferred_schema_produces_same_fact_rows(lake, delivery):
    MedallionPipeline(lake, replace(SUBSCRIBERS, raw_schema=None)).run(
        delivery(VALID_CSV)
    )
    assert lake.bronze.read(SUBSCRIBERS.table).dtypes[:3] == [
        ("customerID", "string"),
        ("gender", "string"),
        ("seniorcitizen", "int"),
    ]
    assert values(lake.gold.read(STAR.fact), "customerid") == ["A", "B"]
