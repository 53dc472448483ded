"""End-to-end CLI tests, from zip ingestion to publishing to a SQL database."""

import uuid

import pytest

from tests.builders import change, make_csv, make_delete_change, delivered, make_zip
from tests.support import values
from tierhouse.cli.commands import SINKS
from tierhouse.cli.main import EXIT_REFUSED, main
from tierhouse.jobs.registry import get_all_jobs
from tierhouse.plans.lakehouse import LAYER_NAMES, Lakehouse
from tierhouse.plans.subscribers import CHANGE_SCHEMA
from tierhouse.sources.jdbc import SqlDatabase
from tierhouse.sources.versions import Versions


def make_database_names():
    return {layer: f"{layer}_{uuid.uuid4().hex}" for layer in LAYER_NAMES}


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that reuses one lakehouse but starts each call with an empty catalog."""

    def run_command(*args):
        database_args = [
            f"--database={layer}={name}"
            for layer, name in make_database_names().items()
        ]
        return main([*args, f"--root={tmp_path}/lake", *database_args])

    return run_command


@pytest.fixture
def archive(tmp_path):
    path = tmp_path / "delivery.zip"
    path.write_bytes(
        make_zip(("a.csv", make_csv(delivered("A"), delivered("B", contract=None))))
    )
    return str(path)


def test_rejected_load_resumes_in_lenient_mode_and_publishes(
    spark, command, archive, capsys
):
    assert command("run", "--archives", archive) == EXIT_REFUSED
    assert command("run", "--resume", "--lenient") == 0
    assert command("preview", "gold", "fact_churn") == 0
    assert "Direct debit" in capsys.readouterr().out

    url = f"jdbc:derby:memory:cli_{uuid.uuid4().hex};create=true"
    spark.conf.set("spark.tierhouse.jdbc.url", url)
    try:
        assert command("publish") == 0
    finally:
        spark.conf.unset("spark.tierhouse.jdbc.url")
    assert SqlDatabase(url).row_count(spark, "fact_churn") == 1


def test_stream_apply_and_merge_update_existing_lakehouse(
    spark, frame, command, archive, tmp_path
):
    def open_lakehouse():
        return Lakehouse.at(spark, f"{tmp_path}/lake", make_database_names())

    frame(
        [change(1, "C", 1), make_delete_change(2, "A", 2)], CHANGE_SCHEMA
    ).write.parquet(f"{tmp_path}/feed")
    assert command("run", "--archives", archive, "--lenient") == command("train") == 0
    for sink in SINKS:
        assert command("stream", sink, f"--changes={tmp_path}/feed") == 0
    assert command("compact", "bronze", "change_log") == 0
    row_counts = {
        name: sink(open_lakehouse()).read().count() for name, sink in SINKS.items()
    }
    assert row_counts == {
        "log": 2,
        "silver": 2,
        "facts": 1,
        "totals": 1,
        "quality": 2,
        "scores": 1,
    }

    assert command("apply", f"--changes={tmp_path}/feed") == 0
    assert values(open_lakehouse().gold.open("fact_churn"), "customerid") == ["C"]
    assert command("merge") == 0
    assert values(open_lakehouse().silver.open("subscribers"), "customerid") == [
        "A",
        "B",
        "C",
    ]
    assert command("run", "--stage", "gold", "--lenient") == 0
    assert values(open_lakehouse().gold.open("fact_churn"), "customerid") == ["A", "C"]


def test_export_does_not_modify_registered_star_schema(
    spark, command, archive, tmp_path
):
    assert command("run", "--archives", archive, "--lenient") == 0
    assert command("export") == command("export", f"--folder=gold={tmp_path}/out") == 0
    for folder, expected_count in {
        "lake/gold": 1,
        "lake/export/gold": 2,
        "out": 2,
    }.items():
        table_path = Versions(spark, f"{tmp_path}/{folder}/fact_churn").current_path()
        assert spark.read.parquet(table_path).count() == expected_count


@pytest.mark.parametrize(
    "arguments",
    [["run"], ["run", "--stage=gold"], ["publish"], ["export", "--folder=tin=/x"]],
)
def test_invalid_arguments_exit_with_usage_error(command, arguments):
    with pytest.raises(SystemExit, match="2"):
        command(*arguments)


def test_jobs_are_listed_and_run_by_name(spark, data_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_jobs())
    assert (
        main(
            [
                "job",
                "preview_rows",
                f"--data-dir={data_dir}",
                f"--output={tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 20
