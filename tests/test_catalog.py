"""Test snapshots, catalog tables and table versioning."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import Crash, collect_multiset, crash, values, with_empty_catalog
from tierhouse.plans.inventory import describe_schema, list_tables
from tierhouse.plans.lakehouse import Lakehouse
from tierhouse.sources import filesystem
from tierhouse.sources.catalog import Layer
from tierhouse.sources.definitions import Buckets, SchemaMismatch, TableDefinition
from tierhouse.sources.snapshots import append_snapshot, read_snapshot, replace_snapshot
from tierhouse.sources.versions import Versions


@pytest.mark.parametrize("file_format", ["PARQUET", "orc", "Json"])
def test_snapshot_overwrite_round_trips_schema_and_rows(
    frame, lake, tmp_path, file_format
):
    texts = [None, "", " padded ", 'é\n"\\', "x" * 50_000]
    df = frame(
        [(text, 1, 0.1, None) for text in texts], "z string, n int, x double, b boolean"
    )
    replace_snapshot(df.select("n"), str(tmp_path), file_format)
    snapshot_df = replace_snapshot(df, str(tmp_path), file_format)
    table_df = lake.silver.save(
        "t", df, TableDefinition(df.schema, file_format=file_format)
    )
    assert snapshot_df.dtypes == table_df.dtypes == df.dtypes
    assert (
        collect_multiset(snapshot_df)
        == collect_multiset(table_df)
        == collect_multiset(df)
    )


def test_snapshot_append_ignores_uncommitted_files(spark, tmp_path):
    spark.range(100, 101).write.parquet(
        str(tmp_path / "_temporary/0/task_1_0001_m_000000")
    )
    append_snapshot(spark.range(2), str(tmp_path))
    assert values(read_snapshot(spark, str(tmp_path)), "id") == [0, 1]


def test_recreating_layer_keeps_original_location(spark, tmp_path):
    layer = Layer(spark, "created_once", str(tmp_path / "it's a layer"))
    layer.save("t", spark.range(2))
    Layer(spark, "created_once", str(tmp_path / "elsewhere")).create()
    assert spark.catalog.getDatabase("created_once").locationUri.endswith("layer")
    assert layer.read("t").count() == 2
    assert spark.catalog.currentDatabase() == "default"


def test_save_overwrites_rows_columns_and_properties(spark, lake):
    old_df = spark.range(5)
    new_df = spark.range(2).withColumn("flag", F.lit(True))
    lake.gold.save("t", old_df, TableDefinition(old_df.schema, {"old": "1"})).count()
    saved_df = lake.gold.save("t", new_df, TableDefinition(new_df.schema, {"k": "o'k"}))
    assert collect_multiset(saved_df) == {(0, True): 1, (1, True): 1}
    assert lake.gold.properties("t") == {"k": "o'k"}


def test_declared_schema_sets_column_order_and_comments(frame, lake):
    metadata = {"comment": "it's the key"}
    schema = StructType().add("Id", "string", metadata=metadata).add("n", "integer")
    saved_df = lake.gold.save(
        "t", frame([(1, "A")], "n int, id string"), TableDefinition(schema)
    )
    assert collect_multiset(describe_schema(saved_df)) == {
        (1, "Id", "string"): 1,
        (2, "n", "int"): 1,
    }
    assert saved_df.schema["Id"].metadata["comment"] == "it's the key"


@pytest.mark.parametrize(
    "declared", ["flag string", "flag boolean, more int", "other boolean"]
)
def test_schema_mismatch_is_rejected_before_write(frame, lake, declared):
    lake.gold.save("t", frame([(True,)], "flag boolean"))
    definition = TableDefinition(StructType.fromDDL(declared))
    with pytest.raises(SchemaMismatch):
        lake.gold.save("t", frame([(False,)], "flag boolean"), definition)
    assert values(lake.gold.read("t"), "flag") == [True]


def test_partitioned_table_is_readable_by_name(spark, lake):
    df = spark.range(4).withColumn("half", F.col("id") < 2)
    definition = TableDefinition(df.schema, partition_by=("half",))
    assert collect_multiset(lake.gold.save("t", df, definition)) == collect_multiset(df)
    assert lake.gold.save("t", df.filter("half"), definition).count() == 2


@pytest.mark.parametrize(
    ("write", "expected"), [(Layer.append, [1, 7]), (Layer.swap, [7])]
)
def test_append_and_swap_preserve_bucketing(spark, tmp_path, write, expected):
    layer = Layer(spark, f"bucketed_{write.__name__}", str(tmp_path / "a layer"))
    definition = TableDefinition(
        spark.range(0).schema, {"k": "v"}, buckets=Buckets(("id",), 4)
    )
    layer.save("t", spark.range(9), definition)
    layer.save("t", spark.range(3), definition)
    write(layer, "t", spark.range(5, 9))
    assert values(layer.read("t").filter("id IN (1, 7)"), "id") == expected
    assert layer.definition("t").sql() == definition.sql()
    assert (
        replace(layer, database=f"{layer.database}_2").definition("t").sql()
        == definition.sql()
    )


@pytest.mark.parametrize(
    "buckets", [None, Buckets(("id",), 2)], ids=["plain", "bucketed"]
)
def test_failed_write_leaves_table_readable(spark, lake, buckets):
    definition = TableDefinition(spark.range(0).schema, buckets=buckets)
    lake.gold.save("t", spark.range(5), definition)
    failing_df = spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(SparkRuntimeException):
        lake.gold.save("t", failing_df, definition)
    assert lake.gold.tables() == ["t"]
    assert (
        lake.gold.read("t").count()
        == with_empty_catalog(lake).gold.open("t").count()
        == 5
    )


def test_table_append_ignores_uncommitted_files(spark, lake):
    lake.gold.save("t", spark.range(1))
    stale_task_dir = (
        f"{lake.gold.versions('t').current_path()}/_temporary/0/task_1_0001_m_000000"
    )
    spark.range(100, 101).write.parquet(stale_task_dir)
    lake.gold.append("t", spark.range(1, 2))
    assert values(lake.gold.read("t"), "id") == [0, 1]


def test_current_version_is_resolved_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    versions = Versions(spark, str(tmp_path))
    for _ in range(12):
        with versions.draft():
            pass
    pointer_path = str(tmp_path / "_versions/CURRENT")
    filesystem.write_text(spark, pointer_path, "1")
    assert versions.current() == 12
    filesystem.write_text(spark, pointer_path, "11\n")
    monkeypatch.setattr(filesystem, "folder_numbers", crash)
    assert versions.current() == 12


def test_managed_table_is_never_replaced(spark, lake):
    spark.range(3).write.saveAsTable(lake.gold.create().name_of("t"))
    with pytest.raises(ValueError, match="not an external table"):
        lake.gold.save("t", spark.range(1))
    lake.gold.refresh("t")
    assert lake.gold.read("t").count() == 3


def test_swap_can_read_target_table_and_does_not_affect_existing_readers(spark, lake):
    df = spark.range(2)
    before_df = lake.silver.save(
        "t", df, TableDefinition(df.schema, {"primary_key": "id"})
    )
    lake.silver.swap("t", before_df.select((F.col("id") + 10).alias("id")))
    after_df = lake.silver.swap(
        "t", lake.silver.read("t").select(F.lit("x").alias("new"), "id")
    )
    assert values(before_df, "id") == [0, 1]
    assert collect_multiset(after_df) == {(10, "x"): 1, (11, "x"): 1}
    assert lake.silver.properties("t") == {"primary_key": "id"}
    superseded = lake.silver.versions("t").superseded_paths()
    assert [Path(path).name for path in superseded] == ["v1", "v2"]


def test_failed_swap_leaves_table_unchanged_before_and_after_restart(spark, lake):
    lake.silver.swap("t", spark.range(2))
    with pytest.raises(Crash):
        lake.silver.swap("t", spark.range(9), check=crash)
    assert lake.silver.read("t").count() == 2
    assert with_empty_catalog(lake).silver.open("t").count() == 2


def test_list_tables_excludes_temporary_views(spark, lake):
    lake.create().gold.save("empty", spark.range(0))
    spark.range(1).createOrReplaceTempView("passing_thought")
    listing = collect_multiset(list_tables(lake))
    assert listing.pop(("gold", "empty", 1, 0)) == 1
    assert set(listing) == {
        (layer, "", None, None) for layer in ("raw", "bronze", "silver")
    }


def test_warns_when_database_is_shared_with_another_lakehouse(
    spark, lake, tmp_path, caplog
):
    lake.create().create()
    assert not caplog.text
    databases = {name: layer.database for name, layer in lake.layers.items()}
    Lakehouse.at(spark, str(tmp_path), databases).create()
    assert f"Database {lake.gold.database} was not made for" in caplog.text


def test_unknown_layer_is_rejected(spark):
    with pytest.raises(ValueError, match="platinum"):
        Lakehouse.at(spark, "anywhere", databases={"platinum": "p"})
