"""Pipeline stages. Each reads the previous stage's persisted output, so it can run independently.

A gated stage validates the staged data and raises :class:`QualityGateError` before replacing
anything. A failed quality gate or write therefore leaves the last good data in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.cleanse import cleanse
from tierhouse.operators.quality import QualityGate, enforce_gates, enforce_not_empty
from tierhouse.plans.lakehouse import RAW_FILES_DIR, Lakehouse, LoadSpec
from tierhouse.plans.stars import export_star, read_star, write_dimensions, write_fact
from tierhouse.runtime import materialize, settings
from tierhouse.sources import filesystem
from tierhouse.sources.csv_files import balanced_csv
from tierhouse.sources.definitions import Buckets, TableDefinition
from tierhouse.sources.raw_zone import land_archives
from tierhouse.sources.snapshots import append_snapshot, read_snapshot, replace_snapshot

_MANIFEST = "manifest"


def land(
    lake: Lakehouse, archives: DataFrame, gated: bool = True, accumulate: bool = False
) -> DataFrame:
    """Extract the archives into the raw zone and return the persisted manifest of their members.

    Each batch lands in its own directory and replaces the previous one, regardless of file names.
    ``accumulate`` appends to the previous batch instead. If ``gated``, at least one file must land.
    """

    def validate_manifest(manifest_df: DataFrame) -> DataFrame:
        if gated:
            enforce_not_empty(
                manifest_df.filter(F.col("status") == "landed"), "landing"
            )
        return manifest_df

    lake.raw.create()
    if accumulate:
        new_entries_df = validate_manifest(
            materialize(land_archives(archives, lake.raw_files), "manifest")
        )
        append_snapshot(
            new_entries_df, filesystem.join(lake.landings.current_path(), _MANIFEST)
        )
        return new_entries_df
    with lake.landings.draft() as staging_path:
        entries_df = land_archives(
            archives, filesystem.join(staging_path, RAW_FILES_DIR)
        )
        return validate_manifest(
            replace_snapshot(entries_df, filesystem.join(staging_path, _MANIFEST))
        )


def read_landed_manifest(lake: Lakehouse) -> DataFrame | None:
    """Return the manifest entries for files in the raw zone, or None if no manifest exists."""
    path = filesystem.join(lake.landings.current_path(), _MANIFEST)
    if not filesystem.exists(lake.spark, path):
        return None
    landed_df = read_snapshot(lake.spark, path).filter(F.col("status") == "landed")
    return landed_df.dropDuplicates(["file_path"])


def load_bronze(lake: Lakehouse, spec: LoadSpec, gated: bool = True) -> DataFrame:
    """Load the landed files into the bronze table without transformation."""
    lake.bronze.create()
    with balanced_csv(lake.spark, lake.raw_files, spec.raw_schema) as raw_df:
        if gated:
            enforce_not_empty(raw_df, "raw")
        return lake.bronze.save(
            spec.table, raw_df, check=_build_gate_check(spec.bronze_gate, gated)
        )


def load_silver(lake: Lakehouse, spec: LoadSpec, gated: bool = True) -> DataFrame:
    """Cleanse the bronze table and write it to the silver table, bucketed by key.

    Deduplication shuffles directly into those buckets. This is the pipeline's only full-row
    shuffle, since gold can use a bucketed join between its fact and dimension tables.
    """
    bronze_df = lake.bronze.open(spec.table)
    silver_df = cleanse(bronze_df, spec.cleanse)
    bucket_spec = Buckets.suiting(
        bronze_df, spec.cleanse.key or silver_df.columns, spec.buckets
    )
    definition = TableDefinition(silver_df.schema, buckets=bucket_spec)
    with settings(lake.spark, {"spark.sql.shuffle.partitions": str(bucket_spec.count)}):
        return lake.silver.save(
            spec.table,
            silver_df,
            definition,
            _build_gate_check(spec.silver_gate, gated),
        )


def load_dimensions(lake: Lakehouse, spec: LoadSpec, gated: bool = True) -> None:
    """Run all star schema quality gates in one scan, then write the dimensions (gold step 1)."""
    lake.gold.create()
    silver_df = lake.silver.open(spec.table)
    if gated:
        enforce_gates(silver_df, *spec.star.gates)
    write_dimensions(
        lake.gold,
        silver_df,
        spec.star,
        spec.silver_schema,
        _get_bucket_count(lake, spec),
    )


def load_fact(lake: Lakehouse, spec: LoadSpec, gated: bool = True) -> DataFrame:
    """Write the fact rows whose foreign keys exist in the dimension tables (gold step 2)."""
    silver_df = lake.silver.open(spec.table)
    check = _build_gate_check(spec.star.fact_gate, gated)
    return write_fact(
        lake.gold,
        silver_df,
        spec.star,
        spec.silver_schema,
        _get_bucket_count(lake, spec),
        check,
    )


def load_gold(
    lake: Lakehouse, spec: LoadSpec, gated: bool = True
) -> dict[str, DataFrame]:
    """Load the silver table into a star schema and return its tables, keyed by name.

    If ``gated``, a null foreign key fails the stage. Otherwise the fact table drops that row.
    """
    load_dimensions(lake, spec, gated)
    load_fact(lake, spec, gated)
    return read_star(lake.gold, spec.star)


def load_files_only(lake: Lakehouse, spec: LoadSpec) -> dict[str, DataFrame]:
    """Load landed files to silver and gold paths, skipping bronze, quality gates and the catalog.

    Dimensions keep every attribute combination, and the fact table keeps rows with null keys.
    """
    with balanced_csv(lake.spark, lake.raw_files, spec.raw_schema) as raw_df:
        silver_df = replace_snapshot(
            cleanse(raw_df, spec.cleanse), lake.silver.folder_of(spec.table)
        )
    return export_star(
        silver_df, spec.star.with_combination_dimensions(), lake.gold.folder
    )


def _build_gate_check(
    gate: QualityGate, gated: bool
) -> Callable[[DataFrame], object] | None:
    return (lambda staged_df: enforce_gates(staged_df, gate)) if gated else None


def _get_bucket_count(lake: Lakehouse, spec: LoadSpec) -> int | None:
    """Return the silver table's bucket count, or ``spec.buckets`` if it is not bucketed."""
    bucket_spec = lake.silver.definition(spec.table).buckets
    return bucket_spec.count if bucket_spec else spec.buckets
