"""Land source data as CSV files in the raw zone. Executors write the files in parallel."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierhouse.sources import filesystem, raw_tasks

# Pickle the task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(raw_tasks)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the zip files under ``path`` into the schema expected by :func:`land_archives`.

    Each archive ID is a hash of the file path, so it is stable across runs.
    """
    reader = spark.read.format("binaryFile")
    files_df = reader.load(
        path, pathGlobFilter="*.[zZ][iI][pP]", recursiveFileLookup=True
    )
    return files_df.select(
        F.xxhash64("path").alias("archive_id"),
        F.col("path").alias("archive_name"),
        F.col("content").alias("zip_bytes"),
    )


def land_archives(archives_df: DataFrame, landing_dir: str) -> DataFrame:
    """Extract ``(archive_id, zip_bytes)`` rows into ``landing_dir`` and return a member manifest.

    Each member's status is ``landed`` (a CSV file, written byte for byte), ``ignored`` (any other
    file) or ``rejected`` (its path points outside the archive). A corrupt archive produces no files
    and a single ``unreadable`` row. Members are streamed, so they do not need to fit in memory.
    Files are written as a side effect of evaluating the manifest, so write it out exactly once.
    """
    land_fn = partial(
        raw_tasks.land_archive_batches,
        _prepare_landing_dir(archives_df.sparkSession, landing_dir),
    )
    input_df = _ensure_min_partitions(
        archives_df.select("archive_id", "zip_bytes"), "archive_id"
    )
    return input_df.mapInArrow(land_fn, from_arrow_schema(raw_tasks.MANIFEST_SCHEMA))


def land_texts(extracts_df: DataFrame, landing_dir: str) -> int:
    """Write each non-empty ``(file_id, csv_text)`` row to a file and return the file count."""
    land_fn = partial(
        raw_tasks.land_text_batches,
        _prepare_landing_dir(extracts_df.sparkSession, landing_dir),
    )
    csv_text = F.col("csv_text")
    files_df = extracts_df.where(csv_text != "").select(
        "file_id", csv_text.cast("binary")
    )
    return (
        files_df.mapInArrow(land_fn, "files bigint").agg(F.sum("files")).first()[0] or 0
    )


def landed_file_id() -> Column:
    """Extract each row's source file or archive ID from the name of its landed file."""
    return F.regexp_extract("_metadata.file_name", r"^(-?\d+)[.-]", 1).try_cast(
        "bigint"
    )


def _prepare_landing_dir(spark: SparkSession, landing_dir: str) -> str:
    filesystem.make_dirs(spark, landing_dir)
    return filesystem.qualify_path(spark, landing_dir)


def _ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` only if ``df`` has fewer partitions than the cluster has cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )
