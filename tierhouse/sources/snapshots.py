"""Read and write path-based tables that are not registered in a catalog."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierhouse.sources import filesystem


def write_snapshot(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite all data at ``path`` with ``df``. The format name is case-insensitive."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.format(file_format.lower()).partitionBy(*partition_by).save(path)


def unique_attempt_option() -> tuple[str, str]:
    """Return a write option that stops an append from committing files left by a failed job."""
    return "mapreduce.job.application.attempt.id", str(secrets.randbits(31))


def append_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet directory without modifying existing files."""
    df.write.option(*unique_attempt_option()).mode("append").partitionBy(
        *partition_by
    ).parquet(path)


def read_snapshot(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read the data at ``path``. Pass a schema for formats such as JSON that do not store one."""
    return spark.read.load(path, format=file_format.lower(), schema=schema)


def replace_snapshot(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the data at ``path`` and read it back using the schema of ``df``."""
    write_snapshot(df, path, file_format)
    return read_snapshot(df.sparkSession, path, file_format, df.schema)


def discover_tables(
    spark: SparkSession,
    root: str,
    names: Iterable[str],
    suffixes: Sequence[str] = ("", "_single"),
) -> dict[str, str | None]:
    """Map each table to the first ``<name><suffix>`` directory found under ``root``, or None."""

    def find_table_dir(name: str) -> str | None:
        for suffix in suffixes:
            if filesystem.exists(spark, filesystem.join(root, name + suffix)):
                return name + suffix
        return None

    return {name: find_table_dir(name) for name in names}
