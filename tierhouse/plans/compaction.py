"""Compact the small files that frequent loads create in a partitioned table."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.logic import all_of
from tierhouse.functions.names import column, columns
from tierhouse.runtime import collect_bounded, run_concurrently
from tierhouse.sources.catalog import Layer
from tierhouse.sources.definitions import TableDefinition
from tierhouse.sources.versions import Versions


def compact(
    layer: Layer,
    table: str,
    *measures: Column,
    target_bytes: int = 128 << 20,
    max_partitions: int = 100_000,
) -> DataFrame:
    """Compact each partition that has more files than its size requires, without a shuffle.

    Each partition is written to a new version inside its directory, and the table switches to that
    version only after the row count is verified. A failure cannot lose or duplicate rows, and a
    rerun completes the work. Old files stay on disk for in-flight queries. After compaction, read
    and append by table name rather than by path, since the directory contains both versions.

    Returns one row per partition with the partition columns, ``files_before`` and ``bytes_before``,
    plus ``files_after``, ``row_count`` and ``measures`` computed by rereading the catalog table.

    Args:
        measures: Additional aggregates to compute for each partition.
        target_bytes: The target file size in bytes.
        max_partitions: The maximum number of partitions. Exceeding it raises an error.
    """
    definition = layer.definition(table)
    if not definition.partition_by or definition.buckets:
        raise ValueError(f"{layer.name_of(table)} must have partitions and no buckets")
    layer.refresh(table)
    partition_key = F.struct(*columns(definition.partition_by)).alias("_partition")
    stats_df = _partition_stats(layer.read(table), partition_key)
    collected_stats = collect_bounded(stats_df, max_partitions, "partitions")

    def compact_partition(stats: dict) -> None:
        num_files = -(-stats["bytes_before"] // target_bytes)
        if stats["files_before"] > num_files:
            _rewrite_partition(layer, table, definition, stats, num_files)

    run_concurrently(layer.spark, compact_partition, collected_stats.to_pylist())

    files_after = F.count_distinct("_metadata.file_path").alias("files_after")
    agg_exprs = [files_after, F.count("*").alias("row_count"), *measures]
    after_df = layer.read(table).groupBy(partition_key).agg(*agg_exprs)
    before_df = layer.spark.createDataFrame(collected_stats, stats_df.schema).drop(
        "rows", "any_file"
    )
    return after_df.join(F.broadcast(before_df), "_partition").select(
        "_partition.*", "files_before", "bytes_before", *columns(after_df.columns[1:])
    )


def _partition_stats(df: DataFrame, partition_key: Column) -> DataFrame:
    """Return file, byte and row counts per partition without reading any data columns."""
    files_df = df.groupBy(
        partition_key, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return files_df.groupBy("_partition").agg(
        F.count("*").alias("files_before"),
        F.sum("file_size").alias("bytes_before"),
        F.sum("count").alias("rows"),
        F.min("file_path").alias("any_file"),
    )


def _rewrite_partition(
    layer: Layer, table: str, definition: TableDefinition, stats: dict, num_files: int
) -> None:
    partition_spec = stats["_partition"]
    file_format = definition.file_format.lower()
    predicate = all_of(
        [
            column(name).eqNullSafe(F.lit(value))
            for name, value in partition_spec.items()
        ]
    )
    partition_df = layer.read(table).filter(predicate).drop(*partition_spec)
    versions = Versions.holding(layer.spark, unquote(stats["any_file"]))
    with versions.draft() as staging_dir:
        partition_df.coalesce(num_files).write.save(staging_dir, file_format)
        written_count = layer.spark.read.load(
            staging_dir, file_format, partition_df.schema
        ).count()
        if written_count != stats["rows"]:
            raise RuntimeError(
                f"Wrote {written_count} rows for {partition_spec}, which has {stats['rows']}"
            )
    layer.switch_partition(table, versions, len(partition_spec))
