"""Helpers for reading file streams, running streaming queries and backfilling them from a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from tierhouse.functions.names import column
from tierhouse.runtime import settings
from tierhouse.sources import filesystem
from tierhouse.sources.csv_files import LINE_OPTIONS, SMALL_FILE_SETTINGS, parse_lines

# Cap the micro-batch size when processing a backlog to limit reprocessing after a failure.
_BATCH_BYTES_PER_CORE = 512 << 20


def _create_stream_reader(spark: SparkSession, path: str) -> DataStreamReader:
    filesystem.make_dirs(spark, path)
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    return _create_stream_reader(spark, path).schema(schema).parquet(path)


def read_csv_stream(
    spark: SparkSession, path: str, schema: StructType, **metadata_cols: Column
) -> DataFrame:
    """Read a directory of CSV files as a stream, prepending any file metadata columns."""
    text_df = _create_stream_reader(spark, path).options(**LINE_OPTIONS).text(path)
    return parse_lines(text_df, schema, **metadata_cols)


def build_foreach_batch_writer(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Build a stream writer that calls ``process_batch`` on each micro-batch.

    The callback must be idempotent because a restart may replay a batch.
    """
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.foreachBatch(lambda batch_df, _batch_id: process_batch(batch_df))


def run(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a query from its checkpoint until it terminates, with the session tuned for small files.

    By default, Spark launches one listing task per file in a batch, which for small files takes far
    longer than reading them.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    with settings(spark, SMALL_FILE_SETTINGS | listing_settings):
        writer.start().awaitTermination()


def process_available(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a query from its checkpoint until all available data has been processed."""
    run(spark, writer.trigger(availableNow=True))


def backfill_stream(
    df: DataFrame,
    arrival_col: str,
    write_to_source: Callable[[DataFrame], object],
    writer: DataStreamWriter,
    num_intervals: int = 3,
) -> None:
    """Backfill a stream by replaying all rows of ``df`` in their original arrival order.

    The time range of ``arrival_col`` is split into equal intervals. For each interval,
    ``write_to_source`` writes its rows to the stream's source, then the query resumes, processes
    them and stops.
    """
    arrival_ts = F.unix_seconds(column(arrival_col).cast("timestamp"))
    ((min_ts, max_ts),) = df.agg(
        F.zeroifnull(F.min(arrival_ts)), F.zeroifnull(F.max(arrival_ts))
    ).collect()
    interval_index = F.zeroifnull(
        F.floor((arrival_ts - min_ts) * num_intervals / (max_ts - min_ts + 1))
    )
    for i in range(num_intervals):
        write_to_source(df.filter(interval_index == i))
        process_available(df.sparkSession, writer)
