"""Load CSV files into the bronze layer as they land."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter

from tierhouse.plans.lakehouse import Lakehouse, LoadSpec
from tierhouse.sources.definitions import TableDefinition
from tierhouse.sources.raw_zone import landed_file_id
from tierhouse.streaming.feeds import read_csv_stream


def build_bronze_writer(lake: Lakehouse, spec: LoadSpec) -> DataStreamWriter:
    """Build a stream writer that appends raw zone rows, with their file ID, to the bronze table.

    The checkpoint tracks input files and the sink's metadata log tracks output files, so each file
    is loaded exactly once across failures and restarts. A session that has already read the table
    must call ``Layer.refresh`` to see later batches. The stream only monitors the current landing
    directory, so land additional archives with ``accumulate``.
    """
    if spec.raw_schema is None:
        raise ValueError("A stream needs a declared schema")
    stream_df = read_csv_stream(
        lake.spark, lake.raw_files, spec.raw_schema, file_id=landed_file_id()
    )
    table_dir = lake.bronze.folder_of(spec.table)
    lake.bronze.register(spec.table, table_dir, TableDefinition(stream_df.schema))
    checkpoint_dir = lake.checkpoint_of(f"bronze_{spec.table}")
    return stream_df.writeStream.format("parquet").options(
        path=table_dir, checkpointLocation=checkpoint_dir
    )
