"""Spark runtime utilities: shared scratch storage, concurrent actions and driver-side data."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_MAX_CONCURRENT_ACTIONS = 8


class TooManyRowsError(ValueError):
    """Raised when a result that must fit in a single process exceeds its row limit."""


def is_local_master(spark: SparkSession) -> bool:
    """Return True for a ``local`` master, where tasks share the driver's process and disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: based on file sizes, or very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """True if the rows' size is known to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new path in the shared folder that ``spark.checkpoint.dir`` names.

    Where the setting is missing, a local session gets a temporary folder and a cluster an error.
    The session itself is left as it is.
    """
    base_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_master(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        base_dir = _create_temp_dir()
    return f"{base_dir.rstrip('/')}/tierhouse/{purpose}-{uuid.uuid4().hex}"


@cache
def _create_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tierhouse-")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back, so it is computed once.

    The copy survives executor loss and gives Spark size statistics for join planning.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame and unpersist it on exit. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle.

    Threads inherit the caller's job group and scheduler pool. Results are returned in input order.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect the DataFrame as an Arrow table; raise instead of truncating above ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooManyRowsError(f"More than {max_rows:,} {description}")
    return table


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    column_values = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(column_values), struct_type)
