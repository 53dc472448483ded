"""Shared test helpers."""

from __future__ import annotations

import os
import re
import threading
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.plans.lakehouse import Lakehouse


def shared_data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns are compared with a tolerance because summation order can differ.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(f"{field.name} differs:\n{actual_row}\n{expected_row}")


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the result of a DuckDB query over ``data_dir``."""
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def collect_multiset(df: DataFrame) -> Counter:
    """Collect the DataFrame into a Counter of row tuples."""
    return Counter(tuple(row) for row in df.collect())


def values(df: DataFrame, column: str) -> list:
    """Return a column's values, sorted with nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def read_data_files(directory: Path | str) -> dict[str, bytes]:
    """Return file contents keyed by relative path, excluding marker and checksum files."""
    paths = (
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )
    return {str(path.relative_to(directory)): path.read_bytes() for path in paths}


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(plan: str) -> int:
    """Count the shuffle exchanges in a physical plan."""
    return len(re.findall(r"\bExchange ", plan))


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return its total uncompressed shuffle size in bytes."""

    def sum_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_bytes(node.plan())
        size = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return size + sum(
            sum_bytes(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def with_empty_catalog(lake: Lakehouse) -> Lakehouse:
    """Reopen the lakehouse under new database names to mimic a new session with no metastore."""
    databases = {name: f"{layer.database}_again" for name, layer in lake.layers.items()}
    return Lakehouse.at(lake.spark, lake.root, databases)


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate worker loss during each job, forcing Spark to recompute its shuffle output.

    Yields the IDs of stages observed being retried. A very short job may finish before the
    failure is injected.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    disrupted_jobs = set()
    retried_stages = set()
    stop_event = threading.Event()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.01):
            stages = [
                *filter(None, map(tracker.getStageInfo, tracker.getActiveStageIds()))
            ]
            retried_stages.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )
            has_completed_tasks = any(stage.numCompletedTasks for stage in stages)
            if has_completed_tasks and (
                jobs := set(tracker.getActiveJobsIds()) - disrupted_jobs
            ):
                disrupted_jobs.update(jobs)
                context.dagScheduler().workerRemoved(
                    "worker", host, "made up for the test"
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield retried_stages
        finally:
            stop_event.set()
        future.result()


class Crash(Exception):
    """Raised to simulate a process crash."""


def crash(*_args, **_kwargs):
    """Raise ``Crash``. Substitute this for a function to abort a load at that call."""
    raise Crash
