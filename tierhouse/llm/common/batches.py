"""Run NumPy code over a DataFrame, in Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.llm.common.arrays import run_offsets

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

# Small enough for the arrays derived from a slice to stay in the processor's cache.
SLICE_BYTES = 1 << 19
# What a row counts for beyond its text, which bounds the rows in a slice of short texts.
_ROW_OVERHEAD_BYTES = 128


def sanitized_text() -> Column:
    """The ``text`` column with null as the empty text and malformed UTF-8 as U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def document_id() -> Column:
    """The ``doc_id`` column as a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def slice_text_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, into slices of at most ``max_bytes`` of text plus one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        for start, end in pairwise(run_offsets(np.cumsum(sizes) // max_bytes)):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Return free memory to the system. A worker outlives its task, and would hold on to it."""
    pa.default_memory_pool().release_unused()
    # NumPy's arrays lie on the C library's heap, which Arrow's call leaves as it is.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def map_batches(
    df: DataFrame, task: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``task`` to the batches of each partition. It yields columns by name."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in task(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        release_memory()

    return df.mapInArrow(run, struct)


def map_texts(
    df: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to slices of whole rows with a non-null ``text``."""
    return map_batches(
        df, lambda batches: map(work, slice_text_batches(batches)), schema
    )


def map_groups(
    df: DataFrame, key: str, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to the rows of each integer ``key``. The caller bounds a group's size.

    Unlike ``applyInArrow``, this hands many small groups to Python in one batch.
    """
    in_order = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        in_order, lambda batches: map(work, _iter_groups(batches, key)), schema
    )


def split_batches_by_key(
    batches: Batches, key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut batches wherever the integer ``key`` changes, and give each part with its key."""
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(run_offsets(keys)):
            yield int(keys[start]), batch.slice(start, end - start)


def _iter_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    for _, runs in groupby(split_batches_by_key(batches, key), itemgetter(0)):
        yield pa.concat_batches([rows for _, rows in runs])
