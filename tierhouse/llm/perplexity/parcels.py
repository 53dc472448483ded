"""Pack many integer rows into one compressed Spark row, a message, for shuffling and storage.

A text has about as many n-grams as words, so one Spark row per n-gram takes several times its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame

from tierhouse.llm.common.arrays import mix64, run_offsets
from tierhouse.llm.common.batches import Batches, Columns, map_batches

MESSAGE_SCHEMA = "shard int, kind int, sender int, content array<binary>"

# Sentinel for values that need more than 16 bits. Those are stored separately at full width.
_UINT16_MAX = 0xFFFF


class ShardMessage(NamedTuple):
    """Compressed integer columns for one ``shard``. ``kind`` identifies the payload type."""

    shard: int
    kind: int
    sender: int
    content: list[bytes]

    @classmethod
    def of(
        cls, shard: int, kind: int, columns: Iterable[np.ndarray], sender: int = 0
    ) -> ShardMessage:
        """Losslessly compress columns of arbitrary lengths. Small values compress best."""
        compress = zstandard.ZstdCompressor(1).compress
        content = []
        for column in columns:
            values = np.asarray(column, "<i8")
            codes = np.minimum(values.view("<u8"), _UINT16_MAX).astype("<u2")
            low_bytes, high_bytes = codes.astype(np.uint8), (codes >> 8).astype(
                np.uint8
            )
            content += [
                compress(part.tobytes())
                for part in (low_bytes, high_bytes, values[codes == _UINT16_MAX])
            ]
        return cls(shard, kind, sender, content)

    def columns(self) -> list[np.ndarray]:
        """Decompress and return the original columns."""
        decompress = zstandard.ZstdDecompressor().decompress
        columns = []
        for low_bytes, high_bytes, overflow in batched(
            map(decompress, self.content), 3
        ):
            codes = np.frombuffer(high_bytes, np.uint8).astype(np.uint16) << 8
            codes |= np.frombuffer(low_bytes, np.uint8)
            values = codes.astype(np.int64)
            values[np.flatnonzero(codes == _UINT16_MAX)] = np.frombuffer(
                overflow, "<i8"
            )
            columns.append(values)
        return columns


def messages_to_batch(messages: Iterable[ShardMessage]) -> Columns:
    """Convert messages to a columnar batch matching ``MESSAGE_SCHEMA``."""
    rows = list(messages)
    return {name: [getattr(row, name) for row in rows] for name in ShardMessage._fields}


def iter_messages(batches: Batches) -> Iterator[ShardMessage]:
    """Yield one message per row from batches matching ``MESSAGE_SCHEMA``."""
    for batch in batches:
        for row in zip(*batch.select(ShardMessage._fields).columns, strict=True):
            yield ShardMessage(*(value.as_py() for value in row))


def map_shards(
    messages_df: DataFrame,
    num_partitions: int,
    func: Callable[[int, Iterator[ShardMessage]], Iterable[Columns]],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each shard's id and its messages, sorted by kind and sender."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for shard, messages in groupby(iter_messages(batches), attrgetter("shard")):
            yield from func(shard, messages)

    partitioned_df = messages_df.repartitionById(num_partitions, "shard")
    return map_batches(
        partitioned_df.sortWithinPartitions("shard", "kind", "sender"),
        process_partition,
        schema,
    )


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Hash-partition keys evenly across shards."""
    return ((mix64(keys) >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def split(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id with its row indices, in ascending order."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    for start, end in pairwise(run_offsets(shard_ids[order])):
        yield int(shard_ids[order[start]]), order[start:end]


def concat_tables(tables: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate one or more tables row-wise and return the combined columns."""
    return [np.concatenate(chunks) for chunks in zip(*tables, strict=True)]


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's group id, numbered by first appearance, and one row index per group."""
    group_ids, unique_keys = pd.factorize(keys)
    unique_rows = np.empty(len(unique_keys), np.int64)
    unique_rows[group_ids] = np.arange(len(keys))
    return group_ids, unique_rows


def group_sums(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the exact integer sum of each group."""
    sums = np.zeros(group_ids.max(initial=-1) + 1, np.int64)
    np.add.at(sums, group_ids, np.asarray(values, np.int64))
    return sums
