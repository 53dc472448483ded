"""Count the n-grams of trusted text in two shuffles: first by suffix, then by context.

Each token pair is owned by one shard, and a single token is encoded as the pair ``(NONE, token)``.
Trigrams are partitioned by their last two tokens. Both shuffles carry pre-aggregated sums, so a
frequent word or context does not cause skew. The message kinds and their columns are:

* ``GRAMS``: per bigram, its two tokens, the last token's shape and its number of trigrams; then per
  trigram, in bigram order, its first token and its count.
* ``CONTEXTS``: per pair owned by the shard, its two tokens, five sums and a shape. Four sums are
  the :func:`count_frequency_buckets` output for the n-grams that extend it. The fifth is a single
  token's unigram count, and the shape belongs to that token.
* ``SUMS``: those five sums for the pairs that a shard's n-grams need from the ``sender``.
* ``SUMMARY``: summary statistics per shard.
* ``COMMON``: the ``CONTEXTS`` rows of the single tokens that have short ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.common.arrays import lengths_to_offsets
from tierhouse.llm.common.batches import (
    Batches,
    Columns,
    map_batches,
    slice_text_batches,
)
from tierhouse.llm.common.tables import materialize_and_free_shuffle
from tierhouse.llm.perplexity.parcels import (
    MESSAGE_SCHEMA,
    ShardMessage,
    messages_to_batch,
    group_sums,
    factorize_keys,
    map_shards,
    iter_messages,
    assign_shards,
    split,
    concat_tables,
)
from tierhouse.llm.perplexity.vocabulary import (
    ECHO,
    NONE,
    SHAPES,
    SLICES_PER_BLOCK,
    START,
    Vocabulary,
    ngram_keys,
    is_short_id,
)

GRAMS, SUMS, CONTEXTS, SUMMARY, COMMON = range(5)

# A shard merges its partial counts whenever its newly buffered rows exceed this limit.
_MAX_BUFFERED_ROWS = 1_000_000


def count_ngrams(texts_df: DataFrame, vocabulary: Vocabulary, shards: int) -> DataFrame:
    """Return each shard's ``GRAMS`` and a ``SUMMARY`` of its bigram and trigram count-of-counts."""
    partial_counts_df = map_batches(
        texts_df, partial(_partial_counts, vocabulary, shards), MESSAGE_SCHEMA
    )
    return materialize_and_free_shuffle(
        map_shards(partial_counts_df, shards, _merge_partial_counts), "grams"
    )


def sum_contexts(ngrams_df: DataFrame, shards: int, due: range) -> DataFrame:
    """Aggregate ``CONTEXTS`` for the shards in ``due``, plus the ``SUMS`` others need from them.

    Each ``SUMMARY`` holds a shard's unigram count-of-counts and its number of unigrams per shape.
    """
    counts_df = ngrams_df.filter(F.col("kind") == GRAMS)
    partial_sums_df = map_batches(
        counts_df, partial(_partial_sums, shards, due), MESSAGE_SCHEMA
    )
    return materialize_and_free_shuffle(
        map_shards(partial_sums_df, len(due), _merge_partial_sums), "contexts"
    )


def required_contexts(
    ngrams: Sequence[np.ndarray],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each trigram's context, each bigram's context and each bigram's last token."""
    middle, last, _, continuation_counts, first, _ = ngrams
    padding = np.full(len(last), NONE)
    return [
        (first, np.repeat(middle, continuation_counts)),
        (padding, middle),
        (padding, last),
    ]


def count_frequency_buckets(
    group_ids: np.ndarray, counts: np.ndarray, num_groups: int
) -> np.ndarray:
    """Bucket each group's counts into an array of shape ``(4, num_groups)``.

    The first three rows hold how many counts are 1, 2 and 3+. The fourth sums their excess over 3.
    """
    buckets = np.bincount(
        (np.minimum(counts, 3) - 1) * num_groups + group_ids, minlength=4 * num_groups
    )
    excess_rows = np.flatnonzero(counts > 3)
    np.add.at(buckets, 3 * num_groups + group_ids[excess_rows], counts[excess_rows] - 3)
    return buckets.reshape(4, num_groups)


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return how many counts are 1, 2, 3, 4 and 5+, followed by the sum of all counts."""
    return np.append(np.bincount(np.minimum(counts, 5), minlength=6)[1:], counts.sum())


def _merge_trigram_counts(tables: list[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Aggregate rows of three tokens, a shape and a count by trigram. Clears ``tables``."""
    *columns, counts = concat_tables(tables)
    tables.clear()
    group_ids, unique_rows = factorize_keys(ngram_keys(*columns[:3]))
    return [*(column[unique_rows] for column in columns), group_sums(group_ids, counts)]


def _partial_counts(
    vocabulary: Vocabulary, shards: int, batches: Batches
) -> Iterator[Columns]:
    def extract_trigrams(batch: pa.RecordBatch) -> list[np.ndarray]:
        ids, shapes, _ = vocabulary.grams(batch["text"])
        valid_rows = np.flatnonzero((ids[-1] != START) & (ids[-1] != ECHO))
        return [
            *(column[valid_rows] for column in (*ids, shapes)),
            np.ones(len(valid_rows), np.uint8),
        ]

    for block in batched(slice_text_batches(batches), SLICES_PER_BLOCK):
        table = _merge_trigram_counts([extract_trigrams(batch) for batch in block])
        yield messages_to_batch(
            ShardMessage.of(shard, GRAMS, (column[rows] for column in table))
            for shard, rows in split(assign_shards(ngram_keys(*table[1:3]), shards))
        )


def _merge_partial_counts(
    shard: int, parts: Iterator[ShardMessage]
) -> Iterator[Columns]:
    tables, num_buffered = [], 0
    for part in parts:
        if num_buffered > _MAX_BUFFERED_ROWS:
            tables = [_merge_trigram_counts(tables)]
            num_buffered = 0
        tables.append(part.columns())
        num_buffered += len(tables[-1][0])
    table = _merge_trigram_counts(tables)
    # Sort by middle token, since runs of equal values compress well.
    order = np.argsort(factorize_keys(table[1])[0] << 32 | factorize_keys(table[2])[0])
    first, middle, last, shapes, counts = (
        table.pop(0)[order] for _ in range(len(table))
    )
    bigram_groups, unique_rows = factorize_keys(ngram_keys(middle, last))
    continuation_counts = np.bincount(bigram_groups)
    ngrams = [
        middle[unique_rows],
        last[unique_rows],
        shapes[unique_rows],
        continuation_counts,
        first,
        counts,
    ]
    histograms = [_count_of_counts(continuation_counts), _count_of_counts(counts)]
    yield messages_to_batch(
        [
            ShardMessage.of(shard, GRAMS, ngrams),
            ShardMessage.of(shard, SUMMARY, histograms),
        ]
    )


def _partial_sums(shards: int, due: range, batches: Batches) -> Iterator[Columns]:
    for message in iter_messages(batches):
        yield messages_to_batch(_context_contributions(message, shards, due))


def _context_contributions(
    message: ShardMessage, shards: int, due: range
) -> Iterator[ShardMessage]:
    """Yield partial ``CONTEXTS`` sums from one shard's n-grams for the shards in ``due``."""
    _, _, shapes, continuation_counts, _, counts = ngrams = message.columns()
    pairs, values = [], []
    for (left, right), value in zip(
        required_contexts(ngrams), (counts, continuation_counts, shapes), strict=True
    ):
        owner_shards = assign_shards(ngram_keys(left, right), shards)
        rows = np.flatnonzero((owner_shards >= due.start) & (owner_shards < due.stop))
        pairs.append((left[rows], right[rows], owner_shards[rows]))
        values.append(value[rows])

    (left, right, owner_shards), (counts, continuation_counts, shapes) = (
        concat_tables(pairs),
        values,
    )
    group_ids, unique_rows = factorize_keys(ngram_keys(left, right))
    trigram_groups, bigram_groups, unigram_groups = np.split(
        group_ids, [len(counts), len(counts) + len(continuation_counts)]
    )
    num_groups = len(unique_rows)
    group_shapes = np.zeros(num_groups, np.int64)
    group_shapes[unigram_groups] = shapes
    buckets = count_frequency_buckets(
        trigram_groups, counts, num_groups
    ) + count_frequency_buckets(bigram_groups, continuation_counts, num_groups)
    table = [
        left[unique_rows],
        right[unique_rows],
        *buckets,
        np.bincount(unigram_groups, minlength=num_groups),
        group_shapes,
    ]
    for shard, rows in split(owner_shards[unique_rows]):
        yield ShardMessage.of(
            shard, CONTEXTS, (column[rows] for column in table), message.shard
        )


def _merge_partial_sums(shard: int, parts: Iterator[ShardMessage]) -> Iterator[Columns]:
    columns_by_sender = {part.sender: part.columns() for part in parts}
    senders = list(columns_by_sender)
    offsets = lengths_to_offsets(
        [len(columns[0]) for columns in columns_by_sender.values()]
    )

    def pop_column() -> np.ndarray:
        return np.concatenate(
            [columns.pop(0) for columns in columns_by_sender.values()]
        )

    left, right = pop_column(), pop_column()
    group_ids, unique_rows = factorize_keys(ngram_keys(left, right))
    left = left[unique_rows]
    right = right[unique_rows]
    sums = [group_sums(group_ids, pop_column()) for _ in range(5)]
    group_shapes = np.zeros(len(unique_rows), np.int64)
    np.maximum.at(group_shapes, group_ids, pop_column())

    replies = [
        ShardMessage.of(
            sender, SUMS, (column[requested_groups] for column in sums), shard
        )
        for sender, requested_groups in zip(
            senders, np.split(group_ids, offsets[1:-1]), strict=True
        )
    ]
    table = [left, right, *sums, group_shapes]
    is_unigram = sums[-1] > 0
    rows_by_kind = {
        CONTEXTS: np.argsort(left),
        COMMON: (left == NONE) & is_short_id(right),
    }
    local_messages = [
        ShardMessage.of(shard, kind, (column[rows] for column in table))
        for kind, rows in rows_by_kind.items()
    ]
    shape_counts = np.bincount(
        group_shapes[is_unigram] - SHAPES.start, minlength=len(SHAPES)
    )
    summary = ShardMessage.of(
        shard, SUMMARY, [_count_of_counts(sums[-1][is_unigram]), shape_counts]
    )
    yield messages_to_batch([*replies, *local_messages, summary])
