"""Compute perplexities by joining the n-grams of all texts with a sharded model.

The model's n-grams are never broadcast or collected. Each block of texts sends one message of
trigrams to every shard, which returns one partial sum per text. A trigram is co-located with its
bigram suffix, and every task has the short-id weights, so only rare words are sent a second time.
To mitigate skew, a shard with a frequent word pair is replicated across several tasks that split
its texts. Large models are processed in multiple passes to reduce peak shuffle disk usage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.literals import json_literal
from tierhouse.llm.common.arrays import lengths_to_offsets, row_sums, run_offsets
from tierhouse.llm.common.batches import (
    Batches,
    Columns,
    map_batches,
    slice_text_batches,
    sanitized_text,
)
from tierhouse.llm.common.tables import materialize_and_free_shuffle
from tierhouse.llm.perplexity.counting import COMMON
from tierhouse.llm.perplexity.kneser_ney import (
    UNITS_PER_NAT,
    NgramModel,
    Smoothing,
    passes,
    text_key,
)
from tierhouse.llm.perplexity.parcels import (
    MESSAGE_SCHEMA,
    ShardMessage,
    messages_to_batch,
    group_sums,
    factorize_keys,
    map_shards,
    assign_shards,
    split,
    concat_tables,
)
from tierhouse.llm.perplexity.vocabulary import (
    NONE,
    SLICES_PER_BLOCK,
    START,
    Vocabulary,
    ngram_keys,
    is_short_id,
)
from tierhouse.runtime import get_shuffle_partitions

# Messages of this kind sort after the model's messages. They hold three token columns, plus each
# text's key and row count. A rare word is encoded as the row ``(shape, NONE, id)``.
_TEXT_MESSAGE_KIND = COMMON + 1
_PARTIAL_SCORE_COLUMNS = ("text_key", "weight", "predicted", "copies")
_MAX_BUFFERED_SCORES = 300_000


def compute_perplexities(
    docs: DataFrame, model: NgramModel, pass_rows: int = 2_000_000
) -> DataFrame:
    """Return ``text_key``, ``n_tokens`` and ``perplexity`` for each distinct ``text``.

    Perplexity is per token, counting the end of the text as an extra token.

    Args:
        pass_rows: Models with more n-grams are applied in multiple passes, with the same result.
    """
    num_shards = len(model.loads)
    load_fractions = (model.loads + 1) / (model.loads + 1).sum()
    parallelism = max(num_shards, get_shuffle_partitions(docs.sparkSession))
    first_tasks = lengths_to_offsets(
        np.maximum(np.rint(load_fractions * parallelism), 1).astype(np.int64)
    )
    texts_df = docs.select(sanitized_text(), text_key().alias("text_key"))
    shard_ranges = passes(num_shards, model.grams, pass_rows)
    scores_df = reduce(
        DataFrame.union,
        [
            _partial_scores(texts_df, model, first_tasks, shard_range)
            for shard_range in shard_ranges
        ],
    )
    num_predicted = F.sum("predicted")
    return scores_df.groupBy("text_key").agg(
        ((num_predicted / F.sum("copies")).cast("long") - 1).alias("n_tokens"),
        F.exp(-F.sum("weight") / num_predicted / UNITS_PER_NAT).alias("perplexity"),
    )


def _partial_scores(
    texts_df: DataFrame, model: NgramModel, first_tasks: np.ndarray, due: range
) -> DataFrame:
    """Compute partial scores by ``text_key`` from the shards in ``due``.

    Shard i is loaded by the tasks ``first_tasks[i]:first_tasks[i + 1]``.
    """
    shard = F.col("shard")
    task_offsets = json_literal(first_tasks.tolist(), "array<int>")
    counts_df = model.counts.where(shard.between(due.start, due.stop - 1))
    replicated_df = counts_df.withColumn(
        "shard", F.explode(F.sequence(task_offsets[shard], task_offsets[shard + 1] - 1))
    )
    num_tasks = int(first_tasks[due.stop] - first_tasks[due.start])
    build_messages = partial(_build_text_messages, model.vocabulary, first_tasks, due)
    score_messages = partial(
        _score_shard, model.smoothing, model.short_weights, num_tasks
    )
    shard_scores_df = map_shards(
        replicated_df.union(map_batches(texts_df, build_messages, MESSAGE_SCHEMA)),
        num_tasks,
        score_messages,
    )
    schema = ", ".join(f"{name} long" for name in _PARTIAL_SCORE_COLUMNS)
    return materialize_and_free_shuffle(
        map_shards(shard_scores_df, num_tasks, _sum_text_scores, schema), "text-sums"
    )


def _build_text_messages(
    vocabulary: Vocabulary, first_tasks: np.ndarray, due: range, batches: Batches
) -> Iterator[Columns]:
    tasks_per_shard = np.diff(first_tasks)
    for block in batched(
        slice_text_batches(batches), SLICES_PER_BLOCK * len(tasks_per_shard) // len(due)
    ):
        shard_ids, text_keys, *ids = concat_tables(
            _active_shard_rows(vocabulary, len(tasks_per_shard), due, batch)
            for batch in block
        )
        messages = []
        for task, rows in split(
            first_tasks[shard_ids] + text_keys % tasks_per_shard[shard_ids]
        ):
            offsets = run_offsets(text_keys[rows])
            columns = [
                *(column[rows] for column in ids),
                text_keys[rows[offsets[:-1]]],
                np.diff(offsets),
            ]
            messages.append(ShardMessage.of(task, _TEXT_MESSAGE_KIND, columns))
        yield messages_to_batch(messages)


def _active_shard_rows(
    vocabulary: Vocabulary, num_shards: int, due: range, batch: pa.RecordBatch
) -> list[np.ndarray]:
    """Return the shard, text key and three ids of each trigram and rare word in ``due`` shards."""

    def find_active_rows(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shard_ids = assign_shards(keys, num_shards)
        active_rows = np.flatnonzero((shard_ids >= due.start) & (shard_ids < due.stop))
        return active_rows, shard_ids[active_rows]

    def find_active_rare_words(ids: np.ndarray) -> np.ndarray:
        rare_positions = np.flatnonzero(~is_short_id(ids))
        return rare_positions[find_active_rows(ids[rare_positions])[0]]

    ids, shapes, offsets = vocabulary.grams(batch["text"], find_active_rare_words)
    (positions, shard_ids), rare_positions = find_active_rows(
        ngram_keys(*ids[1:])
    ), find_active_rare_words(ids[-1])
    trigrams = (positions, shard_ids, *(column[positions] for column in ids))
    rare_ids = ids[-1][rare_positions]
    rare_words = (
        rare_positions,
        assign_shards(rare_ids, num_shards),
        shapes[rare_positions],
        np.full(len(rare_positions), NONE),
        rare_ids,
    )
    positions, shard_ids, *ids = concat_tables([trigrams, rare_words])
    order = np.argsort(positions, kind="stable")
    text_keys = np.repeat(
        batch["text_key"].to_numpy(),
        np.diff(np.searchsorted(positions[order], offsets)),
    )
    return [shard_ids[order], text_keys, *(column[order] for column in ids)]


def _score_shard(
    smoothing: Smoothing,
    short_weights: np.ndarray,
    tasks: int,
    _task: int,
    parcels: Iterator[ShardMessage],
) -> Iterator[Columns]:
    """Yield one shard's partial scores as messages, partitioned by text key for aggregation."""
    for table in _merge_partial_scores(
        _iter_message_scores(smoothing, short_weights, parcels)
    ):
        yield messages_to_batch(
            ShardMessage.of(
                task, _TEXT_MESSAGE_KIND, (column[rows] for column in table)
            )
            for task, rows in split(assign_shards(table[0], tasks))
        )


def _iter_message_scores(
    smoothing: Smoothing, short_weights: np.ndarray, parcels: Iterator[ShardMessage]
) -> Iterator[list[np.ndarray]]:
    """Load a shard's weights, then score its text messages one at a time."""
    keys, weights = smoothing.shard_weights([])
    for is_text, messages in groupby(
        parcels, lambda message: message.kind == _TEXT_MESSAGE_KIND
    ):
        if is_text:
            # Unknown keys resolve to index -1, so append a weight of 0 for them.
            ngram_index, weights = pd.Index(keys), np.append(weights, 0)
            yield from (
                _score_message(message, ngram_index, weights, short_weights)
                for message in messages
            )
        else:
            keys, weights = smoothing.shard_weights(messages)


def _score_message(
    message: ShardMessage,
    ngram_index: pd.Index,
    weights: np.ndarray,
    short_weights: np.ndarray,
) -> list[np.ndarray]:
    first, middle, last, text_keys, lengths = message.columns()
    offsets = lengths_to_offsets(lengths)
    is_trigram = middle != NONE
    row_weights = weights[ngram_index.get_indexer(ngram_keys(middle, last))]
    row_weights += (
        weights[ngram_index.get_indexer(ngram_keys(first, middle, last))] * is_trigram
    )
    row_weights += short_weights[np.where(is_trigram, last * is_short_id(last), first)]
    num_copies = row_sums(last == START, offsets, np.int64)
    num_predicted = row_sums(is_trigram, offsets, np.int64) - num_copies
    return [text_keys, row_sums(row_weights, offsets), num_predicted, num_copies]


def _sum_text_scores(_task: int, parcels: Iterator[ShardMessage]) -> Iterator[Columns]:
    for table in _merge_partial_scores(message.columns() for message in parcels):
        yield dict(zip(_PARTIAL_SCORE_COLUMNS, table, strict=True))


def _merge_partial_scores(
    score_tables: Iterator[list[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Sum partial scores by text key, buffering a bounded number of rows at a time."""
    for table in score_tables:
        buffer, num_buffered = [table], len(table[0])
        while num_buffered < _MAX_BUFFERED_SCORES and (
            next_table := next(score_tables, None)
        ):
            buffer.append(next_table)
            num_buffered += len(next_table[0])
        text_keys, *values = concat_tables(buffer)
        group_ids, unique_rows = factorize_keys(text_keys)
        yield [
            text_keys[unique_rows],
            *(group_sums(group_ids, column) for column in values),
        ]
