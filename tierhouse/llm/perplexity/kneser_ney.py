"""Estimate an interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998) in Spark.

    p(w | context) = (count - discount(count)) / total + backoff(context) * p(w | shorter context)

Trigrams use raw counts, and lower orders use continuation counts (the number of distinct preceding
tokens). Each order has three discounts, for counts 1, 2 and 3+, estimated from the count-of-counts.

No trusted word is mapped to an unknown token. Unigrams back off to a floor probability, which is
the only mass an unseen word receives. A shape's probability is its relative frequency among the
distinct trusted words, and a word's floor is its shape's probability / (vocabulary size + 1).

The model is applied as one additive weight per n-gram: the log ratio of its probability to the
backed-off probability, plus the log of its own backoff as the next token's context. A shape's
weight is the log of its floor. A text's log-probability is then the sum of the weights of all its
shapes and n-grams, with unseen ones contributing 0. Only counts are stored because they are far
smaller; the task that loads a shard computes its weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.common.batches import Columns, sanitized_text
from tierhouse.llm.common.tables import materialize_and_free_shuffle
from tierhouse.llm.perplexity.counting import (
    COMMON,
    CONTEXTS,
    GRAMS,
    SUMMARY,
    SUMS,
    count_ngrams,
    required_contexts,
    sum_contexts,
)
from tierhouse.llm.perplexity.parcels import (
    ShardMessage,
    group_sums,
    factorize_keys,
    map_shards,
    assign_shards,
    split,
    concat_tables,
)
from tierhouse.llm.perplexity.vocabulary import (
    ECHO,
    END,
    NONE,
    SHAPES,
    SHORT_IDS,
    Vocabulary,
    ngram_keys,
    learn_vocabulary,
)

# Weights are fixed-point integers at this scale, so sums do not depend on the order of addition.
UNITS_PER_NAT = 1 << 20
# Large shuffles are split into at most this many passes, each freeing disk space for the next.
MAX_PASSES = 6

_MIN_SHARDS = 12


@dataclass(frozen=True)
class Smoothing:
    """Global smoothing parameters used to convert any shard's counts into weights.

    Attributes:
        shards: Number of shards the counts are partitioned into.
        cuts: Discounts for counts 0, 1, 2 and 3+, keyed by n-gram order.
        floors: Probability of a single word when unigrams back off, per shape.
        total: Sum of the unigram counts.
        held_back: Sum of the unigram discounts.
    """

    shards: int
    cuts: Mapping[int, np.ndarray]
    floors: np.ndarray
    total: int
    held_back: float

    def shape_weights(self) -> np.ndarray:
        """Return shape weights, including the empty-context backoff that applies to every token."""
        return _to_log_units(self.floors) + (
            _to_log_units(self.held_back / self.total) if self.total else 0
        )

    def context_weights(self, contexts: Sequence[np.ndarray]) -> np.ndarray:
        """Return each ``CONTEXTS`` row's backoff, plus the unigram weight for single tokens."""
        left, _, *buckets, counts, shapes = contexts
        weights = np.zeros(len(left), np.int64)
        is_context = sum(buckets) > 0
        for order, order_mask in ((2, left == NONE), (3, left != NONE)):
            rows = np.flatnonzero(order_mask & is_context)
            total, discount_mass = self._totals(
                order, [column[rows] for column in buckets]
            )
            weights[rows] = _to_log_units(discount_mass / total)
        unigram_rows = np.flatnonzero(counts)
        weights[unigram_rows] += self._unigrams(
            counts[unigram_rows], shapes[unigram_rows]
        )[1]
        return weights

    def shard_weights(
        self, parcels: Iterable[ShardMessage]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one shard's distinct n-gram keys and their weights."""
        parcels, tables = list(parcels), [np.empty((2, 0), np.int64)]
        sums_by_sender = {
            message.sender: message for message in parcels if message.kind == SUMS
        }
        for message in parcels:
            if message.kind == GRAMS:
                tables += self._gram_weights(message.columns(), sums_by_sender)
            elif message.kind == CONTEXTS:
                tables.append(self._keyed_context_weights(message.columns()))
        keys, weights = concat_tables(tables)
        tables.clear()
        group_ids, unique_rows = factorize_keys(keys)
        return keys[unique_rows], group_sums(group_ids, weights)

    def _keyed_context_weights(
        self, contexts: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        return [ngram_keys(*contexts[:2]), self.context_weights(contexts)]

    def _gram_weights(
        self, ngrams: Sequence[np.ndarray], sums_by_sender: Mapping[int, ShardMessage]
    ) -> list[list[np.ndarray]]:
        middle, last, shapes, continuation_counts, _, counts = ngrams
        # Sums arrive without keys, in the order this shard's n-grams first reference them.
        keys = np.concatenate([ngram_keys(*pair) for pair in required_contexts(ngrams)])
        group_ids, unique_rows = factorize_keys(keys)
        total, unigram_counts = np.empty((2, len(unique_rows)), np.int64)
        discount_mass = np.empty(len(unique_rows))
        for owner_shard, rows in split(assign_shards(keys[unique_rows], self.shards)):
            *buckets, unigram_counts[rows] = sums_by_sender[owner_shard].columns()
            total[rows], trigram_discount_mass = self._totals(3, buckets)
            is_trigram_context = unique_rows[rows] < len(counts)
            discount_mass[rows] = np.where(
                is_trigram_context, trigram_discount_mass, self._totals(2, buckets)[1]
            )
        trigram_groups, bigram_groups, unigram_groups = np.split(
            group_ids, [len(counts), len(counts) + len(last)]
        )

        lower_order_probs, _ = self._unigrams(unigram_counts[unigram_groups], shapes)
        lower_order_probs, bigram_weights = self._smooth(
            2,
            continuation_counts,
            total[bigram_groups],
            discount_mass[bigram_groups] * lower_order_probs,
        )
        backoff_mass = discount_mass[trigram_groups] * np.repeat(
            lower_order_probs, continuation_counts
        )
        _, trigram_weights = self._smooth(
            3, counts, total[trigram_groups], backoff_mass
        )
        return [
            [ngram_keys(middle, last), bigram_weights],
            [
                ngram_keys(keys[: len(counts)], np.repeat(last, continuation_counts)),
                trigram_weights,
            ],
        ]

    def _totals(
        self, order: int, buckets: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the total n-gram count and total discount from frequency buckets."""
        (n1, n2, n3_plus, excess), discounts = buckets, self.cuts[order]
        total = n1 + 2 * n2 + 3 * n3_plus + excess
        return total, discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus

    def _unigrams(
        self, counts: np.ndarray, shapes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        backoff_mass = self.held_back * self.floors[shapes - SHAPES.start]
        return self._smooth(1, counts, self.total, backoff_mass)

    def _smooth(
        self,
        order: int,
        counts: np.ndarray,
        total: np.ndarray | int,
        backoff_mass: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the smoothed probabilities and weights for n-grams of the given order."""
        discounted_counts = counts - self.cuts[order][np.minimum(counts, 3)]
        return (discounted_counts + backoff_mass) / total, _to_log_units(
            1 + discounted_counts / backoff_mass
        )


@dataclass(frozen=True)
class NgramModel:
    """A trained model. Its two tables are stored in the shared directory and grow with the corpus.

    Attributes:
        size: Number of distinct tokens learned, including ``END``.
        grams: Number of distinct n-grams across all orders.
        loads: Number of trusted tokens counted by each shard.
        short_weights: Unigram weight plus shape weight for each short id.
        counts: The ``GRAMS``, ``SUMS`` and ``CONTEXTS`` messages of all shards.
        texts: Distinct ``text_key`` values of the trusted texts.
    """

    vocabulary: Vocabulary
    smoothing: Smoothing
    size: int
    grams: int
    loads: np.ndarray
    short_weights: np.ndarray
    counts: DataFrame
    texts: DataFrame

    @property
    def weights(self) -> DataFrame:
        """One ``(gram, weight)`` row per n-gram, recomputed on every read."""
        compute_weights = partial(_weight_rows, self.smoothing)
        return map_shards(
            self.counts,
            self.smoothing.shards,
            compute_weights,
            "gram long, weight long",
        )


def text_key() -> Column:
    """Return the hash key that identifies a row's ``text``."""
    return F.xxhash64(sanitized_text())


def train_ngram_model(
    trusted_df: DataFrame, pass_rows: int = 2_000_000, shard_tokens: int = 500_000
) -> NgramModel:
    """Train a model by counting and smoothing all word n-grams in the ``text`` column.

    Null text is treated as empty, and duplicate rows are counted each time they occur. Empty input
    produces a uniform model.

    Args:
        pass_rows: Trigram count above which smoothing runs in multiple passes, with the same result.
        shard_tokens: Approximate number of trusted tokens whose n-grams one task holds in memory.
    """
    texts_df = trusted_df.select(sanitized_text())
    vocabulary, num_tokens = learn_vocabulary(texts_df)
    num_shards = max(math.ceil(num_tokens / shard_tokens), _MIN_SHARDS)

    ngrams_df = count_ngrams(texts_df, vocabulary, num_shards)
    histograms = np.zeros((3, 6), np.int64)
    shard_loads = np.zeros(num_shards, np.int64)
    for message in _collect_messages(ngrams_df, SUMMARY):
        bigram_histogram, trigram_histogram = message.columns()
        histograms[1:] += bigram_histogram, trigram_histogram
        shard_loads[message.shard] = trigram_histogram[-1]

    shard_ranges = passes(num_shards, histograms[-1, :-1].sum(), pass_rows)
    contexts_df = reduce(
        DataFrame.union,
        [
            sum_contexts(ngrams_df, num_shards, shard_range)
            for shard_range in shard_ranges
        ],
    )
    shape_counts = np.zeros(len(SHAPES), np.int64)
    common_tables = [np.empty((8, 0), np.int64)]
    for message in _collect_messages(contexts_df, SUMMARY, COMMON):
        if message.kind == COMMON:
            common_tables.append(message.columns())
        else:
            unigram_histogram, shard_shape_counts = message.columns()
            histograms[0] += unigram_histogram
            shape_counts += shard_shape_counts

    smoothing = _fit_smoothing(num_shards, histograms, shape_counts)
    return NgramModel(
        vocabulary,
        smoothing,
        size=int(shape_counts.sum()),
        grams=int(histograms[:, :-1].sum()),
        loads=shard_loads,
        short_weights=_short_id_weights(smoothing, concat_tables(common_tables)),
        counts=ngrams_df.union(contexts_df).filter(
            F.col("kind").isin(GRAMS, SUMS, CONTEXTS)
        ),
        texts=materialize_and_free_shuffle(
            texts_df.select(text_key().alias("text_key")).distinct(), "trusted-keys"
        ),
    )


def passes(num_shards: int, num_rows: int, pass_rows: int) -> list[range]:
    """Return the range of shards to process in each pass over ``num_rows`` rows."""
    num_passes = min(max(math.ceil(num_rows / pass_rows), 1), MAX_PASSES)
    return [
        range(*bounds)
        for bounds in pairwise(
            num_shards * i // num_passes for i in range(num_passes + 1)
        )
    ]


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    Falls back to half the count when sparse data leaves the estimate undefined or out of range.
    """
    histogram = (n1, n2, n3, n4)
    if all(histogram):
        scale = n1 / (n1 + 2 * n2)
        estimates = [
            k - (k + 1) * scale * histogram[k] / histogram[k - 1] for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return estimates
    return [0.5, 1.0, 1.5]


def _to_log_units(ratio: np.ndarray | float) -> np.ndarray:
    return np.rint(UNITS_PER_NAT * np.log(ratio)).astype(np.int64)


def _collect_messages(parcels: DataFrame, *kinds: int) -> list[ShardMessage]:
    return [
        ShardMessage(*row)
        for row in parcels.filter(F.col("kind").isin(*kinds)).collect()
    ]


def _fit_smoothing(
    num_shards: int, histograms: np.ndarray, shape_counts: np.ndarray
) -> Smoothing:
    """Fit smoothing parameters from each order's count-of-counts and distinct words per shape."""
    # Multiples of a power of two sum without rounding error, in any order, up to 2**33.
    discounts = {
        order: np.ceil(
            np.array([0, *estimate_discounts(*histogram[:4].tolist())]) * 2**20
        )
        / 2**20
        for order, histogram in enumerate(histograms, 1)
    }
    vocab_size, (*unigram_histogram, total) = (
        int(shape_counts.sum()),
        histograms[0].tolist(),
    )
    floors = (shape_counts + 1) / (vocab_size + len(SHAPES)) / (vocab_size + 1)
    return Smoothing(
        num_shards,
        discounts,
        floors,
        total,
        float(discounts[1][[1, 2, 3, 3, 3]] @ unigram_histogram),
    )


def _short_id_weights(
    smoothing: Smoothing, common_contexts: Sequence[np.ndarray]
) -> np.ndarray:
    _, ids, *_, shapes = common_contexts
    weights = np.zeros(SHORT_IDS, np.int64)
    weights[SHAPES] = smoothing.shape_weights()
    weights[ids] = weights[shapes]
    weights[[END, ECHO]] = weights[SHAPES.start]
    weights[ids] += smoothing.context_weights(common_contexts)
    return weights


def _weight_rows(
    smoothing: Smoothing, _shard: int, parcels: Iterator[ShardMessage]
) -> Iterator[Columns]:
    yield dict(zip(("gram", "weight"), smoothing.shard_weights(parcels), strict=True))
