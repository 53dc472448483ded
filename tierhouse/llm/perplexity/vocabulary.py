"""Convert texts to language model n-grams. Tokens and n-grams are identified by 64-bit hashes.

Tokens are case-sensitive words, runs of punctuation, and line breaks. Every token has its own id,
regardless of frequency. It also has a shape, used to estimate its probability as an unseen word:
the character classes it contains, and whether its byte pairs are common in the reference corpus.
A token that only continues a repetition gets the id ``ECHO``, which the model never learns to
predict, so repeating high-probability words cannot make a text score as fluent.

The most frequent words get unique short ids in place of their hashes. This only improves n-gram
compression: the choice of words does not affect any probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.common.arrays import (
    mix64,
    columns_to_numpy,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tierhouse.llm.common.batches import (
    Batches,
    Columns,
    map_batches,
    slice_text_batches,
)
from tierhouse.llm.common.tables import materialize_and_free_shuffle
from tierhouse.llm.common.words import (
    WordBatch,
    build_byte_class_table,
    concat_text_bytes,
)

ORDER = 3
# Hashes are spread over 64 bits, so this many small ids can be reserved for special tokens, shapes
# and frequent words.
SHORT_IDS = 0xFFFF
NONE, START, END, ECHO = range(4)
# Number of text slices whose n-grams a task processes together.
SLICES_PER_BLOCK = 4
# An n-gram's key is its context's key, rotated by this many bits, XORed with its last token's id.
_ROTATION = 21


def _flag_table(*patterns: bytes) -> bytes:
    """Build a translation table that sets bit i for bytes matching pattern i."""
    class_masks = [
        np.frombuffer(build_byte_class_table(pattern), np.uint8) for pattern in patterns
    ]
    return sum(mask << bit for bit, mask in enumerate(class_masks)).tobytes()


_SYMBOL = rb"[^0-9A-Za-z\x80-\xFF\x20\x09-\x0D]"
_TOKEN_KINDS = _flag_table(rb"[0-9A-Za-z\x80-\xFF]", _SYMBOL, rb"\n")
_SHAPE_FLAGS = _flag_table(rb"[A-Z]", rb"[a-z]", rb"[0-9]", rb"[\x80-\xFF]", _SYMBOL)
_CAPITAL = 1
_INITIAL_CAPITAL = 32
_ODD_SPELLING = 64
# The first shape has no flags set. It is used for line breaks and special tokens.
SHAPES = range(ECHO + 1, ECHO + 1 + 2 * _ODD_SPELLING)
# A pair of adjacent bytes is common if its relative frequency in the reference corpus exceeds this.
_MIN_PAIR_SHARE = 1e-5
# The kinds of counts collected to learn a vocabulary.
_BYTE_PAIRS, _ALL_TOKENS, _WORDS = range(3)
# To be eligible for a short id, a word must occur at least twice in a block of this many slices.
_SLICES_PER_COUNT = 16


@dataclass(frozen=True)
class Vocabulary:
    """Maps any token to an id and a shape. Only frequent words are stored, so its size is bounded.

    Attributes:
        odd_pairs: Lookup table from byte pair to the shape flag it sets on a token.
        common: Hashes of the words that have short ids, in short id order.
    """

    odd_pairs: np.ndarray
    common: np.ndarray

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.common)

    def token_ids(
        self,
        texts: pa.Array,
        shape_selector: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids, token shapes and per-text offsets.

        If given, ``shape_selector`` takes the ids and selects the positions to compute shapes for.
        """
        tokens = _tokenize(texts)
        hashes = _hash_tokens(tokens)
        ranks = self._ranks.get_indexer(hashes)
        ids = np.where(ranks < 0, hashes, SHAPES.stop + ranks)
        if shape_selector is None:
            shapes = self._shapes(tokens.data, tokens.starts)
        else:
            shapes = np.full(len(ids), SHAPES.start, np.uint8)
            selected = shape_selector(ids)
            lengths = tokens.ends[selected] - tokens.starts[selected]
            token_bytes = np.frombuffer(tokens.data, np.uint8)[
                concat_ranges(tokens.starts[selected], lengths)
            ]
            shapes[selected] = self._shapes(
                token_bytes.tobytes(), lengths_to_offsets(lengths)[:-1]
            )

        is_repeat = ids[2:] == ids[:-2]
        repeat_indices = 3 + np.flatnonzero(is_repeat[1:] & is_repeat[:-1])
        text_starts = tokens.offsets[
            np.searchsorted(tokens.offsets, repeat_indices, "right") - 1
        ]
        repeat_indices = repeat_indices[repeat_indices - 3 >= text_starts]
        ids[repeat_indices], shapes[repeat_indices] = ECHO, SHAPES.start
        return ids, shapes, tokens.offsets

    def grams(
        self,
        texts: pa.Array,
        shape_selector: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Extract the n-grams ending at each token of each text, including ``START`` and ``END``.

        Returns one id array per n-gram position, the shapes of the last tokens, and text offsets.
        """
        ids, shapes, token_offsets = self.token_ids(texts, shape_selector)
        offsets = lengths_to_offsets(np.diff(token_offsets) + 2)
        bounds = token_offsets.repeat(2)[1:-1]
        ngram_ids = [np.insert(ids, bounds, np.tile([START, END], len(texts)))]
        for _ in range(ORDER - 1):
            ngram_ids.insert(0, np.roll(ngram_ids[0], 1))
            ngram_ids[0][offsets[:-1]] = START
        return ngram_ids, np.insert(shapes, bounds, SHAPES.start), offsets

    def _shapes(self, data: bytes, starts: np.ndarray) -> np.ndarray:
        """Compute token shapes. ``data`` must contain nothing but whitespace between the tokens."""
        flags = np.frombuffer(data.translate(_SHAPE_FLAGS), np.uint8)
        first_byte_flags = flags[starts]
        flags = flags | self.odd_pairs.take(_byte_pairs(data)) * (flags > 0)
        flags[starts] = np.where(
            first_byte_flags == _CAPITAL, _INITIAL_CAPITAL, first_byte_flags
        )
        return SHAPES.start + np.bitwise_or.reduceat(flags, starts)


def learn_vocabulary(texts: DataFrame) -> tuple[Vocabulary, int]:
    """Learn the frequent byte pairs and words, and return the vocabulary and total token count."""
    partial_counts = map_batches(
        texts, _count_occurrences, "kind int, key long, uses long"
    )
    counts = materialize_and_free_shuffle(
        partial_counts.groupBy("kind", "key").agg(F.sum("uses").alias("uses")), "uses"
    )
    is_word = F.col("kind") == _WORDS
    top_words = (
        counts.where(is_word)
        .orderBy(F.desc("uses"), "key")
        .limit(SHORT_IDS - SHAPES.stop)
    )
    (word_hashes,) = columns_to_numpy(top_words.toArrow(), "key")
    kinds, keys, totals = columns_to_numpy(
        counts.where(~is_word).toArrow(), "kind", "key", "uses"
    )
    pairs = keys[kinds == _BYTE_PAIRS]
    pair_counts = totals[kinds == _BYTE_PAIRS]
    rare_pair_flags = np.full(1 << 16, _ODD_SPELLING, np.uint8)
    rare_pair_flags[pairs[pair_counts - 1 > _MIN_PAIR_SHARE * pair_counts.sum()]] = 0
    return Vocabulary(rare_pair_flags, word_hashes), int(
        totals[kinds == _ALL_TOKENS].sum()
    )


def ngram_keys(*ids: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from one id array per position. A leading ``NONE`` has no effect."""
    keys, *remaining = (column.view(np.uint64) for column in ids)
    for token_ids in remaining:
        keys = (keys << _ROTATION | keys >> (64 - _ROTATION)) ^ token_ids
    return keys.view(np.int64)


def is_short_id(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the ids reserved for special tokens, shapes and frequent words."""
    return ids.view(np.uint64) < SHORT_IDS


def _hash_tokens(tokens: WordBatch) -> np.ndarray:
    return mix64(tokens.hashes()).view(np.int64)


def _tokenize(texts: pa.Array) -> WordBatch:
    data, text_offsets = concat_text_bytes(texts)
    kinds = np.frombuffer(data.translate(_TOKEN_KINDS), np.uint8)
    runs = run_offsets(kinds)
    token_runs = np.flatnonzero(kinds[runs[:-1]])
    starts = runs[token_runs]
    return WordBatch(
        data, starts, runs[token_runs + 1], np.searchsorted(starts, text_offsets)
    )


def _byte_pairs(data: bytes) -> np.ndarray:
    """Return each byte and the preceding byte as a single uint16."""
    return np.ndarray(len(data), "<u2", b" " + data, strides=(1,))


def _count_occurrences(batches: Batches) -> Iterator[Columns]:
    def to_columns(kind: int, keys: np.ndarray, counts: np.ndarray) -> Columns:
        return {"kind": np.full(len(keys), kind, np.int32), "key": keys, "uses": counts}

    pair_counts = np.zeros(1 << 16, np.int64)
    for block in batched(slice_text_batches(batches), _SLICES_PER_COUNT):
        hashes = []
        for rows in block:
            tokens = _tokenize(rows["text"])
            pair_counts += np.bincount(
                _byte_pairs(tokens.data), minlength=len(pair_counts)
            )
            hashes.append(_hash_tokens(tokens))
        words, counts = np.unique(np.concatenate(hashes), return_counts=True)
        yield to_columns(_WORDS, words[counts > 1], counts[counts > 1])
        yield to_columns(
            _ALL_TOKENS,
            np.array([NONE]),
            np.array([counts.sum() + sum(map(len, block))]),
        )
    pairs = np.flatnonzero(pair_counts)
    yield to_columns(_BYTE_PAIRS, pairs, pair_counts[pairs])
