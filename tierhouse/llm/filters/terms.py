"""Match and select terms: lowercase whole words (``idiot``) or word prefixes (``idio*``)."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.common.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_blobs,
)
from tierhouse.llm.common.batches import Columns, map_texts
from tierhouse.llm.common.tables import materialize_and_free_shuffle
from tierhouse.llm.common.words import WordBatch, build_byte_class_table
from tierhouse.runtime import collect_bounded

STEM_LENGTHS = range(3, 11)

_WORD_BYTES = build_byte_class_table(rb"[0-9a-z\x80-\xFF]")
_NON_ASCII_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_PREFIX_BYTES = 3
# Cap the per-text term frequency so that no single text can dominate a term's statistics.
_MAX_TERM_FREQUENCY = 5
# Sentinel term for the totals over all words.
_ALL_WORDS = ""


class TermFinder:
    """Finds occurrences of a fixed set of terms in batches of texts.

    Attributes:
        terms: The sorted, deduplicated terms. Results refer to them by index.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        self.terms = sorted(set(terms))
        self._terms = pa.array(self.terms, pa.string())
        self._openings = np.unique(_openings(WordBatch.of(self._terms, _WORD_BYTES)))

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and term index of every match, and each text's word count."""
        words = _split_words(texts)
        candidates = np.flatnonzero(
            np.isin(_openings(words), self._openings, kind="table")
        )
        word_idx, terms = _extract_terms(words, candidates)
        term_idx = pc.index_in(terms, self._terms).fill_null(-1).to_numpy()
        is_match = term_idx >= 0
        return (
            offsets_to_row_indices(words.offsets)[word_idx[is_match]],
            term_idx[is_match],
            np.diff(words.offsets),
        )


def select_discriminative_terms(
    examples: DataFrame, max_terms: int, min_ratio: float = 4.0, z_score: float = 2.0
) -> list[str]:
    """Return the sorted terms strongly associated with positive ``(text, target)`` examples.

    ``target`` is a probability. A term qualifies if it occurs in more than one positive text and
    is at least ``min_ratio`` times as frequent in positive as in negative texts, measured at the
    lower bound of a Wilson interval of ``z_score`` standard errors. Raises an error if more than
    ``max_terms`` terms qualify.
    """
    schema = "term string, texts double, positive double, uses double"
    sum_exprs = [
        F.round(F.sum(name), 6).alias(name) for name in ("texts", "positive", "uses")
    ]
    term_stats = (
        map_texts(examples, _count_terms, schema).groupBy("term").agg(*sum_exprs)
    )
    frequent_terms = materialize_and_free_shuffle(
        term_stats.filter(F.col("texts") > 1.5), "terms"
    )
    totals = frequent_terms.filter(F.col("term") == _ALL_WORDS).first()
    if totals is None or not 0 < totals["positive"] < totals["uses"]:
        return []

    min_odds = min_ratio * totals["positive"] / (totals["uses"] - totals["positive"])
    positive_count = F.col("positive")
    total_count = F.col("uses")
    z_squared = z_score**2
    margin = z_score * F.sqrt(
        positive_count * (total_count - positive_count) / total_count + z_squared / 4
    )
    lower_bound = (positive_count + z_squared / 2 - margin) / (total_count + z_squared)
    selected_terms = frequent_terms.filter(
        lower_bound >= min_odds / (1 + min_odds)
    ).select("term")
    return sorted(
        collect_bounded(selected_terms, max_terms, "telling terms")["term"].to_pylist()
    )


def _count_terms(batch: pa.RecordBatch) -> Columns:
    words = _split_words(batch["text"])
    target = batch["target"].to_numpy()
    word_idx, terms = _extract_terms(words, np.arange(len(words.starts)))
    encoded_terms = terms.dictionary_encode()
    pair_keys = (
        encoded_terms.indices.to_numpy().astype(np.int64) * len(target)
        + offsets_to_row_indices(words.offsets)[word_idx]
    )
    pair_keys, term_counts = np.unique(pair_keys, return_counts=True)
    term_idx, text_idx = np.divmod(pair_keys, len(target))
    term_counts = np.minimum(term_counts, _MAX_TERM_FREQUENCY)
    word_counts = np.diff(words.offsets)
    return {
        "term": pa.concat_arrays([encoded_terms.dictionary, pa.array([_ALL_WORDS])]),
        "texts": np.append(np.bincount(term_idx, target[text_idx]), target.sum()),
        "positive": np.append(
            np.bincount(term_idx, target[text_idx] * term_counts), target @ word_counts
        ),
        "uses": np.append(np.bincount(term_idx, term_counts), float(word_counts.sum())),
    }


def _split_words(texts: pa.Array) -> WordBatch:
    normalized = pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    return WordBatch.of(pc.utf8_lower(normalized), _WORD_BYTES)


def _openings(words: WordBatch) -> np.ndarray:
    """Return a 16-bit hash of each word's leading bytes, which all of its terms share."""
    windows = np.ndarray(len(words.data), "<u4", words.data + bytes(4), strides=(1,))
    prefix_lengths = np.minimum(words.ends - words.starts, _PREFIX_BYTES).astype(
        np.uint32
    )
    prefixes = windows[words.starts] & ((np.uint32(1) << 8 * prefix_lengths) - 1)
    return prefixes * np.uint32(0x9E3779B1) >> 16


def _extract_terms(
    words: WordBatch, selected_idx: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Expand the selected words into terms, returning parallel arrays of word indices and terms."""
    byte_lengths = words.ends[selected_idx] - words.starts[selected_idx]
    word_bytes = np.frombuffer(words.data, np.uint8)[
        concat_ranges(words.starts[selected_idx], byte_lengths)
    ]
    word_strings = to_blobs(word_bytes, lengths_to_offsets(byte_lengths)).view(
        pa.string()
    )
    char_lengths = pc.utf8_length(word_strings).to_numpy()
    index_chunks = [selected_idx]
    term_chunks = [word_strings]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            word_strings.filter(char_lengths >= length), 0, length
        )
        index_chunks.append(selected_idx[char_lengths >= length])
        term_chunks.append(pc.binary_join_element_wise(stems, "*", ""))
    return np.concatenate(index_chunks), pa.concat_arrays(term_chunks)
