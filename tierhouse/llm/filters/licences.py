"""Detect licence names and notices in text using a word-level suffix automaton.

Each text is streamed through the automaton, which returns the longest template match ending at each
word. Long matches that occur in the same order in the text and a template are chained into a span,
so a notice is still detected when a name, year or clause has been changed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierhouse.llm.common.arrays import GOLDEN_GAMMA, lengths_to_offsets, find_true_runs
from tierhouse.llm.common.batches import Columns, document_id, map_texts, sanitized_text
from tierhouse.llm.common.words import WordBatch, build_byte_class_table
from tierhouse.llm.filters.licence_templates import NOTICES, PHRASES, Template
from tierhouse.llm.filters.suffix_automaton import SuffixAutomaton

_WORD_BYTES = build_byte_class_table(rb"[0-9a-z\x80-\xFF]")
_PAIR_BITS = 18
_IN_NOTICE, _IN_PHRASE = 1, 2
_RESULT_SCHEMA = """doc_id long, n_words long, spans array<struct<
    label: string, is_phrase: boolean, first_word: long, end_word: long, coverage: double>>"""


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    min_match: int = 5,
    max_gap: int = 20,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Scan each ``(doc_id, text)`` row for licence names and notices.

    Returns ``doc_id``, ``n_words`` and the matched ``spans`` in text order.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    span has a ``label``, a zero-based range ``[first_word, end_word)`` and a ``coverage``, the
    fraction of template words matched. Every occurrence of a phrase is reported. Where notices
    overlap in the text, only the one with the most matched words is reported.

    A null or empty text has no words and no spans. Texts of any length are scanned in full, in one
    pass without a shuffle. Duplicate rows and rows with null ids are preserved.

    Args:
        min_match: Minimum number of consecutive matching words that count towards a notice.
        max_gap: Maximum number of words between two chained matches, in the text or the template.
        min_coverage: Minimum fraction of a notice that a span must cover.
    """
    scanner = LicenceScanner(templates, min_match, max_gap, min_coverage)
    return map_texts(
        docs.select(document_id(), sanitized_text()), scanner.scan, _RESULT_SCHEMA
    )


class _Chain(NamedTuple):
    """One or more matches that occur in the same order in the text and the template."""

    first_word: int
    end_word: int
    template_end: int
    covered: int


class LicenceScanner:
    """Scan batches of text with a suffix automaton built from licence templates."""

    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        self._templates = templates
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        words = WordBatch.of(
            pa.array([item.text for item in templates], pa.string()), _WORD_BYTES
        )
        sequences = [
            words.spelled(slice(*bounds)) for bounds in pairwise(words.offsets)
        ]
        self._lengths = [len(sequence) for sequence in sequences]
        if min([min_match, *self._lengths]) < 2:
            raise ValueError("Templates and matches need at least two words")
        self._automaton = SuffixAutomaton(sequences)

        self._pair_kinds = np.zeros(1 << _PAIR_BITS, np.uint8)
        self._phrases_at = defaultdict(list)
        hashes = _bigram_hashes(words)
        for template_idx, (start, end) in enumerate(pairwise(words.offsets)):
            is_phrase = templates[template_idx].is_phrase
            self._pair_kinds[hashes[start + 1 : end]] |= (
                _IN_PHRASE if is_phrase else _IN_NOTICE
            )
            if is_phrase:
                *_, (state, _) = self._automaton.matching_statistics(
                    sequences[template_idx]
                )
                self._phrases_at[state].append(template_idx)

    def scan(self, batch: pa.RecordBatch) -> Columns:
        """Return the id, word count and licence spans of each document in the batch."""
        words = WordBatch.of(batch["text"], _WORD_BYTES)
        matches = defaultdict(lambda: defaultdict(list))
        for row, start, end in self._stretches(words):
            word_offset = start - int(words.offsets[row])
            for template_idx, match in self._matches(
                words.spelled(slice(start, end)), word_offset
            ):
                matches[row][template_idx].append(match)
        spans = [
            self._spans(matches[row]) if row in matches else []
            for row in range(len(batch))
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.offsets),
            "spans": spans,
        }

    def _stretches(self, words: WordBatch) -> Iterator[tuple[int, int, int]]:
        """Return the ``(row, start, end)`` word ranges that may contain a phrase or a long match.

        A match cannot span a bigram that appears in no template. The automaton would restart
        there, so the text between these ranges can be skipped without missing a match.
        """
        bigram_flags = np.append(self._pair_kinds[_bigram_hashes(words)], 0)
        bigram_flags[words.offsets] = 0
        run_starts, ends = find_true_runs(bigram_flags > 0)
        phrase_cumsum = lengths_to_offsets(bigram_flags >= _IN_PHRASE)
        is_candidate = (phrase_cumsum[ends] > phrase_cumsum[run_starts]) | (
            ends - run_starts + 1 >= self._min_match
        )
        starts = run_starts[is_candidate] - 1
        rows = np.searchsorted(words.offsets, starts, side="right") - 1
        return zip(
            rows.tolist(), starts.tolist(), ends[is_candidate].tolist(), strict=True
        )

    def _matches(
        self, tokens: list[bytes], word_offset: int
    ) -> Iterator[tuple[int, _Chain]]:
        """Yield ``(template index, match)`` for full phrases and long, maximal notice matches."""
        stats = pairwise([*self._automaton.matching_statistics(tokens), (0, 0)])
        for end, ((state, length), (_, next_length)) in enumerate(
            stats, start=word_offset + 1
        ):
            for suffix in self._automaton.suffixes(state):
                for template_idx in self._phrases_at.get(suffix, ()):
                    if (size := self._lengths[template_idx]) <= length:
                        yield template_idx, _Chain(end - size, end, size, size)
            if length >= max(next_length, self._min_match):
                for template_idx, template_end in self._automaton.places[state]:
                    if not self._templates[template_idx].is_phrase:
                        yield template_idx, _Chain(
                            end - length, end, template_end, length
                        )

    def _spans(self, matches: dict[int, list[_Chain]]) -> list[dict]:
        selected, notices = [], []
        for template_idx, template_matches in sorted(matches.items()):
            if self._templates[template_idx].is_phrase:
                selected += [(match, template_idx) for match in template_matches]
            else:
                min_words = self._min_coverage * self._lengths[template_idx]
                chains = _best_chains(template_matches, self._max_gap)
                notices += [
                    (chain, template_idx)
                    for chain in chains
                    if chain.covered >= min_words
                ]
        used_positions: set[int] = set()
        for chain, template_idx in sorted(
            notices, key=lambda notice: -notice[0].covered
        ):
            if used_positions.isdisjoint(
                word_range := range(chain.first_word, chain.end_word)
            ):
                used_positions.update(word_range)
                selected.append((chain, template_idx))
        return [
            {
                "label": self._templates[template_idx].label,
                "is_phrase": self._templates[template_idx].is_phrase,
                "first_word": chain.first_word,
                "end_word": chain.end_word,
                "coverage": chain.covered / self._lengths[template_idx],
            }
            for chain, template_idx in sorted(selected)
        ]


def _bigram_hashes(words: WordBatch) -> np.ndarray:
    """Return a truncated hash of the bigram ending at each word."""
    hashes = words.hashes()
    return (
        (np.roll(hashes, 1) * GOLDEN_GAMMA + hashes) >> np.uint64(64 - _PAIR_BITS)
    ).view(np.int64)


def _best_chains(matches: list[_Chain], max_gap: int) -> list[_Chain]:
    """Return the highest-coverage chain ending at each match, in text order."""
    chains: list[_Chain] = []
    for match in matches:
        best = match
        window_start = bisect_left(
            chains, match.first_word - max_gap, key=attrgetter("end_word")
        )
        for prev in chains[window_start:]:
            advance = match.template_end - prev.template_end
            gain = min(match.covered, match.end_word - prev.end_word, advance)
            can_extend = gain > 0 and advance - match.covered <= max_gap
            if can_extend and prev.covered + gain > best.covered:
                best = match._replace(
                    first_word=prev.first_word, covered=prev.covered + gain
                )
        chains.append(best)
    return chains
