"""Encode batches of texts with the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tierhouse.llm.common.arrays import to_lists

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ENCODE_BATCH_SIZE = 256
_SEPARATOR = "~"
_SPACING_PROBE = " One  two,\tthree\r\n\x0b4\x0c's five. \n"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with a tokenizer file that is read once and sent to the executors.

    No special tokens are added. If the tokenizer splits on whitespace and discards it, a word's ids
    do not depend on context, so each distinct word is encoded only once. This is several times
    faster.

    Args:
        remembered_words: Maximum number of words whose ids are cached across batches.
    """

    def __init__(self, path: str, remembered_words: int = 1_500_000) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        tokenizer = self._load()
        self.vocabulary_size = tokenizer.get_vocab_size()
        strings = [_SEPARATOR, _SPACING_PROBE, *_SPACING_PROBE.split()]
        separator, full_text, *words = tokenizer.encode_batch(
            strings, add_special_tokens=False
        )
        self._divider_ids = separator.ids
        self._drops_spacing = full_text.ids == [
            token for word in words for token in word.ids
        ]
        self._capacity = remembered_words
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-null text."""
        if not self._drops_spacing:
            return _encode_in_batches(self._encode_each, texts)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids_by_word = self._encode_distinct(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def _load(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached)
        )
        ids = pa.concat_arrays(
            [self._known_ids, _encode_in_batches(self._encode_joined, uncached)]
        )
        self._known_words = pa.concat_arrays([self._known_words, uncached])[
            : self._capacity
        ]
        self._known_ids = ids[: self._capacity]
        return ids.take(cache_indices)

    def _encode_joined(self, words: list[str]) -> pa.ListArray:
        """Encode words as one delimited string, or individually if any contains the separator."""
        ids = self._encode_each(
            [f" {_SEPARATOR} ".join([*words, ""])]
        ).values.to_numpy()
        is_separator = np.isin(ids, self._divider_ids)
        if is_separator.sum() != len(words):
            return self._encode_each(words)
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return to_lists(ids[~is_separator], np.append(0, ends))

    def _encode_each(self, strings: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


def _encode_in_batches(
    encode: Callable[[list[str]], pa.ListArray], strings: pa.Array
) -> pa.ListArray:
    starts = range(0, len(strings), _ENCODE_BATCH_SIZE)
    batches = (
        encode(strings.slice(start, _ENCODE_BATCH_SIZE).to_numpy(False).tolist())
        for start in starts
    )
    return pa.concat_arrays([pa.array([], _TOKEN_IDS_TYPE), *batches])
