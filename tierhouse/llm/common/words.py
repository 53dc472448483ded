"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierhouse.llm.common.arrays import (
    from_blobs,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_true_runs,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_WHITESPACE_TABLE = build_byte_class_table(rb"[^\x20\x09-\x0D]")


def concat_text_bytes(texts: pa.Array, lead: str = " ") -> tuple[bytes, np.ndarray]:
    """Prefix each text with ``lead`` and return the concatenated UTF-8 bytes and their offsets."""
    prefixed = pc.binary_join_element_wise(
        pa.scalar(lead, texts.type), texts, pa.scalar("", texts.type)
    )
    values, offsets = from_blobs(prefixed, np.uint8)
    return values.tobytes(), offsets


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenized texts, with words stored as spans of a shared buffer.

    Attributes:
        data: Concatenated bytes of all texts.
        starts: Start offset of each word in ``data``.
        ends: Exclusive end offset of each word in ``data``.
        offsets: Word index boundaries. Text i contains words ``offsets[i]:offsets[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_class_table: bytes = NON_WHITESPACE_TABLE
    ) -> WordBatch:
        """Lowercase A-Z and tokenize into maximal runs of a byte class that must exclude spaces."""
        data, text_offsets = concat_text_bytes(texts)
        data = data.lower()
        starts, ends = find_true_runs(
            np.frombuffer(data.translate(byte_class_table), bool)
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def spelled(self, selection: slice | np.ndarray) -> list[bytes]:
        """Return the bytes of the selected words."""
        spans = zip(
            self.starts[selection].tolist(), self.ends[selection].tolist(), strict=True
        )
        return [self.data[start:end] for start, end in spans]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        chunk_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            chunk_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, num_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, num_extra_chunks)
        chunks = chunk_view[self.starts[word_idx] + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
        hashes[long_words] += row_sums(
            mix64(chunks + mix64(chunk_offsets)), lengths_to_offsets(num_extra_chunks)
        )
        return hashes + lengths.astype(np.uint64)
