"""Compute shingle sets, MinHash signatures, LSH band keys and odd sketches."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tierhouse.llm.common.arrays import (
    GOLDEN_GAMMA,
    changes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from tierhouse.llm.common.words import WordBatch

# The sketch filter rejects estimates more than this many standard errors below the threshold.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings that define near duplicates and control candidate generation.

    A pair of similarity s shares no band with probability ``(1 - s ** band_rows) ** bands``. With
    the defaults that is 1e-5 at 0.8, 1e-8 at 0.85 and 3e-14 at 0.9.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two shingle sets to be linked.
        samples: MinHash signature length. Bands use a prefix; the sketch uses every sample.
        bands: Number of LSH bands.
        band_rows: Number of samples per band.
        sketch_bits: Size of the odd sketch in bits. Must be a multiple of 64.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 512
    bands: int = 48
    band_rows: int = 7
    sketch_bits: int = 1_024

    def __post_init__(self) -> None:
        if self.bands * self.band_rows > self.samples or self.sketch_bits % 64:
            raise ValueError(
                "Bands must fit in the samples, and a sketch must fill 64-bit words"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets.

        A text shorter than ``shingle_words`` yields one shingle; a text with no words yields none.
        """
        words = WordBatch.of(texts)
        width = self.shingle_words
        lengths = np.diff(words.offsets)
        # Zero-pad the end of each text so that short texts still fill a shingle.
        padded_offsets = lengths_to_offsets(lengths + width)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], lengths)] = words.hashes()
        rolling_hash = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(width):
            rolling_hash = (
                rolling_hash * GOLDEN_GAMMA + padded[shift : shift + len(rolling_hash)]
            )

        counts = np.maximum(lengths - width + 1, lengths > 0)
        shingles = mix64(rolling_hash[concat_ranges(padded_offsets[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = changes(shingles)
        is_new[offsets[:-1][counts > 0]] = True
        return shingles[is_new], lengths_to_offsets(row_sums(is_new, offsets, np.int64))

    def min_hashes(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return MinHash signatures indexed ``[set, sample]``, with zeros for empty sets."""
        odd_hashes = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        permuted = np.empty_like(odd_hashes)
        factors = mix64(np.arange(1, self.samples + 1)).astype(np.uint32) | np.uint32(1)
        minima = [
            np.minimum.reduceat(np.multiply(odd_hashes, f, out=permuted), starts)
            for f in factors
        ]
        signatures = np.zeros((len(non_empty), self.samples), np.uint32)
        signatures[non_empty] = np.transpose(minima)
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band's position and samples into a key, indexed ``[set, band]``."""
        hashes = _hash_with_index(signatures[:, : self.bands * self.band_rows])
        return hashes.reshape(-1, self.bands, self.band_rows).sum(axis=2).view(np.int64)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return each set's odd sketch as 64-bit words. Each sample flips one bit."""
        bits = (_hash_with_index(signatures) % np.uint64(self.sketch_bits)).view(
            np.int64
        )
        bits += self.sketch_bits * np.arange(len(signatures))[:, None]
        flips = np.bincount(bits.ravel(), minlength=len(signatures) * self.sketch_bits)
        return (
            np.packbits(flips.astype(np.uint8) & 1)
            .view(np.uint64)
            .reshape(len(signatures), -1)
        )

    def estimate(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from odd sketches (Mitzenmacher, Pagh and Pham, 2014).

        Shared samples cancel in the XOR of two sketches, so its popcount measures the symmetric
        difference. Sketches that differ in at least half their bits give negative infinity.
        """
        hamming_distance = np.bitwise_count(sketch ^ other_sketches).sum(axis=-1)
        with np.errstate(divide="ignore"):
            log_term = np.log(
                np.maximum(1 - 2 * hamming_distance / self.sketch_bits, 0)
            )
        return 1 + self.sketch_bits / (4 * self.samples) * log_term

    def may_link(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Return a mask that is False where estimated similarity is well below the threshold."""
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / self.samples)
        return (
            self.estimate(sketch, other_sketches)
            >= self.threshold - _STANDARD_ERRORS * std_error
        )


def _hash_with_index(samples: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each sample combined with its index."""
    return mix64(
        samples + (np.arange(1, samples.shape[1] + 1, dtype=np.uint64) << np.uint64(32))
    )
