"""Load a SentencePiece vocabulary and build segmentation lattices for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tierhouse.llm.common.arrays import from_blobs, to_blobs
from tierhouse.llm.common.words import concat_text_bytes

# Sentinel for a missing piece. As an index, it selects the extra last entry of per-piece tables.
NO_PIECE = -1

_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ ".encode()
# No trie edge leads back to the root, so a transition to it means there is no match.
_ROOT = 0


class PieceModel:
    """A SentencePiece model with byte fallback and no text normalisation.

    A segmentation's probability is proportional to the product of its pieces' probabilities, raised
    to the power ``smoothing``. Unigram models provide piece probabilities directly. BPE models only
    rank their pieces, so probabilities are derived from rank using Zipf's law.

    Attributes:
        log_weights: Smoothed log-probability of each piece.
        lengths: Length of each piece in bytes.
        shorter: For each piece, the longest piece that is a proper prefix of it.
    """

    def __init__(self, path: str, smoothing: float = 0.5) -> None:
        processor = SentencePieceProcessor(model_file=path)
        ids = list(range(processor.get_piece_size()))
        self._unknown = processor.unk_id()
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        preserves_text = (
            processor.normalize("ﬁ  A").replace(_SPACE_MARK, " ") == " ﬁ  A"
        )
        if self._unknown in byte_ids or not preserves_text:
            raise ValueError(
                f"{path} must have byte fallback, a dummy prefix and no normalisation"
            )

        predicates = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        is_normal = ~np.any([predicate(ids) for predicate in predicates], axis=0)
        surfaces = [
            piece.replace(_SPACE_MARK, " ").encode() if normal else b""
            for piece, normal in zip(processor.id_to_piece(ids), is_normal, strict=True)
        ]
        self._branches, self._longest_at, self.shorter = _build_trie(surfaces, byte_ids)
        surfaces[self._unknown] = _UNKNOWN_SURFACE
        for byte, piece in enumerate(byte_ids):
            surfaces[piece] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())
        self.lengths = np.array([*map(len, surfaces), 0])

        scores = np.array(processor.get_score(ids))
        if np.array_equal(scores, np.rint(scores)):
            zipf = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf / zipf[is_normal].sum())
        scores[byte_ids] = scores[is_normal].min()
        self.log_weights = np.append(smoothing * scores, -np.inf)

    @cached_property
    def beginnings(self) -> np.ndarray:
        """Lookup table of each piece's prefix pieces, indexed by [prefix length - 1, piece]."""
        table = np.full((self.lengths.max(), len(self.lengths)), NO_PIECE, np.int32)
        pieces = prefixes = np.flatnonzero(self.lengths)
        while len(pieces):
            table[self.lengths[prefixes] - 1, pieces] = prefixes
            has_shorter = self.shorter[prefixes] != NO_PIECE
            pieces = pieces[has_shorter]
            prefixes = self.shorter[prefixes][has_shorter]
        return table

    def lattice(self, texts: pa.Array) -> Lattice:
        """Build the lattice for non-null texts, each preceded by the model's dummy prefix space."""
        data, text_offsets = concat_text_bytes(texts)
        longest = self._longest_pieces(np.frombuffer(data, np.uint8), text_offsets)
        lengths = self.lengths.take(longest)
        positions = np.arange(len(data) + 1)
        is_cut = np.append(
            True, np.maximum.accumulate(positions[:-1] + lengths) == positions[1:]
        )
        width = lengths.max()
        log_beta = self._backward(longest, np.flatnonzero(is_cut), width)
        log_remaining = log_beta * ~is_cut
        return Lattice(
            self, text_offsets, longest, width, is_cut, log_beta, log_remaining
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to UTF-8 bytes, treating out-of-vocabulary ids as unknown."""
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown
        )
        data, piece_offsets = from_blobs(self._surfaces.take(valid_ids), np.uint8)
        texts = to_blobs(data, piece_offsets[offsets])
        is_prefixed = pc.starts_with(texts, " ")
        return pc.if_else(is_prefixed, pc.binary_replace_slice(texts, 0, 1, ""), texts)

    @cached_property
    def _moves(self) -> np.ndarray:
        """Trie transition table, indexed by node and byte. Built per task because it is large."""
        num_nodes = len(self._longest_at)
        transitions = np.zeros(256 * num_nodes, np.min_scalar_type(num_nodes))
        transitions[self._branches] = np.arange(1, num_nodes)
        return transitions

    @cached_property
    def _beginning_weights(self) -> np.ndarray:
        return np.exp(self.log_weights)[self.beginnings]

    def _longest_pieces(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find the longest match at all positions at once, traversing the trie byte by byte."""
        # Byte 255 never occurs in UTF-8, so it stops each traversal at the end of its text.
        next_bytes = np.append(data, np.uint8(255))
        next_bytes[text_offsets] = 255
        start = np.arange(len(data))
        node = deepest = self._moves.take(data)
        while len(start):
            next_bytes = next_bytes[1:]
            node = self._moves.take(node.astype(np.intp) << 8 | next_bytes.take(start))
            active = np.flatnonzero(node != _ROOT)
            start = start.take(active)
            node = node.take(active)
            deepest[start] = node
        return self._longest_at.take(deepest)

    def _backward(
        self, longest: np.ndarray, cuts: np.ndarray, width: int
    ) -> np.ndarray:
        """Run the backward algorithm, vectorised across all spans between consecutive cut points.

        Spans are sorted longest first, so the active ones always form a leading slice.
        """
        sizes = np.diff(cuts)
        size_order = np.argsort(
            sizes.astype(np.min_scalar_type(sizes.max())), kind="stable"
        )
        ends = cuts[1:][size_order[::-1]]
        active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        log_beta = np.zeros(len(longest) + 1)
        log_total = np.zeros(len(sizes))
        # Backward sums at the next few positions, scaled by the nearest one to avoid underflow.
        betas = [np.ones(len(sizes))]
        for distance, count in enumerate(active_counts.tolist(), start=1):
            position = ends[:count] - distance
            pieces = longest.take(position)
            terms = zip(self._beginning_weights, betas)
            scale = sum(weights.take(pieces) * beta[:count] for weights, beta in terms)
            betas = [betas[0], *(beta[:count] / scale for beta in betas[: width - 1])]
            log_beta[position] = log_total = log_total[:count] + np.log(scale)
        return log_beta


@dataclass(frozen=True)
class Lattice:
    """All segmentations of a batch of texts.

    Edges are implicit: the pieces matching at a byte offset are the longest match and its prefixes.

    Attributes:
        text_offsets: Start offset of each text.
        longest: Longest matching piece at each position.
        width: Maximum length of any matching piece, in bytes.
        is_cut: Whether each position, including the end, is a cut point: a boundary shared by all
            segmentations.
        log_onwards: Log of the total weight of all paths from each position to the next cut point.
        log_remaining: Same as ``log_onwards``, but 0 at cut points.
    """

    model: PieceModel
    text_offsets: np.ndarray
    longest: np.ndarray
    width: int
    is_cut: np.ndarray
    log_onwards: np.ndarray
    log_remaining: np.ndarray

    def log_chances(self, positions: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return each piece's log-probability, given a segmentation boundary at its position."""
        log_suffix = self.log_remaining.take(
            positions + self.model.lengths.take(pieces)
        )
        return (
            self.model.log_weights.take(pieces)
            + log_suffix
            - self.log_onwards.take(positions)
        )


def _build_trie(
    surfaces: list[bytes], byte_ids: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a byte trie over the pieces.

    Returns each non-root node's incoming edge as ``parent * 256 + byte``, each node's longest
    matching piece, and each piece's longest proper prefix piece. A byte maps to its fallback piece
    unless the character it starts is itself a piece.
    """
    piece_ids = {surface: piece for piece, surface in enumerate(surfaces) if surface}
    prefixes = {
        surface[:end] for surface in piece_ids for end in range(1, len(surface) + 1)
    }
    nodes = {b"": _ROOT}
    edges = []
    longest_at = [NO_PIECE]
    prefix_pieces = np.full(len(surfaces) + 1, NO_PIECE)
    for prefix in sorted(prefixes | {bytes([byte]) for byte in range(256)}):
        parent = nodes[prefix[:-1]]
        fallback = byte_ids[prefix[0]] if parent == _ROOT else longest_at[parent]
        if prefix in piece_ids and len(prefix.decode()) > 1:
            prefix_pieces[piece_ids[prefix]] = fallback
        nodes[prefix] = len(longest_at)
        edges.append(parent << 8 | prefix[-1])
        longest_at.append(piece_ids.get(prefix, fallback))
    return np.array(edges), np.array(longest_at), prefix_pieces
