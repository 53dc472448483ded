"""Sample distinct lattice paths with Gumbel top-k, implemented as a perturbed A* search.

Adding Gumbel noise to the log-probability of every path and taking the top k gives a sample
without replacement. The noise is drawn lazily, top-down (Maddison et al., 2014).
The agenda holds hypotheses, each covering all paths that share a prefix and exclude certain next
pieces. A hypothesis's priority is the maximum perturbed score of its paths: a Gumbel variable
located at their total log-probability and truncated at the parent's priority. The backward
algorithm makes this heuristic exact, so the best hypothesis yields the next path without
backtracking, and the alternative branches along that path become new hypotheses.

Scores are stored as arrival times, ``exp(-score)``, so truncating a Gumbel variable reduces to
adding an exponential waiting time. The search is vectorised across all texts in the lattice.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tierhouse.llm.common.arrays import (
    changes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tierhouse.llm.tokens.lattice import NO_PIECE, Lattice

# Log-probabilities are summed in fixed point, so a text's result does not depend on its batch.
_UNITS_PER_NAT = 2.0**32
# Branches after a prefix with this cost have less probability than 53 random bits can represent.
_NEGLIGIBLE_NATS = 50


class Sample(NamedTuple):
    """One sampled path for each text whose paths are not yet exhausted.

    Attributes:
        texts: Indices of those texts.
        pieces: Concatenated piece ids of all paths.
        offsets: Start offset of each path in ``pieces``.
        log_probs: Each path's log-probability, normalised over all segmentations of its text.
    """

    texts: np.ndarray
    pieces: np.ndarray
    offsets: np.ndarray
    log_probs: np.ndarray

    def log_inclusions(self, thresholds: np.ndarray) -> np.ndarray:
        """Return each path's log inclusion probability (Kool et al., 2019).

        A path is included if it outscores the best unsampled path.
        """
        log_rate = self.log_probs + np.log(thresholds[self.texts])
        exact = np.log(
            -np.expm1(-np.exp(np.clip(log_rate, -_NEGLIGIBLE_NATS, _NEGLIGIBLE_NATS)))
        )
        return np.minimum(exact, log_rate)


class _Frontier(NamedTuple):
    """Search hypotheses, each a path prefix and a bitmask of lengths excluded for the next piece.

    A prefix is stored as a slice of the concatenated steps of all paths found so far.
    """

    text: np.ndarray
    arrival: np.ndarray
    position: np.ndarray
    avoided: np.ndarray
    prefix_start: np.ndarray
    prefix_length: np.ndarray

    def take(self, selection: np.ndarray) -> _Frontier:
        return _Frontier(*(column[selection] for column in self))


def sample_paths(
    lattice: Lattice, seeds: np.ndarray, k: int
) -> tuple[list[Sample], np.ndarray]:
    """Return each text's top k perturbed paths and the next path's arrival time (inf if none).

    Each text draws noise from its own random generator, initialised with that text's seed.
    """
    search = _Search(lattice, seeds)
    samples = [search.next_paths() for _ in range(k)]
    thresholds = np.full(len(seeds), np.inf)
    np.minimum.at(thresholds, search.agenda.text, search.agenda.arrival)
    return samples, thresholds


class _Search:
    def __init__(self, lattice: Lattice, seeds: np.ndarray) -> None:
        self._lattice = lattice
        self._model = lattice.model
        self._generators = list(
            map(np.random.default_rng, seeds.astype(np.uint64).tolist())
        )
        self._cuts = np.flatnonzero(lattice.is_cut[:-1])
        self._cuts_per_text = np.diff(np.searchsorted(self._cuts, lattice.text_offsets))
        self._found_positions = self._found_pieces = np.empty(0, np.intp)
        text_indices = np.arange(len(seeds))
        zeros = np.zeros(len(seeds), np.intp)
        arrival = -np.log(self._uniform(text_indices, zeros + 1))
        self.agenda = _Frontier(
            text_indices, arrival, lattice.text_offsets[:-1], zeros, zeros, zeros
        )

    def next_paths(self) -> Sample:
        """Pop each text's best hypothesis, sample a path from it, and push the alternatives."""
        order = np.lexsort((self.agenda.arrival, self.agenda.text))
        is_best = changes(self.agenda.text[order])
        best = self.agenda.take(order[is_best])
        remaining = self.agenda.take(order[~is_best])

        piece_at = self._complete(best)
        positions = np.flatnonzero(piece_at != NO_PIECE)
        pieces = piece_at.take(positions)
        starts = np.searchsorted(positions, self._lattice.text_offsets[best.text])
        offsets = np.append(starts, len(positions))
        step_log_probs = self._lattice.log_chances(positions, pieces)
        cumulative_costs = lengths_to_offsets(
            (-_UNITS_PER_NAT * step_log_probs).astype(np.int64)
        )

        branches = self._turns_not_taken(
            best, positions, pieces, offsets, cumulative_costs
        )
        self.agenda = _Frontier(*map(np.append, remaining, branches))
        self._found_positions = np.append(self._found_positions, positions)
        self._found_pieces = np.append(self._found_pieces, pieces)
        log_probs = -np.diff(cumulative_costs[offsets]) / _UNITS_PER_NAT
        return Sample(best.text, pieces.astype(np.int32), offsets, log_probs)

    def _uniform(self, text_indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Draw the given number of uniform values in (0, 1] from each text's generator."""
        requests = zip(text_indices.tolist(), counts.tolist(), strict=True)
        return 1 - np.concatenate(
            [[], *(self._generators[i].random(n) for i, n in requests)]
        )

    def _summed_chances(
        self, positions: np.ndarray, excluded: np.ndarray
    ) -> np.ndarray:
        """Return the cumulative probability of allowed pieces, indexed by [length - 1, position]."""
        lattice = self._lattice
        pieces = self._model.beginnings[: lattice.width].take(
            lattice.longest[positions], axis=1
        )
        is_allowed = (excluded >> np.arange(lattice.width)[:, None] & 1 == 0) & (
            pieces != NO_PIECE
        )
        probs = np.zeros(pieces.shape)
        allowed_positions = np.broadcast_to(positions, pieces.shape)[is_allowed]
        probs[is_allowed] = np.exp(
            lattice.log_chances(allowed_positions, pieces[is_allowed])
        )
        return probs.cumsum(axis=0)

    def _complete(self, hypotheses: _Frontier) -> np.ndarray:
        """Sample a path per hypothesis and return the piece starting at each position, if any.

        Spans between cut points are independent, so they are all sampled at once.
        """
        lattice = self._lattice
        text_offsets = self._lattice.text_offsets
        piece_at = np.full(text_offsets[-1], NO_PIECE)
        prefixes = concat_ranges(hypotheses.prefix_start, hypotheses.prefix_length)
        piece_at[self._found_positions[prefixes]] = self._found_pieces[prefixes]
        uniform = self._uniform(np.arange(len(text_offsets) - 1), np.diff(text_offsets))

        cumulative_probs = self._summed_chances(hypotheses.position, hypotheses.avoided)
        choice = (
            cumulative_probs < uniform[hypotheses.position] * cumulative_probs[-1]
        ).sum(axis=0)
        piece_at[hypotheses.position] = self._model.beginnings[
            choice, lattice.longest[hypotheses.position]
        ]
        resume_positions = text_offsets[1:].copy()
        resume_positions[hypotheses.text] = next_positions = (
            hypotheses.position + choice + 1
        )

        remaining_cuts = self._cuts[
            self._cuts >= np.repeat(resume_positions, self._cuts_per_text)
        ]
        position = np.append(
            remaining_cuts, next_positions[~lattice.is_cut[next_positions]]
        )
        while len(position):
            piece_at[position] = pieces = self._draw_pieces(
                position, uniform.take(position)
            )
            position = position + self._model.lengths.take(pieces)
            position = position.compress(~lattice.is_cut.take(position))
        return piece_at

    def _draw_pieces(self, positions: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Sample a piece at each position by inverse transform sampling, longest piece first.

        ``residuals`` start as uniform draws and decrease by the probability of each piece tried.
        """
        sampled = pieces = self._lattice.longest.take(positions)
        pending = np.arange(len(positions))
        while len(pending):
            residuals = residuals - np.exp(self._lattice.log_chances(positions, pieces))
            pieces = self._model.shorter.take(pieces)
            active = np.flatnonzero((residuals > 0) & (pieces != NO_PIECE))
            columns = (pending, positions, pieces, residuals)
            pending, positions, pieces, residuals = (
                column.take(active) for column in columns
            )
            sampled[pending] = pieces
        return sampled

    def _turns_not_taken(
        self,
        hypotheses: _Frontier,
        positions: np.ndarray,
        pieces: np.ndarray,
        offsets: np.ndarray,
        cumulative_costs: np.ndarray,
    ) -> _Frontier:
        """For each new path step, build a hypothesis with the same prefix that excludes the step."""
        starts = offsets[:-1]
        cutoff = np.searchsorted(
            cumulative_costs,
            cumulative_costs[starts] + int(_NEGLIGIBLE_NATS * _UNITS_PER_NAT),
        )
        suffix_starts = starts + hypotheses.prefix_length
        counts = np.clip(cutoff, suffix_starts + 1, offsets[1:]) - suffix_starts
        step = concat_ranges(suffix_starts, counts)
        path = offsets_to_row_indices(lengths_to_offsets(counts))

        position, piece = positions[step], pieces[step]
        excluded = 1 << (self._model.lengths[piece] - 1)
        has_alternative = (
            self._model.shorter[self._lattice.longest[position]] != NO_PIECE
        )
        branch_probs = (
            -np.expm1(self._lattice.log_chances(position, piece)) * has_alternative
        )
        # The first branch after the prefix inherits the parent hypothesis's exclusions.
        first_branch = lengths_to_offsets(counts)[:-1]
        excluded[first_branch] |= hypotheses.avoided
        branch_probs[first_branch] = self._summed_chances(
            hypotheses.position, excluded[first_branch]
        )[-1]

        mass = branch_probs * np.exp(
            (cumulative_costs[starts[path]] - cumulative_costs[step]) / _UNITS_PER_NAT
        )
        with np.errstate(divide="ignore"):
            arrival = (
                hypotheses.arrival[path]
                - np.log(self._uniform(hypotheses.text, counts)) / mass
            )
        prefix = len(self._found_pieces) + starts[path], step - starts[path]
        return _Frontier(
            hypotheses.text[path], arrival, position, excluded, *prefix
        ).take(mass > 0)
