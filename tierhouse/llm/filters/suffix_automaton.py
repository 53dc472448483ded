"""A generalised suffix automaton that recognises every substring of several token sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0
_NONE = -1


class SuffixAutomaton:
    """Suffix automaton with at most two states per token.

    Each state represents the substrings that share the same set of end positions.

    Attributes:
        places: For each state, the ``(sequence, end)`` positions at which its substrings occur.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]) -> None:
        self._moves: list[dict[Hashable, int]] = [{}]
        self._shorter = [_NONE]
        self._longest = [0]
        state, prefixes = _ROOT, []
        for sequence_idx, tokens in enumerate(sequences):
            for end, token in enumerate(tokens, start=1):
                state = self._extend(state, token)
                prefixes.append((state, sequence_idx, end))
            # A unique sentinel prevents matches from crossing sequence boundaries.
            state = self._extend(state, object())

        self.places: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, sequence_idx, end in prefixes:
            for suffix in self.suffixes(state):
                self.places[suffix].append((sequence_idx, end))

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state = length = _ROOT
        for token in tokens:
            while state != _ROOT and token not in self._moves[state]:
                state = self._shorter[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield ``state`` and every state along its suffix links, excluding the root."""
        while state != _ROOT:
            yield state
            state = self._shorter[state]

    def _add_state(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._shorter.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, state: int, token: Hashable) -> int:
        new_state = self._add_state({}, _ROOT, self._longest[state] + 1)
        while state != _NONE and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._shorter[state]
        if state != _NONE:
            self._shorter[new_state] = self._split_after(state, token)
        return new_state

    def _split_after(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``token``.

        Clones the transition's target if no such state exists yet.
        """
        target = self._moves[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._shorter[target], length
        )
        self._shorter[target] = clone
        while state != _NONE and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._shorter[state]
        return clone
