"""Allocate tokens to source quotas with a min-cost flow that minimizes repetition.

The network has one node per membership pattern (a set of sources shared by some documents) and
one per source, so its size does not depend on the number of documents::

    supply --(tokens, cost rising per pass)--> pattern --(zero cost)--> source --(quota)--> sink
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]


def capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], total: float
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each target and redistributing the excess."""
    targets = dict.fromkeys(weights, 0.0)
    positive_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        target = min(
            remaining * positive_weights[source] / remaining_weight, caps[source]
        )
        targets[source] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def route_tokens(
    sizes: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps: int = 8,
) -> dict[Pattern, Counter[Source]]:
    """Solve the min-cost max-flow and return the token count from each pattern to each source.

    A pattern supplies its size up to ``max_epochs`` times, split into ``steps`` arcs per epoch.
    A token on its n-th arc costs n, so a pattern's cost is quadratic in its number of epochs. All
    other arcs have zero cost, so successive shortest paths use the supply arcs in order of cost.
    An augmenting path may reroute an overlapping pattern's tokens to another of its sources.
    """
    network = _FlowNetwork(quotas)
    active_patterns = {pattern: size for pattern, size in sizes.items() if size}
    for arc in range(max_epochs * steps):
        # A pattern that cannot saturate one arc has no augmenting path for later arcs either.
        for pattern, size in list(active_patterns.items()):
            if not network.send(
                pattern, size * (arc + 1) // steps - size * arc // steps
            ):
                del active_patterns[pattern]
    flows: dict[Pattern, Counter[Source]] = {pattern: Counter() for pattern in sizes}
    for source, inflows in network.inflows.items():
        for pattern, n_tokens in (+inflows).items():
            flows[pattern][source] = n_tokens
    return flows


class _FlowNetwork:
    """Tracks the current flow from patterns to sources and each source's remaining quota."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.room = Counter(quotas)
        self.inflows: dict[Source, Counter[Pattern]] = defaultdict(Counter)

    def send(self, origin: Pattern, n_tokens: int) -> bool:
        """Push up to ``n_tokens`` along augmenting paths and return whether all were routed."""
        while n_tokens and (path := self._path(origin)):
            reverse_arcs = [(path[i][0], path[i - 1][1]) for i in range(1, len(path))]
            reverse_capacities = [
                self.inflows[source][pattern] for pattern, source in reverse_arcs
            ]
            last_source = path[-1][1]
            bottleneck = min(n_tokens, self.room[last_source], *reverse_capacities)
            for pattern, source in path:
                self.inflows[source][pattern] += bottleneck
            for pattern, source in reverse_arcs:
                self.inflows[source][pattern] -= bottleneck
            self.room[last_source] -= bottleneck
            n_tokens -= bottleneck
        return not n_tokens

    def _path(self, origin: Pattern) -> list[tuple[Pattern, Source]]:
        """Find a shortest augmenting path by BFS and return its forward arcs, or ``[]`` if none."""
        queue = deque([(origin, [])])
        seen_patterns = {origin}
        seen_sources = set()
        while queue:
            pattern, path = queue.popleft()
            for source in sorted(pattern, key=lambda source: -self.room[source]):
                extended_path = [*path, (pattern, source)]
                if self.room[source] > 0:
                    return extended_path
                if source not in seen_sources:
                    seen_sources.add(source)
                    neighbours = [
                        candidate
                        for candidate in +self.inflows[source]
                        if candidate not in seen_patterns
                    ]
                    seen_patterns.update(neighbours)
                    queue.extend((neighbour, extended_path) for neighbour in neighbours)
        return []
