"""Data mix optimisation: compute per-source targets and fill them using min-cost flow."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourcePattern = tuple[Source, ...]

COST_STEPS_PER_PASS = 8


def compute_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, float], total: float
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap proportionally among the others."""
    targets = dict.fromkeys(weights, 0.0)
    positive_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda name: Fraction(caps[name]) / positive_weights[name]
    ):
        share = min(
            Fraction(caps[source]),
            remaining * positive_weights[source] / remaining_weight,
        )
        targets[source], remaining, remaining_weight = (
            float(share),
            remaining - share,
            remaining_weight - positive_weights[source],
        )
    return targets


class _ResidualNetwork:
    """Residual network between patterns and their source quotas. These arcs have zero cost and unlimited capacity."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.unmet = dict(quotas)
        self.inflow: dict[Source, Counter[SourcePattern]] = {
            source: Counter() for source in quotas
        }
        self.dead_ends: set[Source] = set()

    def _path(self, start: SourcePattern) -> list[tuple[SourcePattern, Source]]:
        """Find an augmenting path from ``start`` to an unmet quota; later patterns divert flow from the previous source."""
        paths = {
            source: [(start, source)]
            for source in start
            if source not in self.dead_ends
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if self.unmet[source]:
                return paths[source]
            for pattern in +self.inflow[source]:
                for next_source in pattern:
                    if next_source not in paths and next_source not in self.dead_ends:
                        paths[next_source] = [*paths[source], (pattern, next_source)]
                        queue.append(next_source)
        self.dead_ends.update(paths)
        return []

    def push(self, start: SourcePattern, supply: int) -> int:
        """Push up to ``supply`` units from a pattern, rerouting existing flow as needed. Return the amount pushed."""
        pushed = 0
        while pushed < supply and (path := self._path(start)):
            reverse_arcs = [
                (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
            ]
            last_source = path[-1][1]
            bottleneck = min(
                supply - pushed,
                self.unmet[last_source],
                *(self.inflow[source][supplier] for supplier, source in reverse_arcs),
            )
            for pattern, source in path:
                self.inflow[source][pattern] += bottleneck
            for pattern, source in reverse_arcs:
                self.inflow[source][pattern] -= bottleneck
            self.unmet[last_source] -= bottleneck
            pushed += bottleneck
        return pushed


def solve_min_cost_flow(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[SourcePattern, dict[Source, int]]:
    """Return the flow from each pattern to its sources that fills as much of the quotas as possible at minimum cost.

    A pattern can supply up to ``max_repeats`` times its size. Each additional eighth of a pass over it costs more than
    the previous one, so the cost is convex: unseen text is used before repeats, and repeats are spread evenly. Uses
    the successive shortest path algorithm. Only the first arc of a path has a cost, so shortest paths are found by
    enabling those arcs in ascending order of cost.
    """
    network = _ResidualNetwork(quotas)
    outflow = Counter()
    for step in range(1, max_repeats * COST_STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            capacity = size * step // COST_STEPS_PER_PASS
            outflow[pattern] += network.push(pattern, capacity - outflow[pattern])
    return {
        pattern: {source: network.inflow[source][pattern] for source in pattern}
        for pattern in sizes
    }
