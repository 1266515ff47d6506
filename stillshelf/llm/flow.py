"""Allocate a word budget across sources and fill their quotas with minimal repetition.

Documents are grouped by the set of sources they belong to. The flow network has one node per source
set and one per source, so its size depends on the mix configuration rather than the corpus size.
"""

from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction
from itertools import pairwise

Source = str | None
SourceSet = tuple[Source, ...]

STEPS_PER_EPOCH = 16


def allocate_capped_quotas(
    budget: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Split ``budget`` by weight, redistributing any excess over a cap to the others by weight."""
    quotas = dict.fromkeys(caps, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        quotas[source] = min(
            budget * positive_weights[source] / remaining_weight, Fraction(caps[source])
        )
        budget -= quotas[source]
        remaining_weight -= positive_weights[source]
    return quotas


def _find_augmenting_path(
    start: SourceSet, flow: Mapping[Source, Counter], demand: Mapping[Source, int]
) -> list[tuple[SourceSet, Source]]:
    """Return the shortest augmenting path to a source with unmet demand.

    Each source set on the path takes over flow that the next one was sending to a shared source.
    """
    visited, queue = set(), deque([(start, [])])
    while queue:
        source_set, path = queue.popleft()
        for source in source_set:
            if source in visited:
                continue
            visited.add(source)
            extended_path = [*path, (source_set, source)]
            if demand[source]:
                return extended_path
            queue.extend(
                (neighbor, extended_path)
                for neighbor, n_words in flow[source].items()
                if n_words
            )
    return []


def solve_min_cost_flow(
    sizes: Mapping[SourceSet, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, Counter]:
    """Return the min-cost max-flow as the number of words each source takes from each source set.

    A source set's capacity is ``max_epochs`` times its size, released in steps of 1/16 of an epoch.
    A word in the n-th step costs n, so the repetition cost is convex, and all other arcs have zero
    cost. The successive shortest paths are therefore those that start with the cheapest step.
    """
    flow = {source: Counter() for source in quotas}
    demand = dict(quotas)
    for step in range(max_epochs * STEPS_PER_EPOCH):
        for start, size in sizes.items():
            supply = (
                size * (step + 1) // STEPS_PER_EPOCH - size * step // STEPS_PER_EPOCH
            )
            while supply and (path := _find_augmenting_path(start, flow, demand)):
                reverse_arcs = [
                    (source_set, source)
                    for (_, source), (source_set, _) in pairwise(path)
                ]
                end = path[-1][1]
                bottleneck = min(
                    supply,
                    demand[end],
                    *(flow[s][source_set] for source_set, s in reverse_arcs),
                )
                for source_set, source in path:
                    flow[source][source_set] += bottleneck
                for source_set, source in reverse_arcs:
                    flow[source][source_set] -= bottleneck
                supply -= bottleneck
                demand[end] -= bottleneck
    return flow
