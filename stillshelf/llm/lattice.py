"""Find the minimum-cost path through a labeled lattice using bidirectional Dijkstra."""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple


class Edge(NamedTuple):
    """A directed edge with a cost and a label.

    Among a node's outgoing edges, no label may be a prefix of another unless its edge leads
    directly to the target.
    """

    tail: tuple
    head: tuple
    cost: int
    label: str


class _Search:
    """State of one search direction: its priority queue and its final and tentative distances."""

    def __init__(self, start: tuple, steps: dict[tuple, list[tuple]]):
        self.steps = steps
        self.settled = {}
        self.reached = {start: 0}
        self.heap = [(0, start)]

    def radius(self) -> float:
        return self.heap[0][0] if self.heap else math.inf

    def advance(self, opposite: "_Search") -> float:
        """Settle the nearest node and return the lowest full-path cost found through its edges."""
        distance, node = heapq.heappop(self.heap)
        best_cost = math.inf
        if node not in self.settled:
            self.settled[node] = distance
            for neighbor, edge in self.steps[node]:
                new_distance = distance + edge.cost
                best_cost = min(
                    best_cost, new_distance + opposite.reached.get(neighbor, math.inf)
                )
                if new_distance < self.reached.get(neighbor, math.inf):
                    self.reached[neighbor] = new_distance
                    heapq.heappush(self.heap, (new_distance, neighbor))
        return best_cost


class Lattice:
    """A directed graph with no negative costs or zero-cost cycles."""

    def __init__(self, edges: Iterable[Edge]):
        self._leaving = defaultdict(list)
        self._entering = defaultdict(list)
        for edge in edges:
            self._leaving[edge.tail].append((edge.head, edge))
            self._entering[edge.head].append((edge.tail, edge))

    def least_path(self, source: tuple, target: tuple) -> list[Edge] | None:
        """Return the minimum-cost path, breaking ties lexicographically by concatenated labels.

        The search continues while the two radii sum to at most the best cost, not just strictly
        less, so that every minimum-cost path crosses directly from one settled set into the other.
        """
        forward = _Search(source, self._leaving)
        reverse = _Search(target, self._entering)
        cost = min(forward.advance(reverse), reverse.advance(forward))
        while (
            forward.heap
            and reverse.heap
            and forward.radius() + reverse.radius() <= cost
        ):
            active, opposite = sorted((forward, reverse), key=_Search.radius)
            cost = min(cost, active.advance(opposite))
        if cost == math.inf:
            return None
        cost_to_go, node, path = (
            self._costs_to_go(forward.settled, reverse.settled, cost),
            source,
            [],
        )
        while node != target:
            tight_edges = (
                e
                for head, e in self._leaving[node]
                if cost_to_go.get(head) == cost - e.cost
            )
            path.append(min(tight_edges, key=lambda edge: edge.label))
            node, cost = path[-1].head, cost - path[-1].cost
        return path

    def _costs_to_go(
        self, forward_distances: dict, reverse_distances: dict, cost: int
    ) -> dict:
        """Propagate the reverse distances back to the source along all minimum-cost paths."""
        cost_to_go = dict(reverse_distances)
        stack = list(reverse_distances)
        while stack:
            node = stack.pop()
            for tail, edge in self._entering[node]:
                if (
                    tail not in cost_to_go
                    and forward_distances.get(tail)
                    == cost - cost_to_go[node] - edge.cost
                ):
                    cost_to_go[tail] = cost_to_go[node] + edge.cost
                    stack.append(tail)
        return cost_to_go
