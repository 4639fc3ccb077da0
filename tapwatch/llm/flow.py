"""Minimum-cost maximum flow by the primal-dual method.

Each phase computes distances from the origin, then pushes a blocking flow along all shortest paths. The
number of phases therefore depends on the number of distinct path lengths, not on the number of paths.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Sequence

Arc = tuple[Hashable, Hashable, int, int]


def min_cost_flow(arcs: Sequence[Arc], origin: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each ``(tail, head, capacity, cost)`` arc in a min-cost max flow from origin to sink."""
    graph = _ResidualGraph(arcs)
    while sink in (distances := graph.distances(origin)):
        graph.fill_shortest_paths(origin, sink, distances)
    return graph.room[1::2]


class _ResidualGraph:
    """A residual network, with residual capacities in ``room``. Each even-indexed arc is followed by its reverse."""

    def __init__(self, arcs: Sequence[Arc]):
        self.heads = [node for tail, head, _, _ in arcs for node in (head, tail)]
        self.room = [value for _, _, capacity, _ in arcs for value in (capacity, 0)]
        # Break cost ties by arc count so that the shortest-path subgraph is acyclic.
        self.lengths = [
            value * len(self.heads) + 1
            for _, _, _, cost in arcs
            for value in (cost, -cost)
        ]
        self.leaving = defaultdict(list)
        for arc in range(len(self.heads)):
            self.leaving[self.heads[arc ^ 1]].append(arc)

    def distances(self, origin: Hashable) -> dict[Hashable, int]:
        """Return the shortest-path distance to every reachable node, using Bellman-Ford."""
        heads = self.heads
        residual = self.room
        lengths = self.lengths
        distances, frontier = {origin: 0}, {origin: None}
        while frontier:
            tails, frontier = frontier, {}
            for tail in tails:
                tail_distance = distances[tail]
                for arc in self.leaving[tail]:
                    if residual[arc] and tail_distance + lengths[arc] < distances.get(
                        heads[arc], math.inf
                    ):
                        distances[heads[arc]], frontier[heads[arc]] = (
                            tail_distance + lengths[arc],
                            None,
                        )
        return distances

    def fill_shortest_paths(
        self, origin: Hashable, sink: Hashable, distances: dict[Hashable, int]
    ) -> None:
        """Augment until every shortest path has a saturated arc. Saturated and dead-end arcs are not retried."""
        heads = self.heads
        residual = self.room
        lengths = self.lengths
        admissible_arcs = {
            tail: [
                arc
                for arc in self.leaving[tail]
                if residual[arc]
                and tail_distance + lengths[arc] == distances[heads[arc]]
            ]
            for tail, tail_distance in distances.items()
        }
        path = []
        while admissible_arcs[origin]:
            node = heads[path[-1]] if path else origin
            if node == sink:
                bottleneck = min(residual[arc] for arc in path)
                for arc in path:
                    residual[arc] -= bottleneck
                    residual[arc ^ 1] += bottleneck
                path.clear()
            elif not admissible_arcs[node]:
                admissible_arcs[heads[path.pop() ^ 1]].pop()
            elif residual[admissible_arcs[node][-1]]:
                path.append(admissible_arcs[node][-1])
            else:
                admissible_arcs[node].pop()
