"""Minimum-cost flow by successive shortest paths, for networks with one node per shard."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass, field


@dataclass(eq=False)
class Arc:
    head: Hashable
    capacity: int
    cost: int
    flow: int = 0
    reverse: Arc = field(init=False, repr=False)

    @property
    def room(self) -> int:
        return self.capacity - self.flow


class FlowNetwork:
    """A directed network with non-negative integer capacities and costs."""

    def __init__(self) -> None:
        self._arcs: dict[Hashable, list[Arc]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> None:
        forward = Arc(head, capacity, cost)
        backward = Arc(tail, 0, -cost)
        forward.reverse, backward.reverse = backward, forward
        self._arcs[tail].append(forward)
        self._arcs[head].append(backward)

    def cheapest_routes(
        self, source: Hashable, sink: Hashable
    ) -> list[tuple[list[Hashable], int]]:
        """Compute a min-cost max flow and return each path's intermediate nodes and flow."""
        while sink in (distances := self._distances(source)):

            def is_admissible(tail: Hashable, arc: Arc) -> bool:
                return (
                    arc.room > 0 and distances[tail] + arc.cost == distances[arc.head]
                )

            for path in self._paths(source, sink, is_admissible):
                _augment_path(path, min(arc.room for arc in path))

        routes = []
        for path in self._paths(source, sink, lambda _, arc: arc.flow > 0):
            path_flow = min(arc.flow for arc in path)
            _augment_path(path, -path_flow)
            routes.append(([arc.head for arc in path[:-1]], path_flow))
        return routes

    def _distances(self, source: Hashable) -> dict[Hashable, int]:
        """Compute shortest-path costs from ``source`` in the residual graph using Bellman-Ford."""
        distances, queue = {source: 0}, deque([source])
        while queue:
            tail = queue.popleft()
            for arc in self._arcs[tail]:
                new_distance = distances[tail] + arc.cost
                if arc.room > 0 and new_distance < distances.get(
                    arc.head, new_distance + 1
                ):
                    distances[arc.head] = new_distance
                    queue.append(arc.head)
        return distances

    def _paths(
        self,
        source: Hashable,
        sink: Hashable,
        is_usable: Callable[[Hashable, Arc], bool],
    ) -> Iterator[list[Arc]]:
        """Yield source-to-sink paths of usable arcs by depth-first search, trying dead ends once.

        The caller must make at least one arc of each path unusable before requesting the next.
        """
        remaining_arcs = {node: deque(arcs) for node, arcs in self._arcs.items()}
        nodes, path = [source], []
        while remaining_arcs[source]:
            arcs = remaining_arcs[nodes[-1]]
            if nodes[-1] == sink:
                yield path
                nodes, path = [source], []
            elif not arcs:
                del nodes[-1], path[-1]
                remaining_arcs[nodes[-1]].popleft()
            elif is_usable(nodes[-1], arcs[0]) and arcs[0].head not in nodes:
                nodes.append(arcs[0].head)
                path.append(arcs[0])
            else:
                arcs.popleft()


def _augment_path(path: list[Arc], amount: int) -> None:
    for arc in path:
        arc.flow += amount
        arc.reverse.flow -= amount
