"""In-memory reference implementations of standard graph algorithms."""

from collections import defaultdict, deque
from collections.abc import Iterable


def build_adjacency_list(edges: Iterable[tuple]) -> dict:
    adjacency = defaultdict(set)
    for source, target in edges:
        if source != target:
            adjacency[source].add(target)
    return dict(adjacency)


def shortest_distances(adjacency: dict, start_nodes: Iterable) -> dict:
    distances = dict.fromkeys(start_nodes, 0)
    queue = deque(distances)
    while queue:
        node = queue.popleft()
        for neighbour in adjacency.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def topological_levels(edges: list[tuple]) -> dict:
    """Map each node to the length of its longest incoming path, or None if it is in or downstream of a cycle."""
    parents = build_adjacency_list((target, source) for source, target in edges)
    pending, levels, level = {node for edge in edges for node in edge}, {}, 0
    while ready := {
        node for node in pending if pending.isdisjoint(parents.get(node, ()))
    }:
        levels.update(dict.fromkeys(ready, level))
        pending, level = pending - ready, level + 1
    return {**levels, **dict.fromkeys(pending)}


def find_components(edges: list[tuple]) -> list[set]:
    adjacency = build_adjacency_list(
        [*edges, *((target, source) for source, target in edges)]
    )
    unvisited = {node for edge in edges for node in edge}
    components = []
    while unvisited:
        components.append(set(shortest_distances(adjacency, [unvisited.pop()])))
        unvisited -= components[-1]
    return components
