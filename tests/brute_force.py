"""Naive single-machine reference implementations for testing the distributed algorithms."""

from collections import defaultdict
from collections.abc import Hashable, Iterable

Edges = Iterable[tuple[Hashable, Hashable]]


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


def neighbours(edges: Edges) -> dict[Hashable, set]:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def shortest_path_lengths(
    source: Hashable, graph: dict[Hashable, set]
) -> dict[Hashable, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in graph[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def page_rank(graph: dict[Hashable, set], iterations: int) -> dict[Hashable, float]:
    ranks = dict.fromkeys(graph, 1.0)
    for _ in range(iterations):
        ranks = {
            node: 0.15 + 0.85 * sum(ranks[x] / len(graph[x]) for x in graph[node])
            for node in graph
        }
    return ranks
