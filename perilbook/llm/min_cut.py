"""Minimum-cost binary labelling of a graph, solved as a minimum cut with Dinic's max-flow algorithm."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut with the smallest source set.

    A positive value in ``terminal_capacities`` is the capacity from the source to that node, and a negative
    value gives the capacity from that node to the sink. The edges ``(u, v, capacity)`` are undirected.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    while True:
        sources = [node for node, amount in enumerate(supply) if amount > 0]
        levels = _bfs_levels(sources, residual)
        if all(supply[node] >= 0 for node in levels):
            return [node in levels for node in range(len(supply))]
        level_graph = {
            node: [v for v in residual[node] if levels.get(v) == levels[node] + 1]
            for node in levels
        }
        for source in sources:
            _push_flow(source, supply, residual, level_graph)


def _bfs_levels(sources: list[int], residual: list[dict[int, int]]) -> dict[int, int]:
    """Return the BFS level of every node reachable from ``sources`` in the residual graph."""
    levels = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in levels:
                levels[neighbor] = levels[node] + 1
                queue.append(neighbor)
    return levels


def _push_flow(
    source: int,
    supply: list[int],
    residual: list[dict],
    level_graph: dict[int, list[int]],
) -> None:
    """Push one node's supply to the sink along shortest augmenting paths, pruning dead-end edges."""
    path = [source]
    while path and supply[source] > 0:
        node = path[-1]
        if supply[node] < 0:
            path_edges = list(zip(path, path[1:]))
            flow = min(
                supply[source], -supply[node], *(residual[u][v] for u, v in path_edges)
            )
            supply[source] -= flow
            supply[node] += flow
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            saturated = (
                index
                for index, (u, v) in enumerate(path_edges, 1)
                if not residual[u][v]
            )
            del path[next(saturated, len(path)) :]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
