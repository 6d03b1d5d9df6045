"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut (Greig et al., 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_source_side(
    scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties favour the source.

    A positive score is the capacity from the source, i.e. the cost of labelling the node false.
    A negative score gives the capacity to the sink. An edge costs its capacity if its endpoints
    have different labels.
    """
    excess = list(scores)
    residual: list[dict[int, int]] = [{} for _ in scores]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    source_side = [True] * len(excess)
    for deficit_node in range(len(excess)):
        while excess[deficit_node] < 0 and source_side[deficit_node]:
            excess_node, next_hop = _find_augmenting_path(
                deficit_node, excess, residual, source_side
            )
            if excess_node is None:
                # No more flow can reach these nodes, so later searches can skip them.
                for node in next_hop:
                    source_side[node] = False
            else:
                _augment(excess_node, deficit_node, next_hop, excess, residual)
    return source_side


def _find_augmenting_path(
    deficit_node: int,
    excess: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    """Run a reverse BFS over unsaturated edges, recording next hops towards ``deficit_node``."""
    next_hop = {deficit_node: deficit_node}
    queue = [deficit_node]
    for node in queue:
        for neighbour in residual[node]:
            if (
                neighbour not in next_hop
                and source_side[neighbour]
                and residual[neighbour][node] > 0
            ):
                next_hop[neighbour] = node
                if excess[neighbour] > 0:
                    return neighbour, next_hop
                queue.append(neighbour)
    return None, next_hop


def _augment(
    excess_node: int,
    deficit_node: int,
    next_hop: dict[int, int],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, node = [], excess_node
    while node != deficit_node:
        path.append((node, next_hop[node]))
        node = next_hop[node]
    flow = min(
        excess[excess_node], -excess[deficit_node], *(residual[a][b] for a, b in path)
    )
    excess[excess_node] -= flow
    excess[deficit_node] += flow
    for a, b in path:
        residual[a][b] -= flow
        residual[b][a] += flow
