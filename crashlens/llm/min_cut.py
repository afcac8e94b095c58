"""Binary labelling of a small graph by max-flow/min-cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence


def label_by_min_cut(
    unary_weights: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties by the fewest true labels.

    A node costs the magnitude of its unary weight if that is positive and it is labelled false, or
    negative and it is labelled true. These are the source and sink capacities, respectively. An
    edge ``(a, b, capacity)`` costs its capacity if its endpoints have different labels.
    """
    excess = list(unary_weights)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            end, predecessors = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                # No later augmenting path can pass through these nodes, so skip them from now on.
                for node in predecessors:
                    on_source_side[node] = True
            else:
                _augment(start, end, predecessors, excess, residual)
    return on_source_side


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[dict[int, int]], excluded: list[bool]
) -> tuple[int | None, dict[int, int]]:
    """Return the nearest node with residual sink capacity (or None) and the BFS predecessor map."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        if excess[node] < 0:
            return node, predecessors
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in predecessors and not excluded[neighbour]:
                predecessors[neighbour] = node
                queue.append(neighbour)
    return None, predecessors


def _augment(
    start: int,
    end: int,
    predecessors: dict[int, int],
    excess: list[int],
    residual: list[dict],
) -> None:
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
    excess[start] -= flow
    excess[end] += flow
    for a, b in path:
        residual[a][b] -= flow
        residual[b][a] += flow
