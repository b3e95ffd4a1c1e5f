"""Binary graph labelling by minimum cut (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    node_weights: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties by the fewest true labels.

    A positive node weight is the capacity of an edge from the source, and the cost of labelling the node
    false. A negative weight gives an edge to the sink, and its magnitude is the cost of labelling the node
    true. An edge (a, b, weight) costs its weight if the two nodes have different labels.

    The maximum flow is computed with shortest augmenting paths, one source edge at a time. Nodes with no
    residual path to the sink stay on the source side permanently, so later searches skip them.
    """
    excess = list(node_weights)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, weight in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + weight
    on_source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> list[int]:
        """Return a shortest augmenting path in reverse. If there is none, mark visited nodes source-side."""
        predecessors, visited = {start: start}, [start]
        for node in visited:
            if excess[node] < 0:
                path = [node]
                while path[-1] != start:
                    path.append(predecessors[path[-1]])
                return path
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in predecessors
                    and not on_source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    visited.append(neighbour)
        for node in visited:
            on_source_side[node] = True
        return []

    for start in range(len(excess)):
        while (
            excess[start] > 0
            and not on_source_side[start]
            and (path := find_augmenting_path(start))
        ):
            path_edges = list(zip(path[1:], path))
            flow = min(
                excess[start],
                -excess[path[0]],
                *(residual[a][b] for a, b in path_edges),
            )
            excess[start] -= flow
            excess[path[0]] += flow
            for a, b in path_edges:
                residual[a][b] -= flow
                residual[b][a] += flow
    return on_source_side
