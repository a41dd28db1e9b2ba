"""A robust-pruned directed graph over one shard of unit vectors (Subramanya et al., NeurIPS 2019).

The graph is stored as a matrix with one adjacency list per row, padded with the node's own index.
Search and pruning are vectorised over batches of nodes.
"""

import numpy as np

from tieout.llm.words import ragged_indices

BATCH_SIZE = 256
NUM_ENTRY_POINTS = 16


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build a graph by inserting the points in order, linking each to at most ``degree`` others.

    For each new point, a greedy search finds candidate neighbours, pruning keeps a diverse subset,
    and reverse edges are added. One extra edge links each point to the next, so every point is
    reachable and searches cannot get trapped in a tight cluster.
    """
    num_points = len(points)
    graph = np.repeat(np.arange(num_points)[:, None], degree, axis=1)
    num_inserted = 1
    while num_inserted < num_points:
        new_nodes = np.arange(
            num_inserted, min(num_inserted + min(num_inserted, BATCH_SIZE), num_points)
        )
        graph_candidates = beam_search(
            points[:num_inserted], graph[:num_inserted], points[new_nodes], beam_width
        )
        # Points in the same batch are not in the graph yet, so compare them directly.
        batch_candidates = new_nodes[
            np.argsort(-points[new_nodes] @ points[new_nodes].T, axis=1)[
                :, : degree // 4 + 2
            ]
        ]
        graph[new_nodes] = robust_prune(
            points,
            new_nodes,
            np.hstack([graph_candidates, batch_candidates]),
            degree,
            alpha,
        )
        _add_reverse_edges(points, graph, new_nodes, alpha)
        num_inserted = new_nodes[-1] + 1
    return np.column_stack([graph, np.roll(np.arange(num_points), -1)])


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the ``beam_width`` nearest visited points for each query, nearest first.

    The search starts from a few entry points and expands the nearest unexpanded point in the beam
    until none remain. Short results are padded with duplicates.
    """
    active_rows = np.arange(len(queries))
    num_entry_points = min(NUM_ENTRY_POINTS, len(points), beam_width)
    visited = np.zeros((len(queries), len(points)), bool)
    visited[:, :num_entry_points] = True
    # Each entry bit-packs the distance, point index and "expanded" flag, so merging is one sort.
    beams = np.full((len(queries), beam_width), np.int64(0x7F800000 << 32 | 1))
    beams[:, :num_entry_points] = _encode_beam_entries(
        queries @ points[:num_entry_points].T, np.arange(num_entry_points)
    )
    beams.sort(axis=1)
    while True:
        expanded = beams[active_rows] & 1
        next_idx = expanded.argmin(axis=1)
        has_unexpanded = expanded[np.arange(len(active_rows)), next_idx] == 0
        active_rows = active_rows[has_unexpanded]
        next_idx = next_idx[has_unexpanded]
        if not len(active_rows):
            return (beams & 0xFFFFFFFF) >> 1
        neighbours = graph[(beams[active_rows, next_idx] & 0xFFFFFFFF) >> 1]
        beams[active_rows, next_idx] |= 1
        cosines = np.matmul(
            points.take(neighbours, axis=0), queries[active_rows, :, None]
        )[:, :, 0]
        flat_indices = active_rows[:, None] * len(points) + neighbours
        new_entries = np.where(
            visited.take(flat_indices),
            np.iinfo(np.int64).max,
            _encode_beam_entries(cosines, neighbours),
        )
        visited.put(flat_indices, True)
        beams[active_rows] = np.sort(
            np.hstack([beams[active_rows], new_entries]), axis=1
        )[:, :beam_width]


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Return each node's new adjacency list, selecting its candidates nearest first.

    A candidate is pruned if a selected neighbour is ``alpha`` times closer to it than the node is.
    The first pass prunes strictly, so distant candidates in new directions get an edge before the
    relaxed pass fills the list with nearby ones.
    """
    candidates = np.sort(candidates, axis=1)
    is_self_or_duplicate = (candidates == nodes[:, None]) | (
        np.diff(candidates, axis=1, prepend=-1) == 0
    )
    offsets = points[candidates] - points[nodes, None]
    sq_dists = np.einsum("ncd,ncd->nc", offsets, offsets)
    pairwise_sq_dists = (
        sq_dists[:, :, None]
        + sq_dists[:, None]
        - 2 * offsets @ offsets.transpose(0, 2, 1)
    )
    remaining_sq_dists = np.where(is_self_or_duplicate, np.inf, sq_dists)
    sq_dists_to_selected = np.full(candidates.shape, np.inf, np.float32)
    selected = np.repeat(nodes[:, None], degree, axis=1)
    num_selected = np.zeros(len(nodes), np.int64)
    for factor in (1, alpha**2):
        active_rows = np.flatnonzero(num_selected < degree)
        while len(active_rows):
            eligible_sq_dists = np.where(
                factor * sq_dists_to_selected[active_rows] > sq_dists[active_rows],
                remaining_sq_dists[active_rows],
                np.inf,
            )
            has_candidate = np.isfinite(eligible_sq_dists.min(axis=1))
            active_rows = active_rows[has_candidate]
            nearest_idx = eligible_sq_dists.argmin(axis=1)[has_candidate]
            selected[active_rows, num_selected[active_rows]] = candidates[
                active_rows, nearest_idx
            ]
            remaining_sq_dists[active_rows, nearest_idx] = np.inf
            sq_dists_to_selected[active_rows] = np.minimum(
                sq_dists_to_selected[active_rows],
                pairwise_sq_dists[active_rows, nearest_idx],
            )
            num_selected[active_rows] += 1
            active_rows = active_rows[num_selected[active_rows] < degree]
    return selected


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, new_nodes: np.ndarray, alpha: float
) -> None:
    """Add the new nodes to their neighbours' adjacency lists and re-prune those lists in place."""
    degree = graph.shape[1]
    order = np.argsort(graph[new_nodes].reshape(-1), kind="stable")
    targets, in_degrees = np.unique(graph[new_nodes], return_counts=True)
    sources = np.repeat(targets[:, None], in_degrees.max(), axis=1)
    sources[ragged_indices(in_degrees)] = new_nodes[order // degree]
    in_degree_order = np.argsort(in_degrees)
    for batch_indices in np.split(
        in_degree_order, range(BATCH_SIZE, len(targets), BATCH_SIZE)
    ):
        nodes = targets[batch_indices]
        candidates = np.hstack(
            [graph[nodes], sources[batch_indices, : in_degrees[batch_indices].max()]]
        )
        graph[nodes] = robust_prune(points, nodes, candidates, degree, alpha)


def _encode_beam_entries(cosines: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    distances = np.maximum(1 - cosines, 0).astype(np.float32, copy=False)
    return distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
