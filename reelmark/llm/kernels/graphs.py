"""Connected components over the rows of a single tile."""

from collections.abc import Callable

import numpy as np


def find_component_roots(
    nodes: np.ndarray,
    candidates: np.ndarray,
    has_edge: Callable[[int, int], bool] | None = None,
) -> np.ndarray:
    """Return the smallest node in each node's component. An isolated node is its own root.

    ``candidates`` is a symmetric adjacency matrix. If given, ``has_edge`` filters the candidate
    pairs. It is called at most once per pair, and never for a pair that is already connected.
    """
    roots = nodes.copy()
    is_unvisited = candidates.any(axis=1)
    seeds = np.flatnonzero(is_unvisited)
    for seed in seeds[np.argsort(nodes[seeds])]:
        component = [seed] if is_unvisited[seed] else []
        is_unvisited[seed] = False
        for row in component:
            neighbors = np.flatnonzero(candidates[row] & is_unvisited).tolist()
            connected = [
                neighbor
                for neighbor in neighbors
                if has_edge is None or has_edge(row, neighbor)
            ]
            is_unvisited[connected] = False
            component += connected
        roots[component] = nodes[seed]
    return roots


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union pairs of rows in place. ``roots`` maps each row to the first row of its component."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
