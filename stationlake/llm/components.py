"""Links found in one task, reduced before they join the distributed graph."""

from __future__ import annotations

import numpy as np


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (a, b) of one task reduced to (node, smallest node of its component).

    At most one edge per node is left, so a group of n equals gives n edges, not n**2.
    """
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while len(u):
        low = np.minimum(root[u], root[v])
        before = root.copy()
        np.minimum.at(root, root[u], low)
        np.minimum.at(root, root[v], low)
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            break
        open_ = root[u] != root[v]
        u, v = u[open_], v[open_]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]
