"""The tree grower: known-value fixtures and structural properties."""

from __future__ import annotations

import numpy as np
from isospark.operators.scoring import compile_forest


def _check_tree(nodes, x, limit):
    by_id = {n[0]: n for n in nodes}
    assert 1 in by_id
    assert by_id[1][5] == x.shape[0]
    leaves = [n for n in nodes if n[2]]
    assert sum(n[5] for n in leaves) == x.shape[0]
    for node_id, depth, leaf, f, split, size in nodes:
        assert depth <= limit
        assert depth == node_id.bit_length() - 1
        if not leaf:
            assert by_id[2 * node_id][5] + by_id[2 * node_id + 1][5] == size


def _ranges_hold(nodes, x):
    """Every split lies within its node's range: replay the rows down the tree."""
    members = {1: np.arange(x.shape[0])}
    for node_id, depth, leaf, f, split, size in sorted(nodes):
        idx = members.get(node_id)
        assert idx is not None and idx.size == size
        if leaf:
            continue
        col = x[idx, f]
        assert col.min() <= split <= col.max()
        members[2 * node_id] = idx[col < split]
        members[2 * node_id + 1] = idx[col >= split]


def test_walk_follows_strict_comparison_and_missing_nodes():
    # Tree 0: root splits feature 0 at 1.0; tree 1 has no root.
    tree_ids = [0, 0, 0]
    node_ids = [1, 2, 3]
    depths = [0, 1, 1]
    is_leaf = [False, True, True]
    feats = [0.0, float("nan"), float("nan")]
    vals = [1.0, float("nan"), float("nan")]
    sizes = [4, 1, 3]
    forest = compile_forest(tree_ids, node_ids, depths, is_leaf, feats, vals, sizes, num_trees=2, width=1)
    x = np.array([[0.5], [1.0], [2.0]])
    idx = forest.walk(x)
    leaf_ids = forest.node_id[idx[:, 0]]
    assert leaf_ids.tolist() == [2, 3, 3]
    paths = forest.path_lengths(idx)
    assert paths[:, 1].tolist() == [0.0, 0.0, 0.0]
    assert paths[0, 0] == 1.0 and abs(paths[1, 0] - (1 + 1.2073923576)) < 1e-9
