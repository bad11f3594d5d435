"""Test deep trees on large tables, where a single task grows each small node's full subtree."""

import numpy as np
import pytest

from tractwise.ml import tree_nodes, trees
from tractwise.ml.tree_nodes import TreeConfig, Router, grow_subtree, root, row_totals
from tractwise.ml.trees import fit_trees

RNG = np.random.default_rng(0)
X = np.unique(RNG.integers(20, size=(900, 3)), axis=0).astype(float)
Y = 1000 * (X[:, 1] + np.sin(X[:, 0]) + RNG.normal(size=len(X)))
FOLDS = np.arange(len(X)) % 3


@pytest.mark.parametrize("bins", [20, 200])
def test_split_search_skips_constant_features_and_single_row_nodes(bins, monkeypatch):
    def spy_best_splits(histograms, slots, bins):
        search_sizes.append(slots.size)
        return original_best_splits(histograms, slots, bins)

    search_sizes = []
    original_best_splits = tree_nodes.best_splits
    monkeypatch.setattr(tree_nodes, "best_splits", spy_best_splits)
    bin_indices = np.vstack([np.ones(len(Y)), X.T]).astype(np.uint8)
    totals = row_totals(np.ones(len(Y)), Y)
    nodes = grow_subtree(
        root(totals.sum()), TreeConfig(42, 0, False, 4, 30), bin_indices, totals, bins
    )
    router = Router.of(nodes, bins)
    assert router.value[router.descend(bin_indices, 30)] == pytest.approx(Y)
    assert sum(search_sizes) == 3 * (len(Y) - 1)
