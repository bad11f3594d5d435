"""Test large-table tree and forest training, with size thresholds lowered for small inputs."""

import numpy as np
import pytest

from tractwise.ml import tree_bins, trees
from tractwise.ml.binned_forest import BinnedForestModel
from tractwise.ml.passes import Passes
from tractwise.ml.slots import Vectorizer
from tractwise.ml.tree_bins import TreeRows
from tractwise.ml.tree_nodes import TreeConfig
from tractwise.ml.trees import (
    fit_trees,
    importances,
    random_forest,
    regression_tree,
    build_tree_estimator,
)

RNG = np.random.default_rng(0)
X = np.column_stack([RNG.integers(20, size=(900, 3)), np.ones(900)])
Y = np.round(1000 * (X[:, 1] + np.sin(X[:, 0]) + RNG.normal(size=900)))
FOLDS = np.arange(900) % 3


@pytest.fixture
def rows(labelled, monkeypatch):
    monkeypatch.setattr(trees, "MOST_ROWS_FOR_MLLIB", 0)
    return labelled(X, Y, FOLDS).coalesce(2)


def assert_score_matches_standalone_fit(df, predict, params, score):
    model = fit_trees(build_tree_estimator(**params), df.filter("fold != 0"), "id")
    squared_errors = np.square(predict(model, df) - Y)
    expected = 300, squared_errors[FOLDS == 0].mean(), squared_errors[FOLDS != 0].mean()
    assert (score.n, score.mse, score.train_mse) == pytest.approx(expected)


def test_binned_tree_matches_mllib_with_same_thresholds(rows, predict):
    vectors_df = Vectorizer().transform(rows)
    binned_model = fit_trees(regression_tree(4), rows, "id")
    mllib_model = regression_tree(4).fit(vectors_df)
    assert isinstance(binned_model, BinnedForestModel)
    assert predict(binned_model, rows) == pytest.approx(
        predict(mllib_model, vectors_df)
    )
    assert importances(binned_model) == pytest.approx(importances(mllib_model))


def test_bootstrap_and_feature_sampling_are_uniform_and_independent():
    draws = np.random.default_rng(1).integers(2**64, size=100_000, dtype=np.uint64)
    configs = [TreeConfig(42, tree_index, True, 2, 10) for tree_index in range(5)]
    weights = np.array([config.weights(draws) for config in configs])
    assert weights.mean(axis=1) == pytest.approx(np.ones(5), abs=0.02)
    assert np.cov(weights) == pytest.approx(np.eye(5), abs=0.03)
    first_features, second_features = configs[0].slots(np.arange(1, 20_001), 8)
    assert (first_features < second_features).all()
    assert np.bincount([*first_features, *second_features]) == pytest.approx(
        np.full(8, 5000), rel=0.05
    )


def test_respects_mllib_only_params(rows):
    estimator = regression_tree(2).setMinInstancesPerNode(len(Y))
    assert fit_trees(estimator, rows, "id").numNodes == 1


def test_converts_only_rows_sampled_for_thresholds(rows, monkeypatch):
    def spy_reduce(passes, *args):
        row_counts.append(passes.rows.count())
        return original_reduce(passes, *args)

    def compute_thresholds(passes):
        with TreeRows(passes, len(Y)).binned(8) as binned:
            return [thresholds.tolist() for thresholds in binned.thresholds]

    row_counts = []
    original_reduce = Passes.reduce
    passes = Passes.over(rows, key="id")
    monkeypatch.setattr(tree_bins, "THRESHOLD_ROWS", 90)
    monkeypatch.setattr(Passes, "reduce", spy_reduce)
    assert compute_thresholds(passes) == compute_thresholds(passes.packed())
    assert 60 < row_counts[0] < 120
