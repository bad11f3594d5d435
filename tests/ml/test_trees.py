import numpy as np
import pytest

from tests.brute_force import rmse
from tractwise.ml.slots import Vectorizer
from tractwise.ml.trees import (
    fit_trees,
    importances,
    random_forest,
    regression_tree,
    tree_input,
)

RNG = np.random.default_rng(0)
X = np.column_stack([RNG.normal(size=(600, 2)), np.ones(600)])
Y = 10.0 * (X[:, 1] > 0) + RNG.normal(size=600)


def test_leaf_predicts_mean_label(labelled, predict):
    df = labelled(X, Y)
    predictions = predict(
        fit_trees(regression_tree(), df, "id"), Vectorizer().transform(df)
    )
    for leaf_value in set(predictions):
        assert Y[predictions == leaf_value].mean() == pytest.approx(leaf_value)


def test_forest_learns_signal_regardless_of_row_order_and_partitioning(
    labelled, predict
):
    train_df = labelled(X[:400], Y[:400])
    test_df = Vectorizer().transform(labelled(X[400:], Y[400:]))
    estimator = random_forest(n_trees=5, max_depth=5)
    forest = fit_trees(estimator, train_df, "id")
    assert rmse(Y[400:], predict(forest, test_df)) < 0.4 * Y.std()
    noise_importance, signal_importance, constant_importance = importances(forest)
    assert (noise_importance + signal_importance, constant_importance) == (
        pytest.approx(1),
        0,
    )
    assert signal_importance > 0.9
    refitted_forest = fit_trees(
        estimator, train_df.orderBy("label").repartition(23), "id"
    )
    assert predict(refitted_forest, test_df) == pytest.approx(predict(forest, test_df))


@pytest.mark.parametrize("partitions", [1, 40])
def test_partition_count_depends_only_on_row_count(labelled, partitions):
    with tree_input(
        labelled(X, Y).repartition(partitions), "id", rows_for_one_task=2
    ) as df:
        assert df.rdd.getNumPartitions() == 18
