"""Test tree and SVR jobs for held-out accuracy and against exact optima where available."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.brute_force import (
    fit_least_squares,
    fit_preprocessor,
    rmse,
    solve_svr_dual,
    read_train_test_split,
)
from tractwise.districts import VALUE
from tractwise.plans import models, valuation


def compute_test_rmse_and_std(predictions_df) -> tuple[float, float]:
    """Return the RMSE and the label standard deviation on the test set."""
    test = predictions_df.where("is_test").toPandas()
    return rmse(test.label, test.prediction), test.label.std(ddof=0)


@pytest.mark.parametrize(
    ("job", "bound"),
    [
        (models.tree_regression, 0.7),
        (models.forest_regression, 0.55),
        (models.svr_rbf, 0.65),
    ],
)
def test_nonlinear_models_outperform_linear_baseline(spark, larger_dir, job, bound):
    training, test = read_train_test_split(larger_dir)
    preprocess = fit_preprocessor(training)
    baseline = fit_least_squares(preprocess(training), training[VALUE].to_numpy())(
        preprocess(test)
    )
    result_df = job(spark, larger_dir)
    test_rmse, label_std = compute_test_rmse_and_std(result_df)
    assert result_df.count() == len(training) + len(test)
    assert (
        0.2 * label_std
        < test_rmse
        < min(bound * label_std, rmse(test[VALUE], baseline))
    )


def test_tree_respects_max_depth_and_max_bins(spark, odd_dir):
    result_df = models.tree_regression(spark, odd_dir, max_depth=2, max_bins=4)
    assert result_df.select("prediction").distinct().count() == 4


def test_median_income_has_highest_feature_importance(spark, odd_dir):
    ranking = models.feature_importances(spark, odd_dir).toPandas().sort_values("rank")
    assert sorted(ranking.slot) == list(range(17))
    assert ranking.feature.iloc[0] == "median_income"
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)


def test_selected_features_match_preprocessed_values(spark, odd_dir, folder):
    training, test = read_train_test_split(odd_dir)
    selected = models.forest_feature_selection(spark, odd_dir, folder.root).toPandas()
    selected_indices = sorted(row.slot for row in folder.read("kept_slots").collect())
    assert 7 in selected_indices
    assert set(selected.positions) == {",".join(map(str, selected_indices))}
    values = selected.set_index("row_id").loc[test.row_id, "f0":"f4"].to_numpy()
    assert values == pytest.approx(
        fit_preprocessor(training)(test)[:, selected_indices]
    )


def test_three_stages_are_saved_as_one_pipeline_model(spark, odd_dir, folder):
    test_rmse, label_std = compute_test_rmse_and_std(
        models.prepare_select_predict(spark, odd_dir, folder.root)
    )
    assert test_rmse < 0.6 * label_std
    _, selector, regressor = PipelineModel.load(folder.current("model")).stages
    assert (len(selector["positions"]), regressor["gamma"]) == (5, 0.2)


def test_saved_pipeline_supports_random_forest_as_final_stage(spark, odd_dir, folder):
    result = valuation.prepare_select_forest(
        spark, odd_dir, folder.root, max_depth=6
    ).toPandas()
    training, test = read_train_test_split(odd_dir)
    by_source = dict(list(result.groupby("source")))
    assert set(by_source["train"].id) == set(training.row_id)
    assert set(by_source["test"].id) == set(test.row_id)
    (positions,) = set(result.positions)
    assert "7" in positions.split(",")
    assert result.prediction.between(training[VALUE].min(), training[VALUE].max()).all()
    test_rmse = rmse(by_source["test"].label, by_source["test"].prediction)
    assert folder.read("test_error").first().rmse == pytest.approx(test_rmse)
    assert test_rmse < 0.6 * test[VALUE].std(ddof=0)

    baseline = (
        valuation.score_new_districts(spark, odd_dir).where("status = 'ok'").toPandas()
    )
    joined = baseline.merge(
        by_source["request"], "outer", left_on="request_id", right_on="id"
    )
    assert np.corrcoef(joined.prediction_x, joined.prediction_y)[0, 1] > 0.75
    assert len(joined) + folder.read("quarantined_requests").count() == 240
    assert PipelineModel.load(folder.current("model")).stages[-1].numFeatures == 5


def test_linear_svr_weights_are_optimal(spark, odd_dir):
    training, _ = read_train_test_split(odd_dir)
    x = fit_preprocessor(training)(training)
    y = training[VALUE].to_numpy()
    result = models.svr_linear(spark, odd_dir).toPandas().sort_values("slot")
    intercept, *weights = result.weight
    loss = np.maximum(np.abs(y - x @ weights - intercept) - 0.1, 0).sum()
    objective = np.dot(weights, weights) / 2 + 100 * loss
    assert list(result.objective) == pytest.approx([objective] * 18)
    assert objective <= 1.001 * solve_svr_dual(x @ x.T, y, 100.0).minimum
