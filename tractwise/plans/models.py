"""Training jobs that fit one model of each family on the prepared training rows."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tractwise.districts import CATEGORY, KEY
from tractwise.ml.features import STATUS
from tractwise.ml.linear import LinearModel, solve_least_squares
from tractwise.ml.passes import Passes
from tractwise.ml.preparation import predict_with_status
from tractwise.ml.scatter import Scatter, scatter_by_fold
from tractwise.ml.selection import SlotSelection, TopSlotSelector, rank_slots
from tractwise.ml.slots import PREDICTION, SLOTS, Vectorizer
from tractwise.ml.svr import SupportVectorRegressor
from tractwise.ml.trees import (
    MAX_BINS,
    MAX_DEPTH,
    importances,
    random_forest,
    regression_tree,
)
from tractwise.operators.binning import cell_number
from tractwise.operators.columns import LABEL, with_expressions
from tractwise.operators.keyed import compare_tables
from tractwise.operators.ordering import head
from tractwise.operators.splits import IS_TEST
from tractwise.plans.dataset import NO_LABEL, Dataset
from tractwise.plans.features import NUM_SELECTED_SLOTS, positions_sql, selected_columns
from tractwise.session import create_local_dataframe
from tractwise.sources.storage import Folder

PREDICTION_COLUMNS = (KEY, IS_TEST, LABEL, PREDICTION)

# A district's cell in a 0.1-degree longitude/latitude grid.
MAP_CELL = "map_cell"


def gaussian_svr() -> SupportVectorRegressor:
    """Create an RBF-kernel SVR. Its cost must be on the scale of house values to fit them."""
    return SupportVectorRegressor(kernel="rbf", cost=100_000.0, gamma="auto")


def forest_importances(dataset: Dataset, **tree_params: int) -> list[float]:
    """Compute feature importances from a 30-tree random forest that samples 8 features per split."""
    return importances(
        dataset.fit_trees(random_forest(n_trees=30, max_features=8, **tree_params))
    )


def importance_table(dataset: Dataset, scores: Sequence[float]) -> DataFrame:
    """Build a DataFrame with each slot's feature name, importance and rank."""
    names = dataset.slot_names
    return create_local_dataframe(
        dataset.split.sparkSession,
        zip(range(len(names)), names, scores, rank_slots(names, scores), strict=True),
        "slot int, feature string, importance double, rank int",
    )


def fit_linear_model(dataset: Dataset) -> LinearModel:
    """Fit a least-squares model on the training set. If the set is empty, the model predicts null."""
    return _solve_linear_model(
        dataset, scatter_by_fold(Passes.over(dataset.training)).get(0)
    )


def fit_baseline(dataset: Dataset, folder: Folder) -> DataFrame:
    """Fit and save the linear model, write a prediction preview, and return train and test errors.

    A single pass computes scatter statistics for both subsets; the fit and errors derive from them.
    """
    scatter_by_subset = scatter_by_fold(Passes.over(dataset.prepared, IS_TEST))
    model = _solve_linear_model(dataset, scatter_by_subset.get(0))
    folder.save("model", dataset.pipeline(model))
    predictions_df = model.transform(dataset.training).select(KEY, LABEL, PREDICTION)
    folder.write("preview", head(predictions_df, [KEY]))
    metrics = [(name, 0, None, None) for name in ("train", "test")]
    for subset, scatter in scatter_by_subset.items():
        mse = model.mean_squared_error(scatter)
        metrics[subset] = (metrics[subset][0], scatter.n, mse, math.sqrt(mse))
    return create_local_dataframe(
        folder.spark, metrics, "subset string, n bigint, mse double, rmse double"
    )


def fit_on_selected_slots(
    dataset: Dataset, scores: Sequence[float], regressor: Estimator, folder: Folder
) -> PipelineModel:
    """Fit ``regressor`` on the top-scoring features, then save and reload the full pipeline.

    Accepts regressors from this package or from MLlib.
    """
    selection = TopSlotSelector(scores=scores, k=NUM_SELECTED_SLOTS).fit(
        dataset.training
    )
    if regressor.hasParam("featuresCol"):
        stages = [Vectorizer(), dataset.fit_trees(regressor, selection)]
    else:
        stages = [regressor.fit(selection.transform(dataset.training))]
    return PipelineModel.load(
        folder.save("model", dataset.pipeline(selection, *stages))
    )


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each district's house value with ordinary least squares."""
    with Dataset.read(spark, data_dir) as dataset:
        return (
            fit_linear_model(dataset)
            .transform(dataset.prepared)
            .select(*PREDICTION_COLUMNS)
        )


def multi_category_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every district with two least-squares models, with and without categorical features.

    ``numeric`` uses only numeric features. ``located`` also one-hot encodes ocean proximity and
    occupied grid cells, so a linear model can capture local prices. Each model is fitted on the
    training rows that are valid for it, and ``status`` gives the reason for a missing prediction.
    Saves each model as ``<name>/model`` and writes its feature names to ``<name>/slots``.
    """
    folder = Folder.for_output(spark, output)
    prediction_dfs = []
    grid_cell_sql = (
        f"{cell_number('longitude * 10')} || ',' || {cell_number('latitude * 10')}"
    )
    split_df = with_expressions(
        Dataset.read(spark, data_dir).split, {MAP_CELL: grid_cell_sql}
    )
    with Dataset(split_df) as base_dataset:
        for name, categorical in {
            "numeric": (),
            "located": (CATEGORY, MAP_CELL),
        }.items():
            dataset = replace(base_dataset, categorical=categorical)
            model, layout = (
                dataset.pipeline(fit_linear_model(dataset)),
                dataset.preparation.layout,
            )
            folder.save(f"{name}/model", model)
            folder.write(f"{name}/slots", layout.table(spark))
            prediction_dfs.append(
                predict_with_status(model, split_df, [KEY, IS_TEST, LABEL]).selectExpr(
                    f"'{name}' AS model",
                    KEY,
                    IS_TEST,
                    LABEL,
                    f"nvl2({LABEL}, {STATUS}, '{NO_LABEL}') AS {STATUS}",
                    f"{layout.width} AS n_slots",
                    f"nvl2({LABEL}, {PREDICTION}, NULL) AS {PREDICTION}",
                )
            )
    numeric_df, located_df = prediction_dfs
    return numeric_df.union(located_df)


def linear_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the linear model's train and test errors as a baseline for other models.

    Saves ``model`` with its preparation stage, and writes a ``preview`` of predictions and labels.
    """
    with Dataset.read(spark, data_dir) as dataset:
        return fit_baseline(dataset, Folder.for_output(spark, output))


def tree_regression(
    spark: SparkSession,
    data_dir: str,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Predict each district's house value with a single deep regression tree."""
    with Dataset.read(spark, data_dir) as dataset:
        return _predict_with_trees(dataset, regression_tree(max_depth, max_bins))


def forest_regression(
    spark: SparkSession,
    data_dir: str,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Predict each district's house value with a random forest of ten bootstrapped trees."""
    with Dataset.read(spark, data_dir) as dataset:
        return _predict_with_trees(
            dataset, random_forest(max_depth=max_depth, max_bins=max_bins)
        )


def feature_importances(
    spark: SparkSession,
    data_dir: str,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Rank the prepared features by random forest importance (impurity reduction)."""
    with Dataset.read(spark, data_dir) as dataset:
        scores = forest_importances(dataset, max_depth=max_depth, max_bins=max_bins)
        return importance_table(dataset, scores)


def svr_linear(spark: SparkSession, data_dir: str, cost: float = 100.0) -> DataFrame:
    """Fit a linear support vector regressor and return its weights; slot -1 is the intercept."""
    with Dataset.read(spark, data_dir) as dataset:
        model = SupportVectorRegressor(kernel="linear", cost=cost).fit(dataset.training)
    names = ["intercept", *dataset.slot_names]
    weights = [model["intercept"], *model["weights"]]
    return create_local_dataframe(
        spark,
        [(i - 1, name, weights[i], model["objective"]) for i, name in enumerate(names)],
        "slot int, feature string, weight double, objective double",
    )


def svr_rbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each district's house value with an RBF-kernel support vector regressor."""
    with Dataset.read(spark, data_dir) as dataset:
        model = gaussian_svr().fit(dataset.training)
        return model.transform(dataset.prepared).select(*PREDICTION_COLUMNS)


def forest_feature_selection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prepare the district features and select the top five by random forest importance.

    Writes ``kept_slots`` and ``selected``, and validates every stored row against the prepared data.
    """
    folder = Folder.for_output(spark, output)
    with Dataset.read(spark, data_dir) as dataset:
        scores = forest_importances(dataset)
        selection = TopSlotSelector(scores=scores, k=NUM_SELECTED_SLOTS).fit(
            dataset.training
        )
        importance_df = importance_table(dataset, scores)
        folder.write(
            "kept_slots",
            importance_df.filter(importance_df.slot.isin(selection["positions"])),
        )
        selected_df = selected_columns(selection, dataset.prepared, KEY, IS_TEST, LABEL)
        stored_df = folder.write("selected", selected_df)
        check_selection(stored_df, dataset.prepared, selection)
        return stored_df


def check_selection(
    selected_df: DataFrame, prepared_df: DataFrame, selection: SlotSelection
) -> None:
    """Raise unless ``selected_df`` matches ``prepared_df`` in both keys and selected feature values."""
    slot_exprs = {
        f"f{i}": f"{SLOTS}[{slot}]" for i, slot in enumerate(selection["positions"])
    }
    expected_df = prepared_df.selectExpr(
        KEY, *(f"{expr} AS {name}" for name, expr in slot_exprs.items())
    )
    mismatches_df = compare_tables(
        expected_df, selected_df, KEY, list(slot_exprs)
    ).filter("NOT all_equal")
    if mismatches := mismatches_df.collect():
        raise RuntimeError(
            f"the selected features differ from the prepared ones: {mismatches}"
        )


def prepare_select_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a pipeline of feature preparation, feature selection and kernel SVR that scores raw rows.

    Saves ``model`` and returns predictions from the reloaded pipeline.
    """
    folder = Folder.for_output(spark, output)
    with Dataset.read(spark, data_dir) as dataset:
        model = fit_on_selected_slots(
            dataset, forest_importances(dataset), gaussian_svr(), folder
        )
    _, selection, _ = model.stages
    predictions_df = model.transform(dataset.raw)
    return predictions_df.selectExpr(
        KEY, IS_TEST, LABEL, positions_sql(selection), PREDICTION
    )


def _solve_linear_model(dataset: Dataset, train_scatter: Scatter | None) -> LinearModel:
    if train_scatter is None:
        return LinearModel(
            weights=[0.0] * dataset.preparation.layout.width, intercept=None
        )
    return solve_least_squares(train_scatter)


def _predict_with_trees(dataset: Dataset, estimator: Estimator) -> DataFrame:
    model = dataset.pipeline(Vectorizer(), dataset.fit_trees(estimator))
    return model.transform(dataset.raw).select(*PREDICTION_COLUMNS)
