"""Score district valuation requests and retrain on the actual values reported later."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tractwise.districts import CATEGORY, FEATURE_COLUMNS, KEY, VALUE
from tractwise.functions.numeric import finite_or_null
from tractwise.functions.sql import literal
from tractwise.ml.conformal import error_margin
from tractwise.ml.features import OK, STATUS
from tractwise.ml.linear import LeastSquares
from tractwise.ml.metrics import regression_errors
from tractwise.ml.preparation import PreparationModel, predict_with_status
from tractwise.ml.slots import PREDICTION
from tractwise.ml.trees import MAX_BINS, MAX_DEPTH, random_forest
from tractwise.operators.columns import LABEL
from tractwise.operators.keyed import latest_per_key
from tractwise.operators.splits import IS_TEST
from tractwise.plans.dataset import Dataset, district_preparation
from tractwise.plans.features import positions_sql
from tractwise.plans.inputs import (
    REPORT_ID,
    REPORTED_AT,
    REQUEST_ID,
    REQUESTED_AT,
    read_report_feed,
    read_request_feed,
)
from tractwise.plans.models import (
    fit_linear_model,
    fit_on_selected_slots,
    forest_importances,
)
from tractwise.session import create_local_dataframe
from tractwise.sources.storage import Folder, load_pipeline


def fit_valuation_model(dataset: Dataset) -> PipelineModel:
    """Fit the linear model and combine it with preprocessing into a pipeline for raw rows."""
    return dataset.pipeline(fit_linear_model(dataset))


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return reports with a non-null district key and a finite value, aliased as ``label``."""
    labelled = reports.selectExpr(
        REPORT_ID, KEY, REPORTED_AT, f"{finite_or_null(VALUE)} AS {LABEL}"
    )
    return labelled.filter(f"{KEY} IS NOT NULL AND {LABEL} IS NOT NULL")


def score_new_districts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score each distinct request with a saved model; by default, fit and save a linear model.

    Writes ``predictions``, plus ``quarantined_requests`` for null or unknown categories.
    """
    folder = Folder.for_output(spark, output)
    if model is None:
        with Dataset.read(spark, data_dir) as dataset:
            model = folder.save("model", fit_valuation_model(dataset))
    return _score_requests(
        load_pipeline(spark, model), read_request_feed(spark, data_dir), folder
    )


def prediction_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None, coverage: float = 0.9
) -> DataFrame:
    """Score requests with the linear model and add a prediction interval, ``low`` to ``high``.

    The interval is calibrated on test set residuals. For districts from the same distribution, it
    contains the actual value with probability at least ``coverage``; use ``input_drift_audit`` to
    check the requests for drift. Writes ``predictions`` and ``quarantined_requests``.
    """
    folder = Folder.for_output(spark, output)
    with Dataset.read(spark, data_dir) as dataset:
        model = fit_valuation_model(dataset)
        margin = literal(
            error_margin(model.transform(dataset.raw.filter(IS_TEST)), coverage)
        )
    return _score_requests(
        model, read_request_feed(spark, data_dir), folder
    ).selectExpr(
        "*", f"{PREDICTION} - {margin} AS low", f"{PREDICTION} + {margin} AS high"
    )


def prepare_select_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Fit preprocessing, feature selection and a random forest, then score districts and requests.

    Saves the pipeline as ``model`` and predicts with the reloaded copy. Writes the ``rejected``
    districts, ``test_error``, the request ``predictions`` and ``quarantined_requests``.
    """
    folder = Folder.for_output(spark, output)
    forest = random_forest(max_depth=max_depth, max_bins=max_bins)
    with Dataset.read(spark, data_dir) as dataset:
        folder.write("rejected", dataset.rejected)
        model = fit_on_selected_slots(
            dataset, forest_importances(dataset), forest, folder
        )
        scored_districts = model.transform(dataset.raw)
        positions = positions_sql(model.stages[1])
        folder.write("test_error", regression_errors(scored_districts.filter(IS_TEST)))
    scored_requests = _score_requests(model, read_request_feed(spark, data_dir), folder)
    districts = scored_districts.selectExpr(
        f"if({IS_TEST}, 'test', 'train') AS source",
        f"{KEY} AS id",
        LABEL,
        positions,
        PREDICTION,
    )
    requests = scored_requests.filter(f"{STATUS} = '{OK}'")
    requests = requests.selectExpr(
        "'request'", REQUEST_ID, "NULL", positions, PREDICTION
    )
    return districts.union(requests)


def predictions_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's latest prediction with its latest reported actual value."""
    with Dataset.read(spark, data_dir) as dataset:
        labelled = _labelled_requests(spark, data_dir, dataset.preparation)
        scored = fit_valuation_model(dataset).transform(labelled)
        return scored.select(KEY, REQUEST_ID, REPORT_ID, LABEL, PREDICTION)


def refit_with_reported_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain with the newly labelled districts and compare both models on the same test set.

    Districts already in the dataset are not added, so no test row can leak into training.
    Writes ``added_districts`` and saves ``model_before`` and ``model_after``.
    """
    folder = Folder.for_output(spark, output)
    with Dataset.read(spark, data_dir) as dataset:
        columns = (KEY, *FEATURE_COLUMNS, CATEGORY, LABEL)
        labelled = _labelled_requests(spark, data_dir, dataset.preparation).selectExpr(
            *columns
        )
        new_districts = folder.write(
            "added_districts", labelled.join(dataset.split, KEY, "left_anti")
        )
        combined_training = dataset.raw_training.selectExpr(*columns).unionByName(
            new_districts
        )
        pipeline = Pipeline(stages=[district_preparation(), LeastSquares()])
        training_runs = {
            "before": (dataset.raw_training, fit_valuation_model(dataset)),
            "after": (combined_training, pipeline.fit(combined_training)),
        }

        results = []
        for name, (training, model) in training_runs.items():
            folder.save(f"model_{name}", model)
            metrics = regression_errors(
                model.transform(dataset.raw.filter(IS_TEST))
            ).first()
            results.append((name, training.count(), metrics.n, metrics.rmse))
        return create_local_dataframe(
            spark, results, "model string, n_train bigint, n_test bigint, rmse double"
        )


def _score_requests(model: PipelineModel, feed: DataFrame, folder: Folder) -> DataFrame:
    # Scoring is a projection, so score first and deduplicate the result, which has fewer columns.
    scored = predict_with_status(model, feed, [REQUEST_ID, KEY]).dropDuplicates(
        [REQUEST_ID]
    )
    quarantined = model.stages[0].with_status(feed).filter(f"{STATUS} != '{OK}'")
    folder.write("quarantined_requests", quarantined.dropDuplicates([REQUEST_ID]))
    return folder.write("predictions", scored)


def _labelled_requests(
    spark: SparkSession, data_dir: str, preparation: PreparationModel
) -> DataFrame:
    """Join each district's latest valid request to its latest valid report."""
    feed = preparation.with_status(read_request_feed(spark, data_dir))
    requests = feed.filter(f"{STATUS} = '{OK}'").selectExpr(
        KEY, REQUESTED_AT, REQUEST_ID, *FEATURE_COLUMNS, CATEGORY
    )
    reports = filter_valid_reports(read_report_feed(spark, data_dir))
    return latest_per_key(requests, KEY, [REQUESTED_AT, REQUEST_ID]).join(
        latest_per_key(reports, KEY, [REPORTED_AT, REPORT_ID]), KEY
    )
