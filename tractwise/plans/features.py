"""Feature engineering jobs for districts and requests: individual steps and the full pipeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tractwise.districts import CATEGORY, FEATURE_COLUMNS, KEY
from tractwise.functions.numeric import finite_or_null
from tractwise.functions.sql import literal
from tractwise.ml.features import (
    HOT_INDEX,
    INDICATORS,
    OK,
    STATUS,
    CategoryEncoder,
    GapFiller,
    Standardizer,
)
from tractwise.ml.preparation import PreparationModel
from tractwise.ml.selection import (
    SlotSelection,
    TopSlotSelector,
    correlation_scores,
    rank_slots,
    top_slots,
)
from tractwise.ml.slots import FEATURES, SLOTS, Vectorizer, expand_vector_column
from tractwise.operators.categories import list_categories, with_codes
from tractwise.operators.columns import LABEL
from tractwise.operators.splits import IS_TEST
from tractwise.plans.dataset import Dataset
from tractwise.plans.inputs import (
    REQUEST_ID,
    read_districts,
    read_request_feed,
    read_requests,
)
from tractwise.session import create_local_dataframe
from tractwise.sources.storage import Folder

NUM_SELECTED_SLOTS = 5

# Default feature scores, in slot order: eight inputs, three ratios, then five categories.
DEFAULT_SLOT_SCORES = (
    0.08,
    0.06,
    0.06,
    0.01,
    0.01,
    0.02,
    0.01,
    0.4,
    0.06,
    0.12,
    0.03,
    0.01,
    0.1,
    0.0,
    0.01,
    0.02,
)


def round_scores(scores: Sequence[float]) -> list[float]:
    """Round scores to nine decimals so that floating-point summation error cannot break a tie."""
    return [round(score, 9) for score in scores]


def positions_sql(selection: SlotSelection) -> str:
    """Return SQL for a ``positions`` column listing the selected slots, such as ``0,1,7``."""
    return f"{literal(','.join(map(str, selection['positions'])))} AS positions"


def selected_columns(
    selection: SlotSelection, prepared_df: DataFrame, *passthrough: str
) -> DataFrame:
    """Return the ``passthrough`` columns, ``positions`` and the selected slots as ``f0``, ``f1``, etc."""
    slot_exprs = (f"{SLOTS}[{i}] AS f{i}" for i in range(len(selection["positions"])))
    return selection.transform(prepared_df).selectExpr(
        *passthrough, positions_sql(selection), *slot_exprs
    )


def write_prepared(dataset: Dataset, folder: Folder) -> DataFrame:
    """Write the rejected rows, preparation model and feature vectors; return the stored vectors."""
    folder.write("rejected", dataset.rejected)
    folder.save("preparation", dataset.preparation)
    vectors_df = Vectorizer().transform(dataset.prepared)
    return folder.write(
        "prepared", vectors_df.select(KEY, IS_TEST, LABEL, FEATURES, INDICATORS)
    )


def impute_median(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing district features with each column's exact median, which is robust to outliers.

    Saves the fitted imputer as ``gap_filler`` for reuse on other data.
    """
    features_df = read_districts(spark, data_dir).selectExpr(KEY, *FEATURE_COLUMNS)
    imputer = GapFiller(columns=FEATURE_COLUMNS, strategy="median").fit(features_df)
    Folder.for_output(spark, output).save("gap_filler", imputer)
    return imputer.transform(features_df)


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute district features with single-pass approximate medians; count imputed values per row."""
    n_missing_sql = " + ".join(
        f"int({finite_or_null(name)} IS NULL)" for name in FEATURE_COLUMNS
    )
    features_df = read_districts(spark, data_dir).selectExpr(
        KEY, *FEATURE_COLUMNS, f"{n_missing_sql} AS n_filled"
    )
    return (
        GapFiller(columns=FEATURE_COLUMNS, strategy="approx_median")
        .fit(features_df)
        .transform(features_df)
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing request features with the district table's column means."""
    return _impute_requests(spark, data_dir, "mean")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing request features with the district table's column modes."""
    return _impute_requests(spark, data_dir, "most_frequent")


def standardize(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardize district features to zero mean and unit standard deviation.

    Saves the fitted scaler as ``standardizer`` for reuse on other data.
    """
    features_df = read_districts(spark, data_dir).selectExpr(KEY, *FEATURE_COLUMNS)
    scaler = Standardizer(columns=FEATURE_COLUMNS).fit(features_df)
    Folder.for_output(spark, output).save("standardizer", scaler)
    return scaler.transform(features_df)


def label_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode each request's category as its index in the sorted list of the feed's categories.

    Writes that lookup table as ``categories``.
    """
    categories_df = list_categories(read_request_feed(spark, data_dir), CATEGORY)
    Folder.for_output(spark, output).write("categories", categories_df.drop("n"))
    requests_df = read_requests(spark, data_dir).select(REQUEST_ID, CATEGORY)
    return with_codes(requests_df, categories_df, CATEGORY)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each request's category with an encoder fitted on the districts."""
    encoder = CategoryEncoder(column=CATEGORY).fit(read_districts(spark, data_dir))
    encoded_df = encoder.transform(read_requests(spark, data_dir))
    return encoded_df.select(REQUEST_ID, STATUS, HOT_INDEX, INDICATORS)


def prepare_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute, derive ratios, scale and encode district features, fitting on training rows only.

    Writes ``prepared`` (one feature vector per row) and ``rejected``, and saves ``preparation``.
    Returns the stored vectors expanded into named columns.
    """
    with Dataset.read(spark, data_dir) as dataset:
        stored_df = write_prepared(dataset, Folder.for_output(spark, output))
    numeric_columns = dataset.preparation.numeric_names
    return expand_vector_column(stored_df).selectExpr(
        KEY, IS_TEST, LABEL, *numeric_columns, INDICATORS
    )


def preparation_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each slot's feature name and its fitted fill value, mean and scale.

    Saves ``preparation`` and reports from the reloaded model, which is what scoring would use.
    """
    with Dataset.read(spark, data_dir) as dataset:
        fitted_model = dataset.preparation
    loaded_model = PreparationModel.load(
        Folder.for_output(spark, output).save("preparation", fitted_model)
    )
    state_rows = [
        (
            slot,
            *(loaded_model[param].get(name) for param in ("fills", "means", "scales")),
        )
        for slot, name in enumerate(loaded_model.numeric_names)
    ]
    state_df = create_local_dataframe(
        spark, state_rows, "slot int, fill_value double, mean double, scale double"
    )
    return loaded_model.layout.table(spark).join(state_df, "slot", "left")


def prepare_new_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the fitted preparation model to the requests, without refitting it.

    Writes requests with a null or unseen category to ``quarantined_requests``.
    """
    with Dataset.read(spark, data_dir) as dataset:
        preparation = dataset.preparation
    feed_df = preparation.with_status(read_request_feed(spark, data_dir))
    quarantined_df = feed_df.filter(f"{STATUS} != '{OK}'").dropDuplicates([REQUEST_ID])
    Folder.for_output(spark, output).write("quarantined_requests", quarantined_df)
    valid_df = feed_df.filter(f"{STATUS} = '{OK}'").dropDuplicates([REQUEST_ID])
    columns = [REQUEST_ID, *preparation.numeric_names, INDICATORS]
    return preparation.transform(valid_df).selectExpr(*columns)


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the prepared features by absolute correlation with the label."""
    with Dataset.read(spark, data_dir) as dataset:
        names = dataset.slot_names
        scores = correlation_scores(dataset.training)
    ranks = rank_slots(names, round_scores(scores))
    selected_slots = top_slots(round_scores(scores), NUM_SELECTED_SLOTS, len(names))
    return create_local_dataframe(
        spark,
        [
            (slot, name, scores[slot], ranks[slot], slot in selected_slots)
            for slot, name in enumerate(names)
        ],
        f"slot int, feature string, score double, rank int, in_top_{NUM_SELECTED_SLOTS} boolean",
    )


def select_top_features(
    spark: SparkSession,
    data_dir: str,
    scores: Sequence[float] = DEFAULT_SLOT_SCORES,
    k: int = NUM_SELECTED_SLOTS,
) -> DataFrame:
    """Select the top ``k`` prepared features by ``scores``, preserving their original order."""
    with Dataset.read(spark, data_dir) as dataset:
        prepared_df = dataset.prepared
    return selected_columns(
        TopSlotSelector(scores=scores, k=k).fit(prepared_df), prepared_df, KEY
    )


def _impute_requests(spark: SparkSession, data_dir: str, strategy: str) -> DataFrame:
    imputer = GapFiller(columns=FEATURE_COLUMNS, strategy=strategy).fit(
        read_districts(spark, data_dir)
    )
    return imputer.transform(
        read_requests(spark, data_dir).selectExpr(REQUEST_ID, *FEATURE_COLUMNS)
    )
