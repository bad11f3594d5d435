"""Regression trees and random forests, configured for deep trees and reproducible training.

Small tables are fitted with MLlib and produce MLlib models. Large tables use the same settings
with :mod:`tractwise.ml.binned_forest`, which has its own split thresholds and random sampling.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame

from tractwise.functions.sql import quote
from tractwise.ml.binned_forest import BinnedForest, BinnedForestModel
from tractwise.ml.passes import FOLD, PACKED_ARROW_SETTINGS, Passes
from tractwise.ml.slots import FEATURES, Vectorizer, compact_slots_sql
from tractwise.ml.stage import settings_of
from tractwise.ml.tree_bins import TreeRows
from tractwise.operators.columns import LABEL
from tractwise.session import cached, session_settings

# Each level costs a pass over the rows, and doubles the node statistics that tasks exchange.
MAX_DEPTH = 10
MAX_BINS = 32
SEED = 42

# Every task sends statistics for every node, so the optimal task count scales with the square root
# of the row count. Concurrent fits share the cores, so each performs better with fewer tasks.
SINGLE_TASK_ROWS = 2_500
SEARCH_SINGLE_TASK_ROWS = 40_000
MAX_ROWS_PER_TASK = 2_000_000

# MLlib allocates objects per row and holds every node on the driver, which limits how it scales.
MOST_ROWS_FOR_MLLIB = 500_000

# Each pass's histograms are read once, so delete their shuffle files without waiting for GC.
BINNED_SETTINGS = PACKED_ARROW_SETTINGS | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def regression_tree(
    max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS, seed: int = SEED
) -> DecisionTreeRegressor:
    """Create an unpruned squared-error tree that considers every feature at each split."""
    return DecisionTreeRegressor(maxDepth=max_depth, maxBins=max_bins, seed=seed)


def random_forest(
    n_trees: int = 10,
    max_features: int | None = None,
    bootstrap: bool = True,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    seed: int = SEED,
) -> RandomForestRegressor:
    """Create a random forest that samples ``max_features`` features per split (default: all)."""
    return RandomForestRegressor(
        numTrees=n_trees,
        featureSubsetStrategy=str(max_features or "all"),
        bootstrap=bootstrap,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=-1,
    )


def build_tree_estimator(
    model: str, **params: int
) -> DecisionTreeRegressor | RandomForestRegressor:
    """Build a ``tree`` or ``forest`` estimator, for hyperparameter searches that compare both."""
    return {"tree": regression_tree, "forest": random_forest}[model](**params)


@contextmanager
def tree_input(
    prepared: DataFrame, key: str, rows_for_one_task: int = SINGLE_TASK_ROWS
) -> Iterator[DataFrame]:
    """Yield cached ``label`` and ``features`` (and ``fold``, if present) in a deterministic layout.

    MLlib derives a row's bootstrap weight from its position in its partition. That position depends
    only on the data, so a seeded forest is reproducible across clusters and storage layouts, and a
    partition recomputed after executor loss gets the same weights. Sorting by the first feature
    slot also routes adjacent rows to the same nodes, which improves CPU cache locality.
    """
    key_sql, (values_sql, _) = quote(key), compact_slots_sql(prepared)
    output_columns = [LABEL, *([FOLD] if FOLD in prepared.columns else []), FEATURES]
    count = prepared.count()
    n_partitions = math.ceil(
        max(math.sqrt(count / rows_for_one_task), count / MAX_ROWS_PER_TASK, 1)
    )
    vectorized_df = (
        Vectorizer()
        .transform(prepared)
        .selectExpr(key_sql, f"{values_sql}[0] AS _first", *output_columns)
    )
    sorted_df = vectorized_df.repartition(n_partitions, key_sql).sortWithinPartitions(
        "_first", key_sql
    )
    with cached(sorted_df.select(*output_columns)) as cached_df:
        yield cached_df


def exceeds_mllib_limit(count: int) -> bool:
    """Return whether the row count exceeds the limit for training trees with MLlib."""
    return count > MOST_ROWS_FOR_MLLIB


def supports_binned_forest(estimator: Estimator) -> bool:
    """Return whether :class:`BinnedForest` supports all of the estimator's settings."""
    if not isinstance(estimator, DecisionTreeRegressor | RandomForestRegressor):
        return False
    try:
        forest = BinnedForest.like(estimator)
    except ValueError:
        return False
    supported_estimators = random_forest(*forest), regression_tree(
        forest.max_depth, forest.max_bins, forest.seed
    )
    return settings_of(estimator) in settings_of(supported_estimators)


def fit_trees(estimator: Estimator, prepared: DataFrame, key: str) -> Model:
    """Fit a tree or forest on prepared rows. In a pipeline, put a ``Vectorizer`` before it."""
    if exceeds_mllib_limit(count := prepared.count()) and supports_binned_forest(
        estimator
    ):
        with session_settings(prepared.sparkSession, BINNED_SETTINGS):
            return BinnedForest.like(estimator).fit(
                TreeRows(Passes.over(prepared, key=key), count)
            )
    with tree_input(prepared, key) as train_df:
        return estimator.fit(train_df)


def importances(model: Model) -> list[float]:
    """Return each feature slot's share of the squared-error reduction, averaged over the trees."""
    if isinstance(model, BinnedForestModel):
        return model["importances"]
    return model.featureImportances.toArray().tolist()
