"""The split, validated and preprocessed district dataset used by every model job."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from tractwise.districts import (
    CATEGORY,
    INCOME_BAND,
    FEATURE_COLUMNS,
    KEY,
    RATIO_FEATURES,
    VALUE,
)
from tractwise.functions.numeric import finite_or_null
from tractwise.ml.features import OK, STATUS
from tractwise.ml.passes import FOLD, Passes
from tractwise.ml.preparation import Preparation, PreparationModel
from tractwise.ml.slots import slot_names
from tractwise.ml.stage import settings_of
from tractwise.ml.tree_bins import TreeRows
from tractwise.ml.trees import (
    BINNED_SETTINGS,
    SEARCH_SINGLE_TASK_ROWS,
    supports_binned_forest,
    fit_trees,
    exceeds_mllib_limit,
    tree_input,
)
from tractwise.operators.checksums import checksum
from tractwise.operators.columns import LABEL, with_expressions
from tractwise.operators.splits import IS_TEST, with_folds
from tractwise.plans.inputs import read_districts
from tractwise.plans.splitting import split_by_income
from tractwise.session import cached, session_settings, ensure_min_partitions

NO_LABEL = "no_label"


def district_preparation(categorical: Sequence[str] = (CATEGORY,)) -> Preparation:
    """Build the preprocessor: median imputation, the three ratios, scaling and one-hot encoding."""
    return Preparation(
        inputs=FEATURE_COLUMNS, categorical=categorical, ratios=RATIO_FEATURES
    )


@dataclass
class Dataset:
    """Raw districts with ``is_test`` and ``label``, plus the derived DataFrames used by models.

    A row is rejected if its label or category is missing, or if it is a test row with a category
    unseen in training. All fitting uses only the valid training rows.

    Fitting scans the data repeatedly, so run it inside a ``with`` block, which caches the rows.
    DataFrames created inside the block remain valid after it exits.
    """

    split: DataFrame
    categorical: Sequence[str] = (CATEGORY,)
    _raw_folds: dict[int, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )

    @classmethod
    def of_split(cls, split_df: DataFrame) -> "Dataset":
        """Create a dataset from districts that already have an ``is_test`` column."""
        labelled_df = with_expressions(split_df, {LABEL: finite_or_null(VALUE)}).drop(
            VALUE, INCOME_BAND
        )
        return cls(ensure_min_partitions(labelled_df, KEY))

    @classmethod
    def of_tables(cls, train_df: DataFrame, test_df: DataFrame) -> "Dataset":
        """Create a dataset from the training and test tables of a stored split."""
        flagged_df = with_expressions(train_df, {IS_TEST: "false"})
        return cls.of_split(
            flagged_df.unionByName(with_expressions(test_df, {IS_TEST: "true"}))
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Dataset":
        """Read the district table and split it, stratified by income band."""
        return cls.of_split(split_by_income(read_districts(spark, data_dir)))

    def __enter__(self) -> "Dataset":
        self.split.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self.split.unpersist()

    @cached_property
    def raw_training(self) -> DataFrame:
        not_null_filters = (
            f"{name} IS NOT NULL" for name in (LABEL, *self.categorical)
        )
        return self.split.filter(" AND ".join([*not_null_filters, f"NOT {IS_TEST}"]))

    @cached_property
    def preparation(self) -> PreparationModel:
        return district_preparation(self.categorical).fit(self.raw_training)

    @cached_property
    def raw(self) -> DataFrame:
        """Valid training and test rows, before preprocessing."""
        return self._screened.filter(f"reason = '{OK}'").drop("reason")

    @property
    def rejected(self) -> DataFrame:
        """Rows that failed validation, with a ``reason`` column."""
        return self._screened.filter(f"reason != '{OK}'")

    @cached_property
    def prepared(self) -> DataFrame:
        return self.preparation.transform(self.raw)

    @cached_property
    def training(self) -> DataFrame:
        return self.preparation.transform(self.raw_training)

    @property
    def test(self) -> DataFrame:
        return self.prepared.filter(IS_TEST)

    @cached_property
    def slot_names(self) -> list[str]:
        return slot_names(self.training)

    def identity(self, folds: int) -> list:
        """Return a fingerprint of the preprocessed folds.

        It consists of a checksum of the raw values used, the fold count and the preprocessing
        settings.
        """
        return [
            self._checksum,
            folds,
            settings_of(district_preparation(self.categorical)),
        ]

    def raw_folds(self, folds: int) -> DataFrame:
        """Return raw training rows with a ``fold`` column, reusing boundaries across searches."""
        if folds not in self._raw_folds:
            self._raw_folds[folds] = with_folds(self.raw_training, KEY, {FOLD: folds})
        return self._raw_folds[folds]

    def folds(self, folds: int) -> DataFrame:
        """Return preprocessed training rows with a ``fold`` column."""
        return self.preparation.transform(self.raw_folds(folds))

    @contextmanager
    def caching_only(self, derived: DataFrame) -> Iterator[DataFrame]:
        """Temporarily cache ``derived`` instead of the raw rows, so only one copy stays cached."""
        was_cached = self.split.is_cached
        with cached(derived):
            derived.count()
            self.split.unpersist()
            try:
                yield derived
            finally:
                if was_cached:
                    self.split.persist()

    @contextmanager
    def tree_folds(self, folds: int) -> Iterator[DataFrame | TreeRows]:
        """Yield the training folds in a layout suited to fitting many tree models at once."""
        if exceeds_mllib_limit(row_count := self.raw_training.count()):
            passes = Passes.over(self.folds(folds), FOLD, KEY).packed()
            with session_settings(self.split.sparkSession, BINNED_SETTINGS):
                with self.caching_only(passes.rows):
                    yield TreeRows(passes, row_count)
            return
        with tree_input(self.folds(folds), KEY, SEARCH_SINGLE_TASK_ROWS) as rows:
            with self.caching_only(rows):
                yield rows

    def fit_trees(self, estimator: Estimator, *before: Transformer) -> Model:
        """Apply the ``before`` transformers to the training rows, then fit a tree or forest."""
        train_df = PipelineModel(list(before)).transform(self.training)
        if exceeds_mllib_limit(self.raw_training.count()) and supports_binned_forest(
            estimator
        ):
            return fit_trees(estimator, train_df, KEY)
        with tree_input(train_df, KEY) as rows, self.caching_only(rows):
            return estimator.fit(rows)

    def pipeline(self, *stages: Transformer) -> PipelineModel:
        """Build a pipeline for raw rows that applies the fitted preprocessor, then ``stages``."""
        return PipelineModel([self.preparation, *stages])

    @cached_property
    def _checksum(self) -> str:
        return checksum(
            self.raw_training.select(KEY, LABEL, *FEATURE_COLUMNS, *self.categorical)
        )

    @cached_property
    def _screened(self) -> DataFrame:
        reason_expr = f"if({LABEL} IS NULL, '{NO_LABEL}', {STATUS}) AS reason"
        return (
            self.preparation.with_status(self.split)
            .selectExpr("*", reason_expr)
            .drop(STATUS)
        )
