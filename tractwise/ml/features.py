"""Individual preprocessing stages: column selection, imputation, ratios, scaling and encoding.

Fitting aggregates a few statistics per column. Fitted stages inline them as literals, so each
transform is a projection that works on batch or streaming data. Only a large vocabulary requires
a join.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.numeric import finite_or_null
from tractwise.functions.sql import literal, quote
from tractwise.ml.slots import with_sparse_indicators
from tractwise.ml.stage import VOCABULARIES, Stage, param
from tractwise.ml.vocabulary import Vocabulary
from tractwise.operators.columns import select_columns, with_expressions, with_ratios
from tractwise.operators.sketches import estimate_medians
from tractwise.operators.statistics import (
    Moments,
    column_moments,
    means,
    medians,
    modes,
)

STATUS = "status"
OK = "ok"
NO_CATEGORY = "no_category"
UNSEEN_CATEGORY = "unseen_category"
HOT_INDEX = "hot_index"
INDICATORS = "indicators"

FILL_STRATEGIES = {
    "mean": means,
    "median": medians,
    "most_frequent": modes,
    "approx_median": estimate_medians,
}


class ColumnSelector(Stage, Transformer):
    """Selects the named columns, in the given order."""

    columns = param("columns", "the columns to keep")

    def _transform(self, df: DataFrame) -> DataFrame:
        return select_columns(df, self["columns"])


class RatioAdder(Stage, Transformer):
    """Appends ratio columns. Non-finite ratios become null."""

    ratios = param("ratios", "a list of (name, numerator, denominator)")

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_ratios(df, self["ratios"])


class GapFiller(Stage, Estimator):
    """Learns an imputation value for each numeric column, or 0 if all its values are missing.

    Unlike MLlib's ``Imputer``, the median is exact and averages the middle two values.
    """

    columns = param("columns", "the numeric columns to fill")
    strategy = param("strategy", f"one of {', '.join(FILL_STRATEGIES)}")
    defaults = {"strategy": "median"}

    def _fit(self, df: DataFrame) -> "GapFillerModel":
        if self["strategy"] not in FILL_STRATEGIES:
            raise ValueError(f"unknown fill strategy {self['strategy']!r}")
        fill_values = FILL_STRATEGIES[self["strategy"]](df, self["columns"])
        return GapFillerModel(
            fills={name: fill_values.get(name, 0.0) for name in self["columns"]}
        )


class GapFillerModel(Stage, Model):
    """Replaces nulls, NaN and infinities with the learned fill values."""

    fills = param("fills", "the fill value of each column")

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {
            name: f"coalesce({finite_or_null(quote(name))}, {literal(fill_value)})"
            for name, fill_value in self["fills"].items()
        }
        return with_expressions(df, exprs)


class Standardizer(Stage, Estimator):
    """Learns each column's mean and population standard deviation, using 1 for constant columns."""

    columns = param("columns", "the numeric columns to scale")

    def _fit(self, df: DataFrame) -> "StandardizerModel":
        return StandardizerModel.of(column_moments(df, self["columns"]))


class StandardizerModel(Stage, Model):
    """Subtracts the learned means and divides by the learned scales. Missing values stay null."""

    means = param("means", "what to subtract from each column")
    scales = param("scales", "what to divide each column by")

    @classmethod
    def of(cls, moments: Mapping[str, Moments]) -> "StandardizerModel":
        """Create a model from the moments of each column."""
        return cls(
            means={name: stats.mean or 0.0 for name, stats in moments.items()},
            scales={name: stats.std or 1.0 for name, stats in moments.items()},
        )

    def scaled_sql(self, name: str, expr: str) -> str:
        """Return SQL that standardises ``expr`` with the mean and scale of column ``name``."""
        return f"({expr} - {literal(self['means'][name])}) * {literal(1 / self['scales'][name])}"

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {
            name: self.scaled_sql(name, finite_or_null(quote(name)))
            for name in self["means"]
        }
        return with_expressions(df, exprs)


class CategoryEncoder(Stage, Estimator):
    """Learns a string column's distinct non-null values in code point order, at any cardinality."""

    column = param("column", "the text column to encode")

    def _fit(self, df: DataFrame) -> "CategoryEncoderModel":
        return CategoryEncoderModel(vocabularies=[Vocabulary.learn(df, self["column"])])


class CategoryEncoderModel(Stage, Model):
    """Adds ``status``, the category's ``hot_index`` and one-hot ``indicators`` such as ``01000``.

    A null or unseen category is flagged in ``status`` and encoded as null, never as all zeros.
    """

    vocabularies = param(VOCABULARIES, "the one vocabulary of the encoded column")

    def with_vector(
        self, df: DataFrame, output_col: str, sparse: bool = True
    ) -> DataFrame:
        """Add the indicators as an MLlib vector. A null or unseen category fails the job."""
        (vocab,) = self[VOCABULARIES]
        indexed_df = vocab.with_index(df, HOT_INDEX)
        index_sql = vocab.required_sql(HOT_INDEX)
        if sparse:
            return with_sparse_indicators(indexed_df, index_sql, vocab.size, output_col)
        validated_df = with_expressions(indexed_df, {HOT_INDEX: index_sql})
        indicators = F.expr(vocab.indicators_sql(HOT_INDEX))
        return validated_df.withColumn(output_col, array_to_vector(indicators))

    def _transform(self, df: DataFrame) -> DataFrame:
        (vocab,) = self[VOCABULARIES]
        passthrough_cols = df.drop(STATUS, HOT_INDEX, INDICATORS).columns
        return vocab.with_index(df, HOT_INDEX).selectExpr(
            *map(quote, passthrough_cols),
            f"{status_sql({HOT_INDEX: vocab})} AS {STATUS}",
            HOT_INDEX,
            f"{vocab.spelling_sql(HOT_INDEX)} AS {INDICATORS}",
        )


def status_sql(vocabs: Mapping[str, Vocabulary]) -> str:
    """Return SQL that flags null or unseen categories, given vocabularies keyed by index column."""
    missing = (
        " OR ".join(f"{quote(vocab.column)} IS NULL" for vocab in vocabs.values())
        or "false"
    )
    unseen = " OR ".join(f"{index_col} IS NULL" for index_col in vocabs) or "false"
    return f"if({missing}, '{NO_CATEGORY}', if({unseen}, '{UNSEEN_CATEGORY}', '{OK}'))"
