"""End-to-end preprocessing from raw columns to model features, as a single tunable stage."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import DataFrame

from tractwise.functions.numeric import finite_or_null, safe_divide
from tractwise.functions.sql import array, literal, quote
from tractwise.ml.features import (
    HOT_INDEX,
    INDICATORS,
    OK,
    STATUS,
    GapFiller,
    GapFillerModel,
    StandardizerModel,
    status_sql,
)
from tractwise.ml.passes import FOLD
from tractwise.ml.slots import PREDICTION, SlotLayout, with_slots
from tractwise.ml.stage import VOCABULARIES, Stage, param
from tractwise.ml.vocabulary import Vocabulary
from tractwise.operators.columns import (
    replace_invalid,
    require_columns,
    select_columns,
    with_expressions,
    with_ratios,
)
from tractwise.operators.statistics import (
    Moments,
    column_moments,
    moments_by_group,
    tallied_medians,
    tallied_modes,
    count_values_excluding_groups,
)
from tractwise.session import cached

# Imputation strategies that can be computed exactly from value counts.
_WEIGHTED_FILL_STRATEGIES = {"median": tallied_medians, "most_frequent": tallied_modes}


class _PreparationParams(Stage):
    inputs = param("inputs", "the numeric input columns")
    categorical = param(
        "categorical", "the categorical input columns; there may be none"
    )
    ratios = param(
        "ratios", "ratios of the filled inputs, as (name, numerator, denominator)"
    )
    encoding = param("encoding", "how categories enter: one_hot, code or dropped")
    strategy = param("strategy", "how gaps are filled; see GapFiller")
    defaults = {
        "categorical": (),
        "ratios": (),
        "encoding": "one_hot",
        "strategy": "median",
    }

    @property
    def numeric_names(self) -> list[str]:
        """The names of the scaled slots: the inputs, then the ratios."""
        return [*self["inputs"], *(name for name, _, _ in self["ratios"])]


class Preparation(_PreparationParams, Estimator):
    """Imputes numeric inputs, derives ratios, scales both and encodes the categorical columns."""

    def _fit(self, df: DataFrame) -> "PreparationModel":
        vocabs = self._learn_vocabularies(df)
        imputer = GapFiller(columns=self["inputs"], strategy=self["strategy"]).fit(df)
        features_df = with_ratios(imputer.transform(df), self["ratios"])
        moments = column_moments(features_df, self.numeric_names)
        return self._model(vocabs, imputer["fills"], moments)

    def fit_leaving_out(
        self, df: DataFrame, folds: Sequence[int], strategies: Iterable[str]
    ) -> dict[tuple[int, str], "PreparationModel"]:
        """Fit fill values and scales for each (fold, strategy) pair, holding out that fold's rows.

        Medians and modes for all folds come from one set of value counts, and all models share a
        single pass to compute their scales. Vocabularies are learned from the full dataset.
        """
        inputs = self["inputs"]
        vocabs = self._learn_vocabularies(df)
        masked_df = df.selectExpr(
            *(
                f"if({FOLD} != {fold}, {quote(name)}, NULL) AS {quote(f'{fold} {name}')}"
                for fold in folds
                for name in inputs
            )
        )
        fills_by_model = {}
        with cached(
            count_values_excluding_groups(df, inputs, FOLD, folds)
        ) as value_counts_df:
            for strategy in strategies:
                if strategy in _WEIGHTED_FILL_STRATEGIES:
                    by_index = _WEIGHTED_FILL_STRATEGIES[strategy](value_counts_df)
                    by_name = {
                        name: by_index.get(i, 0.0)
                        for i, name in enumerate(masked_df.columns)
                    }
                else:
                    imputer = GapFiller(columns=masked_df.columns, strategy=strategy)
                    by_name = imputer.fit(masked_df)["fills"]
                for fold in folds:
                    fills_by_model[fold, strategy] = {
                        name: by_name[f"{fold} {name}"] for name in inputs
                    }

        fills_sql = array(
            f"struct({fold} AS fold, {array(map(literal, fills.values()))} AS fills)"
            for (fold, _), fills in fills_by_model.items()
        )
        exploded_df = df.selectExpr("*", f"posexplode({fills_sql}) AS (_number, _fit)")
        imputed_df = with_expressions(
            exploded_df.filter(f"{FOLD} != _fit.fold"),
            {
                x: f"coalesce({finite_or_null(quote(x))}, _fit.fills[{i}])"
                for i, x in enumerate(inputs)
            },
        )
        features_df = with_ratios(imputed_df, self["ratios"])
        moments = moments_by_group(
            features_df, "_number", len(fills_by_model), self.numeric_names
        )
        return {
            (fold, strategy): self.with_params(strategy=strategy)._model(
                vocabs, fills, stats
            )
            for ((fold, strategy), fills), stats in zip(
                fills_by_model.items(), moments, strict=True
            )
        }

    def _learn_vocabularies(self, df: DataFrame) -> list[Vocabulary]:
        require_columns(df, [*self["inputs"], *self["categorical"]])
        return [Vocabulary.learn(df, column) for column in self["categorical"]]

    def _model(
        self, vocabs: list[Vocabulary], fills: dict, moments: Mapping[str, Moments]
    ) -> "PreparationModel":
        scaler = StandardizerModel.of(moments)
        fitted_params = {
            "fills": fills,
            "means": scaler["means"],
            "scales": scaler["scales"],
        }
        settings = {setting.name: self[setting.name] for setting in self.params}
        return PreparationModel(**settings, **fitted_params, vocabularies=vocabs)


class PreparationModel(_PreparationParams, Model):
    """Scales the inputs in place and adds the ratios, ``indicators`` and ``slots``.

    A ratio with a zero denominator becomes 0, the training mean after scaling. A null or unseen
    category fails the job; use :func:`predict_with_status` to flag such rows instead.
    """

    fills = param("fills", "the fill value of each input")
    means = param("means", "the mean of each input and ratio after filling")
    scales = param("scales", "their population standard deviations, or 1 if constant")
    vocabularies = param(VOCABULARIES, "the known values of each categorical column")
    lenient = param(
        "lenient", "add a status, and let unknown categories pass as the first known"
    )
    defaults = _PreparationParams.defaults | {"lenient": False}

    @property
    def layout(self) -> SlotLayout:
        return SlotLayout(list(self.slot_sql), list(self.indicators.values()))

    @property
    def slot_sql(self) -> dict[str, str]:
        """SQL for the slots preceding the indicators, using the columns that ``transform`` adds."""
        if self["encoding"] not in ("one_hot", "code", "dropped"):
            raise ValueError(f"unknown encoding {self['encoding']!r}")
        slots = {name: quote(name) for name in self.numeric_names}
        codes = {vocab.column: index for index, vocab in self._indexes.items()}
        return slots | codes if self["encoding"] == "code" else slots

    @property
    def indicators(self) -> dict[str, Vocabulary]:
        """The vocabularies to one-hot encode, keyed by index column."""
        return self._indexes if self["encoding"] == "one_hot" else {}

    def with_status(self, df: DataFrame) -> DataFrame:
        """Add a ``status`` column: ``ok``, or the reason the row's categories cannot be encoded."""
        status_df = with_expressions(
            self._with_indexes(df), {STATUS: status_sql(self._indexes)}
        )
        return status_df.drop(*self._indexes)

    @property
    def _indexes(self) -> dict[str, Vocabulary]:
        return {f"{HOT_INDEX}_{i}": vocab for i, vocab in enumerate(self[VOCABULARIES])}

    def _with_indexes(self, df: DataFrame) -> DataFrame:
        require_columns(df, [*self["inputs"], *self["categorical"]])
        for index, vocab in self._indexes.items():
            df = vocab.with_index(df, index)
        return df

    def _transform(self, df: DataFrame) -> DataFrame:
        imputed_df = GapFillerModel(fills=self["fills"]).transform(
            self._with_indexes(df)
        )
        # Inputs are already imputed, so skip the individual stages' missing-value checks. This keeps
        # the generated method small enough for the JVM to JIT-compile, making it many times faster.
        scaler = StandardizerModel(means=self["means"], scales=self["scales"])
        exprs = {name: scaler.scaled_sql(name, quote(name)) for name in self["inputs"]}
        for name, numerator, denominator in self["ratios"]:
            ratio_sql = safe_divide(quote(numerator), quote(denominator))
            exprs[name] = f"coalesce({scaler.scaled_sql(name, ratio_sql)}, 0)"
        if self["lenient"]:
            exprs[STATUS] = status_sql(self._indexes)
            exprs |= {index: f"coalesce({index}, 0)" for index in self._indexes}
        else:
            exprs |= {
                index: vocab.required_sql(index)
                for index, vocab in self._indexes.items()
            }
        one_hot_sql = ", ".join(
            vocab.spelling_sql(index) for index, vocab in self._indexes.items()
        )
        scaled_df = with_expressions(imputed_df, exprs)
        encoded_df = with_expressions(scaled_df, {INDICATORS: f"concat({one_hot_sql})"})
        return with_slots(encoded_df, self.slot_sql, self.indicators)


def predict_with_status(
    model: PipelineModel, df: DataFrame, keep_cols: list[str]
) -> DataFrame:
    """Return ``keep_cols``, ``status`` and a ``prediction`` that is null unless status is ``ok``.

    The first stage of ``model`` must be a :class:`PreparationModel`. Rows with null or unseen
    categories are scored using a known category and their predictions are then set to null, so the
    input is scanned only once.
    """
    require_columns(df, keep_cols)
    preparation, *later_stages = model.stages
    scored_df = PipelineModel(
        [preparation.with_params(lenient=True), *later_stages]
    ).transform(df)
    masked_df = replace_invalid(scored_df, PREDICTION, f"{STATUS} = '{OK}'", None)
    return select_columns(masked_df, [*keep_cols, STATUS, PREDICTION])
