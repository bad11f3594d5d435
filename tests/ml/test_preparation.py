import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline

from tests.comparing import assert_same_rows, records
from tractwise.ml.linear import LeastSquares
from tractwise.ml.preparation import Preparation, PreparationModel, predict_with_status
from tractwise.ml.slots import Vectorizer, slot_names, expand_vector_column
from tractwise.ml.trees import regression_tree

SCHEMA = "id int, a double, b double, c string, label double"
PREPROCESSOR = Preparation(
    inputs=["a", "b"], categorical=["c"], ratios=[("r", "a", "b")]
)
Z = 1.5**0.5


@pytest.fixture(scope="module")
def rows(frame):
    data = [(0, 2.0, 2.0, "y", 1.0), (1, None, 1.0, "x", 2.0), (2, 6.0, 0.0, "y", 3.0)]
    return frame(SCHEMA, data)


@pytest.fixture(scope="module")
def model(rows):
    return PREPROCESSOR.fit(rows)


def collect_features(prepared_df):
    return [features for (features,) in records(prepared_df.select("slots"))]


def test_ratios_use_imputed_values_and_zero_divisor_yields_zero(model, rows):
    prepared_df = model.transform(rows)
    assert slot_names(prepared_df) == ["a", "b", "r", "c=x", "c=y"]
    expected = [
        [-Z, Z, -1.0, 0.0, 1.0],
        [0.0, 0.0, 1.0, 1.0, 0.0],
        [Z, -Z, 0.0, 0.0, 1.0],
    ]
    assert_same_rows(collect_features(prepared_df), expected)


def test_ratios_and_encoding_are_configurable(model, rows):
    encoded_df = model.with_params(ratios=(), encoding="code").transform(rows)
    assert slot_names(encoded_df) == ["a", "b", "c"]
    assert [features[-1] for features in collect_features(encoded_df)] == [1, 0, 1]
    assert slot_names(model.with_params(encoding="dropped").transform(rows)) == [
        "a",
        "b",
        "r",
    ]
    with pytest.raises(ValueError, match="encoding"):
        model.with_params(encoding="hashed").transform(rows)


def test_supports_multiple_or_no_categorical_columns(rows):
    encoded_df = (
        PREPROCESSOR.with_params(categorical=["c", "id"]).fit(rows).transform(rows)
    )
    assert slot_names(encoded_df)[3:] == ["c=x", "c=y", "id=0", "id=1", "id=2"]
    assert (collect_features(encoded_df)[0][3:], encoded_df.first().indicators) == (
        [0, 1, 1, 0, 0],
        "01100",
    )
    numeric_df = (
        PREPROCESSOR.with_params(categorical=[])
        .fit(rows.drop("c"))
        .transform(rows.drop("c"))
    )
    assert (slot_names(numeric_df), numeric_df.first().indicators) == (
        ["a", "b", "r"],
        "",
    )


def test_batched_fold_fits_match_standalone_fits(rows):
    folds_df = rows.selectExpr("*", "id AS fold")
    models = PREPROCESSOR.fit_leaving_out(folds_df, [0, 1], ["mean", "most_frequent"])
    assert len(models) == 4
    for (fold, strategy), model in models.items():
        standalone = PREPROCESSOR.with_params(strategy=strategy).fit(
            folds_df.filter(f"fold != {fold}")
        )
        assert all(
            model[param] == pytest.approx(standalone[param])
            for param in ("fills", "means", "scales")
        )


def test_reloaded_model_produces_same_features(model, rows, folder):
    loaded_model = PreparationModel.load(folder.save("preparation", model))
    assert collect_features(loaded_model.transform(rows)) == collect_features(
        model.transform(rows)
    )


def test_stored_vectors_convert_back_to_named_columns(model, rows, folder):
    folder.write(
        "vectors", Vectorizer().transform(model.transform(rows)).select("features")
    )
    expanded_df = expand_vector_column(folder.read("vectors"))
    assert expanded_df.columns == ["a", "b", "r", "c=x", "c=y"]
    assert_same_rows(
        records(expanded_df), collect_features(model.transform(rows)), tolerance=0
    )


def test_missing_columns_and_unseen_categories_raise(model, rows, frame):
    with pytest.raises(ValueError, match="missing columns"):
        model.transform(rows.drop("b"))
    with pytest.raises(SparkRuntimeException, match="not seen in training"):
        model.transform(frame(SCHEMA, [(0, 1.0, 1.0, "z", 0.0)])).collect()


@pytest.mark.parametrize("regressor", [LeastSquares, regression_tree])
def test_predict_with_status_flags_unseen_and_null_categories(rows, frame, regressor):
    model = Pipeline(stages=[PREPROCESSOR, Vectorizer(), regressor()]).fit(rows)
    data = [
        (0, 2.0, 2.0, "y", None),
        (1, 1.0, 1.0, "Y", None),
        (2, 1.0, 1.0, None, None),
    ]
    expected = [(0, "ok", 1.0), (1, "unseen_category", None), (2, "no_category", None)]
    assert_same_rows(
        records(predict_with_status(model, frame(SCHEMA, data), ["id"])), expected
    )


def test_computes_fold_medians_and_modes_from_shared_value_counts(frame, monkeypatch):
    data = [
        (0, 1.0, 7.0),
        (0, 1.0, None),
        (1, 4.0, float("nan")),
        (1, 9.0, None),
        (2, 9.0, None),
    ]
    df = frame("fold int, a double, b double", data)
    monkeypatch.setattr("tractwise.ml.preparation.GapFiller", None)
    models = Preparation(inputs=["a", "b"]).fit_leaving_out(
        df, [0, 2], ["median", "most_frequent"]
    )
    assert {key: model["fills"] for key, model in models.items()} == {
        (0, "median"): {"a": 9.0, "b": 0.0},
        (2, "median"): {"a": 2.5, "b": 7.0},
        (0, "most_frequent"): {"a": 9.0, "b": 0.0},
        (2, "most_frequent"): {"a": 1.0, "b": 7.0},
    }
