import shutil

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import DenseVector, SparseVector

from tests.comparing import assert_same_rows, records
from tests.made_up import INF, NAN
from tractwise.ml.features import (
    CategoryEncoder,
    CategoryEncoderModel,
    ColumnSelector,
    GapFiller,
    RatioAdder,
    Standardizer,
)


@pytest.mark.parametrize(
    ("strategy", "fill"),
    [("median", 2.5), ("mean", 4.0), ("most_frequent", 1.0), ("approx_median", 2.0)],
)
def test_imputes_missing_values_from_training_statistics(frame, strategy, fill):
    train_df = frame("x int, empty double", [(x, None) for x in (1, 2, 3, 10, None)])
    imputer = GapFiller(columns=train_df.columns, strategy=strategy).fit(train_df)
    test_df = frame("x double, empty double", [(NAN, None), (99.0, -INF)])
    assert records(imputer.transform(test_df)) == [(fill, 0.0), (99.0, 0.0)]


def test_unknown_imputation_strategy_raises(frame):
    with pytest.raises(ValueError, match="strategy"):
        GapFiller(columns=["x"], strategy="guess").fit(frame("x double", []))


def test_scaling_uses_population_stddev_and_is_shift_invariant(frame):
    data = [(x, x + 1e9, 0.1) for x in (1.0, 2.0, 3.0, 4.0)]
    df = frame("x double, shifted double, constant double", [*data, (NAN, None, INF)])
    scaled_df = Standardizer(columns=df.columns).fit(df).transform(df)
    expected = [
        (z, z, 0.0) for z in (-1.3416407865, -0.4472135955, 0.4472135955, 1.3416407865)
    ]
    assert_same_rows(records(scaled_df), [*expected, (None, None, None)])


@pytest.fixture
def encoder(frame):
    return CategoryEncoder(column="c").fit(
        frame("c string", zip(["b", "b", "a", None, "c"]))
    )


def test_unseen_and_null_categories_are_flagged_not_zero_encoded(encoder, frame):
    assert records(
        encoder.transform(frame("c string", zip(["a", "c", "A", None])))
    ) == [
        ("a", "ok", 0, "100"),
        ("c", "ok", 2, "001"),
        ("A", "unseen_category", None, None),
        (None, "no_category", None, None),
    ]


@pytest.mark.parametrize(
    ("sparse", "kind"), [(True, SparseVector), (False, DenseVector)]
)
def test_one_hot_encoding_supports_sparse_and_dense_vectors(
    encoder, frame, sparse, kind
):
    vector = encoder.with_vector(frame("c string", [("c",)]), "v", sparse).first().v
    assert isinstance(vector, kind)
    assert list(vector.toArray()) == [0, 0, 1]
    with pytest.raises(SparkRuntimeException, match="not seen in training"):
        encoder.with_vector(frame("c string", [("z",)]), "v", sparse).collect()


def test_empty_vocabulary_flags_categories_as_unseen(frame):
    encoder = CategoryEncoder(column="c").fit(frame("c string", [(None,)]))
    assert (
        encoder.transform(frame("c string", [("a",)])).first().status
        == "unseen_category"
    )


@pytest.mark.parametrize(
    "names", [[f"c{i:04}" for i in range(5000)], ["a", "é" * 9000]], ids=len
)
def test_large_vocabulary_table_loads_from_relocated_model(
    frame, folder, tmp_path, names
):
    model = CategoryEncoder(column="c").fit(frame("c string", zip(names[::-1])))
    shutil.copytree(folder.save("encoder", model), tmp_path / "elsewhere")
    encoder = CategoryEncoderModel.load(str(tmp_path / "elsewhere"))
    assert "elsewhere" in encoder["vocabularies"][0].table

    df = frame("c string, code int", [(names[1], 7), ("other", 7), (None, 7)])
    expected = [
        (names[1], 7, "ok", 1, "01".ljust(len(names), "0")),
        ("other", 7, "unseen_category", None, None),
        (None, 7, "no_category", None, None),
    ]
    assert_same_rows(records(encoder.transform(df)), expected)
    assert encoder.with_vector(df.limit(1), "v").first().v == SparseVector(
        len(names), {1: 1}
    )


def test_pipeline_chains_stages_and_round_trips_through_save_and_load(frame, folder):
    data = [(2.0, 1.0, "x", 0), (None, 2.0, "y", 0), (6.0, 4.0, "x", 0)]
    df = frame("a double, b double, c string, unused int", data)
    stages = [
        ColumnSelector(columns=["a", "b", "c"]),
        GapFiller(columns=["a"]),
        RatioAdder(ratios=[("r", "a", "b")]),
        Standardizer(columns=["a"]),
        CategoryEncoder(column="c"),
    ]
    model = Pipeline(stages=stages).fit(df)
    result = records(model.transform(df))
    assert result[1] == (0.0, 2.0, "y", 2.0, "ok", 1, "01")
    assert (
        records(PipelineModel.load(folder.save("model", model)).transform(df)) == result
    )
