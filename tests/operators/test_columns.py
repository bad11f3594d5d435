import pytest

from tests.comparing import records
from tests.made_up import INF, NAN
from tractwise.operators.columns import (
    drop_columns,
    null_non_finite,
    replace_invalid,
    select_columns,
    separate_label,
)


@pytest.fixture
def rows(frame):
    schema = "id bigint, kind string, `a.b` double, y double, n int, secret bigint"
    return frame(schema, [(1, " x", NAN, 5.0, 3, 9), (2, None, 2.0, -INF, None, 9)])


def test_select_and_drop_return_columns_in_expected_order(rows):
    assert select_columns(rows, ["a.b", "id"]).columns == ["a.b", "id"]
    assert drop_columns(rows, ["a.b", "id"]).columns == ["kind", "y", "n", "secret"]


@pytest.mark.parametrize("operator", [select_columns, drop_columns])
def test_missing_column_raises(rows, operator):
    with pytest.raises(ValueError, match="nope"):
        operator(rows, ["id", "nope"])


def test_null_non_finite_preserves_dtypes(frame):
    df = frame("x float, y double, z string", [(INF, NAN, "NaN"), (1.5, 2.5, "")])
    assert null_non_finite(df).dtypes == df.dtypes
    assert records(null_non_finite(df)) == [(None, None, "NaN"), (1.5, 2.5, "")]


def test_replace_invalid_keeps_all_rows_and_treats_null_predicate_as_false(frame):
    df = frame("x double", zip([1.0, 7.0, None]))
    assert records(replace_invalid(df, "x", "x < 5", 5.0)) == [(1.0,), (5.0,), (5.0,)]


def test_separates_label_and_groups_features_by_type(rows):
    dataset = separate_label(rows, "id", "y", hidden=["secret"])
    assert (dataset.numeric, dataset.categorical) == (["a.b", "n"], ["kind"])
    assert dataset.rows.columns == ["id", "a.b", "n", "kind", "label"]
    assert records(dataset.rows) == [
        (1, None, 3, " x", 5.0),
        (2, 2.0, None, None, None),
    ]
