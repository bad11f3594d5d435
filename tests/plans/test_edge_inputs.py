"""Test model jobs with high-cardinality categories, extreme labels or no usable rows."""

import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import SparseVector

from tests.brute_force import (
    fit_least_squares,
    fit_preprocessor,
    read_clean,
    read_train_test_split,
)
from tests.comparing import assert_matches_sql, physical_plan, records
from tractwise.districts import CATEGORY, VALUE
from tractwise.plans import features, features_sql, models, valuation
from tractwise.plans.splitting import split_leakage_audit


@pytest.fixture
def altered(odd_dir, tmp_path):
    """Return a factory that copies the edge-case tables and transforms the districts table."""

    def copy_tables(transform) -> str:
        tables_dir = shutil.copytree(odd_dir, tmp_path / "tables")
        districts = transform(pd.read_parquet(tables_dir / "districts.parquet"))
        districts.to_parquet(tables_dir / "districts.parquet", index=False)
        return str(tables_dir)

    return copy_tables


def test_high_cardinality_categories_are_encoded_prepared_and_fitted(
    spark, altered, folder
):
    def expand_categories(districts: pd.DataFrame) -> pd.DataFrame:
        rows = districts.dropna(subset=VALUE).sample(
            20_000, replace=True, random_state=0
        )
        names = [f"kind {i % 5000}" if i % 5000 else "INLAND" for i in range(len(rows))]
        return rows.assign(row_id=range(len(rows)), **{CATEGORY: names})

    tables_dir = altered(expand_categories)
    encoded_df = features.one_hot_encode(spark, tables_dir)
    assert "kind 1" not in physical_plan(encoded_df)
    assert_matches_sql(encoded_df, features_sql.ONE_HOT_ENCODE, tables_dir)

    training, test = read_train_test_split(tables_dir)
    codes = {
        name: code for code, name in enumerate(sorted(set(training[CATEGORY])), start=1)
    }
    valid_rows = pd.concat([training, test])
    prepared_df = features.prepare_features(spark, tables_dir, folder.root)
    one_hot_positions = dict(
        records(prepared_df.selectExpr("row_id", "instr(indicators, '1')"))
    )
    assert one_hot_positions == dict(
        zip(valid_rows.row_id, valid_rows[CATEGORY].map(codes), strict=True)
    )
    vector = folder.read("prepared").first().features
    assert (type(vector), vector.size) == (SparseVector, 11 + len(codes))
    assert len(codes) > 4900

    predictions = models.linear_regression(spark, tables_dir).toPandas().merge(training)
    residuals = (
        (predictions.label - predictions.prediction)
        .groupby(predictions[CATEGORY])
        .sum()
    )
    assert residuals.abs().max() < 1e-4


def test_numeric_and_grid_cell_models_match_least_squares(spark, data_dir, folder):
    result = models.multi_category_regression(spark, data_dir, folder.root).toPandas()
    districts = read_clean(data_dir, "districts")
    districts["cell"] = np.floor(districts.longitude * 10) * 1e6 + np.floor(
        districts.latitude * 10
    )
    for name, categorical in {"numeric": [], "located": [CATEGORY, "cell"]}.items():
        rows = districts.merge(result[result.model == name], "left", validate="1:1")
        training = rows[~rows.is_test].dropna(subset=[VALUE, *categorical])
        categories = {column: sorted(set(training[column])) for column in categorical}
        reject_masks = {
            "no_label": rows[VALUE].isna(),
            "no_category": rows[categorical].isna().any(axis=1),
            "unseen_category": ~rows[categorical].isin(categories or []).all(axis=1),
        }
        assert list(rows.status) == list(
            np.select(list(reject_masks.values()), list(reject_masks), "ok")
        )

        indicators = [
            rows[column] == value
            for column in categories
            for value in categories[column]
        ]
        numeric = fit_preprocessor(training.assign(**{CATEGORY: ""}))(rows)[:, :11]
        x = np.column_stack([numeric, *indicators])
        is_valid = rows.status == "ok"
        expected = fit_least_squares(x[training.index], training[VALUE].to_numpy())(
            x[is_valid]
        )
        assert rows.prediction[is_valid].to_numpy() == pytest.approx(expected)
        assert rows.prediction[~is_valid].isna().all()
        assert (
            set(rows.n_slots) == {x.shape[1]} == {folder.read(f"{name}/slots").count()}
        )
        saved_model = PipelineModel.load(folder.current(f"{name}/model"))
        assert len(saved_model.stages[-1]["weights"]) == x.shape[1]


def test_empty_training_set_still_reports_all_subsets_and_requests(spark, altered):
    tables_dir = altered(lambda districts: districts.assign(**{VALUE: np.nan}))
    metrics = records(models.linear_baseline(spark, tables_dir))
    assert metrics == [("train", 0, None, None), ("test", 0, None, None)]
    scored = records(
        valuation.score_new_districts(spark, tables_dir).select("status", "prediction")
    )
    assert (len(scored), set(scored)) == (
        240,
        {("no_category", None), ("unseen_category", None)},
    )


def test_leakage_audit_flags_all_test_rows_when_districts_are_duplicated(
    spark, altered
):
    tables_dir = altered(
        lambda districts: pd.concat([districts[:10]] * 30).assign(row_id=range(300))
    )
    totals_df = split_leakage_audit(spark, tables_dir).selectExpr(
        "sum(n_test)", "sum(n_leaked)"
    )
    assert records(totals_df) == [(60, 60)]
