"""Test the side outputs written by the table, split and feature jobs."""

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from tests.brute_force import read_clean, read_train_test_split
from tests.comparing import assert_same_rows, records
from tractwise.districts import CATEGORY, FEATURE_COLUMNS
from tractwise.ml.features import GapFillerModel, StandardizerModel
from tractwise.plans import features, models, splitting, tables, valuation
from tractwise.plans.dataset import Dataset
from tractwise.plans.inputs import read_districts, read_release


def test_feature_names_are_listed_in_order(spark, odd_dir, folder):
    tables.features_and_label(spark, odd_dir, folder.root)
    assert records(folder.read("feature_names")) == [
        (list(FEATURE_COLUMNS), [CATEGORY])
    ]


@pytest.mark.usefixtures("many_partitions")
def test_sort_order_is_preserved_across_files(spark, odd_dir, folder):
    indexed_df = tables.sort_by_key(spark, odd_dir, folder.root)
    stored = pq.read_table(folder.current("sorted_districts"))
    districts = read_clean(odd_dir, "districts")
    assert stored["row_id"].to_pylist() == sorted(districts.row_id)
    assert stored.column_names == list(districts.columns)
    assert sorted(records(indexed_df)) == [
        (key, i) for i, key in enumerate(sorted(districts.row_id))
    ]


def test_unmatched_keys_are_reported(spark, odd_dir, folder):
    tables.rows_by_key(spark, odd_dir, folder.root)
    assert records(folder.read("unmatched_keys")) == [(7777,)]


def test_merge_is_idempotent_and_applies_new_releases(spark, odd_dir, folder):
    first_df = tables.apply_revisions(spark, odd_dir, folder.root)
    rerun_df = tables.apply_revisions(spark, odd_dir, folder.root)
    assert_same_rows(records(rerun_df), records(first_df), tolerance=0)
    assert folder.current("districts").endswith("v0")

    revision_df = (
        read_release(spark, odd_dir)
        .where("row_id = 5000")
        .withColumn("town_id", lit(2**40))
    )
    revision_df.write.parquet(folder.path("later/revised_districts.parquet"))
    updated_df = tables.apply_revisions(spark, folder.path("later"), folder.root)
    outcomes = dict(records(updated_df.groupBy("outcome").count()))
    assert outcomes == {"updated": 1, "kept": first_df.count() - 1}


def test_split_rerun_replaces_train_and_test_tables(spark, odd_dir, folder):
    splitting.stratified_split(spark, odd_dir, folder.root)
    split_df = splitting.stratified_split(spark, odd_dir, folder.root)
    train_df = folder.read("train")
    test_df = folder.read("test")
    assert_same_rows(
        records(train_df.union(test_df)), records(read_districts(spark, odd_dir))
    )
    assert set(records(test_df.select("row_id"))) == set(
        records(split_df.where("is_test")[["row_id"]])
    )


@pytest.mark.parametrize(
    ("job", "kind", "name"),
    [
        (features.impute_median, GapFillerModel, "gap_filler"),
        (features.standardize, StandardizerModel, "standardizer"),
    ],
)
def test_saved_transformer_reproduces_job_result(
    spark, odd_dir, folder, job, kind, name
):
    result_df = job(spark, odd_dir, folder.root)
    transformed_df = kind.load(folder.current(name)).transform(
        read_districts(spark, odd_dir)
    )
    assert records(transformed_df[result_df.columns]) == records(result_df)


def test_approx_imputed_values_are_close_to_median(spark, odd_dir):
    imputed = features.approx_impute_median(spark, odd_dir).toPandas()
    raw = read_clean(odd_dir, "districts")
    assert (imputed.n_filled == raw[list(FEATURE_COLUMNS)].isna().sum(axis=1)).all()
    for name in FEATURE_COLUMNS:
        (fill_value,) = set(imputed[name][raw[name].isna()])
        assert (imputed[name] == raw[name].fillna(fill_value)).all()
        tail_counts = (raw[name] < fill_value).sum(), (raw[name] > fill_value).sum()
        assert max(tail_counts) <= 0.501 * raw[name].count() + 1


def test_label_encode_writes_category_mapping(spark, odd_dir, folder):
    features.label_encode(spark, odd_dir, folder.root)
    names = sorted(set(read_clean(odd_dir, "new_districts")[CATEGORY].dropna()))
    assert sorted(records(folder.read("categories"))) == [
        (n, i) for i, n in enumerate(names)
    ]


def test_every_district_is_either_prepared_or_rejected(spark, odd_dir, folder):
    features.prepare_features(spark, odd_dir, folder.root)
    prepared = folder.read("prepared").collect()
    rejected = folder.read("rejected").collect()
    ids = sorted(row.row_id for row in [*prepared, *rejected])
    assert ids == sorted(read_clean(odd_dir, "districts").row_id)
    assert {row.reason for row in rejected} == {"no_label", "no_category"}
    assert {len(row.features) for row in prepared} == {17}


def test_preprocessing_is_fitted_on_training_rows_only(spark, odd_dir):
    train_df, test_df = (
        spark.createDataFrame(subset) for subset in read_train_test_split(odd_dir)
    )
    modified_df = test_df.withColumns(
        {"population": test_df.population * 1000}
    ).replace("INLAND", "DESERT")
    original = Dataset.of_tables(train_df, test_df)
    modified = Dataset.of_tables(train_df, modified_df)
    assert modified.slot_names == original.slot_names
    assert modified.preparation["scales"] == pytest.approx(
        original.preparation["scales"]
    )
    assert set(records(modified.rejected[CATEGORY, "reason"])) == {
        ("DESERT", "unseen_category")
    }


@pytest.mark.parametrize(
    "job", [features.prepare_new_rows, valuation.score_new_districts]
)
def test_requests_with_unknown_categories_are_quarantined_once(
    spark, odd_dir, folder, job
):
    job(spark, odd_dir, folder.root)
    requests = read_clean(odd_dir, "new_districts")
    invalid_ids = set(
        requests.request_id[
            requests[CATEGORY].isna() | (requests[CATEGORY] == "inland")
        ]
    )
    quarantined_ids = pd.read_parquet(folder.path("quarantined_requests")).request_id
    assert sorted(quarantined_ids) == sorted(invalid_ids)


def test_saved_baseline_model_can_be_used_for_scoring(spark, odd_dir, folder):
    models.linear_baseline(spark, odd_dir, folder.root)
    preview_ids = sorted(read_train_test_split(odd_dir)[0].row_id)[:5]
    districts_df = read_districts(spark, odd_dir)
    model = PipelineModel.load(folder.current("model"))
    expected_df = model.transform(
        districts_df.where(districts_df.row_id.isin(preview_ids))
    )
    columns = ["row_id", "prediction"]
    assert_same_rows(
        records(folder.read("preview")[columns]), records(expected_df[columns])
    )
    scored_df = valuation.score_new_districts(
        spark, odd_dir, folder.root, folder.path("model")
    )
    assert scored_df.count() == folder.read("predictions").count() == 240
