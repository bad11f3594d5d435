"""Test execution properties that cannot be detected from job results on small inputs."""

import re

import pytest

from tests.comparing import physical_plan, records
from tractwise.operators.ordering import with_position
from tractwise.plans import features, models, profiling, splitting, tables
from tractwise.session import session_settings

# HotSpot does not JIT-compile larger methods; interpreting them is about ten times slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (splitting.random_split, ["row_id"]),
        (splitting.stratified_split, ["row_id", "median_income"]),
        (profiling.value_spikes, ["median_house_value"]),
    ],
)
def test_scans_prune_unused_columns(spark, odd_dir, job, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*?)>", physical_plan(job(spark, odd_dir))
    )
    assert {re.sub(r":\w+", "", schema) for schema in schemas} == {",".join(columns)}


@pytest.mark.parametrize(
    "job",
    [
        tables.ratio_columns,
        tables.first_rows,
        splitting.kfold_assign,
        features.impute_median,
    ],
)
def test_rows_are_not_shuffled(spark, odd_dir, job):
    assert "Exchange" not in physical_plan(job(spark, odd_dir))


@pytest.mark.parametrize(
    "job",
    [
        models.linear_regression,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, data_dir, job):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "4096",
    }
    with session_settings(spark, settings):
        stages = job(spark, data_dir)._jdf.queryExecution().debug().codegenToSeq()
    sizes = [
        stages.apply(index)._3().maxMethodCodeSize() for index in range(stages.size())
    ]
    assert 0 < min(sizes) <= max(sizes) < MAX_JIT_METHOD_BYTES


def test_job_leaves_no_cached_dataframes(spark, odd_dir):
    spark.catalog.clearCache()
    models.svr_rbf(spark, odd_dir).count()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.usefixtures("many_partitions")
def test_with_position_checkpoints_sorted_rows(spark):
    indexed_df = with_position(spark.range(5000).selectExpr("xxhash64(id) AS k"), ["k"])
    assert "Sort" not in physical_plan(indexed_df)
    assert "ReliableCheckpointRDD" in indexed_df.rdd.toDebugString().decode()
    assert [position for _, position in sorted(records(indexed_df))] == list(
        range(5000)
    )
