import time

import pytest

from tractwise.session import cached, run_concurrently, session_settings


def test_session_settings_are_restored_after_exception(spark):
    existing_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with pytest.raises(KeyError), session_settings(
        spark, {existing_key: "3", unset_key: "5"}
    ):
        assert spark.conf.get(existing_key) == "3"
        raise KeyError
    assert (spark.conf.get(existing_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(17)
    with cached(df):
        with cached(df):
            assert df.storageLevel.useMemory
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_run_concurrently_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "valuation")
    try:
        results = run_concurrently(spark, sc.getLocalProperty, ["team"] * 3, limit=2)
        assert list(results) == ["valuation"] * 3
    finally:
        sc.setLocalProperty("team", None)


def test_run_concurrently_yields_in_flight_results_before_raising(spark):
    def delayed_reciprocal(seconds: float) -> float:
        time.sleep(seconds)
        return 1 / seconds

    results = []
    with pytest.raises(ZeroDivisionError):
        for result in run_concurrently(spark, delayed_reciprocal, [0.5, 0], limit=2):
            results.append(result)
    assert results == [2.0]
