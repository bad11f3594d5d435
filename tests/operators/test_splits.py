import random

import pytest

from tests.brute_force import choose_test_keys, fold_numbers
from tests.comparing import physical_plan, records
from tractwise.operators import order_statistics, splits
from tractwise.operators.splits import (
    split_by_strata,
    split_randomly,
    split_by_key_hash,
    with_folds,
)


def collect_test_keys(split_df) -> set:
    return {key for (key,) in records(split_df.filter("is_test").select("id"))}


def skewed_strata(rows: int, strata: int) -> dict:
    rng = random.Random(rows)
    return {
        3 * key - 40: rng.choice([-1, None, rng.randrange(strata)])
        for key in range(rows)
    }


@pytest.mark.parametrize("rows", [0, 1, 5, 6, 1003])
def test_random_split_selects_lowest_hashes(spark, rows):
    expected = choose_test_keys(dict.fromkeys(range(rows), 0))
    assert collect_test_keys(split_randomly(spark.range(rows), "id")) == expected


def test_split_size_is_exact_despite_float_rounding(spark):
    assert 100 * 0.07 > 7
    assert (
        len(collect_test_keys(split_randomly(spark.range(100), "id", fraction=0.07)))
        == 7
    )


def test_different_seeds_produce_different_splits(spark):
    df = spark.range(200)
    assert collect_test_keys(split_randomly(df, "id", seed=1)) != collect_test_keys(
        split_randomly(df, "id")
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("few_strata", [0, 1000])
@pytest.mark.parametrize(
    ("rows", "strata"), [(0, 1), (3, 2), (15, 3), (700, 6), (900, 400)]
)
def test_both_stratification_strategies_match_reference(
    frame, monkeypatch, few_strata, rows, strata
):
    monkeypatch.setattr(splits, "FEW_STRATA", few_strata)
    stratum_by_key = skewed_strata(rows, strata)
    split_df = split_by_strata(
        frame("id bigint, s int", stratum_by_key.items()).repartition(3), "id", "s"
    )
    assert split_df.columns == ["id", "s", "is_test"]
    expected = choose_test_keys(stratum_by_key)
    assert set(records(split_df)) == {
        (key, s, key in expected) for key, s in stratum_by_key.items()
    }


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        ("string", ["é", "", "Z", None]),
        ("double", [0.5, -1.0, None]),
        ("string", [None]),
    ],
)
def test_supports_non_integer_keys_and_strata(frame, data_type, values):
    stratum_by_key = {f"key {i}": values[i % len(values)] for i in range(48)}
    df = frame(f"id string, s {data_type}", stratum_by_key.items())
    assert collect_test_keys(split_by_strata(df, "id", "s")) == choose_test_keys(
        stratum_by_key
    )


@pytest.mark.parametrize("fraction", [0.2, 0.35, 1 / 3])
def test_quotas_do_not_overflow_with_trillions_of_rows(frame, fraction):
    total = 7_000_000_000_003
    sizes = [1, 4, total // 3, total - 1, total]
    test_size = splits._test_size(total, fraction)
    quota, remainder = splits._test_quota_sql("n", total, fraction)
    quotas_df = frame("n bigint", zip(sizes)).selectExpr(quota, remainder)
    assert records(quotas_df) == [divmod(size * test_size, total) for size in sizes]


def test_split_boundaries_are_exact_when_hash_prefixes_collide(spark, monkeypatch):
    monkeypatch.setattr(splits, "PREFIX_DIGITS", 1)
    monkeypatch.setattr(order_statistics, "CELLS", 4)
    monkeypatch.setattr(order_statistics, "FINAL_VALUES", 4)
    df, keys = spark.range(300), range(300)
    assert collect_test_keys(split_randomly(df, "id")) == choose_test_keys(
        dict.fromkeys(keys, 0)
    )
    folds_df = with_folds(df, "id", {"fold": 3})
    assert records(folds_df) == list(zip(keys, fold_numbers(keys, 3), strict=True))


@pytest.mark.parametrize("rows", [3, 13, 1000])
def test_folds_are_consecutive_and_exactly_sized(spark, rows):
    folds_df = with_folds(spark.range(rows), "id", {"a": 5, "b": 10})
    keys = range(rows)
    expected = zip(keys, fold_numbers(keys, 5), fold_numbers(keys, 10), strict=True)
    assert records(folds_df) == list(expected)


def test_rows_are_not_shuffled(spark):
    df = spark.range(1000).selectExpr("id", "id % 5 AS s")
    folds_df = with_folds(split_by_strata(df, "id", "s"), "id", {"fold": 5})
    assert "Exchange" not in physical_plan(folds_df)


def test_hash_split_assignments_are_stable_as_table_grows(spark):
    small_keys = collect_test_keys(
        split_by_key_hash(spark.range(2000).selectExpr("int(id) AS id"), "id")
    )
    large_keys = collect_test_keys(split_by_key_hash(spark.range(10_000), "id"))
    assert small_keys == {key for key in large_keys if key < 2000}
    assert abs(len(large_keys) - 2000) <= 201


def test_invalid_fraction_or_fold_count_raises(spark):
    with pytest.raises(ValueError, match="fraction"):
        split_randomly(spark.range(5), "id", fraction=1.0)
    with pytest.raises(ValueError, match="two folds"):
        with_folds(spark.range(5), "id", {"fold": 1})
