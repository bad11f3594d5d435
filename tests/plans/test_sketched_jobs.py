"""Test that approximate jobs match exact results within their documented error bounds."""

import pytest

from tests.brute_force import income_band, read_clean
from tests.comparing import records
from tractwise.districts import INCOME, NUMERIC_COLUMNS
from tractwise.plans import profiling, splitting


@pytest.fixture(scope="module")
def districts(larger_dir):
    return read_clean(larger_dir, "districts")


def test_quartiles_are_within_rank_error_bound(spark, larger_dir, districts):
    actual = records(profiling.approx_quartiles(spark, larger_dir))
    assert {row[:2] for row in actual} == {
        (name, pct) for name in NUMERIC_COLUMNS for pct in (25, 50, 75)
    }
    for name, pct, n, estimate in actual:
        assert n == districts[name].count()
        assert (districts[name] < estimate).sum() <= (pct / 100 + 0.001) * n + 1
        assert (districts[name] <= estimate).sum() >= (pct / 100 - 0.001) * n - 1


def test_distinct_counts_are_within_three_percent(spark, larger_dir, districts):
    actual = records(profiling.approx_cardinality(spark, larger_dir))
    assert sorted(name for name, *_ in actual) == sorted(districts.columns)
    for name, n_non_null, n_distinct in actual:
        assert n_non_null == districts[name].count()
        assert n_distinct == pytest.approx(districts[name].nunique(), rel=0.03, abs=1)


def test_value_spikes_include_all_frequent_values_and_exclude_rare_values(
    spark, larger_dir, districts
):
    actual = records(profiling.approx_value_spikes(spark, larger_dir))
    for name in NUMERIC_COLUMNS:
        counts = districts[name].value_counts()
        n = districts[name].count()
        estimates = {
            value: estimate for column, value, _, estimate in actual if column == name
        }
        assert set(counts.index[counts >= 0.002 * n]) <= estimates.keys()
        assert estimates.keys() <= set(counts.index[counts >= 0.001 * n])
        assert estimates == pytest.approx(dict(counts[list(estimates)]), abs=0.001 * n)


def test_stable_split_holds_out_about_20_percent_of_each_income_band(
    spark, larger_dir, districts
):
    split = splitting.approx_stable_split(spark, larger_dir).toPandas().merge(districts)
    assert len(split) == len(districts)
    assert (split.income_cat == split[INCOME].map(income_band)).all()
    for group in [split, *(band for _, band in split.groupby("income_cat"))]:
        assert abs(group.is_test.sum() - len(group) / 5) <= 1 + 2 * len(group) ** 0.5
