from collections import Counter

import numpy as np
import pytest

from tests.comparing import records
from tests.made_up import INF, NAN
from tractwise.operators.sketches import (
    estimate_cardinality,
    estimate_percentiles,
    frequent_values,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

RNG = np.random.default_rng(3)
VALUES = [
    *RNG.lognormal(size=39_000).tolist(),
    *[0.0, -0.0] * 40,
    *[5.0] * 891,
    *[6.0] * 29,
]


@pytest.fixture(scope="module")
def rows(frame):
    data = [(x, None, str(x)[:3]) for x in [*VALUES, NAN, INF, None]]
    return frame("x double, empty double, text string", data).repartition(5)


def test_percentile_estimates_are_within_rank_tolerance(rows):
    percentiles = records(estimate_percentiles(rows, ["x", "empty"]))
    assert percentiles[3:] == [("empty", percent, 0, None) for percent in (25, 50, 75)]
    for _, percent, n, estimate in percentiles[:3]:
        assert n == len(VALUES)
        assert sorted(VALUES).index(estimate) / n == pytest.approx(
            percent / 100, abs=0.001
        )


def test_cardinality_estimates_are_within_tolerance(rows):
    numeric_stats, empty_stats, text_stats = records(estimate_cardinality(rows))
    assert numeric_stats == (
        "x",
        len(VALUES),
        pytest.approx(len(set(VALUES)), rel=0.03),
    )
    assert empty_stats == ("empty", 0, 0)
    assert text_stats[2] == rows.select("text").distinct().count()


def test_signed_zeros_count_as_one_distinct_value(frame):
    assert records(estimate_cardinality(frame("x double", zip([0.0, -0.0])))) == [
        ("x", 2, 1)
    ]


def test_frequent_values_threshold_is_inclusive(rows):
    total, counts = len(VALUES), Counter(VALUES)
    assert counts[0.0] * 500 == total
    expected = [
        ("x", x, total, pytest.approx(counts[x], abs=total / 2000)) for x in (0.0, 5.0)
    ]
    assert sorted(records(frequent_values(rows, ["x", "empty"]))) == expected
    assert frequent_values(rows.limit(0), ["x"]).count() == 0
