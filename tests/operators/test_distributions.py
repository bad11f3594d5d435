import pytest

from tests.comparing import assert_same_rows, records
from tests.made_up import NAN
from tractwise.operators.checksums import checksum
from tractwise.operators.distributions import compare_distributions


@pytest.mark.usefixtures("many_partitions")
def test_distances_are_exact_across_partitions(frame):
    baseline_df = frame("x double, y double", [(x, None) for x in [*range(100), NAN]])
    comparison_dfs = {
        "same": baseline_df,
        "shifted": frame(
            "x double, y double", [(x, 1) for x in [-0.0, -1, 99, 100, 100]]
        ),
        "empty": baseline_df.limit(0),
    }
    expected = [
        ("same", "x", 100, 100, 1, 1, 0.0, 0),
        ("same", "y", 0, 0, 101, 101, None, None),
        ("shifted", "x", 100, 5, 1, 0, 0.59, 3),
        ("shifted", "y", 0, 5, 101, 0, None, None),
        ("empty", "x", 100, 0, 1, 0, None, None),
        ("empty", "y", 0, 0, 101, 0, None, None),
    ]
    assert_same_rows(
        records(compare_distributions(baseline_df, comparison_dfs, ["x", "y"])),
        expected,
    )


def test_checksum_detects_value_changes_and_ignores_row_order(frame):
    tables = [
        [(1, None), (2, 3)],
        [(2, 3), (1, None)],
        [(None, 1), (2, 3)],
        [(2, 3)] * 2,
        [],
    ]
    original, reordered, *modified = (
        checksum(frame("a int, b int", rows)) for rows in tables
    )
    assert original == reordered
    assert len({original, *modified}) == 4
