import random

import pytest
from pyspark.sql.functions import desc

from tests.comparing import records
from tractwise.operators import ordering
from tractwise.operators.ordering import (
    head,
    slice_rows,
    with_group_position,
    with_position,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

KEYS = random.Random(1).sample(range(-5000, 5000), 900)


def test_positions_are_consecutive_across_partitions(frame):
    indexed_df = with_position(frame("k bigint", zip(KEYS)), [desc("k")])
    assert indexed_df.rdd.getNumPartitions() > 1
    assert records(indexed_df) == [
        (key, i) for i, key in enumerate(sorted(KEYS, reverse=True))
    ]


def test_group_positions_handle_skewed_group_spanning_partitions(frame):
    groups = {
        key: "hot" if key % 2 else None if key % 5 == 0 else str(key % 40)
        for key in KEYS
    }
    indexed_df = with_group_position(
        frame("k bigint, g string", groups.items()), "g", ["k"]
    )
    members = {
        g: sorted(k for k in KEYS if groups[k] == g) for g in set(groups.values())
    }
    expected = [
        (k, g, members[g].index(k), len(members[g])) for k, g in sorted(groups.items())
    ]
    assert sorted(records(indexed_df)) == expected


def test_positions_on_empty_table_return_no_rows(frame):
    empty_df = frame("k bigint, g string", [])
    assert with_position(empty_df, ["k"]).count() == 0
    assert with_group_position(empty_df, "g", ["k"]).count() == 0


@pytest.mark.parametrize("top_k_rows", [0, 10_000])
@pytest.mark.parametrize(("start", "stop"), [(1, 4), (898, 905), (3, 3)])
def test_slices_match_with_or_without_top_k(
    frame, monkeypatch, top_k_rows, start, stop
):
    monkeypatch.setattr(ordering, "TOP_K_ROWS", top_k_rows)
    result_df = slice_rows(frame("k bigint", zip(KEYS)), ["k"], start, stop)
    assert sorted(records(result_df)) == list(enumerate(sorted(KEYS)))[start:stop]


def test_head_returns_all_rows_of_small_table(frame):
    assert records(head(frame("k bigint", [(9,), (3,)]), ["k"])) == [(0, 3), (1, 9)]


def test_slice_with_start_after_stop_raises(frame):
    with pytest.raises(ValueError):
        slice_rows(frame("k bigint", []), ["k"], 4, 1)
