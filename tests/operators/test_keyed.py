import pytest

from tests.comparing import assert_same_rows, physical_plan, records
from tests.made_up import CATEGORIES, INF, NAN
from tractwise.operators.categories import list_categories, with_codes
from tractwise.operators.keyed import (
    outer_join_tables,
    compare_tables,
    filter_by_keys,
    latest_per_key,
    unmatched_keys,
    upsert,
)
from tractwise.session import session_settings

SCHEMA = "id int, x double, s string"


@pytest.fixture
def old(frame):
    return frame(SCHEMA, [(1, 0.0, "a"), (2, NAN, None), (3, 1.0, "c"), (4, INF, "d")])


@pytest.fixture
def new(frame):
    return frame(
        SCHEMA, [(1, -0.0, "a"), (2, None, None), (3, None, "C"), (5, None, None)]
    )


def test_duplicate_lookup_keys_do_not_duplicate_rows(old, frame):
    keys_df = frame("id int", zip([2, 2, 2, None, 9, 9]))
    assert_same_rows(records(filter_by_keys(old, keys_df, "id")), [(2, NAN, None)])
    assert records(unmatched_keys(old, keys_df, "id")) == [(9,)]


def test_outer_join_keeps_keys_from_all_tables(frame):
    tables = [
        frame("id int, a int", [(1, 1), (2, 2)]),
        frame("id int, b int", [(2, 4), (3, 6)]),
    ]
    assert_same_rows(
        records(outer_join_tables(tables, "id")),
        [(1, 1, None), (2, 2, 4), (3, None, 6)],
    )


def test_latest_per_key_returns_entire_row(frame):
    data = [("z", 1, 5, 1), (None, 1, 5, 2), ("z", 1, 4, 9)]
    df = frame("s string, id int, t int, n int", data)
    assert records(latest_per_key(df, "id", ["t", "n"])) == [(None, 1, 5, 2)]


def test_compare_tables_counts_mismatches_and_unmatched_keys(old, new):
    expected = [("x", 3, 1, 1, 1, False), ("s", 3, 1, 1, 1, False)]
    assert records(compare_tables(old, new, "id", ["x", "s"])) == expected
    assert records(compare_tables(old, old, "id", ["x"])) == [("x", 4, 0, 0, 0, True)]


def test_upsert_replaces_entire_rows(old, new):
    expected = [
        (1, 0.0, "a", "unchanged"),
        (2, None, None, "unchanged"),
        (3, None, "C", "updated"),
        (4, None, "d", "kept"),
        (5, None, None, "inserted"),
    ]
    assert_same_rows(records(upsert(old, new, "id")), expected)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_category_codes_use_code_point_order_with_or_without_broadcast(
    spark, frame, broadcast_bytes
):
    values = [*CATEGORIES, *["INLAND"] * 2000, *[None] * 500, *map(str, range(2500))]
    df = frame("id int, c string", enumerate(values))
    codes = {value: code for code, value in enumerate(sorted(set(values) - {None}))}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        encoded_df = with_codes(df, list_categories(df, "c"), "c", broadcast_bytes)
        assert ("SortMergeJoin" in physical_plan(encoded_df)) == (broadcast_bytes == 0)
        assert sorted(records(encoded_df)) == [
            (i, c, codes.get(c)) for i, c in enumerate(values)
        ]
