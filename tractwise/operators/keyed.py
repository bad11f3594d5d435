"""Key-based joins, deduplication, table comparison and upserts.

Inputs that may contain duplicate keys are first reduced to one row per key. This uses map-side
partial aggregation, so a hot key does not produce a skewed partition.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tractwise.functions.sql import array, literal, quote
from tractwise.operators.columns import null_non_finite, select_columns

OUTCOME = "outcome"


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in ``keys_df``. Repeated keys do not duplicate rows."""
    return df.join(_distinct_keys(keys_df, key), key, "left_semi")


def unmatched_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys in ``keys_df`` that have no match in ``df``."""
    return _distinct_keys(keys_df, key).join(df, key, "left_anti")


def outer_join_tables(dfs: Iterable[DataFrame], key: str) -> DataFrame:
    """Full outer join tables with unique keys. Columns from an unmatched side are null."""
    return reduce(lambda left, right: left.join(right, key, "full_outer"), dfs)


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest on the ``order_by`` columns."""
    other_columns = [
        name for name in df.columns if name != key and name not in order_by
    ]
    latest_struct = F.max(struct(*map(quote, [*order_by, *other_columns]))).alias(
        "_latest"
    )
    latest_df = (
        df.groupBy(quote(key)).agg(latest_struct).selectExpr(quote(key), "_latest.*")
    )
    return select_columns(latest_df, df.columns)


def compare_tables(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Count differing and unmatched rows for each column, joining the tables on a unique key.

    NaN and infinities are treated as null, and comparisons use null-safe equality.
    """
    is_matched = "old IS NOT NULL AND new IS NOT NULL"
    differences_sql = array(
        f"struct({literal(name)} AS name, "
        f"count_if({is_matched} AND NOT old.{quote(name)} <=> new.{quote(name)}) AS n)"
        for name in columns
    )
    counts_df = _join_old_and_new(old_df, new_df, key, columns).selectExpr(
        f"{differences_sql} AS differences",
        f"count_if({is_matched}) AS n_paired",
        "count_if(new IS NULL) AS n_only_old",
        "count_if(old IS NULL) AS n_only_new",
    )
    return counts_df.selectExpr(
        "*", "inline(differences) AS (column_name, n_different)"
    ).selectExpr(
        "column_name",
        "n_paired",
        "n_different",
        "n_only_old",
        "n_only_new",
        "n_different + n_only_old + n_only_new = 0 AS all_equal",
    )


def upsert(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Upsert whole rows from ``new_df`` into ``old_df``. Keys must be unique on both sides.

    ``outcome`` is ``inserted``, ``updated``, ``unchanged``, or ``kept`` for a row whose key is
    absent from ``new_df``. NaN and infinities become null.
    """
    columns = [name for name in old_df.columns if name != key]
    outcome_sql = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                      WHEN old <=> new THEN 'unchanged' ELSE 'updated' END"""
    merged_df = _join_old_and_new(old_df, new_df, key, columns).selectExpr(
        quote(key), "coalesce(new, old) AS merged", f"{outcome_sql} AS {OUTCOME}"
    )
    flattened_df = merged_df.selectExpr(quote(key), "merged.*", OUTCOME)
    return select_columns(flattened_df, [*old_df.columns, OUTCOME])


def _distinct_keys(keys_df: DataFrame, key: str) -> DataFrame:
    return select_columns(keys_df, [key]).filter(f"{quote(key)} IS NOT NULL").distinct()


def _join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Join into ``(key, old, new)``; each side is a struct of ``columns``, or null if unmatched."""

    def pack_columns(df: DataFrame, alias: str) -> DataFrame:
        cleaned_df = null_non_finite(select_columns(df, [key, *columns]))
        return cleaned_df.selectExpr(
            quote(key), f"struct({', '.join(map(quote, columns))}) AS {alias}"
        )

    return outer_join_tables(
        [pack_columns(old_df, "old"), pack_columns(new_df, "new")], key
    )
