"""Exact distances between the distributions of numeric columns in different tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tractwise.functions.numeric import finite_or_null
from tractwise.functions.sql import array, quote
from tractwise.operators.ordering import with_running_totals
from tractwise.session import create_local_dataframe

_SCHEMA = """compared_with string, column_name string, n_base bigint, n_other bigint,
             n_missing_base bigint, n_missing_other bigint, distance double, n_outside bigint"""


def compare_distributions(
    base_df: DataFrame, other_dfs: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Measure distribution drift from ``base_df``, returning one row per other table and column.

    ``distance`` is the Kolmogorov-Smirnov statistic: the maximum absolute difference between the
    two empirical CDFs. ``n_outside`` counts the other table's values outside the base table's
    range. Both are null if either side has no values. NaN and infinities count as missing.

    Values are aggregated to counts before sorting, so duplicates add no sorting cost.
    """
    values_sql = array(finite_or_null(quote(name)) for name in columns)
    unpivoted_dfs = [
        df.selectExpr(f"{side} AS side", f"posexplode({values_sql}) AS (series, value)")
        for side, df in enumerate([base_df, *other_dfs.values()])
    ]
    sides = range(len(unpivoted_dfs))
    counts = reduce(lambda acc, df: acc.union(df), unpivoted_dfs).groupBy(
        "series", "value"
    )
    counts = counts.agg(
        *(expr(f"count_if(side = {i} AND value IS NOT NULL) AS n{i}") for i in sides),
        *(expr(f"count_if(side = {i} AND value IS NULL) AS missing{i}") for i in sides),
    )
    cumulative_df = with_running_totals(
        counts, "series", ["value"], [f"n{i}" for i in sides]
    )

    def build_metrics_sql(i: int) -> str:
        cdf_diff = (
            f"try_divide(n0_so_far, n0_total) - try_divide(n{i}_so_far, n{i}_total)"
        )
        is_out_of_range = "n0 = 0 AND n0_so_far IN (0, n0_total)"
        return f"""struct(sum(n0), sum(n{i}), sum(missing0), sum(missing{i}), max(abs({cdf_diff})),
                          sum(if({cdf_diff} IS NULL, NULL, if({is_out_of_range}, n{i}, 0))))"""

    metrics_df = cumulative_df.groupBy("series").agg(
        *(expr(build_metrics_sql(i)) for i in sides[1:])
    )
    metrics = {
        (row.series, i): row[i] for row in metrics_df.collect() for i in sides[1:]
    }
    result_rows = [
        (table_name, name, *metrics.get((series, i), (0, 0, 0, 0, None, None)))
        for i, table_name in enumerate(other_dfs, start=1)
        for series, name in enumerate(columns)
    ]
    return create_local_dataframe(base_df.sparkSession, result_rows, _SCHEMA)
