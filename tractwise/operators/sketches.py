"""Single-pass approximate column profiling, for when exact statistics are too expensive.

Each task builds one fixed-size sketch per column. NaN and infinities are treated as missing, and
zero is added to each number to normalise -0 to 0.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tractwise.functions.numeric import finite_or_null
from tractwise.functions.sql import array, literal, quote
from tractwise.session import create_local_dataframe

# The KLL quantile sketch is randomised; at this size its rank error is about 0.02% of the rows.
KLL_SIZE = 16_384

# 2^16 registers give a relative standard error of 0.4%.
HLL_PRECISION = 16

# Partial sketches are first merged in this many groups, so that no single task receives them all.
MERGE_GROUPS = 512


def estimate_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the approximate median of each column that has values."""
    return {
        name: estimates[0]
        for name, (n, estimates) in _estimate_quantiles(rows, columns, [0.5]).items()
        if n
    }


def estimate_percentiles(
    rows: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Return one row per column and percentile, with the exact value count and an estimate.

    Each estimate is an observed value near the requested rank.
    """
    quantiles = _estimate_quantiles(
        rows, columns, [percentile / 100 for percentile in percentiles]
    )
    records = [
        (name, percentile, n, estimates[index] if n else None)
        for name, (n, estimates) in quantiles.items()
        for index, percentile in enumerate(percentiles)
    ]
    schema = "column_name string, pct int, n bigint, estimate double"
    return create_local_dataframe(rows.sparkSession, records, schema)


def estimate_cardinality(rows: DataFrame) -> DataFrame:
    """Return one row per column, with the exact value count and a HyperLogLog distinct count."""
    value_exprs = {
        name: _number(name) if data_type in ("float", "double") else quote(name)
        for name, data_type in rows.dtypes
    }
    counts = _aggregate_sketches(
        rows,
        {
            name: f"nvl2({expr}, xxhash64({expr}), NULL)"
            for name, expr in value_exprs.items()
        },
        fill=f"hll_sketch_agg({{}}, {HLL_PRECISION})",
        read="hll_sketch_estimate(hll_union_agg({}))",
    )
    records = [
        (name, n, min(n_distinct or 0, n)) for name, (n, n_distinct) in counts.items()
    ]
    schema = "column_name string, n_present bigint, n_distinct bigint"
    return create_local_dataframe(rows.sparkSession, records, schema)


def frequent_values(
    rows: DataFrame, columns: Sequence[str], inverse_support: int = 500
) -> DataFrame:
    """Return each column's frequent values (heavy hitters) with their estimated counts.

    Every value with a relative frequency of at least ``1 / inverse_support`` is included. The error
    is less than a quarter of that threshold, and no value below half the threshold is returned.
    """
    max_items_tracked = 20 * inverse_support
    top_items = _aggregate_sketches(
        rows,
        {name: _number(name) for name in columns},
        fill=f"approx_top_k_accumulate({{}}, {max_items_tracked})",
        read=f"approx_top_k_estimate(approx_top_k_combine({{}}, {max_items_tracked}), {2 * inverse_support + 1})",
    )
    records = [
        (name, value, n, count)
        for name, (n, items) in top_items.items()
        for value, count in items or ()
        if value is not None and count * inverse_support >= 0.75 * n
    ]
    schema = "column_name string, value double, n_present bigint, n_estimate bigint"
    return create_local_dataframe(rows.sparkSession, records, schema)


def _number(column: str) -> str:
    return f"{finite_or_null(quote(column))} + 0"


def _estimate_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, tuple[int, list[float] | None]]:
    ranks_expr = array(literal(float(probability)) for probability in probabilities)
    return _aggregate_sketches(
        rows,
        {name: _number(name) for name in columns},
        fill=f"kll_sketch_agg_double({{}}, {KLL_SIZE})",
        read=f"kll_sketch_get_quantile_double(kll_merge_agg_double({{}}, {KLL_SIZE}), {ranks_expr})",
    )


def _aggregate_sketches(
    rows: DataFrame, value_exprs: Mapping[str, str], fill: str, read: str
) -> dict[str, tuple[int, Any]]:
    """Return each expression's exact non-null count and estimate (``None`` if the count is 0).

    ``fill`` is the SQL aggregate template that builds a sketch from values, and ``read`` is the
    template that merges sketches and extracts the estimate.
    """
    indices = range(len(value_exprs))
    values_df = rows.selectExpr(
        *(f"{expr} AS x{i}" for i, expr in enumerate(value_exprs.values()))
    )
    keyed_df = values_df.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
    sketches_df = keyed_df.groupBy("merge_group").agg(
        *(F.expr(f"count(x{i}) AS n{i}") for i in indices),
        *(F.expr(f"{fill.format(f'x{i}')} AS s{i}") for i in indices),
    )
    # Unlike a global aggregation, grouping by a constant never runs the merge on empty input.
    result_template = "struct(sum(n{0}), if(sum(n{0}) > 0, {1}, NULL)) AS answer{0}"
    merged_df = sketches_df.groupBy(lit(True)).agg(
        *(F.expr(result_template.format(i, read.format(f"s{i}"))) for i in indices)
    )
    results = [tuple(result) for row in merged_df.collect() for result in row[1:]]
    return dict(
        zip(value_exprs, results or [(0, None)] * len(value_exprs), strict=True)
    )
