"""Exact statistics of numeric columns. NaN and infinities are treated as missing.

Each function processes all the given columns together and returns a few aggregates per column.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tractwise.functions.numeric import finite_or_null
from tractwise.functions.sql import array, literal, quote
from tractwise.operators.columns import stack_values
from tractwise.operators.order_statistics import WEIGHT, Span, RankTarget, locate_ranks

# Summation starts to lose precision once the mean is this many standard deviations from zero.
_MAX_OFFSET_RATIO = 1e4


class Moments(NamedTuple):
    """Count, mean, population standard deviation, minimum and maximum of a column.

    If ``n`` is 0, all other fields are ``None``.
    """

    n: int
    mean: float | None
    std: float | None
    low: float | None
    high: float | None

    @property
    def sample_std(self) -> float | None:
        return self.std * math.sqrt(self.n / (self.n - 1)) if self.n > 1 else None


def column_moments(rows: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column in a single pass.

    If a column's sums overflow, or its mean is large relative to its standard deviation, an extra
    pass recomputes its moments from values centered and scaled by its range.
    """
    (moments,) = _aggregate_moments(
        rows, {name: finite_or_null(quote(name)) for name in columns}
    )
    return _refine_unstable_moments(rows, moments)


def moments_by_group(
    rows: DataFrame, group_col: str, num_groups: int, columns: Sequence[str]
) -> list[dict[str, Moments]]:
    """Compute :func:`column_moments` in one shared pass for a few groups numbered from 0."""
    value_exprs = {name: finite_or_null(quote(name)) for name in columns}
    group_moments = _aggregate_moments(rows, value_exprs, quote(group_col), num_groups)
    return [
        _refine_unstable_moments(rows.filter(f"{quote(group_col)} = {i}"), moments)
        for i, moments in enumerate(group_moments)
    ]


def exact_quantiles(
    rows: DataFrame, moments: Mapping[str, Moments], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles of the columns in ``moments``, skipping empty columns.

    Quantile p of n sorted values lies at position ``p * (n - 1)``, interpolated linearly. Unlike
    ``F.percentile``, this never loads all of a column's values into a single task.
    """
    non_empty = {name: stats for name, stats in moments.items() if stats.n}
    positions = [
        [p * (stats.n - 1) for p in probabilities] for stats in non_empty.values()
    ]
    initial_spans = {
        RankTarget(series, rank): Span(stats.low, stats.high, stats.n)
        for series, stats in enumerate(non_empty.values())
        for position in positions[series]
        for rank in (math.floor(position), math.ceil(position))
    }
    rank_spans = locate_ranks(stack_values(rows, list(non_empty)), initial_spans)

    def interpolate(series: int, position: float) -> float:
        lower = rank_spans[RankTarget(series, math.floor(position))].low
        upper = rank_spans[RankTarget(series, math.ceil(position))].low
        fraction = position % 1
        return lower if lower == upper else lower * (1 - fraction) + upper * fraction

    return {
        name: [interpolate(series, position) for position in positions[series]]
        for series, name in enumerate(non_empty)
    }


def means(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each non-empty column."""
    return {
        name: stats.mean
        for name, stats in column_moments(rows, columns).items()
        if stats.n
    }


def medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each non-empty column.

    For an even count, the two middle values are averaged.
    """
    quantiles = exact_quantiles(rows, column_moments(rows, columns), [0.5])
    return {name: median for name, (median,) in quantiles.items()}


def modes(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mode of each non-empty column, breaking ties by the smallest value."""
    value_counts = (
        stack_values(rows, columns)
        .groupBy("series", "value")
        .agg(count("*").alias(WEIGHT))
    )
    return {
        columns[series]: value for series, value in tallied_modes(value_counts).items()
    }


def count_values_excluding_groups(
    rows: DataFrame,
    columns: Sequence[str],
    group_col: str,
    excluded_groups: Sequence[int],
) -> DataFrame:
    """Count each ``value`` into a ``weight`` column, excluding each given group in turn.

    There is one ``series`` per (excluded group, column) pair, numbered by group and then by column.
    Each input value is counted once, and only the aggregated counts are replicated across series.
    """
    values_expr = array(finite_or_null(quote(column)) for column in columns)
    quoted_group = quote(group_col)
    exploded_df = rows.selectExpr(
        quoted_group, f"posexplode({values_expr}) AS (place, value)"
    )
    counts_df = (
        exploded_df.filter("value IS NOT NULL")
        .groupBy("place", "value", quoted_group)
        .count()
    )
    weights_expr = array(
        f"sum(if({quoted_group} != {group_id}, count, 0))"
        for group_id in excluded_groups
    )
    return (
        counts_df.groupBy("place", "value")
        .agg(expr(f"{weights_expr} AS outside"))
        .selectExpr("place", "value", f"posexplode(outside) AS (number, {WEIGHT})")
        .filter(f"{WEIGHT} > 0")
        .selectExpr(f"number * {len(columns)} + place AS series", "value", WEIGHT)
    )


def tallied_medians(tally: DataFrame) -> dict[int, float]:
    """Compute :func:`medians` for each series from the value counts in ``tally``."""
    stats_df = tally.groupBy("series").agg(
        F.min("value"), F.max("value"), F.sum(WEIGHT)
    )
    spans = {series: Span(*span) for series, *span in stats_df.collect()}
    median_targets = {
        series: (
            RankTarget(series, (span.size - 1) // 2),
            RankTarget(series, span.size // 2),
        )
        for series, span in spans.items()
    }
    rank_spans = locate_ranks(
        tally, {t: spans[t.series] for pair in median_targets.values() for t in pair}
    )
    middle_values = {
        series: [rank_spans[target].low for target in pair]
        for series, pair in median_targets.items()
    }
    return {
        series: a if a == b else a / 2 + b / 2
        for series, (a, b) in middle_values.items()
    }


def tallied_modes(tally: DataFrame) -> dict[int, float]:
    """Compute :func:`modes` for each series from the value counts in ``tally``."""
    modes_df = tally.groupBy("series").agg(
        expr(f"max_by(value, struct({WEIGHT}, -value))")
    )
    return dict(modes_df.collect())


def _aggregate_moments(
    rows: DataFrame,
    value_exprs: Mapping[str, str],
    group_col: str | None = None,
    num_groups: int = 1,
) -> list[dict[str, Moments]]:
    template = (
        "struct(count({0}), avg({0}), stddev_pop({0}), min({0}), max({0})) AS {0}"
    )
    agg_exprs = [template.format(quote(name)) for name in value_exprs]
    select_exprs = [
        f"{value_expr} AS {quote(name)}" for name, value_expr in value_exprs.items()
    ]
    if group_col is None:
        stats_df = rows.selectExpr(*select_exprs).selectExpr("0", *agg_exprs)
    else:
        stats_df = (
            rows.selectExpr(group_col, *select_exprs)
            .groupBy(group_col)
            .agg(*map(expr, agg_exprs))
        )
    moments = [
        dict.fromkeys(value_exprs, Moments(0, None, None, None, None))
        for _ in range(num_groups)
    ]
    for group_id, *group_stats in stats_df.collect():
        moments[group_id] = {
            name: Moments(*stats)
            for name, stats in zip(value_exprs, group_stats, strict=True)
        }
    return moments


def _refine_unstable_moments(
    rows: DataFrame, moments: dict[str, Moments]
) -> dict[str, Moments]:
    for name, stats in moments.items():
        if stats.n and stats.low == stats.high:
            # Floating-point summation error must not give a constant column a nonzero variance.
            moments[name] = stats._replace(mean=stats.low, std=0.0)
        elif stats.n and not abs(stats.mean) / _MAX_OFFSET_RATIO < stats.std < math.inf:
            midpoint = stats.low / 2 + stats.high / 2
            scale = max(stats.high - midpoint, midpoint - stats.low)
            scaled_expr = f"({finite_or_null(quote(name))} - {literal(midpoint)}) / {literal(scale)}"
            scaled_stats = _aggregate_moments(rows, {name: scaled_expr})[0][name]
            mean = midpoint + scaled_stats.mean * scale
            std = scaled_stats.std * scale
            moments[name] = stats._replace(mean=mean, std=std)
    return moments
