"""Exact k-th smallest values of a few large series, using histogram refinement instead of a sort.

Each pass splits the range containing a target rank into histogram cells, counts the values per cell
and keeps the cell containing that rank. Tasks shuffle a bounded number of counts regardless of input
size, and a heavily repeated value is just one large count. Each pass narrows a range about
4,000-fold, so uniformly distributed values take two passes up to 10^9 rows and three up to 10^12.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tractwise.functions.sql import array, literal

CELLS = 4096
WEIGHT = "weight"

# A range with at most this many values gets one cell per distinct value, which ends the search.
FINAL_VALUES = 2**18


class RankTarget(NamedTuple):
    """An order statistic to find, identified by its series and zero-based rank."""

    series: int
    rank: int


class Span(NamedTuple):
    """A closed interval containing ``size`` values of a series, preceded by ``below`` values."""

    low: float
    high: float
    size: int
    below: int = 0


def locate_ranks(
    values: DataFrame, initial_spans: Mapping[RankTarget, Span]
) -> dict[RankTarget, Span]:
    """Narrow each target's span until it contains a single distinct value.

    ``values`` has the columns ``series`` (zero-based) and ``value`` (a finite double), and an
    optional ``weight`` column with each value's frequency.
    ``initial_spans`` gives the starting search ranges. A span wider than one value may be an
    estimate: if the rank lies outside it, the search takes extra passes but remains exact.
    """
    spans = dict(initial_spans)
    while unresolved := {
        target: span for target, span in spans.items() if span.low < span.high
    }:
        narrowed = _narrow_spans(values, unresolved)
        if narrowed.keys() != unresolved.keys():
            raise ValueError(
                "a rank lies beyond its series; did the input change between passes?"
            )
        spans.update(narrowed)
    return spans


def _narrow_spans(
    values: DataFrame, spans: Mapping[RankTarget, Span]
) -> dict[RankTarget, Span]:
    """Narrow the spans in one counting pass. Targets with the same span share a histogram."""
    ranks_by_search: dict[tuple[int, Span], list[int]] = defaultdict(list)
    for target, span in spans.items():
        ranks_by_search[target.series, span].append(target.rank)
    searches = list(ranks_by_search)

    structs_by_series: list[list[str]] = [
        [] for _ in range(max(series for series, _ in searches) + 1)
    ]
    for search_id, (series, span) in enumerate(searches):
        structs_by_series[series].append(_search_struct(search_id, span))
    cell_sql = f"""CASE WHEN value < low THEN double('-inf')
                    WHEN value > high THEN double('inf')
                    WHEN by_value THEN value
                    ELSE floor((value * unit - low * unit) / (high * unit - low * unit) * {CELLS})
               END"""
    target_ranks_sql = array(
        array(map(literal, ranks_by_search[search])) for search in searches
    )
    size_sql = f"sum({WEIGHT})" if WEIGHT in values.columns else "count(*)"
    matched_cells_df = (
        values.selectExpr(
            "*", f"inline(get({array(map(array, structs_by_series))}, series))"
        )
        .groupBy("search", expr(f"{cell_sql} AS cell"))
        .agg(
            *map(
                expr, ("min(value) AS low", "max(value) AS high", f"{size_sql} AS size")
            )
        )
        .selectExpr(
            "*", "sum(size) OVER (PARTITION BY search ORDER BY cell) - size AS below"
        )
        .filter(
            f"exists({target_ranks_sql}[search], rank -> rank >= below AND rank < below + size)"
        )
    )

    narrowed = {}
    for cell in matched_cells_df.collect():
        series, _ = search = searches[cell.search]
        for rank in ranks_by_search[search]:
            if cell.below <= rank < cell.below + cell.size:
                narrowed[RankTarget(series, rank)] = Span(
                    cell.low, cell.high, cell.size, cell.below
                )
    return narrowed


def _search_struct(number: int, span: Span) -> str:
    # Halve the values so the width does not overflow when a span covers nearly all doubles.
    scale = 1.0 if math.isfinite(span.high - span.low) else 0.5
    return (
        f"named_struct('search', {number}, 'low', {literal(float(span.low))}, "
        f"'high', {literal(float(span.high))}, 'unit', {literal(scale)}, "
        f"'by_value', {literal(span.size <= FINAL_VALUES)})"
    )
