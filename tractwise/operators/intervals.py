"""Aggregation over a time-range join without materialising the joined rows.

An anchor at time ``t`` matches events with the same key in ``[t, t + within]``. Time is bucketed
into periods of length ``within``, so the range covers the rest of the anchor's period plus the
start of the next, and both parts are running sums. Each period is subdivided into slices. Matches
near either end of a range are summed by timestamp in a slice-level cell, and all others by slice
in a period-level cell. Each match belongs to exactly one cell, so cells can be aggregated or
updated independently.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tractwise.functions.sql import array, quote
from tractwise.functions.temporal import microseconds, period_number, period_offset

# A one-week period has ten-minute slices, so no slice spans midnight.
SLICES = 1008

CELL = ("cell_key", "cell_period", "cell_slice")

# Values of ``reach``. ANCHOR marks an anchor row. An event contributes to the anchors at or before
# its position (_UP_TO), or at or after it (_FROM).
ANCHOR, _UP_TO, _FROM = 0, -1, 1
_WHOLE_PERIOD = -1


def sum_following_events(
    anchors_df: DataFrame, events_df: DataFrame, key: str, time: str, within: timedelta
) -> DataFrame:
    """Return each anchor with the sums over its matching events.

    All columns other than ``key`` and ``time`` must be numeric measures, named differently on the
    two sides. Anchors with the same key and timestamp are merged by summing their measures. Sums
    are 0 when no events match. Rows with a null key or time are dropped. The cost is linear in the
    row count, whereas a range join would be quadratic.
    """
    anchor_measures, event_measures = (
        [x for x in df.columns if x not in (key, time)]
        for df in (anchors_df, events_df)
    )
    combined_df = anchors_df.selectExpr("*", "true AS _is_anchor").unionByName(
        events_df, True
    )
    entries_df = explode_to_cells(combined_df, key, time, "_is_anchor", within)
    sums_df = sum_in_cells(entries_df, anchor_measures, event_measures, within)

    slice_sums_df = sums_df.filter(f"cell_slice != {_WHOLE_PERIOD}")
    period_sums_df = sums_df.filter(f"cell_slice = {_WHOLE_PERIOD}").selectExpr(
        *CELL[:2],
        "position AS cell_slice",
        f"struct({', '.join(map(quote, event_measures))}) AS _far",
    )
    return slice_sums_df.join(period_sums_df, list(CELL)).selectExpr(
        f"cell_key AS {quote(key)}",
        f"anchor_time AS {quote(time)}",
        *map(quote, anchor_measures),
        *(f"{name} + _far.{name} AS {name}" for name in map(quote, event_measures)),
    )


def explode_to_cells(
    df: DataFrame, key: str, time: str, is_anchor: str, within: timedelta
) -> DataFrame:
    """Explode each row into one entry per ``CELL`` it belongs to, with ``reach`` and ``position``."""

    def build_entry_structs(periods_back: int, reach: int) -> list[str]:
        period_sql = f"_period - {periods_back}"
        cell_positions = (("_slice", "_offset"), (_WHOLE_PERIOD, f"_slice + {reach}"))
        return [
            f"struct({period_sql} AS cell_period, int({cell}) AS cell_slice,"
            f" {reach} AS reach, {position} AS position)"
            for cell, position in cell_positions
        ]

    bucketed_df = df.filter(
        f"{quote(key)} IS NOT NULL AND {quote(time)} IS NOT NULL"
    ).selectExpr(
        "*",
        f"{quote(key)} AS cell_key",
        f"{period_number(quote(time), within)} AS _period",
        f"{period_offset(quote(time), within)} AS _offset",
        f"_offset * {SLICES} div {microseconds(within)} AS _slice",
    )
    anchor_entries = array(build_entry_structs(0, ANCHOR))
    event_entries = array(
        build_entry_structs(0, _UP_TO) + build_entry_structs(1, _FROM)
    )
    exploded_df = bucketed_df.selectExpr(
        "*", f"inline(if({is_anchor}, {anchor_entries}, {event_entries}))"
    )
    return exploded_df.drop("_period", "_offset", "_slice")


def sum_in_cells(
    entries_df: DataFrame,
    anchor_measures: Sequence[str],
    event_measures: Sequence[str],
    within: timedelta,
) -> DataFrame:
    """Sum the anchor measures and matching event measures for each cell and position with anchors.

    ``anchor_time`` is the anchors' timestamp, or the start of their slice in a period-level cell.
    """
    anchor_measures, event_measures = list(map(quote, anchor_measures)), list(
        map(quote, event_measures)
    )
    agg_exprs = [f"count_if(reach = {ANCHOR}) AS _anchors"]
    agg_exprs += [
        f"sum(if(reach = {ANCHOR}, {name}, 0)) AS {name}" for name in anchor_measures
    ]
    window = f"PARTITION BY {', '.join(CELL)} ORDER BY position"
    running_sum_exprs = []
    for i, name in enumerate(event_measures):
        agg_exprs.append(f"sum(if(reach = {_UP_TO}, {name}, 0)) AS _up_to{i}")
        agg_exprs.append(f"sum(if(reach = {_FROM}, {name}, 0)) AS _from{i}")
        running_sum_exprs.append(
            f"nvl(sum(_up_to{i}) OVER ({window} DESC), 0)"
            f" + nvl(sum(_from{i}) OVER ({window}), 0) AS {name}"
        )

    slice_start_sql = f"(position * {microseconds(within)} + {SLICES - 1}) div {SLICES}"
    offset_sql = f"if(cell_slice = {_WHOLE_PERIOD}, {slice_start_sql}, position)"
    time_sql = f"timestamp_micros(cell_period * {microseconds(within)} + {offset_sql}) AS anchor_time"
    positions_df = entries_df.groupBy(*CELL, "position").agg(*map(expr, agg_exprs))
    sums_df = positions_df.selectExpr(
        *CELL, "position", time_sql, "_anchors", *anchor_measures, *running_sum_exprs
    )
    return sums_df.filter("_anchors > 0").drop("_anchors")
