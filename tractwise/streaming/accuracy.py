"""Track a model's daily error against ground-truth labels reported after the request.

A request matches every report for its district from the request time until one week later. Either
side may arrive first and arbitrarily late. A stream-stream join would emit one row per pair for a
hot district. Instead, the state store holds partial sums in the cells defined by
:mod:`tractwise.operators.intervals`, keyed by district and time. Each micro-batch reads and updates
only the cells containing its events, and adds the sums over newly matched pairs to the daily totals.
"""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, struct
from pyspark.sql.streaming import StreamingQuery

from tractwise.districts import KEY
from tractwise.functions.temporal import utc_date
from tractwise.ml.slots import PREDICTION
from tractwise.operators.columns import LABEL
from tractwise.operators.intervals import CELL, explode_to_cells, sum_in_cells
from tractwise.plans.inputs import REPORT_ID, REPORTED_AT, REQUEST_ID, REQUESTED_AT
from tractwise.plans.valuation import filter_valid_reports
from tractwise.sources.batch_tables import BatchTables
from tractwise.sources.storage import Folder
from tractwise.streaming.drift import REQUEST_DAY
from tractwise.streaming.feeds import (
    BATCH_TIMESTAMP_EXPR,
    DEFAULT_TRIGGER_CONFIG,
    Pace,
    create_foreach_batch_writer,
    deduplicate_stream,
    read_report_stream,
    read_request_stream,
)
from tractwise.streaming.scoring import score_requests

MATCH_WINDOW = timedelta(hours=168)

_AGGREGATION_KEYS = [*CELL, "reach", "position"]
_PARTIAL_SUM_COLUMNS = ("n", "total", "squares")
_ERROR_TOTAL_COLUMNS = ("n_pairs", "label_sum", "prediction_sum", "squared_error")


def start_error_tracking(
    spark: SparkSession,
    requests: str,
    reports: str,
    model: str,
    output: str,
    pace: Pace = DEFAULT_TRIGGER_CONFIG,
) -> StreamingQuery:
    """Start a query that tracks model error per UTC request date, over all pairs matched so far."""
    folder = Folder(spark, output)
    predictions_df = score_requests(
        read_request_stream(spark, requests, pace), model
    ).selectExpr(
        "true AS is_request",
        f"{REQUEST_ID} AS message",
        KEY,
        f"{REQUESTED_AT} AS time",
        f"{PREDICTION} AS value",
    )
    labels_df = filter_valid_reports(
        read_report_stream(spark, reports, pace)
    ).selectExpr("false", REPORT_ID, KEY, REPORTED_AT, LABEL)
    events_df = deduplicate_stream(
        predictions_df.union(labels_df), "is_request", "message"
    )
    error_tables = _get_daily_error_tables(folder)

    def update_daily_totals(entries: DataFrame, batch_id: int) -> None:
        sums_df = _sum_new_pairs(entries)
        if batch_id:
            sums_df = sums_df.unionByName(error_tables.read(batch_id - 1))
        daily_df = sums_df.groupBy(REQUEST_DAY).agg(
            *(expr(f"sum({x}) AS {x}") for x in _ERROR_TOTAL_COLUMNS)
        )
        error_tables.commit(daily_df, batch_id)

    return pace.start(
        create_foreach_batch_writer(
            _stream_updated_cells(events_df), update_daily_totals, "update"
        ),
        folder,
    )


def read_daily_errors(spark: SparkSession, output: str) -> DataFrame:
    """Return daily error metrics from the latest totals written by :func:`start_error_tracking`."""
    totals_df = _get_daily_error_tables(Folder(spark, output)).read()
    return totals_df.selectExpr(
        REQUEST_DAY,
        "n_pairs",
        "label_sum / n_pairs AS mean_label",
        "prediction_sum / n_pairs AS mean_prediction",
        "sqrt(greatest(squared_error, 0) / n_pairs) AS rmse",
    )


def _get_daily_error_tables(folder: Folder) -> BatchTables:
    return BatchTables(folder.child("daily_errors"))


def _stream_updated_cells(events_df: DataFrame) -> DataFrame:
    """Emit all entries of the cells a micro-batch updates, flagging those it added as ``is_new``."""
    exploded_df = explode_to_cells(events_df, KEY, "time", "is_request", MATCH_WINDOW)
    entries = exploded_df.selectExpr(
        *_AGGREGATION_KEYS, "1L AS n", "value AS total", "value * value AS squares"
    )
    entry_struct = struct("reach", "position", *_PARTIAL_SUM_COLUMNS, "added")
    return (
        entries.mapInArrow(_pre_aggregate_events, entries.schema)
        .selectExpr("*", f"{BATCH_TIMESTAMP_EXPR} AS added")
        .groupBy(*CELL)
        .agg(collect_list(entry_struct).alias("entries"))
        .selectExpr(*CELL, "inline(entries)")
        .selectExpr("*", f"added = {BATCH_TIMESTAMP_EXPR} AS is_new")
    )


def _pre_aggregate_events(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate Arrow batches so a hot district adds a few state entries, not one per event."""
    for batch in batches:
        grouped = pa.Table.from_batches([batch]).group_by(
            _AGGREGATION_KEYS, use_threads=False
        )
        partial_sums = grouped.aggregate(
            [(name, "sum") for name in _PARTIAL_SUM_COLUMNS]
        )
        yield from partial_sums.rename_columns(batch.schema.names).to_batches()


def _sum_new_pairs(entries: DataFrame) -> DataFrame:
    """Sum over new pairs: new requests with any report, and existing requests with new reports."""
    subsets = {
        "new_asked": "is_new",
        "old_asked": "NOT is_new",
        "told": "true",
        "new_told": "is_new",
    }
    measures = {
        f"{prefix}_{x}": f"if({condition}, {x}, 0)"
        for prefix, condition in subsets.items()
        for x in _PARTIAL_SUM_COLUMNS
    }
    measures_df = entries.selectExpr(
        *_AGGREGATION_KEYS, *(f"{sql} AS {name}" for name, sql in measures.items())
    )
    request_columns = [name for name in measures if "asked" in name]
    report_columns = [name for name in measures if "told" in name]

    def build_product_expr(x: str, y: str) -> str:
        return f"(new_asked_{x} * told_{y} + old_asked_{x} * new_told_{y})"

    squares_expr = (
        f"{build_product_expr('n', 'squares')} + {build_product_expr('squares', 'n')}"
    )
    pair_sums_df = sum_in_cells(
        measures_df, request_columns, report_columns, MATCH_WINDOW
    ).selectExpr(
        f"{utc_date('anchor_time')} AS {REQUEST_DAY}",
        f"{build_product_expr('n', 'n')} AS n_pairs",
        f"{build_product_expr('n', 'total')} AS label_sum",
        f"{build_product_expr('total', 'n')} AS prediction_sum",
        f"{squares_expr} - 2 * {build_product_expr('total', 'total')} AS squared_error",
    )
    return pair_sums_df.filter("n_pairs > 0")
