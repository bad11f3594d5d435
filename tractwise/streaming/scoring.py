"""Score streaming requests with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from tractwise.districts import KEY
from tractwise.ml.features import OK, STATUS
from tractwise.ml.preparation import predict_with_status
from tractwise.ml.slots import PREDICTION
from tractwise.plans.inputs import REQUEST_ID, REQUESTED_AT
from tractwise.sources.batch_tables import KeyedTable
from tractwise.sources.storage import Folder, load_pipeline
from tractwise.streaming.feeds import (
    BATCH_TIMESTAMP_EXPR,
    DEFAULT_TRIGGER_CONFIG,
    Pace,
    create_foreach_batch_writer,
    deduplicate_stream,
    read_request_stream,
)

# District IDs are sequential with gaps, so each key range produces a file of a few megabytes.
DISTRICTS_PER_RANGE = 2**20

_VALUATION_SCHEMA = (
    f"{KEY} bigint, {REQUEST_ID} bigint, {REQUESTED_AT} timestamp, {PREDICTION} double"
)


def score_requests(requests: DataFrame, model: str) -> DataFrame:
    """Return the valid requests with a ``prediction`` from the model saved at ``model``."""
    passthrough_columns = [KEY, REQUEST_ID, REQUESTED_AT]
    scored_df = predict_with_status(
        load_pipeline(requests.sparkSession, model), requests, passthrough_columns
    )
    return scored_df.filter(f"{STATUS} = '{OK}'").drop(STATUS)


def start_scoring(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    pace: Pace = DEFAULT_TRIGGER_CONFIG,
) -> StreamingQuery:
    """Start a query that appends one status and prediction per request, even if late or duplicated."""
    folder = Folder(spark, output)
    requests_df = read_request_stream(spark, requests, pace)
    scored_df = predict_with_status(
        load_pipeline(spark, model), requests_df, [REQUEST_ID, KEY, REQUESTED_AT]
    )
    writer = deduplicate_stream(scored_df, REQUEST_ID).writeStream.format("parquet")
    return pace.start(writer.option("path", folder.path("predictions")), folder)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read all scoring results committed by :func:`start_scoring`."""
    return spark.read.parquet(Folder(spark, output).path("predictions"))


def start_current_valuations(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    pace: Pace = DEFAULT_TRIGGER_CONFIG,
) -> StreamingQuery:
    """Start a query that upserts each district's valuation from its latest valid request.

    The state store holds the latest request per district. Only rows changed by a micro-batch are
    upserted, so stale or duplicate requests cause no rewrites.
    """
    folder = Folder(spark, output)
    scored_df = score_requests(read_request_stream(spark, requests, pace), model)
    # The negated batch timestamp breaks ties between duplicates by keeping the first delivery.
    latest_request = F.max(struct(REQUESTED_AT, REQUEST_ID, "seniority", PREDICTION))
    updates_df = (
        scored_df.selectExpr("*", f"-{BATCH_TIMESTAMP_EXPR} AS seniority")
        .groupBy(KEY)
        .agg(latest_request.alias("latest"))
        .filter(f"latest.seniority = -{BATCH_TIMESTAMP_EXPR}")
        .select(
            KEY, *(f"latest.{name}" for name in (REQUEST_ID, REQUESTED_AT, PREDICTION))
        )
    )
    return pace.start(
        create_foreach_batch_writer(
            updates_df, _get_valuations_table(folder).upsert, "update"
        ),
        folder,
    )


def read_current_valuations(spark: SparkSession, output: str) -> DataFrame:
    """Read the valuations written by :func:`start_current_valuations`, one row per district."""
    return _get_valuations_table(Folder(spark, output)).read()


def _get_valuations_table(folder: Folder) -> KeyedTable:
    return KeyedTable(
        folder.child("valuations"), _VALUATION_SCHEMA, KEY, DISTRICTS_PER_RANGE
    )
