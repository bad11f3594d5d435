"""Monitor incoming requests for data drift relative to the districts used for training.

Each request is counted once, even if it arrives late or is duplicated. Each micro-batch publishes
a new version of the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tractwise.districts import INCOME, INCOME_BAND, FEATURE_COLUMNS, with_income_band
from tractwise.functions.temporal import utc_date
from tractwise.operators.columns import null_non_finite
from tractwise.operators.profile import value_shares
from tractwise.plans.inputs import REQUEST_ID, REQUESTED_AT, read_districts
from tractwise.session import create_local_dataframe
from tractwise.sources.batch_tables import BatchTables
from tractwise.sources.storage import Folder
from tractwise.streaming.feeds import (
    DEFAULT_TRIGGER_CONFIG,
    Pace,
    create_foreach_batch_writer,
    deduplicate_stream,
    read_request_stream,
)

REQUEST_DAY = "request_day"

_PROFILE_SCHEMA = """column_name string, n_present bigint, n_missing bigint,
                     mean double, std double, min_value double, max_value double"""


def start_input_profile(
    spark: SparkSession, requests: str, output: str, pace: Pace = DEFAULT_TRIGGER_CONFIG
) -> StreamingQuery:
    """Start a query that tracks running counts, mean, standard deviation and range per feature."""
    folder = Folder(spark, output)
    features_df = read_request_stream(spark, requests, pace).selectExpr(
        REQUEST_ID, *FEATURE_COLUMNS
    )
    agg_exprs = (
        "count(value) AS n_present",
        "count_if(value IS NULL) AS n_missing",
        "avg(value) AS mean",
        "stddev_samp(value) AS std",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )
    profile_df = (
        null_non_finite(deduplicate_stream(features_df, REQUEST_ID))
        .unpivot([], list(FEATURE_COLUMNS), "column_name", "value")
        .groupBy("column_name")
        .agg(*map(expr, agg_exprs))
    )
    profile_tables = BatchTables(folder.child("profile"))

    def publish_profile(batch_df: DataFrame, batch_id: int) -> None:
        missing_features_df = _create_empty_profile(batch_df.sparkSession).join(
            batch_df, "column_name", "anti"
        )
        profile_tables.commit(batch_df.unionByName(missing_features_df), batch_id)

    return pace.start(
        create_foreach_batch_writer(profile_df, publish_profile, "complete"), folder
    )


def read_input_profile(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest profile published by :func:`start_input_profile`, one row per feature."""
    folder = Folder(spark, output)
    profile_tables = BatchTables(folder.child("profile"))
    awaiting_first_batch = folder.find("checkpoint") and not profile_tables.batches()
    return (
        _create_empty_profile(spark) if awaiting_first_batch else profile_tables.read()
    )


def start_band_audit(
    spark: SparkSession,
    requests: str,
    data_dir: str,
    output: str,
    pace: Pace = DEFAULT_TRIGGER_CONFIG,
) -> StreamingQuery:
    """Start a query that compares each UTC day's income band distribution to the district baseline.

    A late-arriving request updates the result for its original request date.
    """
    folder = Folder(spark, output)
    shares_df = value_shares(
        with_income_band(read_districts(spark, data_dir)), INCOME_BAND
    )
    baseline_df = folder.write(
        "expected", shares_df.selectExpr(INCOME_BAND, "share AS share_all")
    )
    incomes_df = read_request_stream(spark, requests, pace).select(
        REQUEST_ID, REQUESTED_AT, INCOME
    )
    counts_df = (
        with_income_band(deduplicate_stream(incomes_df, REQUEST_ID))
        .groupBy(expr(f"{utc_date(REQUESTED_AT)} AS {REQUEST_DAY}"), INCOME_BAND)
        .agg(expr("count(*) AS n"))
    )
    audit_tables = BatchTables(folder.child("audit"))

    def publish_audit(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = batch_df.selectExpr(
            "*", f"n / sum(n) OVER (PARTITION BY {REQUEST_DAY}) AS share"
        )
        audit_df = daily_df.join(baseline_df, INCOME_BAND, "left").selectExpr(
            *daily_df.columns, "share_all", "100 * share / share_all - 100 AS error_pct"
        )
        audit_tables.commit(audit_df, batch_id)

    return pace.start(
        create_foreach_batch_writer(counts_df, publish_audit, "complete"), folder
    )


def read_band_audit(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest audit published by :func:`start_band_audit`."""
    return BatchTables(Folder(spark, output).child("audit")).read()


def _create_empty_profile(spark: SparkSession) -> DataFrame:
    rows = [(name, 0, 0, None, None, None, None) for name in FEATURE_COLUMNS]
    return create_local_dataframe(spark, rows, _PROFILE_SCHEMA)
