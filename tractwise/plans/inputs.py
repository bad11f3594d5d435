"""Readers for the input tables shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.sources.storage import read_table

REQUEST_ID = "request_id"
REQUESTED_AT = "requested_at"
REPORT_ID = "report_id"
REPORTED_AT = "reported_at"


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled districts, one row per ``row_id``."""
    return read_table(spark, data_dir, "districts")


def read_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the revised release, which contains updated and new districts."""
    return read_table(spark, data_dir, "revised_districts")


def read_request_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw valuation requests. Rows with the same ``request_id`` are exact duplicates."""
    return read_table(spark, data_dir, "new_districts")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valuation requests, deduplicated by ``request_id``."""
    return read_request_feed(spark, data_dir).dropDuplicates([REQUEST_ID])


def read_report_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, delayed ground-truth values. Rows with the same ``report_id`` are exact duplicates."""
    return read_table(spark, data_dir, "reported_values")
