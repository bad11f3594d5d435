"""Incrementally ingest archives into the district table."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tractwise.districts import ATTRIBUTE_SCHEMA
from tractwise.sources.archives import (
    LINEAGE_COLUMNS,
    load_archives,
    scan_archives,
    skipped_archives,
)
from tractwise.sources.delivery import KIND, TABLE, Delivery
from tractwise.sources.inbox import Inbox
from tractwise.sources.storage import Folder
from tractwise.streaming.feeds import DEFAULT_TRIGGER_CONFIG, Pace

_UNREAD_FILES = "unread_files"


def start_archive_ingest(
    spark: SparkSession, archives: str, output: str, pace: Pace = DEFAULT_TRIGGER_CONFIG
) -> StreamingQuery:
    """Start a query that appends each new archive's valid and quarantined records exactly once.

    The file sink commits both atomically per micro-batch, so the query is stateless. Files that
    Spark's sources skip, such as empty files, are quarantined each time the query starts.
    """
    folder = Folder(spark, output)
    inbox = Inbox(spark, archives, ".tgz")
    skipped_df = load_archives(skipped_archives(inbox), ATTRIBUTE_SCHEMA).records
    if folder.has(_UNREAD_FILES):
        skipped_df = skipped_df.unionByName(folder.read(_UNREAD_FILES)).distinct()
    folder.write(_UNREAD_FILES, skipped_df)
    records_df = load_archives(
        scan_archives(inbox, pace.reader(spark)), ATTRIBUTE_SCHEMA
    ).records
    writer = records_df.writeStream.format("parquet").partitionBy(KIND)
    return pace.start(writer.option("path", folder.path(TABLE)), folder)


def read_ingested(spark: SparkSession, output: str) -> Delivery:
    """Read all records committed by :func:`start_archive_ingest`. The result may be empty."""
    folder = Folder(spark, output)
    skipped_df = folder.read(_UNREAD_FILES)
    ingested_df = spark.read.schema(skipped_df.schema).parquet(folder.path(TABLE))
    return Delivery(
        ingested_df.unionByName(skipped_df),
        LINEAGE_COLUMNS,
        tuple(ATTRIBUTE_SCHEMA.names),
    )
