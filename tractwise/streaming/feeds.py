"""Streaming readers for the request and report feeds, and helpers for starting queries."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tractwise.districts import CATEGORY, FEATURE_COLUMNS, KEY, TOWN, VALUE
from tractwise.plans.inputs import REPORT_ID, REPORTED_AT, REQUEST_ID, REQUESTED_AT
from tractwise.session import cached, session_settings
from tractwise.sources.storage import Folder

REQUEST_SCHEMA = (
    f"{REQUEST_ID} bigint, {KEY} bigint, {REQUESTED_AT} timestamp, received_at timestamp, "
    + "".join(f"{name} double, " for name in FEATURE_COLUMNS)
    + f"{CATEGORY} string, {TOWN} bigint"
)
REPORT_SCHEMA = (
    f"{REPORT_ID} bigint, {KEY} bigint, {REPORTED_AT} timestamp, received_at timestamp, "
    f"{VALUE} double"
)

# Constant within a micro-batch, so it distinguishes the current batch's rows from earlier ones.
BATCH_TIMESTAMP_EXPR = "unix_micros(current_timestamp())"

# RocksDB keeps state on disk, and each micro-batch reads and checkpoints only the keys it touches.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a file stream.

    If no ``interval`` (e.g. ``"1 minute"``) is set, the query processes available files and stops.
    """

    files_per_batch: int = 1000
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)

    def start(self, writer: DataStreamWriter, folder: Folder) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_settings(folder.spark, _STATE_STORE_CONFIG):
            return writer.trigger(**trigger).start(
                checkpointLocation=folder.path("checkpoint")
            )


DEFAULT_TRIGGER_CONFIG = Pace()


def read_request_stream(
    spark: SparkSession, path: str, trigger_config: Pace
) -> DataFrame:
    """Read raw requests as a stream from a directory of Parquet files."""
    return trigger_config.reader(spark).schema(REQUEST_SCHEMA).parquet(path)


def read_report_stream(
    spark: SparkSession, path: str, trigger_config: Pace
) -> DataFrame:
    """Read raw reports as a stream from a directory of Parquet files."""
    return trigger_config.reader(spark).schema(REPORT_SCHEMA).parquet(path)


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by key. Handling arbitrarily late duplicates requires unbounded state."""

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    # Deduplicate map-side first to limit skew: streaming dropDuplicates runs only after a shuffle,
    # which sends all duplicates of a key to one task.
    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates(list(keys))


def create_foreach_batch_writer(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch and its ID to ``batch_handler``.

    The batch is materialized exactly once beforehand, so its state is committed even if the handler
    detects a replay and skips it, and is not updated twice if the handler reads it twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark 4.1 cannot cache a batch with a known sort order. This coalesce drops the ordering
        # metadata without changing any partition.
        batch_df = batch_df.coalesce(2**31 - 1)
        with cached(batch_df):
            batch_df.count()
            batch_handler(batch_df, batch_id)

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
