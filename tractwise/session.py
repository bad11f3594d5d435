"""Spark session helpers: creation, scoped settings, local DataFrames and concurrent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the CLI's SparkSession. Master and resources come from ``spark-submit``."""
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        # The JVM does not JIT-compile larger methods, so Spark should split them for wide tables.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName("tractwise")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as one per column or per candidate.

    Converting through Arrow yields a local relation, which needs no job or Python worker to read.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def partition_count(rows: DataFrame) -> int:
    """Return the number of partitions. Runs any uncached shuffles, but with columns pruned."""
    return rows.select().rdd.getNumPartitions()


def ensure_min_partitions(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Ensure ``rows`` has at least one partition per core. Only small tables are shuffled.

    Passing a key avoids the sort that deterministic round-robin repartitioning requires.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *unique_key) if partition_count(rows) < cores else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for repeated reads within a ``with`` block, and unpersist it on exit.

    Lineage is preserved, so partitions lost with an executor are recomputed. A DataFrame that the
    caller has already cached stays cached.
    """
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int,
) -> Iterator[Result]:
    """Call ``func`` on up to ``limit`` items at a time, yielding results in completion order.

    Each call submits ordinary Spark jobs, which inherit the caller's job group and tags. On failure,
    pending calls are cancelled and the first error is raised after the other results are yielded.
    """
    pool = ThreadPoolExecutor(limit)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        first_error = None
        for future in as_completed(futures):
            if future.cancelled():
                continue
            if future.exception() is None:
                yield future.result()
            elif first_error is None:
                first_error = future.exception()
                for pending in futures:
                    pending.cancel()
        if first_error is not None:
            raise first_error
    finally:
        pool.shutdown(cancel_futures=True)
