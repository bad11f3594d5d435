"""Materialise intermediate DataFrames in storage shared by all executors.

Writing a DataFrame truncates its lineage, keeps its rows stable across reads, and protects it
from executor loss.
"""

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tractwise.sources.storage import hadoop_path, get_shared_storage_root

Materialiser = Callable[[DataFrame], DataFrame]


def materialise_result(df: DataFrame) -> DataFrame:
    """Write a result to shared storage for later use, and return a DataFrame that reads it."""
    return _materialise(df, get_shared_storage_root(df.sparkSession))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function like ``materialise_result`` that writes to a new temporary directory.

    The directory is deleted when the context exits.
    """
    scratch_dir = posixpath.join(
        get_shared_storage_root(spark), f"scratch-{uuid4().hex}"
    )
    file_system, path = hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    try:
        yield lambda df: _materialise(df, scratch_dir)
    finally:
        file_system.delete(path, True)


def _materialise(df: DataFrame, parent_dir: str) -> DataFrame:
    path = posixpath.join(parent_dir, f"table-{uuid4().hex}")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
