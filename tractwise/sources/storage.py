"""Storage for tables, models and checkpoints on any Hadoop-compatible file system."""

import logging
import posixpath
import re
import tempfile
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_COMPLETION_MARKER = "/_COMPLETE"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Resolve ``location`` to a Hadoop ``FileSystem`` and ``Path`` using Spark's configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_shared_storage_root(spark: SparkSession) -> str:
    """Return the directory that all executors share for intermediate data.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Local mode runs on a single
    machine, so it can fall back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tractwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that its partitioning and row order are stable."""
    get_shared_storage_root(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class Folder:
    """A folder of named, versioned Parquet tables and saved models.

    Overwrites are atomic and delete nothing: each write goes to a new ``<name>/v<number>`` subfolder
    and becomes visible only once its completion marker exists. An interrupted job thus leaves the
    old version or the new one, never a mix. Concurrent writers to the same name are not supported.
    """

    spark: SparkSession
    root: str

    @classmethod
    def for_output(cls, spark: SparkSession, root: str | None) -> "Folder":
        """Return the folder at ``root``, defaulting to a unique path in shared storage."""
        return cls(
            spark,
            root
            or posixpath.join(
                get_shared_storage_root(spark), f"tractwise-{uuid4().hex}"
            ),
        )

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, self.path(name))

    def write(
        self, name: str, df: DataFrame, *partition_by: str, tag: str = ""
    ) -> DataFrame:
        """Write a new table version, with an optional lookup ``tag``, and return the stored copy."""
        writer = df.coalesce(1).write if df.isLocal() else df.write
        path = self._publish(name, writer.partitionBy(*partition_by).parquet, tag)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current(name))

    def read_tagged(self, name: str, tag: str) -> DataFrame | None:
        """Read the committed version written with ``tag``, or return ``None`` if there is none."""
        for version in self._versions(name, f"/_TAG-{tag}") & self._versions(
            name, _COMPLETION_MARKER
        ):
            return self.spark.read.parquet(self.path(f"{name}/v{version}"))
        return None

    def save(self, name: str, model: Model) -> str:
        """Save a new version of a fitted model and return the path to pass to ``load``."""
        return self._publish(name, model.write().session(self.spark).save)

    def has(self, name: str) -> bool:
        """Return whether the named table or model has a committed version."""
        return bool(self._versions(name, _COMPLETION_MARKER))

    def names(self) -> set[str]:
        """Return the names of all committed tables and models."""
        return {path.split("/")[-2] for path in self.complete_versions()}

    def complete_versions(self) -> set[str]:
        """Return the full paths of all committed table and model versions."""
        return {
            path.removesuffix(_COMPLETION_MARKER)
            for path in self.find(f"*/v*{_COMPLETION_MARKER}")
        }

    def current(self, name: str) -> str:
        """Return the path of the latest committed version of a table or model."""
        versions = self._versions(name, _COMPLETION_MARKER)
        if not versions:
            raise FileNotFoundError(f"{self.path(name)} has no complete version")
        return self.path(f"{name}/v{max(versions)}")

    def mark(self, name: str) -> None:
        """Create an empty marker file to record that a step has completed."""
        file_system, path = self._locate(name)
        file_system.createNewFile(path)

    def find(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern inside this folder."""
        file_system, path = self._locate(pattern)
        return [
            status.getPath().toString() for status in file_system.globStatus(path) or ()
        ]

    def _publish(
        self, name: str, write_func: Callable[[str], None], tag: str = ""
    ) -> str:
        version_dir = f"{name}/v{max(self._versions(name), default=-1) + 1}"
        write_func(self.path(version_dir))
        if tag:
            self.mark(f"{version_dir}/_TAG-{tag}")
        self.mark(version_dir + _COMPLETION_MARKER)
        logger.info("wrote %s", self.path(version_dir))
        return self.path(version_dir)

    def _versions(self, name: str, suffix: str = "") -> set[int]:
        paths = self.find(f"{name}/v*{suffix}")
        version_pattern = re.compile(rf"/v(\d+){suffix}$")
        return {int(match[1]) for match in map(version_pattern.search, paths) if match}

    def _locate(self, name: str) -> tuple[JavaObject, JavaObject]:
        return hadoop_path(self.spark, self.path(name))


class ScratchTables:
    """Context manager for temporary tables, each in its own shared storage folder until exit."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._made: dict[str, DataFrame | None] = {}

    def __enter__(self) -> "ScratchTables":
        return self

    def __exit__(self, *_: object) -> None:
        self.keep_only(())

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a temporary table and return the stored copy."""
        location = posixpath.join(
            get_shared_storage_root(self.spark), f"tractwise-scratch-{uuid4().hex}"
        )
        self._made[location] = None
        df.write.parquet(location)
        self._made[location] = self.spark.read.schema(df.schema).parquet(location)
        return self._made[location]

    def keep_only(self, tables: Iterable[DataFrame]) -> None:
        """Delete all output of :meth:`write`, including partial writes, except for ``tables``."""
        retained = set(tables)
        for location in [
            location for location, table in self._made.items() if table not in retained
        ]:
            file_system, path = hadoop_path(self.spark, location)
            file_system.delete(path, True)
            del self._made[location]


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load the model at ``path``, or its latest committed version if ``path`` is versioned."""
    parent, name = posixpath.split(path.rstrip("/"))
    folder = Folder(spark, parent)
    return PipelineModel.load(folder.current(name) if folder.has(name) else path)
