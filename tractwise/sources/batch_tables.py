"""Streaming sink tables with idempotent micro-batch writes.

Each instance deletes the superseded files it wrote, after a delay of a few batches so that active
readers can finish. Files from earlier runs are never deleted.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from tractwise.functions.sql import quote
from tractwise.session import create_local_dataframe
from tractwise.sources.storage import Folder, hadoop_path

RETAINED_VERSIONS = 3

_RANGE_COLUMN = "key_range"


@dataclass(frozen=True)
class BatchTables:
    """Stores one atomically committed table per batch ID."""

    folder: Folder
    _own: list[str] = field(default_factory=list, init=False)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(map(int, self.folder.names()))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the table for ``batch_id``, defaulting to the latest committed batch."""
        if batch_id is None and (batch_id := max(self.batches(), default=None)) is None:
            raise FileNotFoundError(f"{self.folder.root} has no committed batch")
        return self.folder.read(str(batch_id))

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Write the table for ``batch_id`` unless that batch is already committed."""
        if not self.folder.has(str(batch_id)):
            self.folder.write(str(batch_id), df)
            _record_and_prune_versions(
                self.folder, self._own, self.folder.current(str(batch_id))
            )


@dataclass(frozen=True)
class KeyedTable:
    """A table with a unique integer key, partitioned into ranges of ``keys_per_range`` keys.

    An upsert reads and rewrites only the affected partitions. Readers scan the latest version of
    each partition.
    """

    folder: Folder
    schema: str
    key: str
    keys_per_range: int
    _own: dict[int, list[str]] = field(
        default_factory=lambda: defaultdict(list), init=False
    )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have unique keys. Replaying a batch ID is a no-op."""
        if batch_id <= max(
            (committed_id for committed_id, _ in self._newest.values()), default=-1
        ):
            return
        range_expr = f"{quote(self.key)} div {self.keys_per_range} AS {_RANGE_COLUMN}"
        affected_ranges = [
            range_id for (range_id,) in df.selectExpr(range_expr).distinct().collect()
        ]
        if not affected_ranges:
            return
        existing = self._scan(
            [self._newest[r][1] for r in affected_ranges if r in self._newest]
        )
        merged = (
            existing.join(df, self.key, "anti")
            .unionByName(df)
            .selectExpr("*", range_expr)
        )
        self.folder.write(
            str(batch_id), merged.repartition(_RANGE_COLUMN), _RANGE_COLUMN
        )
        version_path = self.folder.current(str(batch_id))
        for range_id in affected_ranges:
            path = f"{version_path}/{_RANGE_COLUMN}={range_id}"
            self._newest[range_id] = batch_id, path
            _record_and_prune_versions(self.folder, self._own[range_id], path)

    def read(self) -> DataFrame:
        return self._scan([path for _, path in self._list_ranges().values()])

    @cached_property
    def _newest(self) -> dict[int, tuple[int, str]]:
        return self._list_ranges()

    def _list_ranges(self) -> dict[int, tuple[int, str]]:
        """Map each key range to its latest committed batch ID and partition path."""
        committed = self.folder.complete_versions()
        latest = {}
        for path in self.folder.find(f"*/v*/{_RANGE_COLUMN}=*"):
            version_path, batch_id, range_id = re.fullmatch(
                r"(.*/(\d+)/v\d+)/\w+=(-?\d+)", path
            ).groups()
            if version_path in committed:
                latest[int(range_id)] = max(
                    latest.get(int(range_id), ()), (int(batch_id), path)
                )
        return latest

    def _scan(self, paths: list[str]) -> DataFrame:
        spark = self.folder.spark
        if not paths:
            return create_local_dataframe(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)


def _record_and_prune_versions(
    folder: Folder, tracked_paths: list[str], new_path: str
) -> None:
    """Track ``new_path`` and delete the oldest tracked versions beyond ``RETAINED_VERSIONS``."""
    tracked_paths.append(new_path)
    while len(tracked_paths) > RETAINED_VERSIONS:
        file_system, path = hadoop_path(folder.spark, tracked_paths.pop(0))
        file_system.delete(path, True)
