"""Single-pass aggregation of labelled rows into a few fixed-size arrays.

Least squares and support vector fits both need sums of outer products, which BLAS computes far
faster than one aggregate per matrix cell would. Tasks summarise their Arrow batches and Spark
tree-aggregates the summaries, so the amount collected to the driver does not grow with the data.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tractwise.functions.sql import quote
from tractwise.ml.slots import compact_slots_sql, slot_count
from tractwise.operators.columns import LABEL
from tractwise.session import partition_count

FOLD = "fold"

# Maximum summaries per key collected to the driver. Above this, merge FAN_IN at a time first.
MAX_COLLECTED_PARTITIONS = 16
FAN_IN = 64

PACKED_SCHEMA = "packed binary"
_SUMMARY_SCHEMA = "key int, summary binary"

# Each packed value holds thousands of rows, so limit Arrow batches to a few values.
PACKED_ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**22)}


@dataclass
class Block:
    """A batch of rows from one fold. ``codes`` holds the one-hot indices for each indicator range.

    ``draws`` holds a hash of each row's key, if a key column was provided.
    """

    fold: int
    values: np.ndarray
    codes: dict[range, np.ndarray]
    labels: np.ndarray
    draws: np.ndarray | None = None

    @cached_property
    def slots(self) -> np.ndarray:
        return self.slots_without(None)

    def slots_without(self, excluded: range | None) -> np.ndarray:
        """Return the dense slot matrix without the ``excluded`` range of indicators."""
        ranges = (span for span in self.codes if span != excluded)
        indicators = [
            self.codes[span][:, None] == np.arange(len(span)) for span in ranges
        ]
        return np.hstack([self.values, *indicators]) if indicators else self.values


Summaries = Iterable[tuple[int, np.ndarray]]
Merge = Callable[[np.ndarray, np.ndarray], np.ndarray]


def slot_matrix(slots: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of slots to a matrix with one row per record."""
    return slots.flatten().to_numpy(zero_copy_only=False).reshape(len(slots), -1)


def pack(fields: tuple) -> pa.RecordBatch:
    """Pickle arrays and plain values into a single binary cell that is opaque to Spark."""
    return pa.record_batch({"packed": pa.array([pickle.dumps(fields, 5)], pa.binary())})


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Unpickle the tuple that :func:`pack` stored in each row."""
    return (
        pickle.loads(cell.as_buffer()) for batch in batches for cell in batch["packed"]
    )


@dataclass
class Passes:
    """Aggregates labelled rows of ``width`` slots. ``blocks`` lists the indicator slot ranges."""

    rows: DataFrame
    width: int
    blocks: Sequence[range]
    is_packed: bool = False

    @classmethod
    def over(
        cls, prepared_df: DataFrame, fold_sql: str = "0", key: str | None = None
    ) -> "Passes":
        """Select the label and slots, assigning folds with the ``fold_sql`` expression."""
        values, codes = compact_slots_sql(prepared_df)
        df = prepared_df.selectExpr(
            f"int({fold_sql}) AS {FOLD}",
            f"double({LABEL}) AS {LABEL}",
            f"{values} AS values",
            *(f"{code} AS code{i}" for i, code in enumerate(codes)),
            *([f"xxhash64(string({quote(key)})) AS draw"] if key else []),
        )
        return cls(df, slot_count(prepared_df), list(codes.values()))

    def packed(self) -> "Passes":
        """Return a copy with rows packed into blocks. Once cached, passes skip the conversion."""
        read = self.reader

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pack((b.fold, b.values, b.codes, b.labels, b.draws))
                for b in read(batches)
            )

        return replace(
            self, rows=self.rows.mapInArrow(pack_blocks, PACKED_SCHEMA), is_packed=True
        )

    @property
    def reader(self) -> Callable[[Iterable[pa.RecordBatch]], Iterator[Block]]:
        """The function that tasks use to convert Arrow batches of ``rows`` into blocks."""
        return (
            _unpacked_blocks
            if self.is_packed
            else partial(_iter_blocks, ranges=self.blocks)
        )

    @cached_property
    def partitions(self) -> int:
        return partition_count(self.rows)

    def reduce(
        self, summarize: Callable[[Block], Summaries], merge: Merge = np.add
    ) -> dict[int, np.ndarray]:
        """Apply ``summarize`` to every block and merge the resulting flat arrays by key."""
        read = self.reader

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_summaries = (
                item for block in read(batches) for item in summarize(block)
            )
            return _serialize_summaries(_merge_by_key(block_summaries, merge))

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_summaries(
                _merge_by_key(_deserialize_summaries(batches), merge)
            )

        summary_df = self.rows.mapInArrow(summarize_partition, _SUMMARY_SCHEMA)
        partitions = self.partitions
        while partitions > MAX_COLLECTED_PARTITIONS:
            partitions = math.ceil(partitions / FAN_IN)
            keyed_df = summary_df.selectExpr(
                "*", f"spark_partition_id() % {partitions} AS target"
            )
            repartitioned_df = keyed_df.repartitionById(partitions, "target")
            summary_df = repartitioned_df.mapInArrow(merge_partition, _SUMMARY_SCHEMA)
        return _merge_by_key(
            _deserialize_summaries(summary_df.toArrow().to_batches()), merge
        )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], ranges: Sequence[range]
) -> Iterator[Block]:
    for batch in filter(len, batches):
        folds = batch[FOLD].to_numpy()
        values = slot_matrix(batch["values"])
        labels = batch[LABEL].to_numpy(zero_copy_only=False)
        has_key = "draw" in batch.schema.names
        for fold in np.unique(folds):
            in_fold = folds == fold
            codes = {
                span: batch[f"code{i}"].to_numpy()[in_fold]
                for i, span in enumerate(ranges)
            }
            key_hashes = (
                batch["draw"].to_numpy().view(np.uint64)[in_fold] if has_key else None
            )
            yield Block(int(fold), values[in_fold], codes, labels[in_fold], key_hashes)


def _unpacked_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    return (Block(*fields) for fields in unpack(batches))


def _merge_by_key(summaries: Summaries, merge: Merge) -> dict[int, np.ndarray]:
    merged: dict[int, np.ndarray] = {}
    for key, summary in summaries:
        merged[key] = merge(merged[key], summary) if key in merged else summary
    return merged


def _serialize_summaries(summaries: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    keys = pa.array(summaries, pa.int32())
    data = pa.array([summary.tobytes() for summary in summaries.values()], pa.binary())
    yield pa.record_batch({"key": keys, "summary": data})


def _deserialize_summaries(batches: Iterable[pa.RecordBatch]) -> Summaries:
    for batch in batches:
        for key, data in zip(batch["key"].to_pylist(), batch["summary"], strict=True):
            yield key, np.frombuffer(data.as_buffer())
