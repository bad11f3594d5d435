"""Feature binning for tree training: slots are discretized and cached in blocks of rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tractwise.ml.passes import PACKED_SCHEMA, Block, Passes, Summaries, pack, unpack
from tractwise.session import cached

# Bin thresholds are quantiles of roughly this many rows, sampled by key hash.
THRESHOLD_ROWS = 50_000
_MAX_THRESHOLD_CELLS = 2**23

# Large enough to amortize NumPy's per-call overhead, and small enough to fit in the CPU cache.
_BLOCK_ROWS = 2**15
_BLOCK_CELLS = 2**22

# Every task shuffles one histogram per node, so each task should process many rows.
_ROWS_PER_TASK = 500_000


@dataclass
class BinnedBlock:
    """A block of only training or only held-out rows. ``codes`` has one row of bins per slot."""

    codes: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    held_out: bool
    _masks: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def above(self, slots: np.ndarray, split_bins: np.ndarray) -> np.ndarray:
        """Return a packed bitmask per (slot, split bin) pair, marking the rows in a higher bin."""
        splits = list(zip(slots.tolist(), split_bins.tolist(), strict=True))
        for slot, split_bin in set(splits).difference(self._masks):
            self._masks[slot, split_bin] = np.packbits(self.codes[slot] > split_bin)
        return np.array([self._masks[split] for split in splits])


@dataclass
class BinnedRows:
    """Cached blocks of binned rows, with the bin ``thresholds`` for each slot."""

    blocks: DataFrame
    thresholds: Sequence[np.ndarray]

    @property
    def width(self) -> int:
        return len(self.thresholds)

    @property
    def bins(self) -> int:
        return max(map(len, self.thresholds)) + 1

    def scan(
        self,
        partition_fn: Callable[[Iterator[BinnedBlock]], Iterator[pa.RecordBatch]],
        schema: str,
        condition: str = "NOT held_out",
    ) -> DataFrame:
        """Apply ``partition_fn`` to each partition's matching blocks (default: training blocks)."""
        return self.blocks.filter(condition).mapInArrow(
            lambda batches: partition_fn(
                BinnedBlock(*fields) for fields in unpack(batches)
            ),
            schema,
        )

    def total(
        self, stats_fn: Callable[[BinnedBlock], np.ndarray], condition: str
    ) -> np.ndarray:
        """Sum a small array of doubles over matching blocks. The result is empty if none match."""

        def sum_partition(blocks: Iterator[BinnedBlock]) -> Iterator[pa.RecordBatch]:
            if block_stats := list(map(stats_fn, blocks)):
                sums = np.sum(block_stats, axis=0).ravel()
                yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

        sums_df = (
            self.scan(sum_partition, "place long, value double", condition)
            .groupBy("place")
            .sum("value")
        )
        return np.array([value for _, value in sorted(sums_df.collect())])


class TreeRows:
    """Labelled rows with a key hash, binned once for each held-out fold."""

    def __init__(self, passes: Passes, count: int) -> None:
        self.passes, self.count = passes, count
        width = passes.width
        fraction = min(THRESHOLD_ROWS, _MAX_THRESHOLD_CELLS / width) / max(count, 1)

        def sample_block(block: Block) -> Summaries:
            yield block.fold, block.slots[block.draws <= fraction * 2.0**64].ravel()

        if not passes.is_packed:
            prefilter = f"shiftrightunsigned(draw, 32) <= {int(fraction * 2**32)}"
            passes = replace(passes, rows=passes.rows.filter(prefilter))
        samples = passes.reduce(sample_block, np.append)
        self._drawn = {fold: flat.reshape(-1, width) for fold, flat in samples.items()}

    def has_rows(self, fold: int) -> bool:
        return fold in self._drawn

    @contextmanager
    def binned(
        self, max_bins: int, held_out: int | None = None
    ) -> Iterator[BinnedRows]:
        """Bin and cache all rows, using thresholds computed without the ``held_out`` fold."""
        train_samples = [
            sample for fold, sample in self._drawn.items() if fold != held_out
        ]
        if not train_samples:
            raise ValueError("there are no rows to fit on")
        thresholds = [
            _compute_bin_thresholds(column, max_bins)
            for column in np.concatenate(train_samples).T
        ]
        read_blocks = self.passes.reader
        df = self.passes.rows
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        blocks_df = df.coalesce(
            max(parallelism, self.count // _ROWS_PER_TASK)
        ).mapInArrow(
            lambda batches: _bin_blocks(read_blocks(batches), thresholds, held_out),
            f"{PACKED_SCHEMA}, held_out boolean",
        )
        with cached(blocks_df):
            yield BinnedRows(blocks_df, thresholds)


def _compute_bin_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values that give roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) < max_bins:
        return midpoints
    midranks = counts.cumsum() - counts / 2
    indices = (
        np.searchsorted(midranks, np.arange(1, max_bins) * len(values) / max_bins) - 1
    )
    return midpoints[np.unique(indices.clip(0, len(midpoints) - 1))]


def _bin_blocks(
    blocks: Iterable[Block], thresholds: Sequence[np.ndarray], held_out: int | None
) -> Iterator[pa.RecordBatch]:
    dtype = np.min_scalar_type(max(map(len, thresholds)))
    target_rows = min(_BLOCK_ROWS, _BLOCK_CELLS // len(thresholds))
    buffers: dict[bool, list] = {}

    def flush(is_held_out: bool) -> pa.RecordBatch:
        arrays = (
            np.concatenate(parts, axis=-1)
            for parts in zip(*buffers.pop(is_held_out), strict=True)
        )
        return pack((*arrays, is_held_out)).append_column(
            "held_out", pa.array([is_held_out])
        )

    for block in blocks:
        codes = np.zeros((len(thresholds), len(block.labels)), dtype)
        columns = np.ascontiguousarray(block.slots.T)
        for slot_codes, column, edges in zip(codes, columns, thresholds, strict=True):
            # Comparing against every threshold is branchless, so it is faster than binary search.
            if dtype == np.uint8:
                np.add.reduce(
                    (column > edges[:, None]).view(dtype), dtype=dtype, out=slot_codes
                )
            else:
                slot_codes[:] = np.searchsorted(edges, column)
        is_held_out = block.fold == held_out
        buffers.setdefault(is_held_out, []).append((codes, block.labels, block.draws))
        if sum(len(labels) for _, labels, _ in buffers[is_held_out]) >= target_rows:
            yield flush(is_held_out)
    yield from map(flush, list(buffers))
