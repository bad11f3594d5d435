"""Pairwise comparison within a tile: one or two blocks of a list that fit in a task's memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Realign batches sorted by ``tile`` so that no tile spans a batch boundary.

    Yield each batch with the slices of its tiles that have at least two rows.
    """

    def with_tile_slices(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, list[slice]]:
        _, starts, sizes = np.unique(
            batch["tile"], return_index=True, return_counts=True
        )
        return batch, [
            slice(start, start + n)
            for start, n in zip(starts.tolist(), sizes.tolist())
            if n > 1
        ]

    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        yield with_tile_slices(batch[:last_tile_start])
        pending = [batch[last_tile_start:]]
    yield from map(with_tile_slices, pending)


def shares_earlier_list(
    earlier_lists: pa.ListArray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return a ``left_rows`` by ``right_rows`` mask of the pairs whose ``earlier_lists`` overlap.

    If all rows use the same list order, skipping these pairs ensures that each pair is processed
    in exactly one list.
    """
    _, inverse, counts = np.unique(
        earlier_lists.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    column_indices = np.cumsum(counts > 1)[inverse[is_shared]]
    membership = np.zeros(
        (len(earlier_lists), column_indices.max(initial=0) + 1), np.float32
    )
    row_indices = np.repeat(
        np.arange(len(earlier_lists)), pc.list_value_length(earlier_lists)
    )
    membership[row_indices[is_shared], column_indices] = 1
    return membership[left_rows] @ membership[right_rows].T > 0
