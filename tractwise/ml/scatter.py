"""Sufficient statistics for least squares: means and centred cross products of slots and label.

The largest vocabulary is never one-hot encoded. Rows are grouped by that category instead, and all
cross products with its indicators are derived from the per-group counts and means. The statistics
therefore grow linearly with the number of categories rather than quadratically.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np

from tractwise.ml.passes import Block, Passes, Summaries


@dataclass(frozen=True, eq=False)
class Scatter:
    """Scatter statistics with one group per slot in ``grouped``, or a single group if it is empty.

    ``means`` has one row per group, and ``within`` is the within-group scatter matrix. The columns
    of both are the ungrouped slots followed by the label.
    """

    grouped: range
    counts: np.ndarray
    means: np.ndarray
    within: np.ndarray

    @property
    def n(self) -> int:
        return int(self.counts.sum())

    @cached_property
    def others(self) -> np.ndarray:
        """The indices of the ungrouped slots covered by ``means``."""
        return np.delete(
            np.arange(len(self.within) - 1 + len(self.grouped)), list(self.grouped)
        )

    @cached_property
    def mean(self) -> np.ndarray:
        """The mean of each slot, followed by the label mean."""
        return self._in_slot_order(self.pool(self.counts > 0)[0], self.counts / self.n)

    @cached_property
    def squares(self) -> np.ndarray:
        """The sum of squared deviations for each slot, followed by that of the label."""
        total_scatter = self.pool(self.counts > 0)[1]
        return self._in_slot_order(
            total_scatter.diagonal(), self.counts * (1 - self.counts / self.n)
        )

    @cached_property
    def label_products(self) -> np.ndarray:
        """The centred cross product of each slot with the label."""
        mean, total_scatter = self.pool(self.counts > 0)
        return self._in_slot_order(
            total_scatter[-1], self.counts * (self.means[:, -1] - mean[-1])
        )[:-1]

    def pool(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pooled mean and total scatter matrix of the given non-empty groups."""
        counts = self.counts[groups]
        means = self.means[groups]
        # Shift by the first group's mean so that a constant column has exactly zero scatter.
        offsets = means - means[0]
        mean_offset = counts @ offsets / counts.sum()
        offsets -= mean_offset
        return means[0] + mean_offset, self.within + (offsets.T * counts) @ offsets

    def merge(self, other: "Scatter") -> "Scatter":
        """Combine two sets of statistics by pairwise update (Chan, Golub and LeVeque, 1979)."""
        counts = self.counts + other.counts
        deltas = other.means - self.means
        weights = other.counts / np.maximum(counts, 1)
        within = (
            self.within + other.within + (deltas.T * (self.counts * weights)) @ deltas
        )
        return Scatter(
            self.grouped, counts, self.means + deltas * weights[:, None], within
        )

    def _in_slot_order(
        self, ungrouped_stats: np.ndarray, group_stats: np.ndarray
    ) -> np.ndarray:
        return np.insert(
            ungrouped_stats, self.grouped.start, group_stats[: len(self.grouped)]
        )


def scatter_by_fold(passes: Passes) -> dict[int, Scatter]:
    """Compute scatter statistics for each non-empty fold in a single pass."""
    grouped = max(passes.blocks, key=len, default=range(0))
    n_groups = max(len(grouped), 1)
    n_cols = passes.width - len(grouped) + 1

    def flatten(
        counts: np.ndarray, means: np.ndarray, within: np.ndarray
    ) -> np.ndarray:
        return np.concatenate([counts, means.ravel(), within.ravel()])

    def unflatten(flat: np.ndarray) -> Scatter:
        counts, means, within = np.split(flat, [n_groups, n_groups * (n_cols + 1)])
        return Scatter(
            grouped,
            counts,
            means.reshape(n_groups, n_cols),
            within.reshape(n_cols, n_cols),
        )

    def summarize(block: Block) -> Summaries:
        values = np.column_stack([block.slots_without(grouped), block.labels])
        group_ids = block.codes.get(grouped, np.zeros(len(values), np.int64))
        counts, offsets = np.bincount(group_ids, minlength=n_groups), values - values[0]
        mean_offsets = np.column_stack(
            [np.bincount(group_ids, col, n_groups) for col in offsets.T]
        )
        mean_offsets /= np.maximum(counts, 1)[:, None]
        offsets -= mean_offsets[group_ids]
        means = np.where(counts[:, None] > 0, values[0] + mean_offsets, 0)
        yield block.fold, flatten(counts, means, offsets.T @ offsets)

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        merged = unflatten(left).merge(unflatten(right))
        return flatten(merged.counts, merged.means, merged.within)

    fold_stats = passes.reduce(summarize, merge)
    if not all(np.isfinite(flat).all() for flat in fold_stats.values()):
        raise ValueError(
            "slots and labels, and their squares, must be finite and not null"
        )
    return {fold: unflatten(fold_stats[fold]) for fold in sorted(fold_stats)}


def pool_scatters(scatters: Iterable[Scatter]) -> Scatter:
    """Merge the scatter statistics of several sets of rows."""
    parts = list(scatters)
    if not parts:
        raise ValueError("there are no rows to fit on")
    return reduce(Scatter.merge, parts)


def pool_scatters_excluding_fold(
    scatters: Mapping[int, Scatter], fold: int | None
) -> Scatter:
    """Merge the statistics of all folds except ``fold``, or of all folds if it is ``None``."""
    return pool_scatters(
        scatter for fold_id, scatter in scatters.items() if fold_id != fold
    )
