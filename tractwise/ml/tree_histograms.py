"""Histogram aggregation and split finding for one level of a tree.

Sibling histograms sum to their parent's, so only the lower-weight sibling is aggregated and the
other is derived by histogram subtraction. This requires every node to have histograms for all
slots, not just the ones it samples.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tractwise.ml.tree_bins import BinnedBlock
from tractwise.ml.tree_nodes import (
    TreeConfig,
    Router,
    best_splits,
    histogram_cell_indices,
    take_unchecked,
    row_totals,
)

# Up to this ratio, subtraction over all bundles is faster than aggregating only sampled slots.
_MAX_BUNDLES_PER_SAMPLED_SLOT = 4


class FeatureBundles:
    """Packs slots with few bins, such as indicators, into mixed-radix codes for aggregation."""

    def __init__(self, sizes: Sequence[int]) -> None:
        self.sizes, self.bins = sizes, max(sizes)
        self.digits: list[tuple[int, int]] = []
        self.count, stride = 1, 1
        for size in sizes:
            if stride * size > self.bins:
                self.count, stride = self.count + 1, 1
            self.digits.append((self.count - 1, stride if size > 1 else 1))
            stride *= size

    def encode(self, codes: np.ndarray) -> np.ndarray:
        """Convert bin codes of shape (slots, rows) to bundle codes of shape (rows, bundles)."""
        bundle_codes = np.zeros((self.count, codes.shape[1]), codes.dtype)
        for slot_codes, (bundle, stride) in zip(codes, self.digits, strict=True):
            bundle_codes[bundle] += slot_codes * stride
        return bundle_codes.T.copy()

    def separate(self, histograms: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Marginalize bundle histograms into histograms for ``slots`` (one column per node)."""
        slot_histograms = np.zeros((*slots.shape, self.bins), complex)
        for slot in np.unique(slots):
            (bundle, stride), size = self.digits[slot], self.sizes[slot]
            ranks, nodes = np.nonzero(slots == slot)
            cells = histograms[bundle, nodes, : self.bins - self.bins % (size * stride)]
            slot_histograms[ranks, nodes, :size] = cells.reshape(
                len(nodes), -1, size, stride
            ).sum(axis=(1, 3))
        return slot_histograms


class Level(NamedTuple):
    """Plan for one tree level: the ``leaves`` to split and the ``counted`` nodes to aggregate.

    ``derived`` has one column per leaf computed by subtraction: its index in ``leaves``, its
    parent's index in the previous level's leaves, and its sibling's index in ``counted``.
    """

    recipe: TreeConfig
    bundles: FeatureBundles
    router: Router
    paths: np.ndarray
    leaves: np.ndarray
    counted: np.ndarray
    derived: np.ndarray

    @classmethod
    def plan(
        cls,
        config: TreeConfig,
        bundles: FeatureBundles,
        nodes: np.ndarray,
        leaves: np.ndarray,
        parents: np.ndarray | None,
    ) -> "Level":
        """Decide which histograms to aggregate and which to derive by subtraction.

        ``parents`` is the previous level's leaves, or ``None`` if no histograms were retained.
        """
        router = Router.of(nodes, bundles.bins)
        empty = np.zeros((3, 0), np.intp)
        level = cls(
            config, bundles, router, nodes["path"][leaves], leaves, leaves, empty
        )
        if parents is None:
            return level
        split_indices = np.flatnonzero(nodes["left"][parents])
        left = nodes["left"][parents[split_indices]]
        weights = nodes["total"].real
        larger = left + (weights[left + 1] > weights[left])
        needs_split = np.isin(larger, leaves)
        smaller = (2 * left + 1 - larger)[needs_split]
        larger = larger[needs_split]
        counted = np.union1d(np.setdiff1d(leaves, larger), smaller)
        derived = (
            leaves.searchsorted(larger),
            split_indices[needs_split],
            counted.searchsorted(smaller),
        )
        return level._replace(counted=counted, derived=np.array(derived))

    @property
    def counts_all_slots(self) -> bool:
        return (
            self.bundles.count
            <= _MAX_BUNDLES_PER_SAMPLED_SLOT * self.recipe.max_features
        )

    @property
    def is_kept(self) -> bool:
        """Whether this level's histograms are retained for subtraction at the next level."""
        return self.counts_all_slots and self.router.depth + 1 < self.recipe.max_depth

    @property
    def shape(self) -> tuple[int, int]:
        """The shape of the histogram sums: (bundles or sampled slots, counted nodes * bins)."""
        n_rows = (
            self.bundles.count if self.counts_all_slots else self.recipe.max_features
        )
        return n_rows, len(self.counted) * self.bundles.bins

    def slots(self) -> np.ndarray:
        return self.recipe.slots(self.paths, len(self.bundles.sizes))

    def histograms(
        self, sums: np.ndarray, parent_histograms: np.ndarray | None
    ) -> np.ndarray:
        """Compute leaf histograms from the merged sums and the previous level's histograms."""
        aggregated = sums.reshape(len(sums), len(self.counted), -1)
        leaf_histograms = aggregated.take(
            self.counted.searchsorted(self.leaves), axis=1, mode="clip"
        )
        leaf_idx, parent_idx, sibling_idx = self.derived
        if len(leaf_idx):
            leaf_histograms[:, leaf_idx] = (
                parent_histograms[:, parent_idx] - aggregated[:, sibling_idx]
            )
        leaf_histograms[leaf_histograms.real == 0] = 0
        return leaf_histograms

    def splits(self, histograms: np.ndarray) -> np.ndarray:
        slots = self.slots()
        slot_histograms = (
            self.bundles.separate(histograms, slots)
            if self.counts_all_slots
            else histograms
        )
        flat = slot_histograms.reshape(len(slots), -1)
        nonempty = (
            (np.flatnonzero(cells.real > 0), cells[cells.real > 0]) for cells in flat
        )
        return best_splits(nonempty, slots, self.bundles.bins)


class HistogramAccumulator:
    """Accumulates one task's partial histogram ``sums`` for a level."""

    def __init__(self, level: Level) -> None:
        self.level = level
        self.sums = np.zeros(level.shape, complex)
        self.slots = None if level.counts_all_slots else level.slots()
        self.places = np.full(len(level.router.left), -1)
        self.places[level.counted] = np.arange(len(level.counted))

    def add(self, block: BinnedBlock, bundle_codes: np.ndarray) -> None:
        """Add a block to the histograms, given its codes from :meth:`FeatureBundles.encode`."""
        router = self.level.router
        n_bins = self.level.bundles.bins
        node_idx = take_unchecked(
            self.places, router.locate(block.codes, block.above, router.depth)
        )
        weights = self.level.recipe.weights(block.draws)
        rows = np.flatnonzero((weights > 0) & (node_idx >= 0))
        totals = row_totals(
            take_unchecked(weights, rows), take_unchecked(block.labels, rows)
        )
        node_idx = take_unchecked(node_idx, rows)
        if self.slots is None:
            offsets = node_idx * n_bins
            cell_indices = (
                offsets + codes for codes in take_unchecked(bundle_codes, rows).T
            )
        else:
            cell_indices = histogram_cell_indices(
                block.codes, rows, node_idx, self.slots, n_bins
            )
        for histogram, indices in zip(self.sums, cell_indices, strict=True):
            np.add.at(histogram, indices, totals)


def to_sparse_histograms(histograms: np.ndarray) -> tuple:
    """Encode histograms as ``(shape, bitmask, totals)``, dropping empty cells for the shuffle."""
    nonempty_mask = histograms.real.ravel() > 0
    totals = take_unchecked(histograms.ravel(), np.flatnonzero(nonempty_mask))
    return histograms.shape, np.packbits(nonempty_mask), totals


def add_sparse_histograms(sums: np.ndarray | None, sparse: tuple) -> np.ndarray:
    """Add :func:`to_sparse_histograms` output to ``sums`` in place, or to zeros if ``None``."""
    shape, bitmask, totals = sparse
    sums = np.zeros(shape, complex) if sums is None else sums
    np.add.at(sums.ravel(), np.flatnonzero(np.unpackbits(bitmask).view(bool)), totals)
    return sums
