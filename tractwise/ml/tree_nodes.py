"""Array-based regression trees: task-local routines for routing rows and selecting splits.

A *total* is a complex number whose real part is the sum of row weights and whose imaginary part is
the weighted sum of labels, so a single scatter-add accumulates both.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Rows with a bin code above ``bin`` go to the right child, at ``left + 1``. ``left`` is 0 in a leaf.
# ``path`` is a leading 1 bit followed by one bit for each branch taken from the root.
NODE_DTYPE = np.dtype(
    {
        "names": "slot bin left depth path total".split(),
        "formats": "i4 i4 i4 i1 u4 c16".split(),
    }
)
SPLIT_DTYPE = np.dtype(
    {"names": "gain slot bin low high".split(), "formats": "f8 i4 i4 c16 c16".split()}
)

# Differences between means within this relative tolerance are treated as rounding error.
_GAIN_TOLERANCE = 1e-12

# Down to this depth, a bit mask per node routes rows faster than a lookup per row.
_MASKED_LEVELS = 8

_POISSON_CDF = np.cumsum([2**16 / math.e / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(_POISSON_CDF, np.arange(2**16) + 0.5).astype(np.uint8)


class TreeConfig(NamedTuple):
    """Training settings for one tree. Sampling is independent of the forest's size and depth."""

    seed: int
    number: int
    bootstrap: bool
    max_features: int
    max_depth: int

    def weights(self, key_hashes: np.ndarray) -> np.ndarray:
        """Return each row's bootstrap weight, derived from the hash of its key."""
        if not self.bootstrap:
            return np.ones(len(key_hashes), np.uint8)
        return take_unchecked(
            _POISSON_LOOKUP, (key_hashes * self._salt() >> 48).view(np.int64)
        )

    def slots(self, paths: np.ndarray, n_slots: int) -> np.ndarray:
        """Sample the candidate feature slots to split on, returning one column per node."""
        counters = (
            paths.astype(np.uint64) * n_slots
            + np.arange(n_slots, dtype=np.uint64)[:, None]
        )
        sampled_slots = _splitmix64(counters + self._salt()).argsort(axis=0)[
            : self.max_features
        ]
        return np.sort(sampled_slots, axis=0)

    def _salt(self) -> np.ndarray:
        return (
            _splitmix64(
                _splitmix64(np.array([~self.seed]).view(np.uint64)) + self.number
            )
            | 1
        )


class Router(NamedTuple):
    """Lookup arrays for routing rows through a tree. Each leaf points to itself."""

    slot: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def of(cls, nodes: np.ndarray, bins: int) -> "Router":
        is_leaf = nodes["left"] == 0
        total = nodes["total"]
        limit = np.where(is_leaf, bins - 1, nodes["bin"]).astype(
            np.min_scalar_type(bins - 1)
        )
        left = np.where(is_leaf, np.arange(len(nodes), dtype=np.int32), nodes["left"])
        depth = int(nodes["depth"].max() - nodes["depth"][0])
        return cls(nodes["slot"].copy(), limit, left, total.imag / total.real, depth)

    def descend(
        self, columns: np.ndarray, steps: int, node_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each row's node after descending ``steps`` levels from ``node_ids`` or the root.

        ``columns`` has shape ``(n_slots, n_rows)``.
        """
        rows = np.arange(columns.shape[1])
        flat_codes = columns.ravel()
        offsets = self.slot.astype(np.intp) * len(rows)
        left = self.left.astype(np.intp)
        node_ids = np.zeros_like(rows) if node_ids is None else node_ids
        for _ in range(min(steps, self.depth)):
            node_ids = take_unchecked(left, node_ids) + (
                take_unchecked(flat_codes, take_unchecked(offsets, node_ids) + rows)
                > take_unchecked(self.limit, node_ids)
            )
        return node_ids

    def locate(
        self,
        columns: np.ndarray,
        get_right_masks: Callable[[np.ndarray, np.ndarray], np.ndarray],
        depth: int,
    ) -> np.ndarray:
        """Route rows from the root like :meth:`descend`, using bit masks for the top levels.

        ``get_right_masks`` returns bit masks of the rows above each slot's split threshold.
        """
        depth = min(depth, self.depth)
        n_rows = columns.shape[1]
        level = np.zeros(1, np.intp)
        branch_bits = np.zeros(n_rows, np.uint8)
        masked_depth = min(depth, _MASKED_LEVELS)
        node_masks = np.empty((2**masked_depth, (n_rows + 7) // 8), np.uint8)
        node_masks[0] = 255
        for size in (2**step for step in range(masked_depth)):
            left_masks = node_masks[:size]
            right_masks = node_masks[size : 2 * size]
            left = self.left[level]
            np.bitwise_and(
                left_masks,
                get_right_masks(self.slot[level], self.limit[level]),
                out=right_masks,
            )
            left_masks ^= right_masks
            branch_bits += np.unpackbits(
                np.bitwise_or.reduce(right_masks), count=n_rows
            ) * np.uint8(size)
            level = np.concatenate([left, left + (left != level)], dtype=np.intp)
        node_ids = take_unchecked(level, branch_bits)
        return (
            self.descend(columns, depth - masked_depth, node_ids)
            if depth > masked_depth
            else node_ids
        )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values`` at indices known to be valid, twice as fast as with bounds checking."""
    return values.take(indices, axis=0, mode="wrap")


def root(total: complex) -> np.ndarray:
    """Create a tree consisting of a single leaf."""
    return np.array([(0, 0, 0, 0, 1, total)], NODE_DTYPE)


def row_totals(weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
    totals = np.empty(len(labels), complex)
    totals.real = weights
    np.multiply(totals.real, labels, out=totals.imag)
    return totals


def histogram_cell_indices(
    codes: np.ndarray,
    rows: np.ndarray,
    node_indices: np.ndarray,
    slots: np.ndarray,
    bins: int,
) -> Iterator[np.ndarray]:
    """For each row of ``slots``, yield the histogram cells of ``rows``: ``node index * bins + bin``."""
    offsets = node_indices * bins
    flat_codes = codes.ravel()
    for i, candidate_slots in enumerate(slots):
        if len(slots) == len(codes):
            yield offsets + take_unchecked(codes[i], rows)
        else:
            yield offsets + take_unchecked(
                flat_codes,
                take_unchecked(candidate_slots * codes.shape[1], node_indices) + rows,
            )


def best_splits(
    histograms: Iterable[tuple[np.ndarray, np.ndarray]], slots: np.ndarray, bins: int
) -> np.ndarray:
    """Find the split that most reduces each node's squared error; the gain is 0 if none does.

    Each row of ``slots`` has a sparse histogram: its sorted non-empty cells and their totals.
    """
    best = np.zeros(slots.shape[1], SPLIT_DTYPE)
    best_gains = np.zeros(len(best))
    for candidate_slots, (cells, totals) in zip(slots, histograms, strict=True):
        if len(cells) == len(best):
            continue
        node = cells // bins
        starts = _run_starts(node)
        node_totals = np.add.reduceat(totals, starts)
        weight = node_totals.real.copy()
        mean = node_totals.imag / node_totals.real
        left_weights = _running_sums(totals.real, starts, node)
        residual_sums = _running_sums(
            totals.imag - totals.real * take_unchecked(mean, node), starts, node
        )
        weight_products = left_weights * (take_unchecked(weight, node) - left_weights)
        weight_products[starts - 1] = np.inf
        gains = np.divide(
            np.square(residual_sums, out=residual_sums),
            weight_products,
            out=residual_sums,
        )
        max_gains = np.zeros(len(best))
        np.maximum.at(max_gains, node, gains)
        is_improved = (max_gains * weight > best_gains) & (
            max_gains > np.square(_GAIN_TOLERANCE * mean)
        )
        max_indices = np.flatnonzero(
            gains == take_unchecked(np.where(is_improved, max_gains, -1), node)
        )
        split_indices = max_indices[_run_starts(node[max_indices])]
        improved_nodes = node[split_indices]
        ends = np.append(starts[1:], len(cells))
        bounds = np.column_stack(
            [starts[improved_nodes], split_indices + 1, ends[improved_nodes]]
        ).ravel()
        child_totals = np.add.reduceat(totals, bounds[bounds < len(cells)])
        best_gains[improved_nodes] = max_gains[improved_nodes] * weight[improved_nodes]
        split_fields = (
            best_gains[improved_nodes],
            candidate_slots[improved_nodes],
            cells[split_indices] % bins,
            child_totals[::3],
            child_totals[1::3],
        )
        for name, values in zip(SPLIT_DTYPE.names, split_fields, strict=True):
            best[name][improved_nodes] = values
    return best


def split_leaves(
    nodes: np.ndarray, leaves: np.ndarray, splits: np.ndarray, first_id: int
) -> np.ndarray:
    """Split ``leaves`` with positive gain in place; return children numbered from ``first_id``."""
    parents = leaves[splits["gain"] > 0]
    splits = splits[splits["gain"] > 0]
    nodes["slot"][parents], nodes["bin"][parents] = splits["slot"], splits["bin"]
    nodes["left"][parents] = first_id + 2 * np.arange(len(parents))
    children = np.zeros((len(parents), 2), NODE_DTYPE)
    children["depth"] = nodes["depth"][parents, None] + 1
    children["path"] = 2 * nodes["path"][parents, None] + np.arange(2)
    children["total"] = np.column_stack([splits["low"], splits["high"]])
    return children.ravel()


def grow_subtree(
    subtree_root: np.ndarray,
    config: TreeConfig,
    codes: np.ndarray,
    totals: np.ndarray,
    bins: int,
) -> np.ndarray:
    """Grow the full subtree of the single node in ``subtree_root`` from all rows that reach it."""
    levels = [subtree_root.copy()]
    n_slots = len(codes)
    rows = np.flatnonzero(totals.real)
    codes, totals, node_indices = (
        codes.take(rows, axis=1),
        totals[rows],
        np.zeros_like(rows),
    )
    leaves, varying_slots = np.zeros(1, np.intp), np.flatnonzero(
        (codes != codes[:, :1]).any(axis=1)
    )
    if use_all_slots := config.max_features == n_slots:
        codes = codes[varying_slots]
    while (
        len(totals) and len(varying_slots) and levels[-1]["depth"][0] < config.max_depth
    ):
        level, rows, offsets = levels[-1], np.arange(len(totals)), node_indices * bins
        if use_all_slots:
            slots = np.broadcast_to(
                varying_slots[:, None], (len(varying_slots), len(leaves))
            )
            cells = (offsets + code for code in codes)
        else:
            slots = config.slots(level["path"][leaves], n_slots)
            cells = histogram_cell_indices(codes, rows, node_indices, slots, bins)
        splits = best_splits(
            (_aggregate_cells(c, totals, len(leaves) * bins) for c in cells),
            slots,
            bins,
        )
        levels.append(split_leaves(level, leaves, splits, sum(map(len, levels))))

        split_slots = (
            varying_slots.searchsorted(splits["slot"])
            if use_all_slots
            else splits["slot"].astype(np.intp)
        )
        values = take_unchecked(
            codes.ravel(), take_unchecked(split_slots * len(rows), node_indices) + rows
        )
        is_split = splits["gain"] > 0
        n_children = len(levels[-1])
        left_children = np.where(is_split, 2 * is_split.cumsum() - 2, n_children)
        children = take_unchecked(left_children, node_indices) + (
            values > take_unchecked(splits["bin"], node_indices)
        )
        # Drop rows in single-row nodes and unsplit leaves, since neither can be split further.
        is_active = np.bincount(children, minlength=n_children + 2) > 1
        is_active[n_children:] = False
        leaves, active_rows = np.flatnonzero(is_active), np.flatnonzero(
            take_unchecked(is_active, children)
        )
        if len(active_rows) < len(rows):
            codes, totals = codes.take(
                active_rows, axis=1, mode="wrap"
            ), take_unchecked(totals, active_rows)
        node_indices = take_unchecked(
            is_active.cumsum() - 1, take_unchecked(children, active_rows)
        )
    return np.concatenate(levels)


def attach_subtrees(
    nodes: np.ndarray, subtrees: Iterable[tuple[int, np.ndarray]]
) -> np.ndarray:
    """Return a copy of the tree with the given leaves replaced by subtrees."""
    parts, n_nodes = [nodes.copy()], len(nodes)
    for leaf, subtree in subtrees:
        reindexed = subtree.copy()
        reindexed["left"][reindexed["left"] > 0] += n_nodes - 1
        parts[0][leaf] = reindexed[0]
        parts.append(reindexed[1:])
        n_nodes += len(reindexed) - 1
    return np.concatenate(parts)


def gains_by_slot(nodes: np.ndarray, n_slots: int) -> np.ndarray:
    """Return the total reduction in squared error from the splits on each feature slot."""
    internal_nodes = nodes[nodes["left"] > 0]
    left = nodes["total"][internal_nodes["left"]]
    right = nodes["total"][internal_nodes["left"] + 1]
    squared_diffs = np.square(left.imag / left.real - right.imag / right.real)
    return np.bincount(
        internal_nodes["slot"],
        squared_diffs * left.real * right.real / internal_nodes["total"].real,
        n_slots,
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def _running_sums(
    values: np.ndarray, starts: np.ndarray, node: np.ndarray
) -> np.ndarray:
    sums = values.cumsum()
    return np.subtract(
        sums, take_unchecked(sums[starts] - values[starts], node), out=sums
    )


def _aggregate_cells(
    cells: np.ndarray, totals: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty cells and their totals, doing less work per cell as sparsity grows."""
    if size <= len(cells):
        sums = np.zeros(size, complex)
        np.add.at(sums, cells, totals)
        occupied = np.flatnonzero(sums.real > 0)
        return occupied, take_unchecked(sums, occupied)
    if size > 16 * len(cells):
        packed_keys = np.sort(cells << 24 | np.arange(len(cells)))
        sorted_cells = packed_keys >> 24
        starts = _run_starts(sorted_cells)
        return take_unchecked(sorted_cells, starts), np.add.reduceat(
            take_unchecked(totals, packed_keys & (2**24 - 1)), starts
        )
    seen = np.zeros(size, bool)
    compact_indices = np.empty(size, np.min_scalar_type(len(cells)))
    seen[cells] = True
    occupied = np.flatnonzero(seen)
    compact_indices[occupied] = np.arange(len(occupied), dtype=compact_indices.dtype)
    sums = np.zeros(len(occupied), complex)
    np.add.at(sums, take_unchecked(compact_indices, cells), totals)
    return occupied, sums
