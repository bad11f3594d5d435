"""Level-wise training of multiple trees on binned rows, one level per pass.

Each task aggregates its rows into one histogram per node and slot. Spark shuffles each tree's
histograms to a single task, which chooses the splits. The next level derives half of its histograms
from these by subtraction.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tractwise.ml.passes import PACKED_SCHEMA, pack, unpack
from tractwise.ml.tree_bins import BinnedBlock, BinnedRows
from tractwise.ml.tree_histograms import (
    FeatureBundles,
    Level,
    HistogramAccumulator,
    add_sparse_histograms,
    to_sparse_histograms,
)
from tractwise.ml.tree_nodes import (
    TreeConfig,
    Router,
    split_leaves,
    attach_subtrees,
    grow_subtree,
    take_unchecked,
    root,
    row_totals,
)
from tractwise.sources.storage import ScratchTables

# Each pass processes as many trees as fit in this many histogram cells (16 bytes each).
CELLS_PER_PASS = 2**22

# Maximum cells collected to the driver for the next level. Larger results go to shared storage.
COLLECTED_CELLS = 2**17

# Trees deeper than SHALLOW_DEPTH would shuffle more histogram cells than rows. Once a node in such
# a tree has at most SUBTREE_ROWS rows, they are shuffled to one task, which grows its subtree.
SHALLOW_DEPTH = 10
SUBTREE_ROWS = 2**16


class EnsembleSpec(NamedTuple):
    """An ensemble that averages the predictions of ``trees``, each truncated at ``depth``."""

    trees: tuple[int, ...]
    depth: int


class ErrorMetrics(NamedTuple):
    """Mean squared errors on the ``n`` held-out rows and on the training rows."""

    n: int
    mse: float
    train_mse: float | None


class ForestGrower:
    """Grows trees on the same rows in distributed passes, deferring subtrees until needed."""

    def __init__(self, rows: BinnedRows, configs: Sequence[TreeConfig]) -> None:
        self.rows, self.recipes = rows, configs
        self.trees = list(map(root, self._totals()))
        bundles = FeatureBundles([len(edges) + 1 for edges in rows.thresholds])
        level_starts, parents, histogram_dfs = (
            dict.fromkeys(range(len(configs)), 0),
            {},
            {},
        )
        with ScratchTables(rows.blocks.sparkSession) as scratch:
            while level_starts:
                levels = {
                    t: Level.plan(
                        configs[t], bundles, self.trees[t], leaves, parents.get(t)
                    )
                    for t, start in level_starts.items()
                    if len(leaves := self._to_split(t, start))
                }
                level_starts = {tree: len(self.trees[tree]) for tree in levels}
                parents = {
                    tree: level.leaves
                    for tree, level in levels.items()
                    if level.is_kept
                }
                histogram_dfs = self._split(levels, histogram_dfs, scratch)
                scratch.keep_only(histogram_dfs.values())

    def complete(self, trees: Sequence[int]) -> list[np.ndarray]:
        """Grow the deferred subtrees and return the full node array of each given tree."""
        subtrees = {tree: {} for tree in trees}
        for tree, leaf, nodes in self._subtrees(trees):
            subtrees[tree][leaf] = nodes
        return [
            attach_subtrees(self.trees[tree], sorted(subtrees.pop(tree).items()))
            for tree in trees
        ]

    def errors(
        self, specs: Sequence[EnsembleSpec], include_train: bool
    ) -> list[ErrorMetrics]:
        """Evaluate each ensemble. Subtrees are collected only for trees in multi-tree ensembles."""
        ensemble_trees = sorted(
            {tree for spec in specs if len(spec.trees) > 1 for tree in spec.trees}
        )
        n_bins = self.rows.bins
        full_trees = dict(
            zip(ensemble_trees, self.complete(ensemble_trees), strict=True)
        )
        routers = [
            Router.of(full_trees.pop(tree, nodes), n_bins)
            for tree, nodes in enumerate(self.trees)
        ]
        tree_depths = sorted(
            {(tree, spec.depth) for spec in specs for tree in spec.trees}
        )
        memberships = [
            [
                i
                for i, spec in enumerate(specs)
                if spec.depth == depth and tree in spec.trees
            ]
            for tree, depth in tree_depths
        ]

        def compute_error_stats(block: BinnedBlock) -> np.ndarray:
            prediction_sums = np.zeros((len(specs), len(block.labels)))
            for (tree, depth), spec_indices in zip(
                tree_depths, memberships, strict=True
            ):
                router = routers[tree]
                predictions = take_unchecked(
                    router.value, router.locate(block.codes, block.above, depth)
                )
                for index in spec_indices:
                    prediction_sums[index] += predictions
            stats = np.zeros((len(specs) + 1, 2))
            stats[0, int(block.held_out)] = len(block.labels)
            for index, spec in enumerate(specs):
                residuals = prediction_sums[index] / len(spec.trees) - block.labels
                stats[index + 1, int(block.held_out)] = np.square(residuals).sum()
            return stats

        stats = self.rows.total(
            compute_error_stats, "true" if include_train else "held_out"
        ).reshape(-1, 2)
        (n_train, n_held_out), sse = stats[0], stats[1:]
        standalone_trees = sorted(
            {spec.trees[0] for spec in specs}.difference(ensemble_trees)
        )
        for tree, _, sse_deltas in self._subtrees(
            standalone_trees, sorted({spec.depth for spec in specs})
        ):
            for index, spec in enumerate(specs):
                if spec.trees == (tree,):
                    sse[index] += sse_deltas[spec.depth]
        return [
            ErrorMetrics(
                int(n_held_out),
                float(held_out_sse / n_held_out),
                float(train_sse / n_train) if include_train else None,
            )
            for train_sse, held_out_sse in sse.clip(min=0)
        ]

    def _totals(self) -> np.ndarray:
        configs = self.recipes

        def compute_block_totals(block: BinnedBlock) -> np.ndarray:
            weights = (config.weights(block.draws) for config in configs)
            return np.array([row_totals(w, block.labels).sum() for w in weights]).view(
                float
            )

        totals = self.rows.total(compute_block_totals, "NOT held_out").view(complex)
        if not (np.isfinite(totals).all() and totals.real.all()):
            raise ValueError(
                "every tree needs rows, and their labels must be finite and not null"
            )
        return totals

    def _is_subtree(self, tree: int) -> np.ndarray:
        """Return a mask of the nodes whose subtrees are each deferred to a single task."""
        nodes = self.trees[tree]
        max_depth = self.recipes[tree].max_depth
        is_eligible = (nodes["total"].real <= SUBTREE_ROWS) & (
            nodes["depth"] < max_depth
        )
        return is_eligible & (max_depth > SHALLOW_DEPTH)

    def _to_split(self, tree: int, start: int) -> np.ndarray:
        can_split = self.trees[tree]["depth"] < self.recipes[tree].max_depth
        return start + np.flatnonzero((can_split & ~self._is_subtree(tree))[start:])

    def _split(
        self,
        levels: Mapping[int, Level],
        previous_dfs: Mapping[int, DataFrame],
        scratch: ScratchTables,
    ) -> dict[int, DataFrame]:
        """Add a level to each tree and return the DataFrames of retained histograms by tree."""
        histogram_dfs = {}
        for group in _group_trees_by_pass(levels):
            parent_dfs = {
                tree: previous_dfs[tree]
                for tree, level in group.items()
                if level.derived.size
            }
            splits_df = self._choose_splits(group, parent_dfs)
            retained_cells = {
                tree: math.prod(level.shape)
                for tree, level in group.items()
                if level.is_kept
            }
            if sum(retained_cells.values()) > COLLECTED_CELLS:
                histogram_df = scratch.write(splits_df)
                splits_table = histogram_df.select("packed").toArrow()
            else:
                splits_table = splits_df.toArrow()
                histogram_df = splits_df.sparkSession.createDataFrame(
                    splits_table, splits_df.schema
                )
            histogram_dfs |= dict.fromkeys(retained_cells, histogram_df)
            for tree, splits in unpack(splits_table.to_batches()):
                nodes = self.trees[tree]
                children = split_leaves(nodes, group[tree].leaves, splits, len(nodes))
                self.trees[tree] = np.concatenate([nodes, children])
        return histogram_dfs

    def _choose_splits(
        self, levels: Mapping[int, Level], parent_dfs: Mapping[int, DataFrame]
    ) -> DataFrame:
        """Compute the leaf ``histograms`` and ``packed`` splits for each ``tree`` in one pass."""
        bundles = next(iter(levels.values())).bundles

        def build_histograms(blocks: Iterator[BinnedBlock]) -> Iterator[pa.RecordBatch]:
            accumulators = {
                tree: HistogramAccumulator(level) for tree, level in levels.items()
            }
            for block in blocks:
                bundle_codes = bundles.encode(block.codes)
                for accumulator in accumulators.values():
                    accumulator.add(block, bundle_codes)
            for tree, accumulator in accumulators.items():
                yield _with_tree_id(
                    tree, pack((False, to_sparse_histograms(accumulator.sums)))
                )

        def find_best_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = {}
            for batch in batches:
                trees = batch["tree"].to_pylist()
                for tree, (is_parent, sparse) in zip(
                    trees, unpack([batch]), strict=True
                ):
                    sums[tree, is_parent] = add_sparse_histograms(
                        sums.get((tree, is_parent)), sparse
                    )
            for tree in {tree for tree, _ in sums}:
                level = levels[tree]
                histograms = level.histograms(
                    sums.pop((tree, False)), sums.pop((tree, True), None)
                )
                retained = pack(
                    (True, to_sparse_histograms(histograms)) if level.is_kept else ()
                )
                splits_batch = _with_tree_id(
                    tree, pack((tree, level.splits(histograms)))
                )
                yield splits_batch.append_column("histograms", retained["packed"])

        histogram_df = self.rows.scan(build_histograms, f"{PACKED_SCHEMA}, tree int")
        for parent_df in set(parent_dfs.values()):
            filtered_df = parent_df.filter(
                f"tree IN ({', '.join(map(str, parent_dfs))})"
            )
            histogram_df = histogram_df.union(filtered_df.select("histograms", "tree"))
        parallelism = histogram_df.sparkSession.sparkContext.defaultParallelism
        partitioned_df = histogram_df.repartitionById(
            min(parallelism, len(levels)), "tree"
        )
        return partitioned_df.mapInArrow(
            find_best_splits, f"{PACKED_SCHEMA}, tree int, histograms binary"
        )

    def _subtrees(
        self, trees: Sequence[int], depths: Sequence[int] = ()
    ) -> Iterator[tuple]:
        """Grow the deferred subtrees of ``trees`` and return ``(tree, leaf, nodes)`` tuples.

        If ``depths`` is given, the nodes are replaced by the change in the training and held-out
        sum of squared errors (SSE) when the subtree is truncated at each depth.
        """
        subtree_masks = {
            tree: mask for tree in trees if (mask := self._is_subtree(tree)).any()
        }
        if not subtree_masks:
            return iter(())
        configs, n_bins = self.recipes, self.rows.bins
        partial_trees = {tree: self.trees[tree] for tree in subtree_masks}
        codes_field = ("codes", np.min_scalar_type(n_bins - 1), (self.rows.width,))
        record_dtype = np.dtype(
            [codes_field, ("label", "f8"), ("weight", "u1"), ("held_out", "u1")]
        )

        def route_to_leaves(blocks: Iterator[BinnedBlock]) -> Iterator[pa.RecordBatch]:
            routers = {
                tree: Router.of(nodes, n_bins) for tree, nodes in partial_trees.items()
            }
            for block in blocks:
                records = np.zeros(len(block.labels), record_dtype)
                records["codes"], records["label"] = block.codes.T, block.labels
                records["held_out"] = block.held_out
                for tree, router in routers.items():
                    if not block.held_out:
                        records["weight"] = configs[tree].weights(block.draws)
                    leaf_ids = router.locate(block.codes, block.above, router.depth)
                    is_needed = (records["weight"] > 0) | bool(depths)
                    rows = np.flatnonzero(
                        subtree_masks[tree].take(leaf_ids) & is_needed
                    )
                    if len(rows):
                        yield _group_records_by_leaf(
                            tree, records, rows, leaf_ids.take(rows)
                        )

        def fit_subtree(group: pa.Table) -> pa.Table:
            tree = group["tree"][0].as_py()
            leaf = group["leaf"][0].as_py()
            records = np.frombuffer(
                b"".join(group["records"].to_pylist()), record_dtype
            )
            codes = np.ascontiguousarray(records["codes"].T)
            totals = row_totals(records["weight"], records["label"])
            nodes = grow_subtree(
                partial_trees[tree][leaf : leaf + 1],
                configs[tree],
                codes,
                totals,
                n_bins,
            )
            result = (
                _error_changes(nodes, n_bins, codes, records, depths)
                if depths
                else nodes
            )
            return pa.Table.from_batches([pack((tree, leaf, result))])

        condition = "true" if depths else "NOT held_out"
        routed_df = self.rows.scan(
            route_to_leaves, "tree long, leaf long, records binary", condition
        )
        parallelism = routed_df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            parallelism, sum(int(mask.sum()) for mask in subtree_masks.values()) // 32
        )
        groups = routed_df.repartition(n_partitions, "tree", "leaf").groupBy(
            "tree", "leaf"
        )
        return unpack(
            groups.applyInArrow(fit_subtree, PACKED_SCHEMA).toArrow().to_batches()
        )


def _group_trees_by_pass(levels: Mapping[int, Level]) -> Iterator[dict[int, Level]]:
    """Yield one group of trees per pass, sized by the ``CELLS_PER_PASS`` budget."""
    group, group_cells = {}, 0
    for tree, level in levels.items():
        n_cells = math.prod(level.shape)
        if group and group_cells + n_cells > CELLS_PER_PASS:
            yield group
            group, group_cells = {}, 0
        group[tree], group_cells = level, group_cells + n_cells
    if group:
        yield group


def _with_tree_id(tree: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.append_column("tree", pa.array([tree], pa.int32()))


def _group_records_by_leaf(
    tree: int, records: np.ndarray, rows: np.ndarray, leaf_ids: np.ndarray
) -> pa.RecordBatch:
    """Concatenate the records at indices ``rows`` into one binary value per leaf."""
    counts = np.bincount(leaf_ids)
    leaves = np.flatnonzero(counts)
    sorted_records = records.take(np.sort(leaf_ids << 32 | rows) & (2**32 - 1))
    offsets = (np.append(0, counts[leaves].cumsum()) * records.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(sorted_records.view(np.uint8))]
    payloads = pa.Array.from_buffers(pa.binary(), len(leaves), buffers)
    return pa.record_batch(
        {"tree": np.full(len(leaves), tree), "leaf": leaves, "records": payloads}
    )


def _error_changes(
    nodes: np.ndarray,
    n_bins: int,
    codes: np.ndarray,
    records: np.ndarray,
    depths: Sequence[int],
) -> dict[int, np.ndarray]:
    router = Router.of(nodes, n_bins)
    labels = records["label"]
    root_errors = np.square(labels - router.value[0])
    sse_deltas = {}
    node_ids = None
    current_depth = int(nodes["depth"][0])
    for depth in depths:
        node_ids = router.descend(codes, depth - current_depth, node_ids)
        current_depth = max(depth, current_depth)
        node_errors = np.square(labels - router.value.take(node_ids))
        sse_deltas[depth] = np.bincount(
            records["held_out"], node_errors - root_errors, 2
        )
    return sse_deltas
