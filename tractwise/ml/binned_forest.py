"""Decision trees and random forests for datasets on which MLlib's implementations are too slow."""

import base64
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tractwise.ml.passes import slot_matrix
from tractwise.ml.slots import PREDICTION, SLOTS
from tractwise.ml.stage import Stage, param
from tractwise.ml.tree_bins import BinnedRows, TreeRows
from tractwise.ml.tree_growth import ErrorMetrics, ForestGrower, EnsembleSpec
from tractwise.ml.tree_nodes import TreeConfig, Router, gains_by_slot

MAX_SUPPORTED_DEPTH = 30

_SAVED_NODE = np.dtype(
    [("slot", "<i4"), ("limit", "<f8"), ("left", "<i4"), ("value", "<f8")]
)


class BinnedForest(NamedTuple):
    """A forest of unpruned squared-error trees. A decision tree is one tree without bootstrap."""

    n_trees: int
    max_features: int | None
    bootstrap: bool
    max_depth: int
    max_bins: int
    seed: int

    @classmethod
    def like(
        cls, estimator: DecisionTreeRegressor | RandomForestRegressor
    ) -> "BinnedForest":
        """Create a forest with the settings of an estimator from :mod:`tractwise.ml.trees`."""
        depth = estimator.getMaxDepth()
        bins = estimator.getMaxBins()
        seed = estimator.getSeed()
        n_trees, max_features, bootstrap = 1, None, False
        if isinstance(estimator, RandomForestRegressor):
            n_trees = estimator.getNumTrees()
            bootstrap = estimator.getBootstrap()
            strategy = estimator.getFeatureSubsetStrategy()
            max_features = None if strategy == "all" else int(strategy)
        if n_trees < 1 or bins < 2 or (max_features is not None and max_features < 1):
            raise ValueError("a forest needs a tree, two bins and a slot to split on")
        if not 0 <= depth <= MAX_SUPPORTED_DEPTH:
            raise ValueError(
                f"the depth must lie between 0 and {MAX_SUPPORTED_DEPTH}, not {depth}"
            )
        return cls(n_trees, max_features, bootstrap, depth, bins, seed)

    def recipes(self, n_slots: int) -> list[TreeConfig]:
        settings = (
            self.bootstrap,
            min(self.max_features or n_slots, n_slots),
            self.max_depth,
        )
        return [
            TreeConfig(self.seed, tree_index, *settings)
            for tree_index in range(self.n_trees)
        ]

    def fit(self, rows: TreeRows) -> "BinnedForestModel":
        with rows.binned(self.max_bins) as binned:
            trees = ForestGrower(binned, self.recipes(binned.width)).complete(
                range(self.n_trees)
            )
        importances = sum(
            _normalize(gains_by_slot(nodes, binned.width)) for nodes in trees
        )
        serialized = [_serialize_tree(nodes, binned) for nodes in trees]
        return BinnedForestModel(
            trees=serialized, importances=_normalize(importances).tolist()
        )


class BinnedForestModel(Stage, Model):
    """Predicts from ``slots`` by averaging the predictions of its trees."""

    trees = param("trees", "each tree's nodes, compressed and written as text")
    importances = param(
        "importances", "each slot's share of the decrease in squared error"
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        serialized_trees = self["trees"]

        @arrow_udf("double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            trees = [_deserialize_tree(*serialized) for serialized in serialized_trees]
            for slots in batches:
                columns = np.ascontiguousarray(slot_matrix(slots).T)
                predictions = (
                    tree.value.take(tree.descend(columns, tree.depth)) for tree in trees
                )
                yield pa.array(sum(predictions) / len(trees))

        return df.withColumn(PREDICTION, predict(SLOTS))


def evaluate_forests(
    rows: BinnedRows, forests: Sequence[BinnedForest], include_train_error: bool
) -> list[ErrorMetrics]:
    """Fit and evaluate forests together, growing shared trees once to the largest depth needed."""
    depths: dict[TreeConfig, int] = {}
    forest_configs = [
        forest._replace(max_depth=0).recipes(rows.width) for forest in forests
    ]
    for forest, configs in zip(forests, forest_configs, strict=True):
        depths |= {
            config: max(depths.get(config, 0), forest.max_depth) for config in configs
        }
    tree_indices = {config: index for index, config in enumerate(depths)}
    ensembles = [
        EnsembleSpec(
            tuple(tree_indices[config] for config in configs), forest.max_depth
        )
        for forest, configs in zip(forests, forest_configs, strict=True)
    ]
    grower = ForestGrower(
        rows, [config._replace(max_depth=depth) for config, depth in depths.items()]
    )
    return grower.errors(ensembles, include_train_error)


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / (values.sum() or 1)


def _serialize_tree(nodes: np.ndarray, rows: BinnedRows) -> list:
    router = Router.of(nodes, rows.bins)
    bin_edges = np.full((rows.width, rows.bins), np.inf)
    for padded_edges, thresholds in zip(bin_edges, rows.thresholds, strict=True):
        padded_edges[: len(thresholds)] = thresholds
    fields = (
        router.slot,
        bin_edges[router.slot, router.limit],
        router.left,
        router.value,
    )
    node_bytes = np.rec.fromarrays(fields, _SAVED_NODE).tobytes()
    return [base64.b64encode(zlib.compress(node_bytes, 1)).decode(), router.depth]


def _deserialize_tree(encoded: str, depth: int) -> Router:
    nodes = np.frombuffer(zlib.decompress(base64.b64decode(encoded)), _SAVED_NODE)
    return Router(*(nodes[name].copy() for name in _SAVED_NODE.names), depth)
