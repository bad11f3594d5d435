"""Connected components of a graph given as edges between integer node IDs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tractwise.llm.joins import skew_aware_join
from tractwise.llm.scratch import Materialiser

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, materialise: Materialiser, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in ``left`` or ``right`` with the smallest ID in its component.

    The graph is contracted until at most ``edges_per_task`` edges remain, then solved in one task.
    Each round removes a constant fraction of the nodes, so a long chain needs a logarithmic number
    of rounds. Duplicate edges and self-loops are allowed. The result is materialised.
    """
    return _compute_components(
        materialise(edges_df.select("left", "right")),
        materialise,
        edges_per_task,
        depth=0,
    )


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return component labels for an in-memory graph with node IDs in ``[0, n_nodes)``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def _compute_components(
    edges_df: DataFrame, materialise: Materialiser, edges_per_task: int, depth: int
) -> DataFrame:
    if edges_df.count() <= edges_per_task:
        return materialise(
            edges_df.coalesce(1).mapInArrow(
                _resolve_partition_components, "node long, component long"
            )
        )

    clusters_df = _cluster_nodes(edges_df, materialise, seed=depth)
    for endpoint, other_endpoint in (("left", "right"), ("right", "left")):
        lookup_df = clusters_df.select(col("node").alias(endpoint), "degree", "cluster")
        edges_df = skew_aware_join(
            edges_df, lookup_df, endpoint, "degree", col(other_endpoint)
        )
        edges_df = edges_df.withColumnRenamed("cluster", f"{endpoint}_cluster").drop(
            "degree"
        )
    cluster_cols = ("left_cluster", "right_cluster")
    contracted_df = edges_df.select(
        least(*cluster_cols).alias("left"), greatest(*cluster_cols).alias("right")
    )
    contracted_df = materialise(contracted_df.filter("left != right").distinct())

    components_df = _compute_components(
        contracted_df, materialise, edges_per_task, depth + 1
    )
    cluster_sizes_df = clusters_df.groupBy("cluster").count()
    components_df = materialise(
        components_df.withColumnRenamed("node", "cluster").join(
            cluster_sizes_df, "cluster"
        )
    )
    nodes_df = skew_aware_join(
        clusters_df, components_df, "cluster", "count", col("node"), "left"
    )
    return materialise(
        nodes_df.select("node", coalesce("component", "cluster").alias("component"))
    )


def _cluster_nodes(
    edges_df: DataFrame, materialise: Materialiser, seed: int
) -> DataFrame:
    """Cluster nodes by hub: the node with the lowest hash among a node and its neighbours.

    Each cluster is labelled with its smallest node ID, which preserves each component's minimum ID.
    """
    left, right = (
        struct(
            xxhash64(endpoint, lit(seed)).alias("priority"), col(endpoint).alias("hub")
        )
        for endpoint in ("left", "right")
    )
    candidates_df = edges_df.select(
        explode(array("left", "right")).alias("node"), least(left, right).alias("offer")
    )
    assignments_df = materialise(
        candidates_df.groupBy("node").agg(
            F.min("offer")["hub"].alias("hub"), count("*").alias("degree")
        )
    )
    hubs_df = materialise(
        assignments_df.groupBy("hub").agg(
            F.min("node").alias("cluster"), count("*").alias("n")
        )
    )
    labelled_df = skew_aware_join(assignments_df, hubs_df, "hub", "n", col("node"))
    return materialise(labelled_df.select("node", "degree", "cluster"))


def _resolve_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["left"], batch["right"]]) for batch in batches
    ]
    if edge_arrays:
        nodes, endpoint_indices = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        roots = local_connected_components(
            len(nodes), endpoint_indices[::2], endpoint_indices[1::2]
        )
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
