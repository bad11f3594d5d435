"""Near-duplicate embedding detection using a forest of random projection trees.

Each tree level splits on a random hyperplane through the origin, and vectors near the hyperplane
spill into both children. Nodes are split while their global row count is too large, so dense
regions get deeper trees. The hyperplanes are data-independent, so the probability of separating
two similar vectors depends only on their angle, and large clusters cannot bias the splits.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tractwise.llm.components import connected_components, local_connected_components
from tractwise.llm.joins import explode_range, skew_aware_join
from tractwise.llm.scratch import Materialiser, materialise_result, scratch
from tractwise.llm.text import to_list_array, column
from tractwise.llm.tiles import shares_earlier_list

_MAX_TREE_DEPTH = 48
_LEVELS_PER_PASS = 4

# A node retaining at least this fraction of rows after a pass is a tight cluster and becomes a leaf.
_UNSPLITTABLE_RATIO = 0.8


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    trees: int = 8,
    spill: float = 0.4,
    leaf_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity.

    Returns one row per input row with its integer key, ``n_links``, ``component_id`` and ``kept``.
    ``n_links`` is the number of other rows matched directly, ``component_id`` is the minimum key in
    the connected component, and ``kept`` is true for the row with that key.

    Two vectors match if they have the same dimension and label (unless ``label`` is None), share a
    leaf, and have a double-precision cosine similarity of at least ``min_cosine``. ``spill`` is the
    overlap at each split, as a fraction of the distance corresponding to ``min_cosine``. With the
    defaults, the false negative rate at the threshold is 1 in a million for 100,000 vectors and
    1 in 3,000 for 10**9 vectors.

    Identical vectors are deduplicated before comparison. Leaves larger than ``leaf_rows`` are split
    into blocks and compared in parallel, and pairs are never shuffled. A row never matches if its
    key, label or vector is null, or if the vector is zero or has a null or non-finite element.
    Duplicate rows match each other, and rows that share a key share a component.
    """
    vector_col = column(vector)
    label_col = lit(0) if label is None else column(label)
    is_valid = (
        column(key).isNotNull()
        & label_col.isNotNull()
        & forall(vector_col, lambda x: F.abs(x.cast("double")) < math.inf)
        & exists(vector_col, lambda x: x != 0)
    )
    fingerprint = array(
        *(xxhash64(lit(salt), label_col, vector_col) for salt in range(2))
    )
    rows = vectors.select(
        column(key).cast("long").alias("id"),
        struct(label_col.alias("label"), size(vector_col).alias("length")).alias(
            "scope"
        ),
        vector_col.alias("vector"),
        when(is_valid, fingerprint).alias("fingerprint"),
        monotonically_increasing_id().alias("row"),
    )
    margin = spill * math.sqrt(2 - 2 * min_cosine)
    with scratch(vectors.sparkSession) as store:
        rows = store(rows)
        valid_rows = rows.filter("fingerprint IS NOT NULL")
        fingerprint_counts = valid_rows.groupBy("fingerprint").agg(
            F.min("row").alias("row"), count("*").alias("copies")
        )
        points = store(fingerprint_counts.join(valid_rows.drop("fingerprint"), "row"))
        leaves = _assign_leaves(
            points, _compute_split_masks(trees, margin, seed), leaf_rows, store
        )
        matches = store(_compare_leaves(points, leaves, min_cosine, leaf_rows))

        match_counts = matches.groupBy("row").agg(F.sum("n_links").alias("n_links"))
        point_stats = points.join(match_counts, "row", "left").selectExpr(
            "fingerprint",
            "copies",
            "id AS first_id",
            "nvl(n_links, 0) + copies - 1 AS n_links",
        )
        members = skew_aware_join(
            valid_rows, store(point_stats), "fingerprint", "copies", col("row")
        )
        edges = matches.select("id", "root").union(members.select("id", "first_id"))
        components = connected_components(
            edges.toDF("left", "right").filter("left != right"), store
        )

        invalid_rows = rows.filter("fingerprint IS NULL").selectExpr(
            "id", "0L AS n_links"
        )
        all_rows = members.select("id", "n_links").union(invalid_rows)
        component = coalesce("component", "id")
        result = all_rows.join(
            components.withColumnRenamed("node", "id"), "id", "left"
        ).select(
            col("id").alias(key),
            "n_links",
            component.alias("component_id"),
            component.eqNullSafe(col("id")).alias("kept"),
        )
        return materialise_result(result)


def _compute_split_masks(n_trees: int, margin: float, seed: int) -> Column:
    """Compute per-tree bitmasks of the levels where a vector is above or below the spill margin."""

    @arrow_udf("array<struct<above: long, below: long>>")
    def compute_masks(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        projections = np.empty((len(vectors), n_trees * _MAX_TREE_DEPTH))
        for dim in np.unique(dims):
            normals = np.random.default_rng(seed).standard_normal(
                (dim, projections.shape[1])
            )
            projections[dims == dim] = (
                _normalise_vectors(vectors.filter(dims == dim)) @ normals
            )
        projections = projections.reshape(-1, _MAX_TREE_DEPTH)
        bits = 1 << np.arange(_MAX_TREE_DEPTH)
        masks = [(projections > margin) @ bits, (projections < -margin) @ bits]
        split_masks = pa.StructArray.from_arrays(masks, ["above", "below"])
        return to_list_array([n_trees] * len(vectors), split_masks)

    return compute_masks("vector")


def _assign_leaves(
    points: DataFrame, split_masks: Column, leaf_rows: int, store: Materialiser
) -> DataFrame:
    """Return each ``row`` with its ``leaves`` as a sorted array of (node, size) structs.

    A node ID encodes a leading 1 bit, the tree index and the path. Only these narrow rows are
    shuffled, not the vectors.
    """
    nodes = points.select(
        "row", "scope", posexplode_outer(split_masks).alias("tree", "sides")
    )
    nodes = nodes.selectExpr(
        "row", "scope", "sides.*", "16384L + tree AS node", "double('inf') AS size"
    )
    fanout, leaf_dfs = 1 << _LEVELS_PER_PASS, []
    path_filter = f"(~path & above & {fanout - 1}) = 0 AND (path & below) = 0"
    for depth in range(_LEVELS_PER_PASS, _MAX_TREE_DEPTH + 1, _LEVELS_PER_PASS):
        paths = expr(
            f"explode(filter(sequence(0L, {fanout - 1}), path -> {path_filter}))"
        )
        children = nodes.withColumn("path", paths).selectExpr(
            "row",
            f"struct(scope, node * {fanout} + path AS node) AS cell",
            f"above div {fanout} AS above",
            f"below div {fanout} AS below",
            "size AS parent_size",
        )
        children = store(children)
        sizes = store(children.groupBy("cell").agg(count("*").alias("size")))
        with_sizes = skew_aware_join(
            children, sizes, "cell", "size", col("row")
        ).select("*", "cell.*")
        should_split = expr(
            f"size > {leaf_rows} AND size < {_UNSPLITTABLE_RATIO} * parent_size AND {depth < _MAX_TREE_DEPTH}"
        )
        leaf_dfs.append(
            with_sizes.filter(~should_split).select(
                "row", struct("node", "size").alias("leaf")
            )
        )
        nodes = with_sizes.filter(should_split)
        if nodes.isEmpty():
            break
    assignments = reduce(lambda acc, df: acc.union(df), leaf_dfs)
    return assignments.groupBy("row").agg(
        sort_array(collect_list("leaf")).alias("leaves")
    )


def _compare_leaves(
    points: DataFrame, leaves: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Hash-partition each leaf into blocks and compare all block pairs, including self-pairs."""
    point_cols = ("scope", "row", "id", "copies", "vector")
    leaf_points = points.join(leaves, "row").select(
        *point_cols, "leaves", posexplode("leaves").alias("place", "leaf")
    )
    n_blocks = ceil(col("leaf.size") / block_rows)
    replicated = leaf_points.filter("leaf.size > 1").select(
        *point_cols,
        "leaf.node",
        F.slice("leaves.node", 1, col("place")).alias("earlier"),
        pmod(xxhash64("row"), n_blocks).alias("block"),
        explode_range(n_blocks).alias("partner"),
    )
    tiles = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    ).groupBy("scope", "node", "low", "high")

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, min_cosine)

    return tiles.applyInArrow(compare, "row long, id long, n_links long, root long")


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the matched row count and local component root for each matched point in a tile.

    A pair is counted only in its first shared leaf, so counts can be summed across tiles.
    """
    block = tile["block"].to_numpy()
    left_rows, right_rows = (
        np.flatnonzero(block == tile[name][0].as_py()) for name in ("low", "high")
    )
    unit_vectors = _normalise_vectors(tile["vector"].combine_chunks())
    is_match = unit_vectors[left_rows] @ unit_vectors[right_rows].T >= min_cosine
    if tile["low"][0] == tile["high"][0]:
        is_match = np.triu(is_match, 1)
    if is_match.any():
        is_match &= ~shares_earlier_list(
            tile["earlier"].combine_chunks(), left_rows, right_rows
        )

    left, right = np.nonzero(is_match)
    left, right = left_rows[left], right_rows[right]
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    roots = ids[local_connected_components(len(tile), left, right)]
    result = pa.table(
        {"row": tile["row"], "id": ids, "n_links": n_links, "root": roots}
    )
    return result.filter(n_links > 0)


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """Return equal-dimension vectors as a matrix of L2-normalised rows, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
