import numpy as np
import pytest

from tests.comparing import assert_same_rows, records
from tests.llm.brute_force import components
from tractwise.llm.projection_forest import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.usefixtures("nothing_broadcast")
def test_finds_all_near_duplicates_with_deep_trees_and_dense_cluster(frame):
    rng = np.random.default_rng(7)
    # Like real embeddings, these have a nonzero mean. Neighbours lie near the similarity threshold.
    base = rng.normal(size=(500, 24)) + 1
    neighbours = base[:200] + rng.normal(size=(200, 24)) * 0.28
    cluster = base[-1] + rng.normal(size=(150, 24)) * 0.15
    vectors = np.vstack([base, neighbours, cluster, cluster[:3], 1e200 * base[:1]])

    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = components(np.argwhere(np.triu(adjacency)).tolist())
    expected = [
        (i, n, component_ids.get(i, i))
        for i, n in enumerate(adjacency.sum(axis=1).tolist())
    ]

    df = frame(SCHEMA, enumerate(vectors.tolist()))
    result_df = near_duplicate_vectors(df, label=None, leaf_rows=64)
    assert_same_rows(records(result_df.drop("kept")), expected)


def test_handles_duplicate_and_null_keys(frame):
    rows = [
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        (3, [5.0, 0.1]),
        (4, [0.0, 1.0]),
    ]
    result_df = near_duplicate_vectors(
        frame(SCHEMA, rows).selectExpr("*", "'x' label", "0 row")
    )
    expected = [(2, 2, 2, True)] * 2 + [
        (None, 0, None, True),
        (3, 2, 2, False),
        (4, 0, 4, True),
    ]
    assert_same_rows(records(result_df), expected)
