import pytest

from tests.comparing import physical_plan, records
from tests.llm.brute_force import tokenize
from tractwise.llm.mixing import mix_sources, repeat_copies
from tractwise.llm.queries import source_mix

WEIGHTS_SCHEMA = "source string, weight double"


def test_targets_are_proportional_to_weights_and_capped_at_three_epochs(
    spark, corpus_dir, documents
):
    sizes = dict.fromkeys(["", "Zine", "web", "é", None], 0)
    for row in documents.values():
        sizes[row["source"]] += len(tokenize(row["text"]))
    weights = dict(zip(sizes, [5, 2, 1, 5, 2]))
    targets = {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(weights.pop(source) * scale, 3 * sizes[source])

    rows = source_mix(spark, corpus_dir).collect()
    assert len(rows) == len(documents)
    for source, target in targets.items():
        group = [row for row in rows if documents[row.doc_id]["source"] == source]
        assert all(row[2:4] == pytest.approx((sizes[source], target)) for row in group)
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )
        assert all(row.taken in [n * row.size for n in range(4)] for row in group)


@pytest.mark.usefixtures("nothing_broadcast")
def test_samples_are_exact_nested_and_independent_of_partitioning(spark, frame):
    source_expr = "if(id % 3 = 0, 'a', NULL) AS source"
    docs = spark.range(30_000).selectExpr("id AS doc_id", source_expr, "1 AS size")
    weights = frame(WEIGHTS_SCHEMA, [("a", 1.0), (None, 1.0)])
    small = mix_sources(docs, weights, share=0.3)
    large = mix_sources(docs.repartition(3), weights, share=0.9)
    assert dict(records(repeat_copies(small).groupBy("source").count())) == {
        "a": 4500,
        None: 4500,
    }
    assert dict(records(large.groupBy("source").sum("copies"))) == {
        "a": 13_500,
        None: 13_500,
    }
    assert small.join(large, "doc_id").filter(small.copies > large.copies).count() == 0


def test_handles_edge_case_weights_sizes_and_keys(frame):
    rows = [
        (1, "a", 4),
        (1, "a", 4),
        (None, "a", None),
        (2, "b", 9),
        (3, "c", -5),
        (4, "d", 7),
    ]
    docs = frame("doc_id int, source string, size int", rows).selectExpr(
        "*", "'mine' AS target"
    )
    weights = frame(
        WEIGHTS_SCHEMA, [("a", 1.0), ("a", 1.0), ("b", None), ("c", 1.0), ("z", 9.0)]
    )
    mixed_df = mix_sources(docs, weights)
    assert (
        records(mixed_df.select("target", "copies")) == [(24.0, 3)] * 3 + [(0.0, 0)] * 3
    )
    assert "Sort" not in physical_plan(mixed_df)
