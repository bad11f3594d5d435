"""Weighted source mixing using deterministic hash-based sampling.

Each source is repeated in full as many times as its target allows. The remainder is sampled by
taking one extra copy of every document whose seeded hash (``draw``) is below a per-source
threshold. Thresholds are computed from histograms of token counts by hash, which avoids sorting
documents. Samples are nested: a source's sample for a smaller target is a subset of its sample for
a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tractwise.llm.joins import skew_aware_join
from tractwise.llm.scratch import Materialiser, materialise_result, scratch
from tractwise.llm.text import column
from tractwise.operators.ordering import POSITION, with_position

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 12


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` to sources round-robin, in code point order with nulls last."""
    sources = docs.select(column(source).alias("source")).distinct()
    ranked_sources = with_position(sources, [asc_nulls_last("source")])
    weight = lit([float(value) for value in cycle])[
        (col(POSITION) % len(cycle)).cast("int")
    ]
    return ranked_sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    size: str = "size",
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` and each row's number of ``copies`` in the mix.

    The token budget is ``share`` times the total size, allocated according to ``weights``, a table
    with ``source`` and ``weight`` columns. Each target is capped at ``max_repeats`` times the source
    size, and the excess is redistributed to the other sources by weight. A source's sampled size is
    within half a document of its target.

    Null is treated as a regular source. Sources without a positive weight get zero copies, and
    multiple weights for a source are summed. A null or negative size counts as 0. Rows with the
    same key, including null, have the same hash and are sampled together. The result does not
    depend on row order or partitioning.
    """
    # Wrap the source in a struct for a null-safe join key: null struct fields compare equal.
    source_key = struct(column(source).alias("name"))
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), column(key)), 64 - _SAMPLE_HASH_BITS
    )
    tokens = greatest(column(size).cast("long"), lit(0))
    with scratch(docs.sparkSession) as store:
        hashed = store(
            docs.select(
                source_key.alias("group"),
                sample_hash.alias("draw"),
                tokens.alias("tokens"),
            )
        )
        sources = store(_aggregate_sources(hashed, weights))
        plan = sources.withColumn(
            "target", _allocate_targets(sources, share, max_repeats)
        )
        plan = plan.withColumn(
            "passes", expr("coalesce(floor(try_divide(target, size)), 0)")
        )
        remainders = plan.selectExpr("group", "target - passes * size AS wanted")
        plan = plan.join(
            _find_sampling_thresholds(hashed, remainders, store), "group", "left"
        )
        fields = struct("size", "target", "passes", "threshold")
        plan = materialise_result(
            plan.select("group", "rows", fields).toDF("__group", "__rows", "__plan")
        )

    joined = skew_aware_join(
        docs.withColumn("__group", source_key), plan, "__group", "__rows", sample_hash
    )
    extra_copy = when(sample_hash < col("__plan.threshold"), 1).otherwise(0)
    return joined.withColumns(
        {
            "source_size": col("__plan.size"),
            "target": col("__plan.target"),
            "copies": col("__plan.passes") + extra_copy,
        }
    ).drop("__group", "__rows", "__plan")


def repeat_copies(mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row ``copies`` times, with a zero-based ``epoch``."""
    sampled = mix.filter("copies > 0")
    return sampled.withColumn("epoch", explode(expr("sequence(0L, copies - 1)")))


def _aggregate_sources(hashed: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = hashed.groupBy("group").agg(
        F.sum("tokens").alias("size"), count("*").alias("rows")
    )
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    valid_weights = valid_weights.groupBy(
        struct(col("source").alias("name")).alias("group")
    )
    weighted = sizes.join(
        valid_weights.agg(expr("double(sum(weight)) AS weight")), "group", "left"
    )
    return weighted.fillna(0.0, ["weight"])


def _allocate_targets(sources: DataFrame, share: float, max_repeats: int) -> Column:
    """Allocate targets by water-filling: raise tokens per weight until no new source hits its cap."""
    cap = (max_repeats * col("size")).cast("double")
    weight = col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight > cap
        remaining_budget, uncapped_weight = sources.agg(
            share * F.sum("size") - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= tokens_per_weight
        ):
            return least(weight * tokens_per_weight, cap)
        tokens_per_weight = remaining_budget / uncapped_weight


def _find_sampling_thresholds(
    hashed: DataFrame, remainders: DataFrame, store: Materialiser
) -> DataFrame:
    """Find the hash threshold per group whose sampled token count is closest to ``wanted``.

    Each pass finds the histogram bucket where the cumulative token count reaches the target. Only
    that bucket is refined in the next pass, until it contains a single hash value.
    """
    resolved = []
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("group").orderBy("bucket")
    )
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucketed = hashed.withColumn("bucket", shiftright("draw", shift))
        histogram = bucketed.groupBy("group", "bucket").agg(
            F.sum("tokens").alias("tokens"),
            count("*").alias("rows"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        boundaries = store(
            histogram.join(remainders, "group")
            .withColumn("wanted", col("wanted") - (cumulative_tokens - col("tokens")))
            .filter("wanted > 0 AND wanted <= tokens")
        )
        threshold = "lowest + int(2 * wanted >= tokens) AS threshold"
        resolved.append(
            boundaries.filter("lowest = highest").selectExpr("group", threshold)
        )

        unresolved = boundaries.filter("lowest < highest")
        if unresolved.isEmpty():
            break
        join_key = struct("group", "bucket").alias("cell")
        buckets = unresolved.select(join_key, "rows")
        bucket_rows = skew_aware_join(
            bucketed.select("*", join_key), buckets, "cell", "rows", col("draw")
        )
        hashed = store(bucket_rows.select("group", "draw", "tokens"))
        remainders = unresolved.select("group", "wanted")
    return reduce(lambda acc, df: acc.union(df), resolved)
