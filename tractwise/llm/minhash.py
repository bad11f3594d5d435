"""Near-duplicate text detection using an inverted index over MinHash signatures.

Two signatures match at a given position with probability equal to the Jaccard similarity of their
shingle sets. Each document is indexed by its (position, value) pairs, and documents that collide in
at least ``match_threshold`` posting lists are verified against their full shingle sets.

* Exact deduplication: documents with identical shingle sets are indexed once.
* Prefix filtering: documents that share ``t`` posting lists still share one after each drops its
  ``t - 1`` longest. Only the remaining lists are merged. Collisions in the dropped lists are
  counted from the signatures.
* Component pruning: documents are first compared with the leader (minimum ID) of their posting
  lists, which connects a near-duplicate cluster with one comparison per document. The merge then
  skips pairs that are already in the same component.
* Skew handling: long posting lists are split into blocks, and block pairs (tiles) are merged in
  parallel. No list or candidate is discarded to limit the work.
"""

import math
from functools import partial
from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sign,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tractwise.llm.components import connected_components
from tractwise.llm.hashing import hash_words, hash_multipliers, mix64, sorted_distinct
from tractwise.llm.joins import broadcast_if_small, explode_range, skew_aware_join
from tractwise.llm.minhash_tiles import (
    CANDIDATE_SCHEMA,
    NUM_PERMUTATIONS,
    SKETCH_BITS,
    confirm_candidates,
    merge_postings,
)
from tractwise.llm.scratch import Materialiser, materialise_result, scratch
from tractwise.llm.text import to_list_array, column, split_words, with_text_metrics

# Minimum number of a document's prefix lists a leader must head to be compared before the merge.
_LEADER_VOTES = 4

_POSTING_COLUMNS = ("id", "component", "n_shingles", "sketch")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    *,
    key: str = "doc_id",
    text: str = "text",
    miss_rate: float = 1e-6,
    block_rows: int = 256,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns one row per input row with its integer key, ``n_shingles``, ``component_id`` and
    ``kept``. ``component_id`` is the minimum key in the connected component, and ``kept`` is true
    for the document with that key.

    Text is tokenised on ASCII whitespace, with A-Z lower-cased. Each shingle is a 64-bit hash of
    ``shingle_words`` consecutive words; a shorter text yields a single shingle. Two documents match
    if the Jaccard similarity of their shingle sets is at least ``percent`` / 100. The false negative
    rate is below ``miss_rate`` at that threshold, and far lower for more similar pairs.

    Null or blank texts never match. Rows with a null key never match either; they are kept and have
    a null component. Rows that share a key are treated as one document, combining their matches.
    """
    texts = docs.select(
        column(key).cast("long").alias("id"), column(text).alias("text")
    )
    threshold = match_threshold(percent / 100, miss_rate)
    with scratch(docs.sparkSession) as store:
        verify = partial(_verify_candidates, texts, shingle_words, percent, store)
        signatures = store(_compute_signatures(texts, shingle_words))
        valid_rows = signatures.where("id IS NOT NULL AND n_shingles > 0")
        duplicates = store(_find_exact_duplicates(valid_rows, store))
        unique_rows = valid_rows.join(
            broadcast_if_small(duplicates.select("row")), "row", "anti"
        )
        prefixes = store(_build_prefixes(unique_rows, threshold, store))

        leader_edges = verify(_pair_with_leaders(prefixes))
        components = connected_components(leader_edges, store)
        tiles = _assign_tiles(
            _build_postings(_with_components(prefixes, components)), block_rows, store
        )
        merge = partial(merge_postings, threshold, percent)
        tile_edges = verify(
            _partition_by_tile(tiles).mapInArrow(
                merge, from_arrow_schema(CANDIDATE_SCHEMA)
            )
        )

        edges = duplicates.select("left", "right").union(leader_edges).union(tile_edges)
        result = _with_components(
            signatures, connected_components(edges, store)
        ).select(
            col("id").alias(key),
            "n_shingles",
            col("component").alias("component_id"),
            col("id").eqNullSafe(col("component")).alias("kept"),
        )
        return materialise_result(result)


def deduplicate_by_group(
    docs: DataFrame, groups: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicates`` marked as kept, with all columns.

    Rows with the same key and text are deduplicated. All rows with a null key are retained.
    """
    key_stats = groups.groupBy(column(key).alias("__key")).agg(
        bool_and("kept").alias("__kept"), count("*").alias("__rows")
    )
    duplicate_keys = materialise_result(key_stats.where("NOT __kept OR __rows > 1"))
    keyed_docs = docs.withColumn("__key", column(key).cast("long"))
    flagged_docs = skew_aware_join(
        keyed_docs, duplicate_keys, "__key", "__rows", column(text), "left"
    )
    result = flagged_docs.where("__kept IS NULL")
    if not duplicate_keys.where("__kept").isEmpty():
        result = result.union(flagged_docs.where("__kept").dropDuplicates([key, text]))
    return result.drop("__key", "__kept", "__rows")


def match_threshold(similarity: float, miss_rate: float) -> int:
    """Return the highest collision threshold that satisfies ``miss_rate`` at ``similarity``."""
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    binomial_pmf = (
        math.comb(NUM_PERMUTATIONS, hits)
        * similarity**hits
        * (1 - similarity) ** (NUM_PERMUTATIONS - hits)
        for hits in range(NUM_PERMUTATIONS)
    )
    return max(1, sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf)))


def shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = split_words(texts)
    hashes = hash_words(words.values)
    positions = np.arange(len(hashes))
    words_remaining = words.offsets[words.owners + 1] - positions
    shingles = hashes
    for step in range(1, shingle_words):
        extended = mix64(shingles) + np.roll(hashes, -step)
        shingles = np.where(step < words_remaining, extended, shingles)
    shingles = mix64(shingles)
    counts = np.diff(words.offsets)
    counts = np.maximum(counts - shingle_words + 1, counts > 0)
    return [
        sorted_distinct(shingles[start : start + n])
        for start, n in zip(words.offsets, counts)
    ]


def _compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each text's shingle count, fingerprint, signature and sketch, and add a row ID."""

    def hash_batch(batch: list[bytes]) -> tuple:
        sets = shingle_sets(batch, shingle_words)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        min_hashes = np.zeros((len(sets), NUM_PERMUTATIONS), np.uint64)
        for position, multiplier in enumerate(hash_multipliers(NUM_PERMUTATIONS)):
            min_hashes[sizes > 0, position] = np.minimum.reduceat(
                shingles * multiplier, starts
            )
        # Hash each (position, value) pair into a single index key.
        entries = mix64(
            mix64(min_hashes) + np.arange(NUM_PERMUTATIONS, dtype=np.uint64)
        )
        entries = entries.view(np.int64)
        bits = (entries[:, None, :] >> np.arange(SKETCH_BITS)[:, None]) & 1
        sketches = np.packbits(bits.astype(bool)).view(np.int64)
        return (
            sizes,
            [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets],
            to_list_array([NUM_PERMUTATIONS] * len(sets), entries.ravel()),
            to_list_array([SKETCH_BITS * NUM_PERMUTATIONS // 64] * len(sets), sketches),
        )

    schema = (
        "n_shingles long, fingerprint binary, signature array<long>, sketch array<long>"
    )
    signatures = with_text_metrics(texts, "text", hash_batch, schema).drop("text")
    return signatures.withColumn("row", monotonically_increasing_id())


def _find_exact_duplicates(signatures: DataFrame, store: Materialiser) -> DataFrame:
    """Return each ``row`` with a duplicate shingle set, and an edge to the first occurrence's ID."""
    groups = signatures.groupBy("fingerprint").agg(
        F.min("row").alias("first_row"),
        min_by("id", "row").alias("left"),
        count("*").alias("copies"),
    )
    duplicate_groups = store(groups.where("copies > 1"))
    members = skew_aware_join(
        signatures, duplicate_groups, "fingerprint", "copies", col("row")
    )
    return members.where("row != first_row").select(
        "row", "left", col("id").alias("right")
    )


def _build_prefixes(
    signatures: DataFrame, threshold: int, store: Materialiser
) -> DataFrame:
    """Collect each document's shared posting lists, excluding the ``threshold - 1`` longest.

    Lists are sorted shortest first. Documents with an empty prefix cannot reach the collision
    threshold with any other document and are omitted.
    """
    postings = signatures.select("row", "id", explode("signature").alias("entry"))
    list_stats = postings.groupBy("entry").agg(
        count("*").alias("length"), F.min("id").alias("leader")
    )
    shared = skew_aware_join(
        postings, store(list_stats.where("length > 1")), "entry", "length", col("row")
    )
    longest_first = Window.partitionBy("row").orderBy(desc("length"), desc("entry"))
    return (
        shared.withColumn("place", row_number().over(longest_first))
        .where(col("place") >= threshold)
        .groupBy("row")
        .agg(
            sort_array(collect_list(struct("length", "entry", "leader"))).alias(
                "prefix"
            )
        )
        .join(signatures.select("row", "id", "n_shingles", "sketch"), "row")
    )


def _pair_with_leaders(prefixes: DataFrame) -> DataFrame:
    """Build tiles pairing each document with its most frequent prefix leader other than itself."""
    votes = (
        prefixes.select(
            col("id").alias("right"), explode("prefix.leader").alias("left")
        )
        .where("left != right")
        .groupBy("right", "left")
        .count()
        .where(col("count") >= _LEADER_VOTES)
    )
    top_leader = max_by("left", struct("count", bitwise_not("left")))
    pairs = votes.groupBy("right").agg(top_leader.alias("left"))
    members = explode(array("left", "right")).alias("id")
    return pairs.select(
        col("right").alias("tile"), members, array("left").alias("partners")
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(components.withColumnRenamed("node", "id"))
    return df.join(lookup, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Explode prefixes into one row per document and list, with preceding lists in ``earlier``."""
    entries = col("prefix.entry").alias("entries")
    postings = prefixes.select(*_POSTING_COLUMNS, "prefix", entries)
    postings = postings.select(
        *_POSTING_COLUMNS, "entries", posexplode("prefix").alias("place", "list")
    )
    earlier = F.slice("entries", 1, col("place")).alias("earlier")
    return postings.select(*_POSTING_COLUMNS, "list.entry", "list.length", earlier)


def _assign_tiles(
    postings: DataFrame, block_rows: int, store: Materialiser
) -> DataFrame:
    """Hash-partition each posting list into blocks and replicate its rows for each block pair.

    In a long list, the largest component gets dedicated blocks. Their rows are already connected,
    so those blocks are not compared with each other.
    """
    component_sizes = (
        postings.where(col("length") > block_rows).groupBy("entry", "component").count()
    )
    long_lists = component_sizes.groupBy("entry").agg(
        F.sum("count").alias("postings"),
        max_by("component", "count").alias("main"),
        ceil(F.max("count") / block_rows).alias("main_blocks"),
        ceil((F.sum("count") - F.max("count")) / block_rows).alias("other_blocks"),
    )
    joined = skew_aware_join(
        postings, store(long_lists), "entry", "postings", col("id"), "left"
    )
    joined = joined.fillna({"main_blocks": 0, "other_blocks": 1}).where(
        "other_blocks > 0"
    )

    in_main = col("component") == col("main")
    id_hash = xxhash64("id")
    n_main = col("main_blocks")
    n_other = col("other_blocks")
    block = when(in_main, n_other + pmod(id_hash, n_main)).otherwise(
        pmod(id_hash, n_other)
    )
    partner = explode_range(when(in_main, n_other).otherwise(n_other + n_main))
    block_cols = ("block", "partner")
    return joined.select("*", block.alias("block"), partner.alias("partner")).select(
        xxhash64("entry", least(*block_cols), greatest(*block_cols)).alias("tile"),
        sign(col("block") - col("partner")).cast("int").alias("side"),
        *_POSTING_COLUMNS,
        "earlier",
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile")


def _verify_candidates(
    texts: DataFrame,
    shingle_words: int,
    percent: int,
    store: Materialiser,
    candidates: DataFrame,
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return edges connecting the matches.

    Full shingle sets are built only for candidate documents.
    """
    candidates = store(candidates)
    if candidates.isEmpty():
        return candidates.selectExpr("id AS left", "id AS right")

    def shingle_batch(batch: list[bytes]) -> tuple:
        sets = shingle_sets(batch, shingle_words)
        return (
            to_list_array([len(s) for s in sets], np.concatenate(sets).view(np.int64)),
        )

    id_counts = store(candidates.groupBy("id").count())
    docs = texts.join(broadcast_if_small(id_counts), "id").distinct()
    sets = store(
        with_text_metrics(docs, "text", shingle_batch, "shingles array<long>").drop(
            "text"
        )
    )
    tiles = _partition_by_tile(
        skew_aware_join(candidates, sets, "id", "count", col("tile"))
    )
    return store(
        tiles.mapInArrow(partial(confirm_candidates, percent), "left long, right long")
    )
