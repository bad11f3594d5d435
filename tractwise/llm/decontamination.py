"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton."""

import math
from collections.abc import Callable, Iterable
from functools import partial, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    array_union,
    coalesce,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    try_element_at,
    when,
    xxhash64,
)

from tractwise.llm.joins import broadcast_if_small
from tractwise.llm.scratch import materialise_result, scratch
from tractwise.llm.text import (
    Words,
    column,
    build_normalisation_table,
    split_words,
    utf8,
    with_text_metrics,
)
from tractwise.llm.window_matcher import WindowMatcher

# Words consist of ASCII letters, digits and any non-ASCII characters.
_NORMALISATION_TABLE = build_normalisation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_MATCH_SCHEMA = f"n_words long, hit_spans {_SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    text: str = "text",
    item_key: str = "item_id",
    item_texts: tuple[str, ...] = ("text",),
    automaton_bytes: int = 12 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to ``docs``.

    Texts are compared word by word, ignoring ASCII case, punctuation and whitespace. A window is
    ``window_words`` consecutive words from one of an item's ``item_texts``, such as its question
    or its answer; a shorter text is one window. Every word in a matched window counts as a hit.
    ``hit_spans`` lists contiguous hits as half-open ranges of word indices and of code point
    offsets in the original text. ``item_ids`` lists the matched items as sorted, distinct strings.

    Null texts and texts without words never match, in either input. An item with a null key
    produces hits but is omitted from ``item_ids``. Items that share a key are treated as one.

    The corpus is scanned once, without a shuffle. An automaton uses about 20 times the memory of
    its text, so a benchmark larger than ``automaton_bytes`` is sharded. The corpus is then
    materialised with row IDs, scanned once per shard, and joined to the hits from all shards.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(
        column(item_key).cast("string").alias("id"),
        explode(array(*map(utf8, item_texts))).alias("text"),
    ).distinct()
    (total_bytes,) = items.selectExpr(
        "sum(octet_length(text) + octet_length(nvl(id, '')))"
    ).first()
    num_shards = max(1, math.ceil((total_bytes or 0) / automaton_bytes))

    def scan_shard(df: DataFrame, shard_id: int) -> DataFrame:
        shard = items.filter(
            pmod(xxhash64("id", "text"), lit(num_shards)) == shard_id
        ).toArrow()
        words = split_words(shard["text"].to_pylist(), _NORMALISATION_TABLE)
        matcher = WindowMatcher(shard["id"].to_pylist(), words, window_words)
        scan = partial(_scan, df.sparkSession.sparkContext.broadcast(matcher))
        return with_text_metrics(df, text, scan, _MATCH_SCHEMA)

    with_hits = (
        scan_shard(docs, 0)
        if num_shards == 1
        else _scan_shards(docs, scan_shard, range(num_shards))
    )
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return with_hits.withColumns(
        {"n_hit": n_hit, "contaminated": size("hit_spans") > 0}
    )


def _scan_shards(
    docs: DataFrame,
    scan_shard: Callable[[DataFrame, int], DataFrame],
    shard_ids: Iterable[int],
) -> DataFrame:
    """Scan ``docs`` once per shard and merge the hits. A worker holds one automaton at a time."""
    docs_with_ids = materialise_result(
        docs.withColumn("__row", monotonically_increasing_id())
    )
    *earlier_shard_ids, last_shard_id = shard_ids
    with scratch(docs.sparkSession) as materialise:
        hits = (
            scan_shard(docs_with_ids, shard_id).filter("size(hit_spans) > 0")
            for shard_id in earlier_shard_ids
        )
        materialised_hits = [
            materialise(df.select("__row", "hit_spans", "item_ids")) for df in hits
        ]
        hits_by_row = reduce(lambda acc, df: acc.union(df), materialised_hits).groupBy(
            "__row"
        )
        earlier_hits = hits_by_row.agg(
            flatten(collect_list("hit_spans")).alias("__spans"),
            flatten(collect_list("item_ids")).alias("__items"),
        )
        earlier_hits = broadcast_if_small(materialise_result(earlier_hits))

    spans = _merge_spans(concat("hit_spans", "__spans"))
    ids = array_sort(array_union("item_ids", "__items"))
    joined = (
        scan_shard(docs_with_ids, last_shard_id)
        .drop("__spans", "__items")
        .join(earlier_hits, "__row", "left")
    )
    return joined.withColumns(
        {
            "hit_spans": coalesce(spans, "hit_spans"),
            "item_ids": coalesce(ids, "item_ids"),
        }
    ).drop("__row", "__spans", "__items")


def _scan(matcher: Broadcast, texts: list[bytes]) -> tuple:
    words = split_words(texts, _NORMALISATION_TABLE)
    matches = matcher.value.find(words)
    match_offsets = np.searchsorted(matches.ends, words.offsets, "right")

    spans = [[] for _ in texts]
    ids = [[] for _ in texts]
    for index in np.flatnonzero(np.diff(match_offsets)):
        match_slice = slice(match_offsets[index], match_offsets[index + 1])
        word_ranges = _merge_ranges(
            matches.firsts[match_slice], matches.ends[match_slice]
        )
        spans[index] = _locate(texts[index], words, words.offsets[index], word_ranges)
        ids[index] = matcher.value.item_ids(matches.windows[match_slice])
    return np.diff(words.offsets), spans, ids


def _merge_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ranges. The input must be sorted by end position."""
    starts = np.minimum.accumulate(starts[::-1])[::-1]
    gaps = starts[1:] > ends[:-1]
    return np.column_stack([starts[np.r_[True, gaps]], ends[np.r_[gaps, True]]])


def _locate(
    text: bytes, words: Words, first_word: int, word_ranges: np.ndarray
) -> list[tuple]:
    """Map word ranges back to code point offsets in the original text."""
    character_starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    byte_ranges = np.column_stack(
        [words.starts[word_ranges[:, 0]], words.ends[word_ranges[:, 1] - 1]]
    )
    spans = np.hstack(
        [word_ranges - first_word, np.searchsorted(character_starts, byte_ranges)]
    )
    return list(map(tuple, spans.tolist()))


def _merge_spans(spans: Column) -> Column:
    """Sort the spans from multiple scans and merge overlapping or adjacent ones."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        merged_span = last_span
        for name in ("end_word", "end"):
            merged_span = merged_span.withField(
                name, greatest(last_span[name], span[name])
            )
        updated_spans = array_append(F.slice(acc, 1, size(acc) - 1), merged_span)
        should_merge = span.first_word <= last_span.end_word
        return when(should_merge, updated_spans).otherwise(array_append(acc, span))

    return aggregate(array_sort(spans), array().cast(_SPANS_TYPE), merge_or_append)
