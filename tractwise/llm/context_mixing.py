"""Score texts with online logistic context mixing, as used in state-of-the-art compressors.

Each text is encoded bit by bit. Each predictor looks up its context in hashed counts collected from
the full training corpus. A logistic mixer combines their log odds, using weights selected by the
position within the word and byte, and an adaptive probability map refines the result. The mixer and
map are updated online, using only the preceding bits. Their state is reset for every text, so each
score is a true code length that is independent of the other texts being scored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    desc,
    explode_outer,
    struct,
    xxhash64,
)

from tractwise.llm.bit_mixer import code_lengths
from tractwise.llm.bit_predictors import (
    NUM_PREDICTORS,
    ByteStream,
    WindowCounts,
    context_rows,
    merge_window_counts,
)
from tractwise.llm.context_table import NODES_PER_CONTEXT, ContextTable
from tractwise.llm.scratch import materialise_result
from tractwise.llm.text import (
    to_list_array,
    column,
    batch_texts,
    limit_arrow_batch_size,
    utf8,
    with_text_metrics,
)

_SCORE_SCHEMA = "n_bytes long, bits_per_byte double, score double"
_SCORE_COLUMNS = ("n_bytes", "bits_per_byte", "score")

# A task merges a predictor's buffered counts once the number of new windows exceeds this threshold,
# and flushes them if the merged result also exceeds it.
_PENDING_WINDOWS = 1 << 20
_BATCH_ROWS = 1 << 16

# Binary layout of a broadcast row. The rarity field is only used to sort frequent rows first.
_PACKED_ROW = np.dtype(
    [("context", np.int64), ("odds", np.int8, NODES_PER_CONTEXT), ("rarity", np.int8)]
)


@dataclass(frozen=True)
class ContextModel:
    """A materialised table of ``context``, log ``odds`` and count ``n``, plus its row count."""

    contexts: DataFrame
    n_contexts: int


@dataclass
class _FrequentContexts:
    """Packed rows for broadcasting. Each worker builds and caches the lookup table on first use."""

    parts: list[bytes]

    @cached_property
    def table(self) -> ContextTable:
        rows = np.frombuffer(b"".join(self.parts), _PACKED_ROW)
        rows = rows.take(np.argsort(rows["rarity"], kind="stable"))
        return ContextTable(rows["context"].copy(), rows["odds"])


def fit_context_model(docs: DataFrame, text: str = "text") -> ContextModel:
    """Fit the model by counting every bit in the corpus under each predictor's context.

    The model has one row per distinct context, so it grows with the corpus. Counts are integers,
    so the result is independent of partitioning. Unseen contexts get even odds.
    """
    texts = limit_arrow_batch_size(docs.select(utf8(text).alias("text")))
    counts = texts.mapInArrow(_count_contexts, "context long, value short, n long")
    sorted_counts = counts.repartition("context").sortWithinPartitions("context")
    contexts = materialise_result(
        sorted_counts.mapInArrow(
            _aggregate_context_counts, "context long, odds binary, n long"
        )
    )
    return ContextModel(contexts, contexts.count())


def score_texts(
    docs: DataFrame,
    model: ContextModel,
    text: str = "text",
    key: str | None = None,
    frequent_contexts: int = 2_000_000,
) -> DataFrame:
    """Add ``n_bytes``, ``bits_per_byte`` and ``score``, the text's log10 probability.

    The encoded input is the UTF-8 text with A-Z lower-cased and one space between words, followed
    by a terminator byte. A null or blank text consists of the terminator alone.

    Up to ``frequent_contexts`` rows are broadcast, at most 48 MB by default. Any others are looked
    up with a join, which gives the same scores but reads ``docs`` twice, so it must be deterministic.
    Pass a ``key`` column to salt that join and spread duplicate texts across tasks.
    """
    min_count = _find_frequency_threshold(model, frequent_contexts)
    packed_contexts = model.contexts.filter(col("n") >= min_count).mapInArrow(
        _pack_context_rows, "rows binary"
    )
    frequent_broadcast = docs.sparkSession.sparkContext.broadcast(
        _FrequentContexts([r.rows for r in packed_contexts.collect()])
    )

    def score_batch(texts: list[bytes], fallback: ContextTable | None = None) -> tuple:
        stream = ByteStream(texts)
        bits = code_lengths(stream, frequent_broadcast.value.table, fallback)
        return stream.lengths, bits / stream.lengths, -bits * math.log10(2)

    if model.n_contexts <= frequent_contexts:
        return with_text_metrics(docs, text, score_batch, _SCORE_SCHEMA)

    @arrow_udf(_SCORE_SCHEMA)
    def score_with_rare_contexts(texts: pa.Array, rare_contexts: pa.Array) -> pa.Array:
        results, start = [], 0
        for batch in batch_texts(texts):
            keys, odds = rare_contexts.slice(start, len(batch)).flatten().flatten()
            keys, first_indices = np.unique(keys.to_numpy(), return_index=True)
            scores = score_batch(
                batch, ContextTable(keys, _unpack_log_odds(odds)[first_indices])
            )
            results.append(pa.StructArray.from_arrays(scores, _SCORE_COLUMNS))
            start += len(batch)
        return pa.concat_arrays(results)

    # Hash collisions are harmless: the affected texts just receive extra context rows.
    digest = xxhash64(utf8(text), *([column(key)] if key else []))
    rare_by_digest = _lookup_rare_contexts(
        docs,
        text,
        digest,
        model.contexts.filter(col("n") < min_count),
        frequent_broadcast,
    )
    joined = docs.withColumn("__digest", digest).join(
        rare_by_digest.hint("merge"), "__digest", "left"
    )
    result = score_with_rare_contexts(utf8(text), col("__rare"))
    scored = joined.withColumns({name: result[name] for name in _SCORE_COLUMNS})
    return scored.drop("__digest", "__rare")


def _find_frequency_threshold(model: ContextModel, limit: int) -> int:
    """Return the lowest count threshold that selects at most ``limit`` contexts."""
    if model.n_contexts <= limit:
        return 0
    histogram = (
        model.contexts.groupBy("n")
        .count()
        .orderBy(desc("n"))
        .limit(limit + 1)
        .toArrow()
    )
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > limit
    return int(histogram["n"].to_numpy()[exceeds_limit][0]) + 1


def _lookup_rare_contexts(
    docs: DataFrame,
    text: str,
    digest: Column,
    rare_contexts: DataFrame,
    frequent_broadcast: Broadcast,
) -> DataFrame:
    """Collect the ``rare_contexts`` rows needed by each ``__digest`` into a ``__rare`` column."""

    def extract_rare_keys(texts: list[bytes]) -> tuple:
        return (
            to_list_array(
                *ByteStream(texts).rare_contexts(frequent_broadcast.value.table)
            ),
        )

    texts = docs.select(digest.alias("__digest"), column(text).alias("text"))
    with_contexts = with_text_metrics(
        texts, "text", extract_rare_keys, "contexts array<long>"
    )
    # With a plain explode, Spark would evaluate the UDF twice, once to filter out empty arrays.
    lookup_keys = with_contexts.select(
        "__digest", explode_outer("contexts").alias("context")
    )
    matched = lookup_keys.join(rare_contexts.hint("merge"), "context")
    return matched.groupBy("__digest").agg(
        collect_set(struct("context", "odds")).alias("__rare")
    )


def _pack_context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.empty(len(batch), _PACKED_ROW)
        rows["context"], rows["odds"] = batch["context"].to_numpy(), _unpack_log_odds(
            batch["odds"]
        )
        rows["rarity"] = -2 * np.log2(batch["n"].to_numpy())
        yield pa.record_batch({"rows": [rows.tobytes()]})


def _unpack_log_odds(rows: pa.Array) -> np.ndarray:
    packed = rows.cast(pa.binary(NODES_PER_CONTEXT))
    odds = np.frombuffer(packed.buffers()[1] or b"", np.int8)
    return odds[packed.offset * NODES_PER_CONTEXT :][
        : len(rows) * NODES_PER_CONTEXT
    ].reshape(-1, NODES_PER_CONTEXT)


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffers = [[] for _ in range(NUM_PREDICTORS)]
    for batch in batches:
        for texts in batch_texts(batch["text"]):
            for predictor, window_counts in enumerate(ByteStream(texts).tallies()):
                buffer = buffers[predictor]
                buffer.append(window_counts)
                if sum(len(counts.n) for counts in buffer[1:]) > _PENDING_WINDOWS:
                    buffer[:] = [merge_window_counts(buffer)]
                    if len(buffer[0].n) > _PENDING_WINDOWS:
                        yield from _counts_to_batches(predictor, buffer.pop())
    for predictor, buffer in enumerate(buffers):
        if buffer:
            yield from _counts_to_batches(predictor, merge_window_counts(buffer))


def _counts_to_batches(
    predictor: int, window_counts: WindowCounts
) -> list[pa.RecordBatch]:
    counts = pa.table(
        list(window_counts.by_context(predictor)), ["context", "value", "n"]
    )
    return counts.to_batches(_BATCH_ROWS)


def _aggregate_context_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate counts sorted by context into one row per context. A context can span batches."""
    carryover = np.zeros((3, 0), np.int64)
    for batch in batches:
        counts = np.hstack([carryover, [values.to_numpy() for values in batch.columns]])
        complete, carryover = np.hsplit(
            counts, np.searchsorted(counts[0], counts[0, -1:])
        )
        if complete.size:
            yield _build_context_batch(complete)
    if carryover.size:
        yield _build_context_batch(carryover)


def _build_context_batch(counts: np.ndarray) -> pa.RecordBatch:
    keys, odds, n = context_rows(*counts)
    packed = pa.Array.from_buffers(
        pa.binary(NODES_PER_CONTEXT), len(keys), [None, pa.py_buffer(odds.ravel())]
    )
    return pa.record_batch({"context": keys, "odds": packed.cast(pa.binary()), "n": n})
