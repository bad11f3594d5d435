"""An exact unigram model with additive smoothing, used as a baseline for language models."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from tractwise.llm.counting import partial_sums
from tractwise.llm.joins import skew_aware_join
from tractwise.llm.scratch import materialise_result, scratch
from tractwise.llm.text import (
    to_list_array,
    batch_texts,
    limit_arrow_batch_size,
    split_words,
    utf8,
    with_text_metrics,
)

SMOOTHING = 0.5

# Words are never empty, so the empty string is a safe end-of-text token.
_END_TOKEN = b""
_MAX_FREQUENT_TOKEN_LENGTH = 32
_TEXT_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class UnigramModel:
    """A materialised table of each ``token`` and its count ``n``, plus corpus totals."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int


def fit_unigrams(docs: DataFrame, text_col: str = "text") -> UnigramModel:
    """Count words and end-of-text tokens, splitting on ASCII whitespace and lowercasing A-Z."""
    partial_counts = limit_arrow_batch_size(
        docs.select(utf8(text_col).alias("text"))
    ).mapInArrow(
        lambda batches: partial_sums(_count_tokens(batches)), "token binary, n long"
    )
    counts = materialise_result(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
    )
    n_end_tokens = F.sum(when(col("token") == _END_TOKEN, col("n")))
    return UnigramModel(
        counts,
        *(n or 0 for n in counts.agg(F.sum("n"), count("*"), n_end_tokens).first()),
    )


def score_unigrams(
    docs: DataFrame,
    model: UnigramModel,
    text_col: str = "text",
    frequent_tokens: int = 400_000,
) -> DataFrame:
    """Replace ``text_col`` with ``n_tokens``, ``n_known`` and ``base_score`` (log10 probability).

    Null text is treated as empty and scored as a single end token. Up to ``frequent_tokens`` of
    the most frequent short tokens are broadcast. All others are looked up with a join, so the
    vocabulary can be of any size.
    """
    short_tokens = model.counts.filter(
        octet_length("token") <= _MAX_FREQUENT_TOKEN_LENGTH
    )
    # Find the lowest count threshold that selects at most frequent_tokens tokens.
    histogram = (
        short_tokens.groupBy("n")
        .count()
        .orderBy(desc("n"))
        .limit(frequent_tokens)
        .toArrow()
    )
    within_limit = np.cumsum(histogram["count"].to_numpy()) <= frequent_tokens
    min_count = int(
        histogram["n"].to_numpy()[within_limit].min(initial=model.n_tokens + 1)
    )
    top_tokens = short_tokens.filter(col("n") >= min_count).toArrow()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        dict(zip(top_tokens["token"].to_pylist(), top_tokens["n"].to_pylist()))
    )
    n_end_tokens = model.n_texts

    def score_frequent_tokens(texts: list[bytes]) -> tuple:
        words = split_words(texts)
        frequent_counts = broadcast_counts.value
        encoded = words.values.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [frequent_counts.get(word, 0) for word in distinct_words], np.int64
        )
        indices = encoded.indices.to_numpy()
        is_rare = counts[indices] == 0
        n_rare = np.bincount(words.owners[is_rare], minlength=len(texts))
        log_count_sums = np.bincount(
            words.owners, np.log10(counts + SMOOTHING)[indices], len(texts)
        )
        n_words = np.diff(words.offsets)
        return (
            n_words + 1,
            n_words - n_rare + (n_end_tokens > 0),
            log_count_sums + np.log10(n_end_tokens + SMOOTHING),
            to_list_array(n_rare, words.values.filter(is_rare)),
        )

    schema = "n_tokens long, n_known long, base_score double, __rare array<binary>"
    scored_df = with_text_metrics(
        docs, text_col, score_frequent_tokens, schema, _TEXT_BATCH_BYTES
    ).drop(text_col)
    with scratch(docs.sparkSession) as materialise:
        scored_df = materialise(
            scored_df.withColumn("__row", monotonically_increasing_id())
        )
        rare_tokens = scored_df.select("__row", explode("__rare").alias("token"))
        rare_counts = materialise(
            rare_tokens.groupBy("token").count().join(model.counts, "token")
        )
        # The first pass scored rare tokens as unseen, so correct for those in the vocabulary.
        corrections = (
            skew_aware_join(rare_tokens, rare_counts, "token", "count", col("__row"))
            .groupBy("__row")
            .agg(
                count("*").alias("__known"),
                F.sum(log10(1 + col("n") / SMOOTHING)).alias("__gain"),
            )
        )
        log_normaliser = log10(lit(model.n_tokens + SMOOTHING * (model.n_distinct + 1)))
        corrected_df = scored_df.join(corrections, "__row", "left").withColumns(
            {
                "n_known": col("n_known") + zeroifnull("__known"),
                "base_score": expr("base_score + nvl(__gain, 0)")
                - col("n_tokens") * log_normaliser,
            }
        )
        return materialise_result(
            corrected_df.drop("__row", "__rare", "__known", "__gain")
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for texts in batch_texts(batch["text"], _TEXT_BATCH_BYTES):
            tokens, counts = split_words(texts).values.value_counts().flatten()
            yield pa.table({"token": tokens.cast(pa.binary()), "n": counts})
            yield pa.table({"token": [_END_TOKEN], "n": [len(texts)]})
