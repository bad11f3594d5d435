"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a weight and a few latent factors, and two terms in a text interact through the dot
product of their factors. An insult and the mention of a group can therefore score as toxic
together even when neither does alone.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    ln,
    pmod,
    size,
    when,
    xxhash64,
)

from tractwise.llm.factorization import FactorizationMachine, FeatureSets
from tractwise.llm.hashing import hash_words, sorted_distinct
from tractwise.llm.joins import broadcast_if_small
from tractwise.llm.scratch import scratch
from tractwise.llm.text import (
    to_list_array,
    column,
    build_normalisation_table,
    lengths_to_offsets,
    split_words,
    with_text_metrics,
)

_NORMALISATION_TABLE = build_normalisation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)

# Every term is hashed to one of 2 ** _HASH_BITS rows of weights and factors.
_HASH_BITS = 20

# Each word's prefix is also a term, so that unseen word forms can be scored by their stem.
_STEM_BYTES = 6

# A term's penalty is _PENALTY * document frequency / (1 + G statistic) ** 2. This stops the many
# terms that correlate with one class by chance from adding up in a long text.
_PENALTY = 10

_SAMPLE_BUCKETS = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine in which feature i represents the terms that hash to i."""

    machine: FactorizationMachine


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_terms: int = 16_000_000,
    rank: int = 4,
) -> ToxicityModel:
    """Train on documents whose ``label_col`` is 0 or 1. A key with both labels counts as 1.

    Per-term penalties are computed from all labelled documents, and are higher for less
    discriminative terms. The model is then fitted on a deterministic sample of whole labelled
    documents with at most ``sample_terms`` terms in total. If there are no labelled documents,
    every text scores 0.1.
    """
    valid_labels = labels.filter(column(label_col).isin(0, 1)).groupBy(
        column(key).alias("id")
    )
    texts_df = docs.select(column(key).alias("id"), column(text_col).alias("text"))

    def encode_batch(texts: list[bytes]) -> tuple:
        terms, offsets = hashed_terms(texts)
        return (to_list_array(np.diff(offsets), terms),)

    with scratch(docs.sparkSession) as materialise:
        valid_labels = materialise(
            valid_labels.agg(F.max(column(label_col)).cast("int").alias("label"))
        )
        labelled_df = texts_df.join(broadcast_if_small(valid_labels), "id")
        encoded_df = with_text_metrics(
            labelled_df, "text", encode_batch, "terms array<int>"
        )
        bucket = pmod(xxhash64("id"), lit(_SAMPLE_BUCKETS)).alias("bucket")
        examples = materialise(
            encoded_df.select(bucket, "label", "terms", size("terms").alias("size"))
        )
        penalties = _compute_penalties(examples)
        features, targets = _sample_examples(examples, sample_terms)
    pa.default_memory_pool().release_unused()
    return ToxicityModel(FactorizationMachine.fit(features, targets, penalties, rank))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``toxicity``, the probability of label 1. Null or empty text is scored by bias alone."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.machine)

    def score_batch(texts: list[bytes]) -> tuple:
        return (broadcast_model.value.probabilities(hashed_terms(texts)),)

    return with_text_metrics(docs, text_col, score_batch, "toxicity double")


def hashed_terms(texts: list[bytes]) -> FeatureSets:
    """Return each text's distinct word and stem hashes, ignoring ASCII case and punctuation."""
    words = split_words(texts, _NORMALISATION_TABLE)
    encoded = words.values.dictionary_encode()
    stems = pc.binary_slice(encoded.dictionary, 0, _STEM_BYTES)
    hashes = np.stack([hash_words(encoded.dictionary), hash_words(stems)]) >> (
        64 - _HASH_BITS
    )
    terms = hashes.view(np.int64)[:, encoded.indices.to_numpy()]
    text_term_keys = sorted_distinct((terms | (words.owners << _HASH_BITS)).ravel())
    offsets = np.searchsorted(text_term_keys, np.arange(len(texts) + 1) << _HASH_BITS)
    return FeatureSets(text_term_keys % (1 << _HASH_BITS), offsets)


def _compute_penalties(examples: DataFrame) -> np.ndarray:
    """Compute each feature's regularisation penalty, which decreases as its G statistic rises."""
    penalties = np.full(1 << _HASH_BITS, _PENALTY, np.float32)
    toxic_rate = examples.selectExpr(
        "try_divide(sum(label * size), sum(size))"
    ).first()[0]
    if toxic_rate in (None, 0, 1):
        return penalties

    def g_contribution(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * ln(observed / expected)).otherwise(0)

    n, n_toxic = count("*"), F.sum("label")
    g_statistic = g_contribution(n_toxic, n * toxic_rate) + g_contribution(
        n - n_toxic, n * (1 - toxic_rate)
    )
    term_penalties = (
        examples.select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg((_PENALTY * n / (1 + g_statistic) ** 2).cast("float").alias("penalty"))
        .toArrow()
    )
    penalties[term_penalties["term"].to_numpy()] = term_penalties["penalty"].to_numpy()
    return penalties


def _sample_examples(
    examples: DataFrame, sample_terms: int
) -> tuple[FeatureSets, np.ndarray]:
    """Collect features and labels from as many hash buckets as fit within ``sample_terms``.

    Examples are ordered by a hash of their content.
    """
    sizes = (
        examples.groupBy("bucket")
        .agg(F.sum(col("size") + 1))
        .toArrow()
        .sort_by("bucket")
    )
    buckets, sizes = (values.to_numpy() for values in sizes.columns)
    last_bucket = int(buckets[np.cumsum(sizes) <= sample_terms].max(initial=-1))

    sample = examples.filter(col("bucket") <= last_bucket)
    sample = (
        sample.orderBy(xxhash64("bucket", "label", "terms")).drop("bucket").toArrow()
    )
    features = pc.list_flatten(sample["terms"]).to_numpy()
    offsets = lengths_to_offsets(sample["size"].to_numpy())
    return FeatureSets(features, offsets), sample["label"].to_numpy()
