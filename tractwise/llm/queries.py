"""Queries that apply each corpus operator to a directory of tables, one result row per input row.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding, label) and
``conversations`` (conv_id, turn, role, text). Large output values are replaced by hash digests, so
that two runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tractwise.llm.chat import (
    DEFAULT_CHAT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
)
from tractwise.llm.context_mixing import fit_context_model, score_texts
from tractwise.llm.decontamination import find_contamination
from tractwise.llm.language_id import fit_language_filters, identify_languages
from tractwise.llm.minhash import near_duplicates
from tractwise.llm.mixing import cyclic_weights, mix_sources
from tractwise.llm.pii import find_personal_data
from tractwise.llm.pii_parsers import STRICT_KINDS
from tractwise.llm.projection_forest import near_duplicate_vectors
from tractwise.llm.scratch import materialise_result
from tractwise.llm.text import word_count
from tractwise.llm.toxicity import fit_toxicity, score_toxicity
from tractwise.llm.unigrams import fit_unigrams, score_unigrams
from tractwise.llm.warc import read_warc, with_originals
from tractwise.llm.warc_writer import PAGE_ID_FIELD, write_warc
from tractwise.sources.storage import Folder, read_table

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages as WARC under ``output``, read them back, and summarise each full payload."""
    archive_path = Folder.for_output(spark, output).path("archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_path)
    records = read_warc(spark, archive_path).select(
        col("fields")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
        "status",
    )
    return with_originals(
        materialise_result(records), ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "status",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark 10-grams, and the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose two-word shingles have a Jaccard similarity of at least 80%."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2, percent=80
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strict PII matches, plus all matched spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_strict_spans(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span.kind == kind)).cast("long")

    strict_spans = F.filter("pii_spans", lambda span: span.strict)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_strict_spans(kind).alias(f"n_{kind}") for kind in STRICT_KINDS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context-mixing and unigram models trained on an 80% split."""
    docs = _documents_with_holdout(spark, data_dir, folds=5, held_out=1)
    docs = docs.select("doc_id", "held_out", "text")
    train_df = docs.filter("NOT held_out")
    unigram_model = fit_unigrams(train_df)
    scored_df = score_texts(docs, fit_context_model(train_df), key="doc_id")
    return score_unigrams(scored_df, unigram_model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = materialise_result(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed_df = mix_sources(
        sizes_df, cyclic_weights(sizes_df, SOURCE_WEIGHTS), share=1.0, max_repeats=3
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split."""
    docs = _documents_with_holdout(spark, data_dir, folds=4, held_out=2)
    predictions = identify_languages(
        docs, fit_language_filters(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def chat_digests(
    turns: DataFrame, template: ChatTemplate = DEFAULT_CHAT_TEMPLATE
) -> DataFrame:
    """Format conversations, then hash the re-parsed turns and the text under the loss mask."""
    formatted = col("formatted")
    parsed_turns = template.parse(formatted)
    turn_texts = transform(
        parsed_turns, lambda turn: concat_ws("\n", turn.role, turn.content, lit(""))
    )
    part = struct(
        "part",
        "piece",
        array_join(turn_texts, "").alias("turns"),
        array_join(
            extract_loss_texts(formatted, col("loss_spans"), template), ""
        ).alias("loss"),
    )
    conversations = format_conversations(turns, template).groupBy("conv_id")
    conversations = conversations.agg(
        sort_array(collect_list(part)).alias("parts"),
        F.sum(size(parsed_turns)).alias("n_turns"),
        F.sum(length(formatted)).alias("formatted_chars"),
        F.sum("n_escaped").alias("n_escaped"),
        bool_and("round_trip").alias("round_trip"),
    )
    loss_text = array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
        "round_trip",
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of a 75% split."""
    docs = _documents_with_holdout(spark, data_dir, folds=4, held_out=2)
    model = fit_toxicity(
        docs.filter("NOT held_out"), read_table(spark, data_dir, "labels")
    )
    score = col("toxicity")
    predicted = (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", score.alias("score"), predicted
    )


def _documents_with_holdout(
    spark: SparkSession, data_dir: str, folds: int, held_out: int
) -> DataFrame:
    fold = crc32(col("doc_id").cast("string")) % folds
    docs = read_table(spark, data_dir, "documents")
    return docs.withColumn("held_out", fold.eqNullSafe(held_out))
