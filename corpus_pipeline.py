"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns, including extras. Empty input gives empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tractwise.cli import main
from tractwise.llm.decontamination import find_contamination
from tractwise.llm.language_id import (
    UNDETERMINED,
    fit_language_filters,
    identify_languages,
)
from tractwise.llm.minhash import deduplicate_by_group, near_duplicates
from tractwise.llm.mixing import cyclic_weights, mix_sources, repeat_copies
from tractwise.llm.pii import mask_personal_data
from tractwise.llm.queries import SOURCE_WEIGHTS
from tractwise.llm.text import word_count
from tractwise.sources.storage import Folder, read_table

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on all labelled documents and drop documents that match no language.

    Null texts and texts without letters are always dropped; with no labels, nothing else is.
    Classification uses only the text, so a document with a null or incorrect ``lang`` can be kept.
    """
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    classified_df = identify_languages(_pack_rows(docs), filters)
    is_known = (col("lang_pred") != UNDETERMINED) & (
        col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    return classified_df.filter(is_known).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% or higher five-word shingle similarity, keeping each group's smallest id.

    Duplicate rows collapse to one. Documents with no words or a null id are not grouped.
    """
    return deduplicate_by_group(
        docs, near_duplicates(docs, shingle_words=5, percent=80)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark word 10-gram or an entire shorter benchmark item."""
    flagged_df = find_contamination(
        _pack_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changed."""
    masked_df = mask_personal_data(_pack_rows(docs))
    text_changed = col("text") != col("document.text")
    n_chars = when(text_changed, length("text")).otherwise(col("document.n_chars"))
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return masked_df.select(document.alias("document")).select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic 5:2:1 weights to the input word count, using at most 3 epochs.

    Emits one row per document and sampled ``epoch``. A null source is treated as its own source.
    """
    sized_df = _pack_rows(docs).select(
        "document",
        "document.doc_id",
        "document.source",
        word_count("text").alias("size"),
    )
    mixed_df = repeat_copies(
        mix_sources(sized_df, cyclic_weights(docs, SOURCE_WEIGHTS))
    )
    document = col("document").withField("epoch", col("epoch"))
    return mixed_df.select(document.alias("document")).select("document.*")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a table under ``output_dir`` for the next."""
    folder = Folder.for_output(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = folder.write(name, stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct alongside ``text`` to avoid collisions with added columns."""
    return docs.select(struct("*").alias("document"), "text")


if __name__ == "__main__":
    main(modules=[sys.modules[__name__]])
