import random

import numpy as np
import pandas as pd
import pytest

from tests.comparing import records
from tests.llm.made_up import generate_text
from tractwise.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from tractwise.llm.queries import document_languages

SCHEMA = "text string, lang string"


def test_identifies_language_of_held_out_documents(spark, larger_dir):
    predictions_df = document_languages(spark, larger_dir).where("held_out").toPandas()
    labelled_df = predictions_df.merge(
        pd.read_parquet(f"{larger_dir}/documents.parquet")
    )
    assert (labelled_df.lang_pred == labelled_df.lang).mean() > 0.97
    assert labelled_df.score.between(0, 1).all()


def test_only_texts_without_letters_are_undetermined(spark, corpus_dir, documents):
    rows = document_languages(spark, corpus_dir).collect()
    assert len(rows) == len(documents)
    undetermined = {
        documents[row.doc_id]["text"] for row in rows if row[2:] == ("und", 0)
    }
    assert undetermined == {None, "", " \t\n", "!?", "12 34"}
    assert {row.lang_pred for row in rows} == {"en", "fr", "ru", "und"}


def test_more_than_eight_languages_use_multibyte_masks(frame):
    rng = random.Random(8)
    alphabets = {
        f"l{i:02}": [chr(0x4E00 + 200 * i + j) for j in range(5)] for i in range(11)
    }

    def make_docs():
        texts = ("".join(rng.choices(letters, k=300)) for letters in alphabets.values())
        return frame(SCHEMA, zip(texts, alphabets))

    filters = fit_language_filters(make_docs(), max_bytes=1 << 16)
    assert filters.masks.shape == (2, 1 << 15)
    assert all(
        r.lang == r.lang_pred
        for r in identify_languages(make_docs(), filters).collect()
    )
    with pytest.raises(ValueError, match="need more than"):
        fit_language_filters(make_docs(), max_bytes=100)


def test_scores_correct_for_saturated_filter_false_positives(frame):
    rng = random.Random(9)
    english = fit_language_filters(
        frame(SCHEMA, [(generate_text(rng, 2000), "en")]), max_bytes=1 << 16
    )
    noise = np.random.default_rng(9).random(english.masks.shape) < 0.85
    filters = LanguageFilters(
        ("en", "noise"), english.masks | noise.astype(np.uint8) << 1
    )
    assert filters.false_positive_rates()[1] == pytest.approx(0.85**2, abs=0.01)
    half_english = generate_text(rng, 300) + "".join(
        rng.choices("bcfjkmopquvxz", k=1800)
    )
    (row,) = identify_languages(
        frame("text string", [(half_english,)]), filters
    ).collect()
    assert (row.lang_pred, row.lang_score) == ("en", pytest.approx(0.5, abs=0.1))


def test_all_documents_are_undetermined_without_labelled_text(frame):
    docs = frame(SCHEMA, [("some words", None), (None, "en")])
    result_df = identify_languages(docs, fit_language_filters(docs))
    assert records(result_df.select("lang_pred", "lang_score")) == [("und", 0)] * 2
