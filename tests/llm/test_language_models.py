import math
import random
import string
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, records
from tests.llm.brute_force import tokenize
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tractwise.llm import bit_mixer, bit_predictors, context_mixing
from tractwise.llm.bit_mixer import BLOCK_DIGITS, code_lengths
from tractwise.llm.bit_predictors import GATE_POSITIONS, ByteStream, context_rows
from tractwise.llm.context_mixing import fit_context_model, score_texts
from tractwise.llm.context_table import LOG_ODDS_UNIT, ContextTable
from tractwise.llm.queries import language_model_scores
from tractwise.llm.unigrams import fit_unigrams, score_unigrams
from tractwise.session import session_settings

RNG = random.Random(6)
TRAINING_TEXTS = [generate_text(RNG, 200) for _ in range(100)]


def build_context_table(texts: list[str]) -> ContextTable:
    tallies = ByteStream([text.encode() for text in texts]).tallies()
    counts = [tally.by_context(predictor) for predictor, tally in enumerate(tallies)]
    return ContextTable(*context_rows(*np.hstack(counts))[:2])


@pytest.fixture(scope="module")
def tables() -> ContextTable:
    return build_context_table(TRAINING_TEXTS)


def bits_per_byte(texts: list[str], context_table: ContextTable) -> np.ndarray:
    stream = ByteStream([text.encode() for text in texts])
    return code_lengths(stream, context_table) / stream.lengths


def expected_unigram_metrics(
    text: str | None, train_texts: list[str | None]
) -> tuple[int, int, float]:
    counts = Counter(token for doc in train_texts for token in [*tokenize(doc), "end"])
    tokens = [*tokenize(text), "end"]
    total = counts.total() + 0.5 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), score


def test_mixer_matches_causal_bitwise_reference(tables):
    text = generate_text(RNG, 60) + " " + generate_text(RNG, 60, "fr")
    stream = ByteStream([text.encode()])
    encoded = text.encode() + b"\xff"
    expected_bits = 0.0
    for digit_index, positions in zip(GATE_POSITIONS, stream.by_gate()):
        next_weights = np.tile(bit_mixer._INITIAL_WEIGHTS, (4, 1))
        next_slopes = np.zeros(2)
        for step, signed_logits in enumerate(
            stream.predictions(tables, positions, digit_index)
        ):
            if step % BLOCK_DIGITS == 0 or step in (1, 2, 4, 8, 16, 32, 64):
                weights = next_weights.copy()
                slopes = next_slopes.copy()
            digit = bit_predictors.COUNTERS[digit_index, encoded[positions[step]]] % 16
            for index, bit in enumerate(map(int, f"{digit:04b}")):
                logits = signed_logits[index::4] * LOG_ODDS_UNIT * (2 * bit - 1)
                mixed_logit = weights[index] @ logits
                clipped_logits = np.clip(mixed_logit, [-1, -3], [1, 3])
                prob_one = 1 / (1 + math.exp(-mixed_logit - slopes @ clipped_logits))
                expected_bits -= math.log2(prob_one if bit else 1 - prob_one)
                next_weights[index] += bit_mixer._MIXER_RATE * (bit - prob_one) * logits
                next_slopes += bit_mixer._MAP_RATE * (bit - prob_one) * clipped_logits
    assert code_lengths(stream, tables) == pytest.approx([expected_bits], rel=1e-3)


def test_code_lengths_satisfy_kraft_inequality():
    table = build_context_table(["", "a", "ab", "é", "~"] * 100)
    symbols = [bytes([value]) for value in b"abcexyz~!\xc3\xa9\x80"]
    texts = [
        b"",
        *symbols,
        *(first + second for first in symbols for second in symbols),
    ]
    bits = code_lengths(ByteStream(texts), table)
    assert 0.9 < np.sum(2**-bits) <= 1


def test_unseen_text_compresses_better_than_shuffled_or_foreign_text(tables):
    unseen = generate_text(RNG, 300)
    texts = [
        unseen,
        "".join(RNG.sample(unseen, len(unseen))),
        generate_text(RNG, 300, "ru"),
    ]
    unseen_bpb, shuffled_bpb, foreign_bpb = bits_per_byte(texts, tables)
    assert unseen_bpb < 2 < 4 < min(shuffled_bpb, foreign_bpb)
    assert bits_per_byte([unseen.upper() + "\n"], tables) == pytest.approx([unseen_bpb])


def test_empty_context_table_predicts_uniform_bits(tables):
    stream = ByteStream([b"", b"e", b"z", b"~" * 500])
    bits = code_lengths(stream, ContextTable(tables.keys[:0], tables.odds[:0]))
    assert bits == pytest.approx([12, 16, 20, 6012], abs=0.01)


def test_online_learning_improves_compression_of_out_of_distribution_text(
    tables, monkeypatch
):
    texts = ["".join(RNG.choices("theringa", k=5000))]
    adaptive_bpb = bits_per_byte(texts, tables)
    monkeypatch.setattr(bit_mixer, "_MIXER_RATE", 0)
    monkeypatch.setattr(bit_mixer, "_MAP_RATE", 0)
    assert adaptive_bpb < 0.95 * bits_per_byte(texts, tables)


@pytest.mark.parametrize("rate", ["_MIXER_RATE", "_MAP_RATE"])
def test_mixer_and_probability_map_adapt_on_short_text(tables, monkeypatch, rate):
    texts = ["tnt " * 10]
    adaptive_bpb = bits_per_byte(texts, tables)
    monkeypatch.setattr(bit_mixer, rate, 0)
    assert adaptive_bpb < bits_per_byte(texts, tables)


def test_context_table_is_independent_of_partitioning_and_batch_size(frame, tables):
    docs = frame("text string", zip(TRAINING_TEXTS)).repartition(4)
    with session_settings(
        docs.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        rows = fit_context_model(docs).contexts.orderBy("context").collect()
    assert [row.context for row in rows] == tables.keys[:-1].tolist()
    assert b"".join(row.odds for row in rows) == tables.odds[:-1].tobytes()


def test_flushing_counts_early_does_not_change_context_table(tables, monkeypatch):
    monkeypatch.setattr(context_mixing, "_PENDING_WINDOWS", 500)
    batches = context_mixing._count_contexts(
        pa.record_batch({"text": [t.encode()]}) for t in TRAINING_TEXTS
    )
    keys, odds, _ = context_rows(*map(np.array, pa.Table.from_batches(batches).columns))
    assert np.array_equal(keys, tables.keys[:-1]) and np.array_equal(
        odds, tables.odds[:-1]
    )


def test_log_odds_match_exact_counts_at_high_context_cardinality():
    # Use synthetic words of random letters so that most contexts are rare.
    rng = random.Random(7)
    words = ["".join(rng.choices("etaoinshrdlu", k=8)) for _ in range(70_020)]
    train_text = " ".join(words[:70_000])
    text = " ".join(words[-40:])

    def iter_events(text: str) -> Iterator[tuple[int, str, int]]:
        padded = " " * 7 + text
        for start, letter in enumerate(text):
            history = padded[start : start + 7]
            digit = " etaoinshrdlu".index(letter)
            word = history[max(history.rfind(" "), 0) :]
            for predictor, context in enumerate(
                [history[-2:], history[-3:], history[-4:], word]
            ):
                yield predictor, context, digit

    # The final contexts are followed by the end-of-text marker, whose first digit is 15.
    counts = Counter(iter_events(train_text))
    counts.update(
        (*event[:2], 15) for event in list(iter_events(train_text[-9:] + " "))[-4:]
    )
    assert (
        len({context for predictor, context, _ in counts if predictor == 3}) > 1 << 17
    )
    expected = []
    for predictor, context, digit in iter_events(text):
        for shift in (3, 2, 1, 0):
            n_same, n_flipped = (
                sum(
                    counts[predictor, context, d]
                    for d in range(16)
                    if d >> shift == prefix
                )
                for prefix in (digit >> shift, digit >> shift ^ 1)
            )
            expected.append(
                round(math.log((n_same + 0.2) / (n_flipped + 0.2)) / LOG_ODDS_UNIT)
            )
    actual = ByteStream([text.encode()]).predictions(
        build_context_table([train_text]), np.arange(len(text)), 0
    )
    assert actual.ravel().tolist() == expected


def test_training_text_with_disjoint_contexts_does_not_change_score(frame):
    # Synthetic noise. The corpora have the same prefix and share no other context with the scored text.
    rng = random.Random(8)
    noise = "".join(rng.choices(string.ascii_lowercase, k=150_000))
    docs = frame("text string", [("".join(rng.choices(string.digits, k=500)),)])
    small_corpus_score, large_corpus_score = (
        score_texts(docs, fit_context_model(frame("text string", [(train_text,)])))
        .first()
        .score
        for train_text in (noise[:5], noise)
    )
    assert large_corpus_score == small_corpus_score


@pytest.mark.parametrize(("frequent_contexts", "key"), [(0, None), (300, "doc_id")])
def test_join_scores_rare_contexts_exactly(frame, frequent_contexts, key):
    rng = random.Random(9)
    train_texts = [
        *TRAINING_TEXTS[:10],
        generate_text(rng, 50, "ru"),
        generate_text(rng, 50, "fr"),
    ]
    texts = [
        *train_texts[8:],
        train_texts[8],
        generate_text(rng, 80),
        generate_text(rng, 80, "ru"),
        *EDGE_CASE_TEXTS,
    ]
    docs = frame("doc_id long, text string", enumerate(texts))
    model = fit_context_model(frame("text string", zip(train_texts)))
    scored_df = score_texts(docs, model, key=key, frequent_contexts=frequent_contexts)
    assert scored_df.columns == [*docs.columns, "n_bytes", "bits_per_byte", "score"]
    expected = bits_per_byte(
        [text or "" for text in texts], build_context_table(train_texts)
    )
    assert [row.bits_per_byte for row in sorted(scored_df.collect())] == pytest.approx(
        expected
    )


@pytest.mark.usefixtures("nothing_broadcast")
@pytest.mark.parametrize(
    "training", [[], [*TRAINING_TEXTS[:5], None, "A " + "long" * 20]]
)
def test_join_scores_rare_tokens_exactly(frame, training):
    texts = [*TRAINING_TEXTS[3:8], *EDGE_CASE_TEXTS, "long" * 20, "long" * 20]
    model = fit_unigrams(frame("text string", zip(training)))
    scored_df = score_unigrams(
        frame("text string", zip(texts)), model, frequent_tokens=10
    )
    assert_same_rows(
        records(scored_df), [expected_unigram_metrics(text, training) for text in texts]
    )


def test_query_trains_on_80_percent_split(spark, corpus_dir, documents):
    held_out_ids = {
        doc_id for doc_id in documents if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_texts = [
        row["text"] for doc_id, row in documents.items() if doc_id not in held_out_ids
    ]
    rows = language_model_scores(spark, corpus_dir).collect()
    assert len(rows) == len(documents)
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {
        sum(len(tokenize(t)) + 1 for t in train_texts)
    }
    for row in rows:
        expected = expected_unigram_metrics(documents[row.doc_id]["text"], train_texts)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
        assert -math.inf < row.score < 0
