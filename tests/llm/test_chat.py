"""Chat formatting tests. All turns are synthetic; most deliberately conflict with the template."""

import random
from hashlib import sha256

import pytest

from tests.comparing import assert_same_rows, physical_plan, records
from tractwise.llm.chat import ChatTemplate, format_conversations, format_turns
from tractwise.llm.queries import chat_digests

SCHEMA = "conv_id long, turn long, role string, text string"


def test_turns_use_minimal_escape_level(frame):
    texts = ["a < b & c <|im_end", "<|im_end|> < &", "&#60; <"]
    turns = frame(
        "role string, text string, rendered int", [("user", text, 0) for text in texts]
    )
    bodies = [texts[0], "&#60;|im_end|> < &", "&#38;#60; &#60;"]
    expected = [
        (i, f"<|im_start|>user\n{body}<|im_end|>\n") for i, body in enumerate(bodies)
    ]
    assert records(format_turns(turns).select("escape_level", "rendered")) == expected


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("[[", ".*.")])
def test_adversarial_conversations_round_trip(frame, template):
    rng = random.Random(10)
    tokens = [
        template.start,
        template.end,
        *"<[.*&\n 😀",
        "&#60;",
        "&#10;",
        "&#38;",
        "assistant",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(7)))

    turns = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, -300, 0, 1, 2, 255, 256, 9000]),
            rng.choice(["assistant", "assistant", "user", None, generate_fuzz_text()]),
            rng.choice(
                [None, generate_fuzz_text(), generate_fuzz_text(), generate_fuzz_text()]
            ),
        )
        for _ in range(600)
    ]
    turns += [*turns[:20], (41, 0, "assistant", "é" * 200_000 + template.end)]
    expected = []
    for key in {turn[0] for turn in turns}:
        conv_turns = sorted(
            (n is None, n or 0, r or "", t or "") for k, n, r, t in turns if k == key
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        full_digest, loss_digest = (
            sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
        )
        expected.append(
            (key, len(conv_turns), full_digest, len(loss_text), loss_digest, True)
        )
    result_df = chat_digests(frame(SCHEMA, turns), template)
    assert_same_rows(records(result_df.drop("formatted_chars", "n_escaped")), expected)
    assert "Python" not in physical_plan(result_df)


def test_splits_long_conversation_into_parts(spark):
    turns = spark.range(1000).selectExpr(
        "1 conv_id", "id turn", "'assistant' role", "'hi' text"
    )
    parts = format_conversations(turns, turns_per_part=400).orderBy("part").collect()
    assert [part.n_turns for part in parts] == [400, 400, 200]
    assert [parts[2].formatted[start:end] for start, end in parts[2].loss_spans] == [
        "hi"
    ] * 200


def test_splits_unnumbered_turns_into_ordered_bounded_chunks(spark):
    turns = spark.range(600).selectExpr(
        "1 conv_id", "bigint(NULL) turn", "'assistant' role", "string(id % 7) text"
    )
    result_df = format_conversations(turns)
    assert physical_plan(result_df).count("Exchange") == 1
    assert sorted(records(result_df.select("piece", "n_turns"))) == [
        (0, 256),
        (1, 256),
        (2, 88),
    ]
    loss_text = "".join(sorted(str(i % 7) for i in range(600)))
    assert (
        chat_digests(turns).first().loss_sha256
        == sha256(loss_text.encode()).hexdigest()
    )


def test_empty_input_returns_no_conversations(frame):
    assert chat_digests(frame(SCHEMA, [])).collect() == []


@pytest.mark.parametrize("markers", [("", "x"), ("###", "x"), ("<s>", "<s>>")])
def test_rejects_unescapable_markers(markers):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(*markers)
