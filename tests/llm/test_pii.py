"""All addresses, numbers and credentials in these tests are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import records
from tests.llm.brute_force import find_strict_pii_spans
from tractwise.llm.pii import build_anchor_automaton, find_spans, mask_personal_data
from tractwise.llm.queries import personal_data

AUTOMATON = build_anchor_automaton()
TEXT_FRAGMENTS = [
    *"@.+-( )_aZé😀\n0159",
    "255",
    "256",
    "1.2",
    "a@b.c",
    "4111111111111111",
    "+1 202 555 01",
]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_strict_spans_match_regex_reference(text):
    spans = find_spans(AUTOMATON, text.encode())
    assert [span[:3] for span in spans if span.strict] == find_strict_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("IBAN: GB82 WEST 1234 5698 7654 32 please", ["GB82 WEST 1234 5698 7654 32"]),
        ("iban GB83 WEST 1234 5698 7654 32", []),
        ("my SSN is 123-45-6789, not ssn 000-45-6789", ["123-45-6789"]),
        ("Account no. 12345678; accounts 12345678", ["12345678"]),
        ("Tel: (030) 555 0143 at the hotel 5550143", ["(030) 555 0143"]),
        (
            "see https://example.org/~ann. or https://example.org/news",
            ["https://example.org/~ann"],
        ),
        ('token = "0a1b2c3d4e5f" but password: forgotten', ["0a1b2c3d4e5f"]),
        (
            "4111111111111111 5500 0000 0000 0004",
            ["4111111111111111", "5500 0000 0000 0004"],
        ),
        ("+1 (202) 555-0143 192.0.2.100", ["+1 (202) 555-0143"]),
        ("In 2024, version 3.1.4 cost 1,299.00 @ noon.", []),
    ],
)
def test_context_keywords_and_adjacent_numbers_add_non_strict_spans(text, expected):
    non_strict_spans = [
        span for span in find_spans(AUTOMATON, text.encode()) if not span.strict
    ]
    assert [text[span.start : span.end] for span in non_strict_spans] == expected


@pytest.mark.parametrize("piece", ["9", "9.", "a@", "+1 ", "a", "http://", "token="])
def test_repeated_anchors_are_scanned_in_linear_time(piece):
    assert len(find_spans(AUTOMATON, piece.encode() * 100_000 + b"@")) in (0, 25_000)


def test_masking_merges_overlapping_spans_and_preserves_other_text(frame):
    texts = ["É Ann@Example.org, 1.2.3.4@example.org!", "Clean É", "", None]
    masked_df = mask_personal_data(frame("n int, text string", enumerate(texts)))
    assert records(masked_df) == list(enumerate(["É [EMAIL], [EMAIL]!", *texts[1:]]))


def test_query_returns_pii_counts_and_span_digest_per_document(
    spark, corpus_dir, documents
):
    rows = personal_data(spark, corpus_dir).collect()
    assert len(rows) == len(documents)
    assert sum(row.n_email + row.n_ip + row.n_card + row.n_phone for row in rows) == 3
    for row in rows:
        spans = find_strict_pii_spans(documents[row.doc_id]["text"] or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            sha256(serialized.encode()).hexdigest(),
        )
