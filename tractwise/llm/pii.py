"""PII detection and masking using anchor expansion.

A single Aho-Corasick scan locates anchors: at signs, plus signs, digits, URL schemes and keywords.
The parsers in ``pii_parsers`` run only at those positions.
"""

from collections import defaultdict

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tractwise.llm.pii_parsers import ANCHORS, KINDS, Span
from tractwise.llm.text import column, with_text_metrics

_SPANS_SCHEMA = (
    "pii_spans array<struct<kind: string, start: long, end: long, strict: boolean>>"
)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii_spans`` with the kind and code point offsets (end exclusive) of each PII match.

    Spans are sorted by start, then by kind in ``KINDS`` order; different kinds may overlap. A span
    is ``strict`` if it is an email address, IPv4 address, card or international phone number whose
    full greedy match is valid. Other spans depend on a contextual keyword or were extracted from a
    longer digit sequence. A null text has no spans.
    """
    automaton = build_anchor_automaton()

    def scan_batch(texts: list[bytes]) -> tuple:
        return ([find_spans(automaton, doc) for doc in texts],)

    return with_text_metrics(docs, text, scan_batch, _SPANS_SCHEMA)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each PII match with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping matches are merged into one placeholder. Other text and nulls are left unchanged.
    """
    automaton = build_anchor_automaton()

    def mask_batch(texts: list[bytes]) -> tuple:
        return ([_mask_spans(doc, find_spans(automaton, doc)) for doc in texts],)

    masked = with_text_metrics(docs, text, mask_batch, "__masked string")
    return masked.withColumn(text, coalesce("__masked", column(text))).drop("__masked")


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that yields the anchor string for each match."""
    automaton = ahocorasick.Automaton()
    for anchor in ANCHORS:
        automaton.add_word(anchor, anchor)
    automaton.make_automaton()
    return automaton


def find_spans(automaton: ahocorasick.Automaton, text: bytes) -> list[Span]:
    """Find the PII spans in a text in linear time: parsers skip input they have already consumed."""
    lowered = text.lower().decode(errors="replace")
    cursors, spans = defaultdict(int), []
    for last_index, anchor in automaton.iter(lowered):
        start = last_index + 1 - len(anchor)
        for parser in ANCHORS[anchor]:
            if start >= cursors[parser]:
                cursors[parser], matches = parser(
                    lowered, start, last_index + 1, cursors[parser]
                )
                spans += matches
    return sorted(
        set(spans), key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _mask_spans(text: bytes, spans: list[Span]) -> str | None:
    """Return the masked text, or None if there are no spans."""
    if not spans:
        return None
    original = text.decode(errors="replace")
    segments = []
    position = 0
    for span in spans:
        if span.start >= position:
            segments += [original[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join(segments) + original[position:]
