import random
import re

import pytest

from tests.comparing import physical_plan
from tractwise.llm.decontamination import find_contamination


def test_span_offsets_index_original_text(frame):
    # Synthetic benchmark question and answer.
    items = frame(
        "item_id string, q string, a string", [("q1", "Où est le café?", "Rue 9, Nice")]
    )
    text = "😀 Voilà: Où  EST\nle café… non. Où est le café -- rue 9 (Nice), ok; rue 9 nice"
    docs = frame("text string, n_hit string", [(text, "clashes")])
    result_df = find_contamination(docs, items, item_texts=("q", "a"))
    (row,) = result_df.collect()
    passages = [text[span.start : span.end] for span in row.hit_spans]
    assert passages == ["Où est le café -- rue 9 (Nice", "rue 9 nice"]
    assert (row.n_hit, row.item_ids) == (10, ["q1"])
    assert "Exchange" not in physical_plan(result_df)
    assert physical_plan(result_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("automaton_bytes", [60, 1 << 20])
def test_overlapping_ngrams_match_brute_force(frame, automaton_bytes):
    rng = random.Random(3)

    def make_text(n: int) -> str:
        return "".join(
            rng.choice(["a", "B", "ab", "é"]) + rng.choice(" ,\n") for _ in range(n)
        )

    items = [
        (rng.choice([1, 2, 10, None]), make_text(n)) for n in (0, 2, 3, 4, 5, 8, 9, 12)
    ]
    texts = [make_text(rng.randrange(30)) for _ in range(150)] + [None, None]
    rows = find_contamination(
        frame("text string", zip(texts)).coalesce(1),
        frame("item_id int, text string", [*items, *items, (3, None)]),
        window_words=4,
        automaton_bytes=automaton_bytes,
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, hits, item_ids = (
            re.findall(r"\w+", (row.text or "").lower()),
            set(),
            set(),
        )
        for item_id, item_text in items:
            item_words = re.findall(r"\w+", item_text.lower())
            ngrams = [
                item_words[i : i + 4]
                for i in range(max(len(item_words) - 3, bool(item_words)))
            ]
            for start in range(len(words)):
                if words[start : start + min(4, len(item_words))] in ngrams:
                    hits |= set(range(start, start + min(4, len(item_words))))
                    item_ids |= {str(item_id)} - {"None"}
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hits),
            sorted(item_ids),
        )
        assert [span.first_word for span in row.hit_spans] == sorted(
            hits - {i + 1 for i in hits}
        )
