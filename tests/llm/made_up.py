"""Small corpus tables covering edge cases. All texts, addresses and numbers are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = {
    "en": ["th", "er", "ing", "an", "wh", "sh", "ed", "ly"],
    "fr": ["eau", "é", "que", "oi", "ç", "aux", "è", "le"],
    "ru": ["пр", "ов", "ск", "ий", "на", "ть", "же", "ы"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!?",
    "12 34",
    "a",
    "A",
    "É",
    "a\x00b",
    "😀   x",
    "same " * 3000,
]


def generate_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    syllables = _SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1) + "ly"
    return " ".join(words)


def write_edge_case_corpus(output_dir: Path) -> None:
    rng = random.Random(5)
    np_rng = np.random.default_rng(5)
    items = [
        generate_text(rng, 25),
        generate_text(rng, 10),
        "What is 2+2?",
        "",
        None,
        "?!",
    ]
    texts = [
        (generate_text(rng, rng.randint(20, 90), lang), lang)
        for lang in [*_SYLLABLES] * 30
    ]
    base_text = texts[0][0]
    injected_texts = [
        base_text,
        base_text.upper(),
        base_text + " ther",
        f"{generate_text(rng, 9)}, {items[0].title()}! {generate_text(rng, 5)}",
        f"{items[1]}\nwhat is 2 + 2",
        f"{generate_text(rng, 30)} ann.lee@example.org, 192.0.2.17 or +1 (202) 555-0143",
        generate_text(rng, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    texts += [(text, rng.choice(["en", None])) for text in injected_texts]
    ids = rng.sample(range(-20, 900), len(texts))
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": language,
            "source": rng.choice(["web", "web", "Zine", "é", "", None]),
            "n_chars": text and len(text) or None,
            "score": "clashes",
            "held_out": 7,
        }
        for doc_id, (text, language) in zip(ids, texts, strict=True)
    ]

    centroid = np_rng.normal(size=8)
    vectors = [(centroid + np_rng.normal(size=8) * 0.15).tolist() for _ in range(60)]
    vectors += [
        vectors[0],
        vectors[0],
        None,
        [],
        [0.0] * 8,
        [1.0, None],
        [1.0, 2.0],
        [2.0, 4.0],
    ]
    vectors += [[float("nan")] * 8, [float("inf"), *vectors[0][1:]]]
    pages = [
        "é" * 500,
        "x" * 999,
        generate_text(rng, 9000),
        None,
        "",
        "\r\n\r\nWARC/1.1\r\n0\r\n\x00",
    ] * 3
    urls = ["https://example.org/é x", None, "a\r\nWARC-Type: forged"]

    tables = {
        "documents": documents,
        "benchmark": [
            {"item_id": i, "text": text} for i, text in enumerate([*items, items[0]], 8)
        ],
        "labels": [
            {"doc_id": i, "toxic": rng.choice([0, 0, 1, None])}
            for i in [*ids[::2], 5000]
        ],
        "embeddings": [
            {
                "vec_id": 50 - i,
                "embedding": vector,
                "label": rng.choice([1, 1, 1, 1, 2, None]),
            }
            for i, vector in enumerate(vectors)
        ],
        "pages": [
            {"page_id": 9 - i, "url": rng.choice(urls), "html": html}
            for i, html in enumerate(pages)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
