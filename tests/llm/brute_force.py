"""Brute-force reference implementations of the corpus operators."""

import re
from collections.abc import Iterable
from itertools import combinations


def tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    groups: dict[int, set[int]] = {}
    for a, b in edges:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def near_duplicate_rows(
    texts: dict[int, str | None], shingle_words: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    group_ids = components(
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    )
    return [
        (i, len(shingles[i]), group_ids.get(i, i), group_ids.get(i, i) == i)
        for i in shingles
    ]


def find_strict_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Find PII spans using one regular expression and one validator per PII type."""

    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return sum(product - 9 * (product > 9) for product in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 14 <= len(extract_digits(s)) <= 19 and passes_luhn(s),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 10 <= len(extract_digits(s)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
