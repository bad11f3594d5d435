import pickle

from hypothesis import given, settings
from hypothesis import strategies as st

from tractwise.llm.text import split_words
from tractwise.llm.window_matcher import WindowMatcher


def texts_strategy(alphabet: str, min_size: int = 0) -> st.SearchStrategy:
    """Return a strategy for short lists of texts in which each character represents a word."""
    return st.lists(st.text(alphabet, max_size=16), min_size=min_size, max_size=5)


def make_words(texts: list[str]):
    return split_words([" ".join(text).encode() for text in texts])


@settings(max_examples=400, deadline=None)
@given(
    texts_strategy("ab"),
    texts_strategy("abc", min_size=1),
    st.integers(1, 10),
    st.integers(0, 6),
)
def test_window_matches_equal_brute_force_search(items, texts, window_size, shift):
    texts = [
        *texts,
        *(item[shift : shift + window_size] for item in items),
        "".join(items),
    ]
    expected, offset = set(), 0
    for text in texts:
        for item_index, item in enumerate(items):
            length = min(window_size, len(item))
            for start in range(len(text) - length + 1) if item else ():
                if text[start : start + length] in item:
                    expected.add(
                        (offset + start, offset + start + length, str(item_index))
                    )
        offset += len(text)

    original = WindowMatcher(
        [str(i) for i in range(len(items))], make_words(items), window_size
    )
    matcher = pickle.loads(pickle.dumps(original))
    matches = matcher.find(make_words(texts))
    assert matches.ends.tolist() == sorted(matches.ends)
    assert expected == {
        (start, end, item_id)
        for start, end, window in zip(*matches)
        for item_id in matcher.item_ids(window[None])
    }
