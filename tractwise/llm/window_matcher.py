"""Find word windows (n-grams) from benchmark items in texts with an Aho-Corasick automaton.

Each item is split into blocks of half the window size, so every window contains a full block. The
automaton indexes only these blocks, which takes a tenth of the states that ten-word windows would.
Candidate windows around each matched block are then verified word by word.
"""

import math
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tractwise.llm.hashing import sorted_distinct
from tractwise.llm.text import Words

# Word IDs in the benchmark vocabulary start at 1.
_UNKNOWN, _PADDING = 0, -1


class Matches(NamedTuple):
    """Word ranges and window indices of the matches, sorted by end position."""

    firsts: np.ndarray
    ends: np.ndarray
    windows: np.ndarray


class WindowMatcher:
    """Indexes each item's windows of ``width`` words. A shorter item is one window and block."""

    def __init__(self, ids: list[str | None], items: Words, width: int) -> None:
        self._ids = ids
        self._vocabulary = items.values.unique()
        self._width, self._block = width, (width + 1) // 2
        word_ids = self._number(items)
        item_lengths = np.diff(items.offsets)[items.owners]
        positions = np.arange(len(item_lengths)) + items.owners
        offsets_in_item = np.arange(len(item_lengths)) - items.offsets[items.owners]

        window_lengths = np.minimum(item_lengths, width)
        valid = offsets_in_item + window_lengths <= item_lengths
        windows = self._cut(word_ids, positions[valid], window_lengths[valid])
        order = np.argsort(windows)
        self._windows = windows[order]
        self._owners = items.owners[valid][order].astype(np.int32)

        strides = np.where(item_lengths < width, item_lengths, self._block)
        block_mask = (offsets_in_item % strides == 0) & (
            offsets_in_item + strides <= item_lengths
        )
        encoded = self._spell(word_ids)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for start, stride in zip(
            positions[block_mask].tolist(), strides[block_mask].tolist()
        ):
            self._automaton.add_word(encoded[2 * start : 2 * (start + stride)], stride)
        self._automaton.make_automaton()

    def find(self, words: Words) -> Matches:
        """Find all window matches in a single scan. Matches never cross text boundaries."""
        word_ids = self._number(words)
        block_matches = (
            self._automaton.iter(self._spell(word_ids)) if len(self._windows) else ()
        )
        last_symbol_indices, lengths = np.fromiter(
            block_matches, np.dtype((np.int64, 2))
        ).T
        starts = last_symbol_indices // 2 + 1 - lengths

        nearby = starts[lengths == self._block, None] - np.arange(
            self._width - self._block + 1
        )
        nearby = sorted_distinct(nearby[nearby >= 0])
        starts = np.r_[starts, nearby]
        lengths = np.r_[lengths, np.full(len(nearby), self._width)]
        candidates = self._cut(word_ids, starts, lengths)
        window_indices = np.searchsorted(self._windows, candidates)
        matched = np.flatnonzero(
            self._windows.take(window_indices, mode="clip") == candidates
        )
        matched = matched[np.argsort((starts + lengths)[matched])]

        separator_positions = words.offsets[1:] + np.arange(len(words.offsets) - 1)
        match_starts = starts[matched] - np.searchsorted(
            separator_positions, starts[matched]
        )
        return Matches(
            match_starts, match_starts + lengths[matched], window_indices[matched]
        )

    def item_ids(self, window_indices: np.ndarray) -> list[str]:
        """Return the sorted, distinct IDs of the items that contain any of the given windows."""
        starts = sorted_distinct(window_indices)
        ends = np.searchsorted(self._windows, self._windows[starts], "right")
        item_indices = np.concatenate(
            [self._owners[start:end] for start, end in zip(starts, ends)]
        )
        return sorted(
            {self._ids[index] for index in sorted_distinct(item_indices)} - {None}
        )

    def _number(self, words: Words) -> np.ndarray:
        """Map words to IDs, adding ``_UNKNOWN`` after each text and a window of it at the end."""
        codes = (
            pc.index_in(words.values, self._vocabulary)
            .fill_null(_UNKNOWN - 1)
            .to_numpy()
            + 1
        )
        word_ids = np.full(
            len(codes) + len(words.offsets) + self._width, _UNKNOWN, np.int32
        )
        word_ids[np.arange(len(codes)) + words.owners] = codes
        return word_ids

    def _spell(self, word_ids: np.ndarray) -> str:
        """Encode each word ID as two symbols to keep the automaton's branching factor low.

        The two symbols come from disjoint ranges, so matches always align with word boundaries.
        """
        base = math.isqrt(len(self._vocabulary)) + 1
        high, low = np.divmod(word_ids, base)
        symbols = np.column_stack([high, base + low]) + 1
        return symbols.astype("<u4").tobytes().decode("utf-32-le")

    def _cut(
        self, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Extract word ranges as padded, fixed-width byte strings for sorting and searching."""
        windows = sliding_window_view(word_ids, self._width)[starts]
        windows[np.arange(self._width) >= lengths[:, None]] = _PADDING
        return windows.ravel().view(f"S{self._width * windows.itemsize}")
