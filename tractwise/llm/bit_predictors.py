"""Bit predictors based on per-context counts.

Bytes are encoded as 4-bit digits (nibbles): one for the most frequent letters, two or three for all
other bytes. Each context has 16 counters, one per value of the next digit. These give the odds of
each bit conditional on the preceding bits, so most bytes need one lookup per predictor, not eight.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tractwise.llm.context_table import DIGIT_BITS, ContextTable, log_odds
from tractwise.llm.text import SPACE, WHITESPACE_NORMALISATION_TABLE, lengths_to_offsets

# The contexts are the previous 2, 3 and 4 bytes, and the current word prefix (up to 7 bytes).
_ORDERS = (2, 3, 4, 7)
NUM_PREDICTORS = len(_ORDERS)

# The digit index within a byte that each mixer gate handles. First digits are split across four
# gates by their byte's position in the word: first, second, third or later.
GATE_POSITIONS = (0, 0, 0, 0, 1, 2)

# Bytes of Latin-script text in descending frequency order; the last four are UTF-8 lead bytes.
_ONE_DIGIT_BYTES = b" etaoinshrdlu"
_TWO_DIGIT_BYTES = b"cmwfgypb,.vk'\"-x01j2qz:()/!?\xc3\xd0\xd1\xe2"

_END_MARKER = b"\xff"
_HISTORY_BYTES = 7

# Digits looked up per batch, sized to keep the arrays in the CPU cache.
_DIGITS_PER_BATCH = 1 << 14

# A window packs a byte (in the high bits) with the previous seven. These masks extract contexts.
_CONTEXT_MASKS = np.array(
    [[256**7 - 256 ** (7 - order)] for order in _ORDERS], np.uint64
)

# Key layout, from low to high: 56 bits for the full context, 5 bits for the current byte's
# preceding digits, then the predictor index. Keys are collision-free.
_PREDICTOR_TAGS = np.arange(NUM_PREDICTORS, dtype=np.uint64)[:, None] << 61


def _build_encoding_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's encoded length in digits and its counter index for each digit.

    The counter index is ``16 * prefix_id + digit``, where ``prefix_id`` identifies the preceding
    digits. A first digit of 13 or 14 is followed by one more digit, and 15 by the byte's nibbles.
    """
    byte_values = np.arange(256)
    counters = np.stack([np.full(256, 15), 48 + byte_values // 16, 64 + byte_values])
    lengths = np.full(256, 3, np.uint8)
    for rank, byte in enumerate(_TWO_DIGIT_BYTES):
        lengths[byte], counters[:2, byte] = 2, (13 + rank // 16, 16 + rank)
    for rank, byte in enumerate(_ONE_DIGIT_BYTES):
        lengths[byte], counters[0, byte] = 1, rank
    return lengths, counters


_LENGTHS, COUNTERS = _build_encoding_tables()


class WindowCounts(NamedTuple):
    """Occurrence counts of byte windows, truncated to one predictor's context."""

    windows: np.ndarray
    n: np.ndarray

    def by_context(self, predictor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's context key, next byte and count."""
        contexts = self.windows & _CONTEXT_MASKS[predictor] | _PREDICTOR_TAGS[predictor]
        return contexts.view(np.int64), (self.windows >> 56).astype(np.int16), self.n


def merge_window_counts(partial_counts: list[WindowCounts]) -> WindowCounts:
    """Merge partial counts by summing them for each distinct window."""
    windows, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(windows, kind="stable")
    windows, counts = windows[order], counts[order]
    is_group_start = np.ones(len(windows), bool)
    is_group_start[1:] = windows[1:] != windows[:-1]
    group_starts = np.flatnonzero(is_group_start)
    return WindowCounts(windows[group_starts], np.add.reduceat(counts, group_starts))


def context_rows(
    contexts: np.ndarray, next_bytes: np.ndarray, byte_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build table rows (key, log odds, total) from the complete next-byte counts per context."""
    digit_indices, byte_indices = np.nonzero(
        _LENGTHS[next_bytes] > np.arange(len(COUNTERS))[:, None]
    )
    counters = COUNTERS[digit_indices, next_bytes[byte_indices]]
    keys, row_indices = np.unique(
        contexts[byte_indices] | counters >> DIGIT_BITS << 56, return_inverse=True
    )
    counts = np.zeros((len(keys), 16), np.int64)
    np.add.at(
        counts.reshape(-1), row_indices * 16 + counters % 16, byte_counts[byte_indices]
    )
    return keys, log_odds(counts), counts.sum(axis=1)


class ByteStream:
    """Concatenated normalised texts, padded so that no context spans two texts."""

    def __init__(self, texts: list[bytes]) -> None:
        normalised = [_normalise_text(text) + _END_MARKER for text in texts]
        self.lengths = np.array([len(text_bytes) for text_bytes in normalised])
        self.offsets = lengths_to_offsets(self.lengths + _HISTORY_BYTES)
        data = (b" " * _HISTORY_BYTES).join([b"", *normalised, b""])

        size = self.offsets[-1]
        is_word_byte = np.frombuffer(data, np.uint8) != SPACE
        self._windows = np.ndarray(size, "<u8", data, strides=(1,))
        self._word_bytes = np.zeros(size, np.uint8)
        in_same_word = np.ones(size, bool)
        for lag in range(1, _HISTORY_BYTES):
            in_same_word &= is_word_byte[_HISTORY_BYTES - lag : -lag]
            self._word_bytes += in_same_word
        self._digits = np.frombuffer(data.translate(_LENGTHS), np.uint8)[
            _HISTORY_BYTES:
        ].copy()
        self._digits[self.offsets[1:, None] - np.arange(1, _HISTORY_BYTES + 1)] = 0

    def by_gate(self) -> list[np.ndarray]:
        """Return, for each gate, the positions of the bytes with a digit routed to it."""
        word_offsets = np.where(self._digits > 0, np.minimum(self._word_bytes, 3), 4)
        gate_masks = [word_offsets == n for n in range(4)] + [
            self._digits > digit_index for digit_index in (1, 2)
        ]
        return list(map(np.flatnonzero, gate_masks))

    def tallies(self) -> list[WindowCounts]:
        """Count (context, next byte) occurrences for each predictor."""
        is_text = self._digits > 0
        windows = self._windows[is_text]
        max_order_counts, word_counts = (
            WindowCounts(
                *np.unique(
                    _truncate_windows(windows, context_length), return_counts=True
                )
            )
            for context_length in (_ORDERS[-2], self._word_bytes[is_text] + 1)
        )
        lower_order_counts = (
            WindowCounts(
                _truncate_windows(max_order_counts.windows, order), max_order_counts.n
            )
            for order in _ORDERS[:-2]
        )
        return [
            *(merge_window_counts([counts]) for counts in lower_order_counts),
            max_order_counts,
            word_counts,
        ]

    def rare_contexts(
        self, frequent_table: ContextTable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text counts of distinct keys not in ``frequent_table``, and the keys by text.

        The table must contain every row above a count threshold. A context occurs at least as
        often as any longer context ending with it, so if the longest are frequent, all of them are.
        """
        pair_chunks = []
        for digit_index in range(len(COUNTERS)):
            positions = np.flatnonzero(self._digits > digit_index)
            is_rare = np.empty(len(positions), bool)
            for batch in _batch_slices(len(positions)):
                keys, _ = self._keys(positions[batch], digit_index, slice(-2, None))
                is_rare[batch] = frequent_table.lacks(keys).any(axis=0)
            positions = positions[is_rare]
            keys, _ = self._keys(positions, digit_index)
            is_missing = frequent_table.lacks(keys)
            text_indices = np.searchsorted(self.offsets, positions, side="right") - 1
            pair_chunks.append(
                np.stack([keys[is_missing], text_indices[is_missing.nonzero()[1]]])
            )
        pairs = np.hstack(pair_chunks)
        pairs = pairs[:, np.lexsort(pairs)]
        keys, text_indices = pairs[:, np.diff(pairs, prepend=-1).any(axis=0)]
        return np.bincount(text_indices, minlength=len(self.lengths)), keys

    def predictions(
        self,
        table: ContextTable,
        positions: np.ndarray,
        digit_index: int,
        fallback_table: ContextTable | None = None,
    ) -> np.ndarray:
        """Return the log odds of the true bits of the selected digits, by predictor and bit."""
        cells = np.empty((len(positions), NUM_PREDICTORS), np.uint32)
        for batch in _batch_slices(len(positions)):
            cells[batch] = table.cells(
                *self._keys(positions[batch], digit_index), fallback_table
            ).T
        return cells.view(np.int8)

    def _keys(
        self, positions: np.ndarray, digit_index: int, predictors: slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lookup keys and digit values. ``predictors`` must end with the last predictor."""
        windows = self._windows[positions]
        counters = COUNTERS[digit_index].take((windows >> 56).view(np.int64))
        keys = windows & _CONTEXT_MASKS[predictors]
        keys[-1] = _truncate_windows(keys[-1], self._word_bytes.take(positions) + 1)
        keys |= _PREDICTOR_TAGS[predictors]
        keys = keys.view(np.int64)
        if digit_index:
            keys |= counters >> DIGIT_BITS << 56
        return keys, counters & 15


def _batch_slices(n_digits: int) -> Iterator[slice]:
    return (
        slice(start, start + _DIGITS_PER_BATCH)
        for start in range(0, n_digits, _DIGITS_PER_BATCH)
    )


def _truncate_windows(
    windows: np.ndarray, context_length: np.ndarray | int
) -> np.ndarray:
    """Zero out each window's history beyond the most recent ``context_length`` bytes."""
    unused_bits = 8 * (_HISTORY_BYTES - context_length)
    return windows >> unused_bits << unused_bits


def _normalise_text(text: bytes) -> bytes:
    normalised = text.translate(WHITESPACE_NORMALISATION_TABLE).strip()
    return b" ".join(normalised.split()) if b"  " in normalised else normalised
