"""An exact-match hash table mapping each context to the log odds of the next digit (nibble).

A digit's four bits form a path through a binary tree. Each row stores one signed byte for each of
the tree's 15 internal nodes: the log odds of a zero bit at that node.
"""

import numpy as np

from tractwise.llm.hashing import hash_multipliers

DIGIT_BITS = 4
NODES_PER_CONTEXT = 15

# Quantisation step for storing log odds in one signed byte.
LOG_ODDS_UNIT = 0.1

_PRIOR_COUNT = 0.2

# Up to this many leading rows are also precomputed per digit, so reading them takes one lookup.
_MAX_EXPANDED_ROWS = 1 << 17

_MULTIPLIER = hash_multipliers(1)[0]
_EMPTY_KEY = -1

# Indexed by digit and bit position: the bit's tree node and its sign (1 for a zero, -1 for a one).
_DIGITS, _BITS = np.ogrid[:16, :DIGIT_BITS]
_PATHS = (1 << _BITS) - 1 + (_DIGITS >> DIGIT_BITS - _BITS)
_SIGNS = (1 - 2 * (_DIGITS >> DIGIT_BITS - 1 - _BITS & 1)).astype(np.int8)


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Convert rows of 16 counts, one per digit, to rows of quantised log odds."""
    levels = []
    for _ in range(DIGIT_BITS):
        zeros, ones = counts[:, ::2], counts[:, 1::2]
        scaled_log_odds = (
            np.log((zeros + _PRIOR_COUNT) / (ones + _PRIOR_COUNT)) / LOG_ODDS_UNIT
        )
        levels.append(np.rint(scaled_log_odds).clip(-127, 127).astype(np.int8))
        counts = zeros + ones
    return np.hstack(levels[::-1])


class ContextTable:
    """A linear-probing hash table over distinct keys. Lookups are fastest with frequent keys first.

    Full keys are compared, so a slot collision never returns another context's row.
    """

    def __init__(self, keys: np.ndarray, odds: np.ndarray) -> None:
        # Append a sentinel row with even odds for missing keys.
        self._absent = len(keys)
        self.keys = np.append(keys, _EMPTY_KEY)
        self.odds = np.vstack([odds, np.zeros((1, NODES_PER_CONTEXT), np.int8)])
        self._laid_out = min(len(keys), _MAX_EXPANDED_ROWS)
        cells = self.odds[: self._laid_out + 1].take(_PATHS, axis=1) * _SIGNS
        self._cells = cells.view(np.uint32).ravel()

        self._slot_bits = (2 * len(keys) + 1).bit_length()
        self._slots = np.full(1 << self._slot_bits, self._absent, np.int32)
        rows = np.arange(len(keys), dtype=np.int32)
        slots = self._first_slots(keys)
        while len(rows):
            is_free = self._slots[slots] == self._absent
            np.minimum.at(self._slots, slots[is_free], rows[is_free])
            collided = self._slots[slots] != rows
            rows = rows[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def lacks(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that are missing from the table."""
        return (self._rows(keys.ravel()) == self._absent).reshape(keys.shape)

    def cells(
        self,
        keys: np.ndarray,
        digits: np.ndarray,
        fallback: "ContextTable | None" = None,
    ) -> np.ndarray:
        """Return the log odds of each of a digit's four bits, packed into 32 bits.

        ``keys`` has one column per digit. Missing keys are looked up in ``fallback``.
        """
        rows = self._rows(keys.ravel())
        cells = self._cells.take(
            rows.reshape(keys.shape) * 16 + digits, mode="clip"
        ).ravel()
        cache_misses = np.flatnonzero(rows >= self._laid_out)
        rows = rows[cache_misses]
        digits = digits[cache_misses % len(digits)]
        odds = self.odds.take(
            rows[:, None] * NODES_PER_CONTEXT + _PATHS.take(digits, axis=0)
        )
        cells[cache_misses] = (
            (odds * _SIGNS.take(digits, axis=0)).view(np.uint32).ravel()
        )
        if fallback is not None and (is_missing := rows == self._absent).any():
            cells[cache_misses[is_missing]] = fallback.cells(
                keys.take(cache_misses[is_missing]), digits[is_missing]
            )
        return cells.reshape(keys.shape)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        slots = keys.view(np.uint64) * _MULTIPLIER
        slots >>= 64 - self._slot_bits
        return slots.view(np.int64)

    def _rows(self, keys: np.ndarray) -> np.ndarray:
        slots = self._first_slots(keys)
        rows = self._slots.take(slots).astype(np.int64)
        unresolved = np.flatnonzero(self.keys.take(rows) != keys)
        probe_offset = 0
        while len(unresolved := unresolved[rows[unresolved] != self._absent]):
            probe_offset += 1
            rows[unresolved] = candidate_rows = self._slots.take(
                slots[unresolved] + probe_offset, mode="wrap"
            )
            unresolved = unresolved[self.keys.take(candidate_rows) != keys[unresolved]]
        return rows
