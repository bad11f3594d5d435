"""Vectorised 64-bit hashing that is deterministic across processes."""

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = values + np.uint64(_INCREMENT)
    values = (values ^ (values >> 30)) * np.uint64(_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND)
    return values ^ (values >> 31)


def hash_multipliers(count: int) -> np.ndarray:
    """Return fixed odd multipliers. Each permutes the 64-bit integers, mixing the high bits best."""
    return mix64(np.arange(count, dtype=np.uint64)) | np.uint64(1)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a hash for every word, hashing each distinct word only once."""
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes[encoded.indices.to_numpy()]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, a plain sort is faster than ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
