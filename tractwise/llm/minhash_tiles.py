"""Executor-side candidate generation and verification for the tiles of the MinHash join.

Candidate pairs are stored as adjacency lists rather than one row per pair, so each document is
emitted, and joined with its shingle set, only once per tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tractwise.llm.text import lengths_to_offsets
from tractwise.llm.tiles import shares_earlier_list, rebatch_by_tile

NUM_PERMUTATIONS = 128

# Bits kept per signature value in each posting. Accidental collisions only add extra candidates.
SKETCH_BITS = 4

CANDIDATE_SCHEMA = pa.schema(
    {"tile": pa.int64(), "id": pa.int64(), "partners": pa.list_(pa.int64())}
)

# Tiles with long documents are verified in sub-tiles of about twice this many shingles.
SHINGLES_PER_PART = 1 << 21


def merge_postings(
    threshold: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidates from different components with at least ``threshold`` sketch collisions.

    ``side`` is -1 or 1 to identify the block in a two-block tile, and 0 in a single-block tile.
    """
    for batch, tiles in rebatch_by_tile(batches):
        tile_ids, ids, components, sizes, sides = (
            batch[name].to_numpy()
            for name in ("tile", "id", "component", "n_shingles", "side")
        )
        sketches = batch["sketch"].flatten().to_numpy().view(np.uint64)
        sketches = (
            sketches.reshape(-1, SKETCH_BITS, NUM_PERMUTATIONS // 64)
            .transpose(1, 2, 0)
            .copy()
        )
        candidates = []
        for tile in tiles:
            left_rows = np.flatnonzero(sides[tile] <= 0)
            right_rows = np.flatnonzero(sides[tile] >= 0)
            a = tile.start + left_rows[:, None]
            b = tile.start + right_rows[None, :]
            mismatches = np.bitwise_or.reduce(
                sketches.take(a, axis=2) ^ sketches.take(b, axis=2)
            )
            is_candidate = (
                np.bitwise_count(mismatches).sum(axis=0) <= NUM_PERMUTATIONS - threshold
            )
            is_candidate &= components[a] != components[b]
            if not is_candidate.any():
                continue
            is_candidate &= (sides[a] != sides[b]) | (a < b)
            min_size = np.minimum(sizes[a], sizes[b])
            max_size = np.maximum(sizes[a], sizes[b])
            is_candidate &= 100 * min_size >= percent * max_size
            is_candidate &= ~shares_earlier_list(
                batch["earlier"][tile], left_rows, right_rows
            )
            left, right = np.nonzero(is_candidate)
            pairs = left_rows[left], right_rows[right]
            candidates += _tile_candidates(
                tile_ids[tile.start], ids[tile], sizes[tile], *pairs
            )
        yield pa.RecordBatch.from_struct_array(
            pa.array(candidates, pa.struct(CANDIDATE_SCHEMA))
        )


def confirm_candidates(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidates on their full ``shingles`` and yield an edge per non-root document."""
    for batch, tiles in rebatch_by_tile(batches):
        ids = batch["id"].to_numpy()
        roots = ids.copy()
        for tile in tiles:
            roots[tile] = _find_tile_components(batch[tile], percent)
        yield pa.record_batch({"left": ids, "right": roots}).filter(ids != roots)


def _tile_candidates(
    tile_id: int,
    ids: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Split pairs into sub-tiles and yield (tile, id, partners) rows. ``left`` must be sorted."""
    parts = np.cumsum(sizes) // SHINGLES_PER_PART
    subtiles = parts[left] * (parts[-1] + 1) + parts[right]
    for subtile in np.unique(subtiles):
        subtile_left = left[subtiles == subtile]
        subtile_right = right[subtiles == subtile]
        members = np.union1d(subtile_left, subtile_right)
        partners = np.split(
            ids[subtile_right], np.searchsorted(subtile_left, members[1:])
        )
        yield from zip([tile_id ^ subtile] * len(members), ids[members], partners)


def _find_tile_components(tile: pa.RecordBatch, percent: int) -> np.ndarray:
    """Return the component root ID of each document in a tile, skipping already connected pairs."""
    ids = tile["id"].to_numpy()
    sizes = pc.list_value_length(tile["shingles"]).to_numpy()
    encoded = tile["shingles"].flatten().dictionary_encode()
    sets = np.split(encoded.indices.to_numpy(), lengths_to_offsets(sizes)[1:-1])
    roots = ids.copy()
    shingle_mask = np.zeros(len(encoded.dictionary), bool)
    for row, partners in enumerate(tile["partners"]):
        candidates = np.flatnonzero(
            np.isin(ids, partners.values) & (roots != roots[row])
        )
        if not len(candidates):
            continue
        shingle_mask[sets[row]] = True
        hits = shingle_mask.take(
            np.concatenate([sets[candidate] for candidate in candidates])
        )
        shingle_mask[sets[row]] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        is_match = 100 * overlap >= percent * (sizes[candidates] - overlap + sizes[row])
        roots[np.isin(roots, roots[candidates[is_match]])] = roots[row]
    return roots
