"""MinHash LSH bands and exact Jaccard similarity of word n-gram sets within a tile."""

import numpy as np
import pyarrow as pa

from reelmark.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    slice_by_bytes,
    segment_indices,
)
from reelmark.llm.kernels.graphs import find_component_roots
from reelmark.llm.kernels.words import hash_windows, hash_words, split_normalized_words

NO_LEADER = -1

# Set intersections are computed as a binary matrix product, in chunks of at most this many entries.
SLAB_ENTRIES = 1 << 22


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all word n-grams and the n-gram count per text.

    Texts with fewer than ``width`` words are padded to one n-gram. Texts with no words have none.
    """
    words = split_normalized_words(texts)
    text_idx, positions = segment_indices(words.counts)
    offsets = lengths_to_offsets(np.maximum(words.counts, width))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[offsets[text_idx] + positions] = hash_words(words.values)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_idx, positions = segment_indices(counts)
    return mix(hash_windows(padded, width)[offsets[text_idx] + positions]), counts


def compute_band_hashes(
    texts: pa.Array, width: int, n_bands: int, rows_per_band: int
) -> pa.Array:
    """Return the MinHash band hashes of each text, or an empty list if it has no words."""
    hashes, counts = hash_shingles(texts, width)
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    # Multiplication by an odd number is a permutation of the odd 32-bit integers.
    values = (hashes >> 32).astype(np.uint32) | 1
    multipliers = (
        mix(np.arange(1, n_bands * rows_per_band + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    bands = np.repeat(np.arange(n_bands, dtype=np.uint64)[:, None], len(starts), axis=1)
    for band, band_multipliers in zip(
        bands, multipliers.reshape(n_bands, rows_per_band)
    ):
        for multiplier in band_multipliers:
            band *= GOLDEN_RATIO_64
            band += np.minimum.reduceat(values * multiplier, starts)
    offsets = lengths_to_offsets(n_bands * (counts > 0)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, bands.T.ravel().view(np.int64))


def count_links(
    nodes: np.ndarray,
    texts: np.ndarray,
    n_copies: np.ndarray,
    leaders: np.ndarray,
    bucket: np.ndarray,
    sides: np.ndarray,
    width: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node, linked document count and component root of each linked text in a tile."""
    is_candidate = _first_collision_mask(np.stack(leaders), bucket[0]) & (
        sides[:, None] == -sides
    )
    np.fill_diagonal(is_candidate, False)
    rows = np.flatnonzero(is_candidate.any(axis=1))
    if not len(rows):
        return rows, rows, rows
    links = is_candidate[np.ix_(rows, rows)] & (
        _pairwise_jaccard(pa.array(texts[rows]), width) >= threshold
    )
    n_links = links @ n_copies[rows]
    roots = find_component_roots(nodes[rows], links)
    return nodes[rows][n_links > 0], n_links[n_links > 0], roots[n_links > 0]


def connect_texts(
    nodes: np.ndarray,
    texts: np.ndarray,
    leaders: np.ndarray,
    width: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-root node and its root, the smallest node in its connected component."""
    links = _pairwise_jaccard(pa.array(texts), width) >= threshold
    shares_bucket = np.zeros_like(links)
    for band in np.stack(leaders).T:
        shares_bucket |= _collision_matrix(band)
    roots = find_component_roots(nodes, links & shares_bucket)
    return nodes[nodes != roots], roots[nodes != roots]


def _collision_matrix(band: np.ndarray) -> np.ndarray:
    return (band[:, None] == band) & (band != NO_LEADER)


def _first_collision_mask(leaders: np.ndarray, leader: int) -> np.ndarray:
    """Flag pairs whose first shared bucket has this leader, so only one tile counts each pair."""
    seen, mask = np.zeros((2, len(leaders), len(leaders)), bool)
    for band in leaders.T:
        collisions = _collision_matrix(band)
        mask |= collisions & ~seen & (band == leader)
        seen |= collisions
    return mask


def _pairwise_jaccard(texts: pa.Array, width: int) -> np.ndarray:
    """Compute the exact Jaccard similarity between the n-gram sets of every pair of texts."""
    n_texts = len(texts)
    parts = [hash_shingles(texts[part], width) for part in slice_by_bytes(texts)]
    hashes, counts = map(np.concatenate, zip(*parts))
    _, gram_ids = np.unique(hashes, return_inverse=True)
    entries = np.sort(gram_ids * n_texts + np.repeat(np.arange(n_texts), counts))
    gram_ids, rows = np.divmod(entries[np.diff(entries, prepend=-1) > 0], n_texts)
    sizes = np.bincount(rows, minlength=n_texts)

    is_shared = np.bincount(gram_ids) > 1
    rows = rows[is_shared[gram_ids]]
    columns = (np.cumsum(is_shared) - 1)[gram_ids[is_shared[gram_ids]]]
    n_columns = int(is_shared.sum())
    step = SLAB_ENTRIES // n_texts
    intersections = np.zeros((n_texts, n_texts))
    for start in range(0, n_columns, step):
        span = slice(*np.searchsorted(columns, [start, start + step]))
        chunk = np.zeros((n_texts, min(step, n_columns - start)), np.float32)
        chunk[rows[span], columns[span] - start] = 1
        intersections += chunk @ chunk.T
    return intersections / (sizes[:, None] + sizes - intersections)
