"""Line digests and sketches, and near-duplicate line detection within a tile.

A sketch is built from a line's character n-grams. Its MinHash bands generate candidate pairs, and
its independent SimHashes filter those pairs before the edit distance check.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmark.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    mix,
    mix_in_place,
    lengths_to_offsets,
    to_buffer_and_offsets,
    slice_by_bytes,
    segment_indices,
    sum_segments,
    allocate_aligned,
)
from reelmark.llm.kernels.edits import EditSimilarityChecker, is_similar
from reelmark.llm.kernels.graphs import union_components
from reelmark.llm.kernels.words import (
    TokenizedTexts,
    hash_windows,
    hash_words,
    split_normalized_words,
)

# Changing a fifth of a line's words leaves a Jaccard similarity of about 0.5. Such a pair
# collides in at least one band 98% of the time.
N_BANDS = 32
MINIMA_PER_BAND = 3
BAND_COLUMNS = [f"band_{i}" for i in range(N_BANDS)]
SIMHASH_COLUMNS = [f"simhash_{i}" for i in range(4)]

# Maps minimum line length to n-gram width. Short n-grams tolerate more edits, but unrelated long
# lines have most of them in common.
NGRAM_WIDTH_BY_MIN_LENGTH = {1: 3, 24: 4, 80: 5, 400: 6, 1_500: 8}

# Sized so that a batch of n-gram hashes fits in the CPU cache.
GRAMS_AT_ONCE = 1 << 14

# SimHash bit counters are packed into 64-bit words: 4 bits each for a block and 8 bits each for an
# accumulator. BLOCKS_AT_ONCE is sized to fit in the CPU cache.
NGRAMS_PER_BLOCK = 15
BLOCKS_PER_ACCUMULATOR = 17
BLOCKS_AT_ONCE = 4_096
LOW_1_OF_2_MASK = np.uint64(0x5555555555555555)
LOW_2_OF_4_MASK = np.uint64(0x3333333333333333)
LOW_4_OF_8_MASK = np.uint64(0x0F0F0F0F0F0F0F0F)

# Binary layout of one (sketch, band) entry in the shuffled ``parcel`` column.
ENTRY_DTYPE = np.dtype(
    [("node", "<i8"), ("band", "<i4"), *((name, "<i8") for name in SIMHASH_COLUMNS)]
)

DISTANCES_PER_BATCH = 1 << 18

# Edit distances are cheaper in bulk, so candidate pairs are buffered until there are this many.
PAIRS_PER_BATCH = 1 << 18

# Pairs to check per component in each round. The last round takes all that still span components.
PAIRS_PER_GROUP = (1, 2, 8, np.inf)

# Band buckets and tiles with at most this many sketches are processed in one vectorized pass.
SMALL_RUN_THRESHOLD = 96


def sketch_lines(texts: pa.Array, min_percent: int) -> pa.Array:
    """For each text, return ``line_no``, two content hashes and a sketch for every line with words.

    Two lines are compared at the n-gram width of the longer one, so each line gets a sketch at its
    own width (``step`` 0) plus one at each width used by longer lines it could match.
    Exact duplicates of an earlier line in ``texts`` get only step 0, with a null sketch.
    """
    seen, slices = set(), slice_by_bytes(texts)
    return pa.concat_arrays(
        [_sketch_slice(texts[part], min_percent, seen) for part in slices]
    )


def normalise(lines: pa.Array) -> pa.Array:
    """Join the normalized words of each line with single spaces."""
    return _join_words(split_normalized_words(lines))


def pack_entries(
    sketches: Iterator[pa.RecordBatch],
    bands: Sequence[str],
    crowded: np.ndarray,
    n_shards: int,
) -> Iterator[pa.RecordBatch]:
    """Partition each batch's entries by band value into one binary ``parcel`` per ``shard``.

    Entries for the hot keys in ``crowded`` are partitioned by node instead to avoid skew.
    """
    for batch in filter(len, sketches):
        records = np.empty(len(batch), ENTRY_DTYPE)
        for name in ("node", *SIMHASH_COLUMNS):
            records[name] = batch[name].to_numpy()
        band_values = np.concatenate([batch[name].to_numpy() for name in bands])
        keys = band_values.astype(np.uint32)
        hot_idx = np.flatnonzero(np.isin(band_values, crowded))
        keys[hot_idx] = records["node"][hot_idx % len(batch)]
        # Downcast the keys so that NumPy can use radix sort.
        keys = (keys % n_shards).astype(np.min_scalar_type(n_shards))
        counts = np.bincount(keys)
        order = np.argsort(keys, kind="stable")
        shards = np.flatnonzero(counts)
        entries = records.take(np.tile(np.arange(len(batch)), len(bands)).take(order))
        entries["band"] = band_values.take(order)
        packed = to_binary_array(
            entries.view(np.uint8),
            lengths_to_offsets(counts[shards] * ENTRY_DTYPE.itemsize),
        )
        yield pa.record_batch({"shard": shards, "parcel": packed.cast(pa.binary())})


def cluster_packed_entries(
    packed: pa.Table, crowded: np.ndarray, max_bits: int
) -> pa.Table:
    """Unpack one shard's entries and cluster them as in `cluster_tile`.

    Entries for the hot keys in ``crowded`` pass through in the ``crowd`` column of a null-node row.
    """
    entries = np.frombuffer(
        to_buffer_and_offsets(packed["parcel"].combine_chunks())[0], ENTRY_DTYPE
    )
    order, band_values, sizes = _sort_into_runs(entries["band"])
    is_hot = np.isin(band_values, crowded)
    is_candidate = (sizes > 1) & ~is_hot
    hot, candidates = (
        entries.take(order.compress(mask.repeat(sizes)))
        for mask in (is_hot, is_candidate)
    )
    clusters = _cluster_runs(
        candidates["node"],
        [candidates[name] for name in SIMHASH_COLUMNS],
        sizes[is_candidate],
        max_bits,
    )
    hot = pa.StructArray.from_arrays(
        [hot[name].copy() for name in ENTRY_DTYPE.names], ENTRY_DTYPE.names
    )
    deferred = pa.table({"crowd": pa.ListArray.from_arrays([0, len(hot)], hot)})
    return pa.concat_tables(
        [pa.table([*clusters], ["node", "root"]), deferred], promote_options="default"
    )


def cluster_tile(
    nodes: np.ndarray, bands: np.ndarray, *simhashes: np.ndarray, max_bits: int
) -> tuple:
    """Link sketches within ``max_bits`` that share a band. Return linked nodes and their roots."""
    order, _, sizes = _sort_into_runs(bands)
    return _cluster_runs(
        nodes[order], [simhash[order] for simhash in simhashes], sizes, max_bits
    )


def verify_tile(
    nodes: np.ndarray,
    lines: np.ndarray,
    *simhashes: np.ndarray,
    max_bits: int,
    min_percent: int,
    sizes: np.ndarray | None = None,
) -> tuple:
    """Return edges connecting lines that meet the Hamming distance and edit similarity thresholds.

    If ``sizes`` is given, the rows form consecutive tiles of those sizes. Lines are compared only
    within their tile, but edit distances are batched across all tiles.
    """
    sizes = np.array([len(nodes)]) if sizes is None else sizes
    order = np.lexsort((nodes, segment_indices(sizes)[0]))
    nodes = nodes[order]
    lines = lines[order]
    bits = np.stack(simhashes).take(order, 1)
    components = np.arange(len(nodes))
    checker = EditSimilarityChecker(lines, min_percent)
    for left, right in _near_pairs_by_distance(
        bits.view(np.uint64), sizes, max_bits, components
    ):
        is_match, is_undecided = checker.settle(left, right)
        union_components(components, left[is_match], right[is_match])
        for i, j in zip(left[is_undecided].tolist(), right[is_undecided].tolist()):
            if components[i] != components[j] and is_similar(
                lines[i], lines[j], min_percent
            ):
                low, high = sorted((components[i], components[j]))
                components[components == high] = low
    roots = nodes[components]
    return nodes[nodes != roots], roots[nodes != roots]


def _cluster_runs(
    nodes: np.ndarray, simhashes: Sequence[np.ndarray], sizes: np.ndarray, max_bits: int
) -> tuple:
    """Cluster entries already grouped by band into runs of ``sizes``. See `cluster_tile`."""
    unique_rows, sizes = _deduplicate_runs(nodes, sizes)
    bits = np.stack(simhashes).take(unique_rows, 1).view(np.uint64)

    components = np.arange(len(unique_rows))
    links = [
        np.zeros((2, 0), np.int64),
        *_near_pairs_of_small_runs(bits, sizes, max_bits),
    ]
    union_components(components, *np.hstack(links))
    for run in _large_run_slices(sizes):
        run_components = np.arange(run.stop - run.start)
        for pairs in _near_pairs(bits[:, run], max_bits, run_components):
            union_components(run_components, *pairs)
        components[run] = run.start + run_components

    linked = np.flatnonzero(np.bincount(components)[components] > 1)
    nodes = nodes[unique_rows[linked]]
    roots = np.full(len(unique_rows), np.iinfo(np.int64).max)
    np.minimum.at(roots, components[linked], nodes)
    return nodes, roots[components[linked]]


def _sketch_slice(
    texts: pa.Array, min_percent: int, seen: set[tuple[int, int]]
) -> pa.Array:
    """Sketch one slice for `sketch_lines`, updating ``seen`` to detect duplicates across slices."""
    lines = pc.split_pattern(texts, "\n")
    words = split_normalized_words(lines.flatten())
    normalized, (digests, checksums) = _join_words(words), _compute_digests(words)
    is_new = np.zeros(len(normalized), bool)
    for i, key in enumerate(zip(digests.tolist(), checksums.tolist())):
        is_new[i] = key not in seen
        seen.add(key)
    lengths = pc.utf8_length(normalized).to_numpy().astype(np.int64)
    min_lengths, widths = np.array([*NGRAM_WIDTH_BY_MIN_LENGTH.items()]).T
    first_tier, last_tier = np.searchsorted(
        min_lengths, [lengths, 100 * lengths // max(min_percent, 1)], "right"
    )
    line_idx, steps = segment_indices(
        (np.maximum(last_tier - first_tier, 0) * is_new + 1) * (lengths > 0)
    )
    widths = widths[first_tier[line_idx] - 1 + steps]
    is_sketched = is_new[line_idx]
    rows = np.flatnonzero(is_sketched)[np.argsort(widths[is_sketched], kind="stable")]
    sketched = line_idx[rows]
    widths = widths[rows]
    positions = np.zeros(len(line_idx), np.int64)
    positions[rows] = np.arange(len(rows))
    simhashes, bands = _sketch_grams(
        *_distinct_ngram_hashes(normalized.take(sketched), widths)
    )
    names = ["sketch", *SIMHASH_COLUMNS, *BAND_COLUMNS]
    sketches = pa.record_batch([digests[sketched] + widths, *simhashes, *bands], names)
    sketches = sketches.take(pa.array(positions, mask=~is_sketched))
    offsets = lines.offsets.to_numpy()
    line_numbers = segment_indices(np.diff(offsets))[1]
    fields = pa.StructArray.from_arrays(
        [
            line_numbers[line_idx],
            steps,
            digests[line_idx],
            checksums[line_idx],
            *sketches.columns,
        ],
        ["line_no", "step", "digest", "checksum", *names],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(line_idx, offsets).astype(np.int32), fields
    )


def _join_words(words: TokenizedTexts) -> pa.Array:
    word_lists = pa.LargeListArray.from_arrays(
        words.offsets, words.values.cast(pa.string())
    )
    return pc.binary_join(word_lists, " ")


def _compute_digests(words: TokenizedTexts) -> list[np.ndarray]:
    _, positions = segment_indices(words.counts)
    terms = mix(hash_words(words.values) + positions.view(np.uint64))
    return [
        sum_segments(hashes, words.offsets).view(np.int64)
        for hashes in (terms, mix(terms))
    ]


def _distinct_ngram_hashes(
    lines: pa.Array, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct n-gram hashes and their count, padding both ends with spaces.

    N-grams are deduplicated per line, since common words would otherwise make all long lines look
    similar. ``lines`` must be sorted by ``widths``.
    """
    offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + widths - 1)
    grams = np.empty(offsets[-1], np.uint32)
    for first, last in pairwise(
        [*np.flatnonzero(_is_run_start(widths)).tolist(), len(lines)]
    ):
        padding = " " * (widths[first] - 1)
        joined = pc.binary_join(
            pa.ListArray.from_arrays([first, last], lines), padding
        )[0].as_py()
        code_points = np.frombuffer(
            f"{padding}{joined}{padding}".encode("utf-32-le"), "<u4"
        )
        grams[offsets[first] : offsets[last]] = _hash_ngrams(code_points, widths[first])
    # Sorting each line separately is much cheaper than one global sort.
    for start, stop in pairwise(offsets.tolist()):
        grams[start:stop].sort()
    is_first = _is_run_start(grams)
    is_first[offsets[:-1]] = True
    counts = np.diff(offsets - np.searchsorted(np.flatnonzero(~is_first), offsets))
    return np.left_shift(grams[is_first], 32, dtype=np.uint64), counts


def _hash_ngrams(code_points: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit hash for each sliding window of ``width`` characters."""
    hashes = np.empty(len(code_points) - width + 1, np.uint32)
    scratch = allocate_aligned(GRAMS_AT_ONCE, np.uint64)
    for start in range(0, len(hashes), GRAMS_AT_ONCE):
        stop = start + GRAMS_AT_ONCE
        batch_hashes = hash_windows(
            code_points[start : stop + width - 1].astype(np.uint64), width
        )
        mix_in_place(batch_hashes, scratch[: len(batch_hashes)])
        hashes[start:stop] = np.right_shift(batch_hashes, 32, out=batch_hashes)
    return hashes


def _sketch_grams(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the SimHashes and MinHash bands for each run of n-grams.

    Runs are split into blocks stored as matrix columns, so most operations vectorize over rows.
    A run's last block is padded with values that affect neither bit counts nor minima. All batches
    reuse the same two buffers to keep them in the CPU cache.
    """
    offsets = lengths_to_offsets(counts)
    n_blocks = -(-counts // NGRAMS_PER_BLOCK)
    run_idx, positions = segment_indices(n_blocks)
    block_starts = offsets[run_idx] + NGRAMS_PER_BLOCK * positions
    pad_lengths = np.maximum(block_starts + NGRAMS_PER_BLOCK - offsets[run_idx + 1], 0)
    multipliers = _permutation_multipliers()
    rows = np.arange(NGRAMS_PER_BLOCK)[:, None]
    bit_counts = np.empty((len(SIMHASH_COLUMNS), 4, len(run_idx)), np.uint64)
    minima = np.full(
        (len(multipliers), len(counts)), np.iinfo(np.uint32).max, np.uint32
    )
    buffers = [
        allocate_aligned(NGRAMS_PER_BLOCK * BLOCKS_AT_ONCE, np.uint64) for _ in range(2)
    ]
    for start in range(0, len(run_idx), BLOCKS_AT_ONCE):
        batch = slice(start, start + BLOCKS_AT_ONCE)
        size = NGRAMS_PER_BLOCK * len(run_idx[batch])
        blocks, scratch = (
            buffer[:size].reshape(NGRAMS_PER_BLOCK, -1) for buffer in buffers
        )
        grams.take(
            np.add(block_starts[batch], rows, out=scratch.view(np.int64)),
            out=blocks,
            mode="clip",
        )
        columns, from_end = segment_indices(pad_lengths[batch])
        pad_idx = (NGRAMS_PER_BLOCK - 1 - from_end) * blocks.shape[1] + columns
        for simhash_counts in bit_counts:
            blocks += GOLDEN_RATIO_64
            mix_in_place(blocks, scratch)
            blocks.ravel()[pad_idx] = 0
            simhash_counts[:, batch] = _count_block_bits(blocks, scratch)
        blocks.ravel()[pad_idx] = blocks[0, columns]
        values = scratch.ravel().view(np.uint32)[:size]
        values.reshape(-1, NGRAMS_PER_BLOCK)[:] = blocks.T
        values |= 1
        run_starts = NGRAMS_PER_BLOCK * np.flatnonzero(_is_run_start(run_idx[batch]))
        batch_minima = minima[:, run_idx[start] :][:, : len(run_starts)]
        # The first run may have started in the previous batch.
        prev_minima = batch_minima[:, 0].copy()
        for multiplier, permutation_minima in zip(multipliers, batch_minima):
            values *= multiplier
            np.minimum.reduceat(values, run_starts, out=permutation_minima)
        batch_minima[:, 0] = np.minimum(batch_minima[:, 0], prev_minima)
    return _majority_bits(
        bit_counts, n_blocks, counts, grams[offsets[:-1]]
    ), _hash_bands(minima)


def _permutation_multipliers() -> np.ndarray:
    """Return the multipliers that step from each MinHash permutation to the next.

    Multiplication by an odd number is an invertible permutation of the odd 32-bit integers.
    """
    seeds = np.arange(1, N_BANDS * MINIMA_PER_BAND + 1, dtype=np.uint64)
    multipliers = mix(seeds).astype(np.uint32) | 1
    inverses = multipliers[:-1] ** np.uint32((1 << 31) - 1)
    return np.append(multipliers[0], multipliers[1:] * inverses)


def _hash_bands(minima: np.ndarray) -> np.ndarray:
    bands = np.arange(N_BANDS, dtype=np.uint64)[:, None]
    for band_minima in np.split(minima, MINIMA_PER_BAND):
        bands = mix(bands * GOLDEN_RATIO_64 + band_minima)
    return bands.astype(np.int32)


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Flag the first element of each run of equal values in a sorted array."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return is_first


def _sort_into_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort indices, distinct values and value counts of 32-bit ``keys``."""
    packed = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    starts = np.flatnonzero(_is_run_start(packed >> 32))
    return packed & 0xFFFFFFFF, packed[starts] >> 32, np.diff(starts, append=len(keys))


def _deduplicate_runs(
    nodes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate nodes within each run and return the remaining row indices and run sizes.

    Repeated nodes would look like near-duplicates. Sorting by hash makes them adjacent; a repeat
    missed because of a hash collision costs an extra edit check but does not change the links.
    """
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    order = _sort_into_runs(
        mix(nodes.view(np.uint64) * GOLDEN_RATIO_64 + run_idx.view(np.uint64)) >> 33
    )[0]
    is_first = np.empty(len(nodes), bool)
    is_first[order] = _is_run_start(nodes.take(order)) | _is_run_start(run_idx[order])
    return np.flatnonzero(is_first), np.bincount(run_idx[is_first])


def _large_run_slices(sizes: np.ndarray) -> Iterator[slice]:
    offsets = lengths_to_offsets(sizes)
    large_runs = np.flatnonzero(sizes > SMALL_RUN_THRESHOLD)
    return map(slice, offsets[large_runs], offsets[large_runs + 1])


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Hamming distances between sketches. The first axis indexes a sketch's SimHashes."""
    counts = [np.bitwise_count(a ^ b) for a, b in zip(left, right)]
    # The sum of three counts fits in uint8, so only the last addition needs uint16.
    return np.add(sum(counts[2:], counts[1]), counts[0], dtype=np.uint16)


def _near_pairs_of_small_runs(
    bits: np.ndarray, sizes: np.ndarray, max_bits: int
) -> Iterator[np.ndarray]:
    """Yield the sketch pairs within ``max_bits`` in each small run, vectorized across runs."""
    run_idx, positions = segment_indices(sizes)
    n_following = sizes[run_idx] - positions - 1
    left = np.flatnonzero(sizes[run_idx] <= SMALL_RUN_THRESHOLD)
    for offset in range(1, n_following[left].max(initial=0) + 1):
        left = left[n_following[left] >= offset]
        matches = left[
            _hamming_distances(bits.take(left, 1), bits.take(left + offset, 1))
            <= max_bits
        ]
        yield np.stack([matches, matches + offset])


def _near_pairs_of_tiles(
    bits: np.ndarray, sizes: np.ndarray, max_bits: int, components: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the candidate pairs within each tile. See `_near_pairs`."""
    for pairs in _near_pairs_of_small_runs(bits, sizes, max_bits):
        yield pairs.compress(components[pairs[0]] != components[pairs[1]], 1)
    for run in _large_run_slices(sizes):
        for pairs in _near_pairs(bits[:, run], max_bits, components[run]):
            yield np.stack(pairs) + run.start


def _near_pairs(
    bits: np.ndarray, max_bits: int, components: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of sketch pairs that are within ``max_bits`` and in different components.

    The caller merges ``components`` between batches. Early batches are small so that a large
    cluster of near-duplicates is merged before most of its pairs are compared.
    """
    start = 0
    while (n_remaining := len(components) - start) > 1:
        stop = start + min(16 * start, DISTANCES_PER_BATCH // n_remaining) + 1
        batch_components = components[start:stop, None]
        candidates = np.arange(start + 1, len(components))
        if (batch_components == batch_components[0]).all():
            candidates = candidates[components[candidates] != batch_components[0]]
        is_near = (
            _hamming_distances(bits[:, start:stop, None], bits.take(candidates, 1))
            <= max_bits
        )
        matches = np.flatnonzero(is_near & (batch_components != components[candidates]))
        left, right = np.divmod(matches, max(len(candidates), 1))
        left, right = left + start, candidates[right]
        if len(matches):
            yield left[left < right], right[left < right]
        start = stop


def _near_pairs_by_distance(
    bits: np.ndarray, sizes: np.ndarray, max_bits: int, components: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield `_near_pairs` in growing batches, closest first, so early merges prune later pairs."""
    pair_chunks = _near_pairs_of_tiles(bits, sizes, max_bits, components)
    for chunk in pair_chunks:
        buffered, n_pairs = [chunk], len(chunk[0])
        while (
            n_pairs < PAIRS_PER_BATCH
            and (next_chunk := next(pair_chunks, None)) is not None
        ):
            buffered.append(next_chunk)
            n_pairs += len(next_chunk[0])
        pairs = np.hstack(buffered)
        distances = _hamming_distances(bits.take(pairs[0], 1), bits.take(pairs[1], 1))
        pairs = pairs.take(np.argsort(distances, kind="stable"), 1)
        for limit in PAIRS_PER_GROUP:
            (left, right), sizes = components[pairs], np.bincount(components)
            smaller = np.where(sizes[left] < sizes[right], left, right)
            is_selected = np.empty(len(smaller), bool)
            is_selected[np.argsort(smaller, kind="stable")] = (
                segment_indices(np.bincount(smaller))[1] < limit
            )
            yield pairs.compress(is_selected, 1)
            pairs = pairs.compress(
                ~is_selected & (components[pairs[0]] != components[pairs[1]]), 1
            )
            if not pairs.size:
                break


def _count_block_bits(blocks: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    """Count set bits by position into four words per block. Word i covers bits i, i + 4, etc.

    Carry-save addition reduces the rows to four bit planes, which are then transposed into 4-bit
    counters. The result is a view of ``scratch``.
    """
    ones = scratch[:5]
    twos = scratch[5:10]
    planes = scratch[10:]
    np.bitwise_xor(blocks[:5], blocks[5:10], out=ones)
    np.bitwise_and(blocks[:5], blocks[5:10], out=twos)
    twos |= np.bitwise_and(ones, blocks[10:], out=planes)
    ones ^= blocks[10:]
    addends = list(ones)
    for plane, carries in zip(planes, (twos, (), (), ())):
        plane[:] = addends[0]
        addends = [
            *(
                _carry_save_add(plane, *pair)
                for pair in zip(addends[1::2], addends[2::2])
            ),
            *carries,
        ]
    _swap_bits(planes[0:4:2], planes[1:4:2], 1, LOW_1_OF_2_MASK, ones[:2])
    _swap_bits(planes[0:2], planes[2:4], 2, LOW_2_OF_4_MASK, ones[:2])
    return planes[:4]


def _carry_save_add(acc: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two rows bitwise into ``acc`` and return the carries. Both rows are overwritten."""
    left ^= acc
    right ^= acc
    acc ^= left
    acc ^= right
    left |= right
    left ^= acc
    return left


def _swap_bits(
    left: np.ndarray,
    right: np.ndarray,
    shift: int,
    mask: np.uint64,
    scratch: np.ndarray,
) -> None:
    """Swap the ``mask`` bits of ``right`` with the ``mask << shift`` bits of ``left`` in place."""
    np.right_shift(left, shift, out=scratch)
    scratch ^= right
    scratch &= mask
    right ^= scratch
    scratch <<= shift
    left ^= scratch


def _majority_bits(
    bit_counts: np.ndarray,
    n_blocks: np.ndarray,
    counts: np.ndarray,
    first_grams: np.ndarray,
) -> np.ndarray:
    """Compute each run's SimHashes by bitwise majority vote. Its first n-gram breaks ties."""
    n_accumulators = -(-n_blocks // BLOCKS_PER_ACCUMULATOR)
    run_idx, positions = segment_indices(n_accumulators)
    starts = lengths_to_offsets(n_blocks)[run_idx] + BLOCKS_PER_ACCUMULATOR * positions
    nibble_sums = [
        np.add.reduceat(packed & LOW_4_OF_8_MASK, starts, axis=2)
        for packed in (bit_counts, bit_counts >> 4)
    ]
    accumulators = np.concatenate(nibble_sums, axis=1).transpose(1, 2, 0).reshape(8, -1)
    by_bit = np.stack(np.ascontiguousarray(accumulators).view(np.uint8), axis=1)
    by_bit = by_bit.reshape(-1, 64 * len(SIMHASH_COLUMNS))
    run_starts = lengths_to_offsets(n_accumulators)[:-1]
    totals = by_bit[run_starts].astype(np.int32)
    active_runs = np.arange(len(counts))
    for position in range(1, n_accumulators.max(initial=0)):
        active_runs = active_runs[n_accumulators[active_runs] > position]
        totals[active_runs] += by_bit[run_starts[active_runs] + position]
    tie_breakers = np.column_stack(
        [first_grams := mix(first_grams + GOLDEN_RATIO_64) for _ in SIMHASH_COLUMNS]
    )
    totals += totals
    totals += np.unpackbits(mix(tie_breakers).view(np.uint8), axis=1)
    return (
        np.packbits(totals > counts[:, None].astype(np.int32), axis=1)
        .view(np.int64)
        .T.copy()
    )
