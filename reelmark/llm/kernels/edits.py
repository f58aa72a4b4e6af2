"""Edit similarity between lines, based on bit-parallel Levenshtein distance.

Bit vectors use the standard notation for deltas in the dynamic programming (DP) matrix: ``vp`` and
``vn`` mark vertical deltas of +1 and -1, ``hp`` and ``hn`` mark the horizontal equivalents, and
``d0`` marks diagonal deltas of 0.
"""

from collections.abc import Iterator
from itertools import accumulate, starmap

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelmark.llm.kernels.arrays import lengths_to_offsets

ANCHOR_CHARS = 12

# Small segments confirm most near duplicates in linear time. Other pairs fall back to large ones.
SEGMENT_CHARS = (48, 32_768)

# Number of columns to process before narrowing the band of the DP matrix.
COLUMNS_PER_BAND = 2_048

# Lines of up to MAX_BULK_CHARS are compared in batches, packed into integers of about
# BITS_PER_BATCH bits. Resolved pairs are dropped after each step, whose length must fit in a byte.
MAX_BULK_CHARS = 16_384
BITS_PER_BATCH = 1 << 16
COLUMNS_PER_STEP = 48

# Number of bins in a line's character histogram. Counts are capped at eight and stored in unary.
HISTOGRAM_BINS = 32


class EditSimilarityChecker:
    """Vectorized `is_similar` for many pairs from one set of lines, referenced by index."""

    def __init__(self, lines: np.ndarray, min_percent: int) -> None:
        self._min_percent = min_percent
        self._lengths = np.fromiter(map(len, lines), np.int64)
        is_batchable = self._lengths <= MAX_BULK_CHARS
        offsets = lengths_to_offsets(self._lengths * is_batchable)
        code_points = np.frombuffer(
            "".join(lines[is_batchable]).encode("utf-32-le"), "<u4"
        )
        ranks = np.cumsum(np.bincount(code_points, minlength=1) > 0)
        codes = ranks.astype(np.min_scalar_type(ranks[-1]))[code_points]
        # Pad because a band extends past both ends of its line. The values there have no effect.
        padding = 2 * MAX_BULK_CHARS + 2 * COLUMNS_PER_STEP
        self._codes = np.pad(codes, padding)
        self._starts = offsets + padding
        bins = np.repeat(np.arange(len(lines)) * HISTOGRAM_BINS, np.diff(offsets))
        bins += codes % HISTOGRAM_BINS
        counts = np.bincount(bins, minlength=len(lines) * HISTOGRAM_BINS)
        histograms = ((1 << np.minimum(counts, 8)) - 1).astype(np.uint8).view(np.uint64)
        self._bags = histograms.reshape(len(lines), -1).T.copy()

    def settle(
        self, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the similar pairs and of the unresolved pairs that are too long to batch.

        One edit changes the histogram and the length by at most two in total, which prunes many
        pairs without computing their distance.
        """
        first_len = self._lengths[first]
        second_len = self._lengths[second]
        shorter, longer = np.where(
            first_len <= second_len, [first, second], [second, first]
        )
        max_len = np.maximum(first_len, second_len)
        diffs = abs(first_len - second_len)
        max_edits = (100 - self._min_percent) * max_len // 100
        is_long = max_len > MAX_BULK_CHARS
        is_candidate = diffs <= max_edits
        is_match = np.zeros(len(first), bool)
        for histograms in self._bags:
            diffs += np.bitwise_count(histograms[first] ^ histograms[second])
        pairs = np.flatnonzero(is_candidate & ~is_long & (diffs <= 2 * max_edits))
        pairs = pairs[np.argsort(-max_len[pairs])]
        while len(pairs):
            # A batch uses the band width of its first pair, so defer much shorter pairs.
            band_width = max_edits[pairs[0]] + 8
            batch = pairs[: BITS_PER_BATCH // band_width + 1]
            batch = batch[2 * (max_edits[batch] + 8) > band_width]
            is_match[batch] = self._are_within(
                shorter[batch], longer[batch], max_edits[batch]
            )
            pairs = pairs[len(batch) :]
        return is_match, is_candidate & is_long

    def _are_within(
        self, first: np.ndarray, second: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Vectorized `is_within_edit_distance` for pairs in which ``second`` is the longer line.

        Common prefixes and suffixes are skipped. Each pair then uses one bit per diagonal reachable
        within ``max_edits`` (Hyyrö, 2003). Distances never decrease along the diagonal through the
        final cell of the DP matrix, so most pairs terminate early.
        """
        remaining = self._lengths[first]
        length_diff = self._lengths[second] - self._lengths[first]
        columns = self._starts[first]
        rows = self._starts[second]
        end = len(self._codes) - remaining
        remaining -= _common_prefix_lengths(
            self._codes[::-1], end - columns, end - rows - length_diff, remaining
        )
        prefix_len = _common_prefix_lengths(self._codes, columns, rows, remaining)
        remaining -= prefix_len
        max_edits = np.minimum(max_edits, remaining + length_diff)
        n_upper_diags = (max_edits - length_diff) // 2
        width = (int(max_edits.max()) + 9) // 8 * 8
        vn, score_mask = (
            _low_bit_masks(count, width)
            for count in (n_upper_diags, n_upper_diags + length_diff)
        )
        vp, top_score = ~vn, n_upper_diags.copy()
        columns = columns + prefix_len
        rows = rows + prefix_len - n_upper_diags
        pairs = np.arange(len(first))
        is_match = np.zeros(len(first), bool)
        windows = sliding_window_view(self._codes, COLUMNS_PER_STEP + width)
        while len(pairs):
            step = int(np.clip(remaining.max(), 1, COLUMNS_PER_STEP))
            matches = _band_matches(
                windows[columns, :step], windows[rows, : step + width]
            )
            # Treat positions past the end of a pair as matches, so its distance is unchanged.
            matches[np.arange(step)[:, None] >= remaining] = 0xFF
            vp, vn, d0_counts = _advance_bands(matches, vp, vn)
            top_score += step - d0_counts
            n_vp, n_vn = (
                np.bitwise_count(bits & score_mask).sum(1, np.int64)
                for bits in (vp, vn)
            )
            slack = max_edits - (top_score + n_vp - n_vn)
            remaining = np.maximum(remaining - step, 0)
            is_match[pairs] = slack >= remaining
            active = np.flatnonzero((slack >= 0) & (slack < remaining))
            pairs = pairs[active]
            max_edits = max_edits[active]
            remaining = remaining[active]
            top_score = top_score[active]
            vp, vn, score_mask = vp[active], vn[active], score_mask[active]
            columns = columns[active] + step
            rows = rows[active] + step
        return is_match


def is_similar(first: str, second: str, min_percent: int) -> bool:
    """Return whether 1 - Levenshtein distance / longer length is at least ``min_percent`` percent.

    The exact distance takes quadratic time, so long lines are first compared segment by segment.
    That gives an upper bound, and pairs that exceed the limit fall back to an exact check.
    """
    max_len = max(len(first), len(second))
    max_edits = (100 - min_percent) * max_len // 100

    def is_within_limit(size: int) -> bool:
        distances = starmap(edit_distance, _split_aligned_segments(first, second, size))
        return all(total <= max_edits for total in accumulate(distances))

    if abs(len(first) - len(second)) > max_edits:
        return False
    needs_split = max_len > SEGMENT_CHARS[-1]
    if max_len > MAX_BULK_CHARS and not needs_split:
        return is_within_limit(SEGMENT_CHARS[0]) or is_within_edit_distance(
            first, second, max_edits
        )
    return any(map(is_within_limit, SEGMENT_CHARS)) or (
        needs_split and is_within_edit_distance(first, second, max_edits)
    )


def edit_distance(first: str, second: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    char_masks: dict[str, int] = {}
    for pos, char in enumerate(first):
        char_masks[char] = char_masks.get(char, 0) | 1 << pos
    vp, vn = _advance_columns(char_masks, second, len(first), (1 << len(first)) - 1, 0)
    return len(second) + vp.bit_count() - vn.bit_count()


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``.

    Only the band of rows that can still reach the final cell is computed (Ukkonen, 1985).
    """
    codes = np.frombuffer(first.encode("utf-32-le"), "<u4")
    rows = column = np.arange(len(first) + 1)
    for start in range(0, len(second), COLUMNS_PER_BAND):
        chars = second[start : start + COLUMNS_PER_BAND]
        length_diff = len(first) - rows - (len(second) - start)
        active = np.flatnonzero(column + abs(length_diff) <= max_edits)
        if not len(active):
            return False
        max_row = (rows + (max_edits - column + length_diff) // 2)[active].max() + len(
            chars
        )
        rows = np.arange(rows[active[0]], min(max_row, len(first)) + 1)
        band = codes[rows[0] : rows[-1]]
        deltas = np.ones(len(band), np.int64)
        deltas[: active[-1] - active[0]] = np.diff(column[active[0] : active[-1] + 1])
        char_masks = {char: _pack_bits(band == ord(char)) for char in set(chars)}
        vp, vn = _advance_columns(
            char_masks, chars, len(band), _pack_bits(deltas > 0), _pack_bits(deltas < 0)
        )
        deltas = _unpack_bits(vp, len(band)) - _unpack_bits(vn, len(band))
        column = np.append(column[active[0]] + len(chars), deltas).cumsum()
    return bool((column + len(first) - rows).min() <= max_edits)


def _advance_columns(
    char_masks: dict[str, int], chars: str, n_rows: int, vp: int, vn: int
) -> tuple[int, int]:
    """Advance the vertical delta vectors by one DP column for each character in ``chars``."""
    mask = (1 << n_rows) - 1
    for char in chars:
        matches = char_masks.get(char, 0) | vn
        d0 = (((matches & vp) + vp) ^ vp) | matches
        hp = (vn | mask ^ (d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | mask ^ (d0 | hp)) & mask
        vn = hp & d0 & mask
    return vp, vn


def _common_prefix_lengths(
    codes: np.ndarray, first: np.ndarray, second: np.ndarray, most: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of offsets into ``codes``, capped at ``most``."""
    windows = sliding_window_view(codes, COLUMNS_PER_STEP)
    lengths = np.zeros_like(most)
    active = np.flatnonzero(codes[first] == codes[second])
    while len(active):
        left, right = (
            windows[starts[active] + lengths[active]] for starts in (first, second)
        )
        mismatches = left != right
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), COLUMNS_PER_STEP
        )
        active = active[~has_mismatch & (lengths[active] < most[active])]
    return np.minimum(lengths, most)


def _band_matches(columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return match bitmasks by column and pair. Bit i is set if column j matches row j + i."""
    n_pairs, n_columns = columns.shape
    codes = columns.T.ravel()
    diagonals = sliding_window_view(rows.T.ravel(), len(codes))[:-1:n_pairs]
    matches = np.zeros((len(diagonals) // 8, len(codes)), np.uint8)
    for bit in reversed(range(8)):
        matches += matches
        matches |= (diagonals[bit::8] == codes).view(np.uint8)
    return np.ascontiguousarray(matches.T).reshape(n_columns, n_pairs, -1)


def _advance_bands(
    columns: np.ndarray, vp: np.ndarray, vn: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Variant of `_advance_columns` for diagonal bands, which shift down one row per column.

    Also returns the number of zero deltas along each band's top diagonal. All bands are packed into
    one integer, with the highest bit of each reserved as a guard bit to stop carries.
    """
    n_pairs, n_bytes = vp.shape
    low_bits = int.from_bytes((1).to_bytes(n_bytes, "little") * n_pairs, "little")
    mask, packed_counts = (low_bits << 8 * n_bytes - 1) - low_bits, 0
    packed_vp, packed_vn = (
        int.from_bytes(bits.tobytes(), "little") & mask for bits in (vp, vn)
    )
    for column in columns:
        matches = int.from_bytes(column.tobytes(), "little") | packed_vn
        d0 = ((((matches & packed_vp) + packed_vp) ^ packed_vp) | matches) & mask
        hp = packed_vn | mask ^ (d0 | packed_vp)
        d0_shifted = d0 >> 1 & mask
        packed_vp, packed_vn = (
            packed_vp & d0 | mask ^ (d0_shifted | hp),
            d0_shifted & hp,
        )
        packed_counts += d0 & low_bits
    data = b"".join(
        bits.to_bytes(vp.size, "little")
        for bits in (packed_vp, packed_vn, packed_counts)
    )
    vp, vn, counts = np.frombuffer(data, np.uint8).reshape(3, n_pairs, n_bytes)
    return vp, vn, counts[:, 0]


def _low_bit_masks(counts: np.ndarray, width: int) -> np.ndarray:
    return np.packbits(np.arange(width) < counts[:, None], axis=1, bitorder="little")


def _pack_bits(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _unpack_bits(bits: int, count: int) -> np.ndarray:
    data = np.frombuffer(bits.to_bytes(count // 8 + 1, "little"), np.uint8)
    return np.unpackbits(data, count=count, bitorder="little").astype(np.int64)


def _split_aligned_segments(
    first: str, second: str, size: int
) -> Iterator[tuple[str, str]]:
    """Recursively halve the longer line and split the other at the nearest matching anchor."""
    if first == second:
        return
    shorter, longer = sorted((first, second), key=lambda line: (len(line), line))
    if len(longer) <= size:
        yield longer, shorter
        return
    middle = len(longer) // 2
    expected = len(shorter) // 2
    anchor = longer[middle : middle + ANCHOR_CHARS]
    matches = {
        shorter.find(anchor, expected),
        shorter.rfind(anchor, 0, expected + ANCHOR_CHARS),
    }
    split_pos = min(
        sorted(matches - {-1}), key=lambda pos: abs(pos - expected), default=expected
    )
    yield from _split_aligned_segments(longer[:middle], shorter[:split_pos], size)
    yield from _split_aligned_segments(longer[middle:], shorter[split_pos:], size)
