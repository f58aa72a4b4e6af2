"""Helpers for ragged arrays: many short segments stored as one flat array plus start offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about 50 times the size of the input text and should fit in CPU cache.
SLICE_BYTES = 1 << 19
CACHE_LINE_BYTES = 64

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def mix_in_place(values: np.ndarray, scratch: np.ndarray) -> None:
    """Apply `mix` without allocating. ``scratch`` must have the same shape and is overwritten."""
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= np.right_shift(values, shift, out=scratch)
        values *= multiplier
    values ^= np.right_shift(values, 31, out=scratch)


def allocate_aligned(size: int, dtype: type) -> np.ndarray:
    """Allocate an uninitialized array aligned to a cache line, for faster SIMD instructions."""
    n_bytes = size * np.dtype(dtype).itemsize
    buffer = np.empty(n_bytes + CACHE_LINE_BYTES, np.uint8)
    return buffer[-buffer.ctypes.data % CACHE_LINE_BYTES :][:n_bytes].view(dtype)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of unsigned values, wrapping on overflow. Empty segments sum to 0."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of at most ``max_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        stop = max(int(max_stop), start + 1)
        yield slice(start, stop)
        start = stop


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    data, offsets = to_buffer_and_offsets(texts)
    return data.to_pybytes(), offsets


def to_buffer_and_offsets(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Zero-copy variant of `to_bytes_and_offsets`."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(
    data: bytes | pa.Buffer | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
