"""Vectorized tokenization, word hashing and sliding-window hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmark.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    mix,
    lengths_to_offsets,
    to_bytes_and_offsets,
    segment_indices,
    sum_segments,
)

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
IS_WORD_BYTE = bytes(byte not in SEPARATORS for byte in range(256))
LOWER_CASE = bytes(range(256)).lower()

# Characters of scripts written without spaces, and non-ASCII whitespace, punctuation or symbols.
UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts. The words of text i are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray  # byte offsets into the concatenated texts
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def _character_keys(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack each character's UTF-8 bytes into an integer key that sorts in code point order."""
    uint32_view = np.ndarray(len(data), ">u4", data + bytes(3), strides=1)
    return uint32_view[starts] >> 8 * (4 - lengths)


def _character_ranges() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start key, unspaced flag and separator flag of each non-ASCII character range."""
    code_points = np.r_[0x80:0xD800, 0xE000:0x110000].astype("<u4")
    data = code_points.tobytes().decode("utf-32-le").encode()
    lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    offsets = lengths_to_offsets(lengths)
    chars = to_binary_array(data, offsets).cast(pa.large_string())
    matches = np.stack(
        [
            pc.match_substring_regex(chars, pattern)
            for pattern in (UNSPACED_SCRIPT_PATTERN, NON_ASCII_SEPARATOR_PATTERN)
        ]
    )
    range_starts = np.flatnonzero(np.append(True, np.diff(matches).any(axis=0)))
    is_unspaced, is_separator = matches[:, range_starts]
    keys = _character_keys(data, offsets[range_starts], lengths[range_starts])
    return keys, is_unspaced, is_separator & ~is_unspaced


# A precomputed lookup table is much faster than running the regexes over every text.
RANGE_STARTS, IS_UNSPACED, IS_MARK = _character_ranges()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on non-alphanumeric ASCII characters and lowercase ASCII letters."""
    data, text_offsets = to_bytes_and_offsets(texts)
    return _split_buffer(data, text_offsets, text_offsets)


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase Unicode alphanumeric runs; each Han or kana character is a word."""
    data, text_offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
    buffer = np.frombuffer(data, np.uint8).copy()
    starts = np.flatnonzero(buffer >= 0xC0)
    lengths = 2 + (buffer[starts] >= 0xE0) + (buffer[starts] >= 0xF0)
    range_idx = (
        np.searchsorted(RANGE_STARTS, _character_keys(data, starts, lengths), "right")
        - 1
    )
    separator_idx = np.flatnonzero(IS_MARK[range_idx])
    unspaced_idx = np.flatnonzero(IS_UNSPACED[range_idx])
    char_idx, byte_idx = segment_indices(lengths[separator_idx])
    buffer[starts[separator_idx][char_idx] + byte_idx] = ord(" ")
    split_points = np.concatenate(
        [
            text_offsets,
            starts[unspaced_idx],
            starts[unspaced_idx] + lengths[unspaced_idx],
        ]
    )
    return _split_buffer(buffer.tobytes(), text_offsets, split_points)


def _split_buffer(
    data: bytes, text_offsets: np.ndarray, split_points: np.ndarray
) -> TokenizedTexts:
    """Tokenize concatenated texts like `split_words`, forcing word boundaries at ``split_points``."""
    in_word = np.frombuffer(b"\0" + data.translate(IS_WORD_BYTE) + b"\0", bool)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[split_points] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    values = to_binary_array(
        data.translate(LOWER_CASE, SEPARATORS), lengths_to_offsets(ends - starts)
    )
    return TokenizedTexts(values, np.searchsorted(starts, text_offsets), starts, ends)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    data, offsets = to_bytes_and_offsets(words)
    return hash_ranges(data, offsets[:-1], np.diff(offsets))


def hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range of ``data``, reading it in 8-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    hashes = mix(uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_idx] - 1) // 8
    range_idx, block_idx = segment_indices(n_extra_blocks)
    range_idx = long_idx[range_idx]
    offsets = 8 * (block_idx + 1)
    blocks = (
        uint64_view[starts[range_idx] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[range_idx] - offsets, 8)]
    )
    hashes[long_idx] += sum_segments(
        mix(mix(blocks) + offsets.view(np.uint64)), lengths_to_offsets(n_extra_blocks)
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every full sliding window of ``width`` consecutive values."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[offset : offset + n_windows]
    return window_hashes
