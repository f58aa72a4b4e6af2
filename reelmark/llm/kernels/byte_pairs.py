r"""The two local steps of byte-level BPE: pre-tokenizing texts and applying merges to a word.

Pre-tokenization is vectorized over a whole array and yields the same words as this pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import heapq
import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmark.llm.kernels.arrays import to_binary_array, to_bytes_and_offsets

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The code points with the Unicode property White_Space.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    data = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
    characters = to_binary_array(data, _character_starts(data)).cast(pa.string())
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    char_classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    char_classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
    char_classes[WHITE_SPACE] = SPACE
    return char_classes


def pre_tokenize(
    texts: pa.Array, char_class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as byte strings, and the word count of each text."""
    data, text_offsets = to_bytes_and_offsets(texts)
    char_offsets = _character_starts(data)
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    char_classes = char_class_table[code_points]
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, text_offsets)] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_start[1:-1]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    word_offsets = char_offsets[is_word_start]
    return to_binary_array(data, word_offsets), np.diff(
        np.searchsorted(word_offsets, text_offsets)
    )


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Tokenize a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    A heap keeps the run time near linear for words of any length.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Tokens are indexed by start offset. An end of 0 marks a token merged into the previous one.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pairs = [
        (ranks.get(word[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    ]
    pairs = sorted(pair for pair in pairs if pair[0] is not None)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        prev_start = prev_starts[start]
        if start and (rank := ranks.get(word[prev_start:end])) is not None:
            heapq.heappush(pairs, (rank, prev_start, end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heapq.heappush(pairs, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _character_starts(data: bytes) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80)
