"""Input encoding for the toxicity model: overlapping word windows and hashed word features."""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmark.llm.kernels.arrays import (
    lengths_to_offsets,
    to_bytes_and_offsets,
    segment_indices,
)
from reelmark.llm.kernels.words import hash_ranges, hash_words, split_normalized_words

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

# Prefix, suffix and n-gram lengths, in bytes.
AFFIX_LENGTHS = range(3, 11)
N_GRAM_LENGTH = 4

WHOLE_WORD, BEGINNING, ENDING, N_GRAM = range(4)


class TextWindows(NamedTuple):
    """Sliding windows over a batch of texts. Text i has ``rows[offsets[i]:offsets[i + 1]]``.

    Rows contain word ids. Id 0 is used for padding and for words with no feature in the vocabulary.
    """

    rows: np.ndarray
    offsets: np.ndarray
    n_words: int
    words: (
        np.ndarray
    )  # parallel to ``features``, forming (word id, vocabulary index) pairs
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray) -> Self:
        """Build at least one window per text, with the last window ending at the last word."""
        words = split_normalized_words(texts)
        encoded = words.values.dictionary_encode()
        word_idx, features = extract_word_features(encoded.dictionary)
        vocab_idx = (
            pc.index_in(pa.array(features), pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        word_idx = word_idx[vocab_idx >= 0]
        vocab_idx = vocab_idx[vocab_idx >= 0]
        is_known = np.bincount(word_idx, minlength=len(encoded.dictionary)) > 0
        word_ids = (np.cumsum(is_known) * is_known).astype(np.int32)

        last_starts = np.maximum(words.counts - WINDOW_WORDS, 0)
        n_windows = 1 - (-last_starts // WINDOW_STRIDE)
        text_idx, window_idx = segment_indices(n_windows)
        starts = words.offsets[text_idx] + np.minimum(
            WINDOW_STRIDE * window_idx, last_starts[text_idx]
        )
        positions = starts[:, None] + np.arange(WINDOW_WORDS)
        positions[positions >= words.offsets[text_idx + 1, None]] = -1
        rows = np.append(word_ids[encoded.indices], np.int32(0))[positions]
        return cls(
            rows,
            lengths_to_offsets(n_windows),
            1 + is_known.sum(),
            word_ids[word_idx],
            vocab_idx,
        )

    def vectors(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the sum of the feature embeddings for each word id."""
        return scatter_add_rows(embeddings[self.features], self.words, self.n_words)


def extract_word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and feature hashes.

    The two low bits of a hash encode the feature type.
    """
    data, offsets = to_bytes_and_offsets(words)
    lengths = np.diff(offsets)
    parts = [(np.flatnonzero(lengths), hash_words(words)[lengths > 0], WHOLE_WORD)]

    def add_features(
        word_idx: np.ndarray, starts: np.ndarray, length: int, kind: int
    ) -> None:
        parts.append(
            (word_idx, hash_ranges(data, starts, np.full(len(starts), length)), kind)
        )

    for length in AFFIX_LENGTHS:
        word_idx = np.flatnonzero(lengths >= length)
        add_features(word_idx, offsets[word_idx], length, BEGINNING)
        add_features(word_idx, offsets[word_idx + 1] - length, length, ENDING)
    word_idx, positions = segment_indices(np.maximum(lengths - N_GRAM_LENGTH + 1, 0))
    add_features(word_idx, offsets[word_idx] + positions, N_GRAM_LENGTH, N_GRAM)
    features = [hashes << 2 | kind for _, hashes, kind in parts]
    return np.concatenate([word_idx for word_idx, *_ in parts]), np.concatenate(
        features
    )


def features_by_text(texts: pa.Array) -> list[np.ndarray]:
    """Return the feature hashes of each text's distinct words."""
    words = split_normalized_words(texts)
    distinct_words = (
        words.values[start:stop].unique() for start, stop in pairwise(words.offsets)
    )
    return [
        extract_word_features(text_words)[1].view(np.int64)
        for text_words in distinct_words
    ]


def scatter_add_rows(
    rows: np.ndarray, targets: np.ndarray, n_targets: int
) -> np.ndarray:
    """Sum ``rows`` grouped by their target index."""
    columns = [np.bincount(targets, column, n_targets) for column in rows.T]
    return np.stack(columns, axis=1).astype(rows.dtype)
