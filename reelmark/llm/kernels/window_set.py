"""A hash index of benchmark word n-grams for detecting contamination in training texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmark.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    to_bytes_and_offsets,
    segment_indices,
)
from reelmark.llm.kernels.words import TokenizedTexts, hash_windows, split_words


class NgramTable(NamedTuple):
    """The distinct n-grams of one width, sorted by hash."""

    width: int
    hashes: np.ndarray
    starts: np.ndarray  # word offset of one occurrence in the benchmark
    items: pa.ListArray  # row indices of the benchmark items containing the n-gram


class NgramIndex:
    """An index of each item's ``width``-word n-grams. Shorter items are indexed as one n-gram."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, width: int) -> None:
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        self.item_ids = item_ids
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        widths = np.minimum(words.counts, width)
        self.by_width = [
            self._collect(words, np.flatnonzero(widths == width), int(width))
            for width in np.unique(widths[widths > 0])
        ]

    def scan(self, texts: pa.Array) -> list[tuple]:
        """Return the word count, matched word positions and matched item IDs for each text."""
        words = split_words(texts)
        codes = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        is_match = np.zeros(len(codes), bool)
        item_ids_by_row: dict[int, set] = {}
        for table in self.by_width:
            starts, ngram_idx = self._occurrences(table, codes, words.offsets)
            is_match[starts[:, None] + np.arange(table.width)] = True
            bounds = np.searchsorted(starts, words.offsets)
            for row in np.flatnonzero(np.diff(bounds)):
                row_matches = np.unique(ngram_idx[bounds[row] : bounds[row + 1]])
                ids = self.item_ids.take(
                    table.items.take(row_matches).flatten().unique()
                )
                item_ids_by_row.setdefault(row, set()).update(
                    ids.drop_null().to_pylist()
                )

        results = [(count, [], []) for count in words.counts.tolist()]
        for row, ids in item_ids_by_row.items():
            row_matches = is_match[words.offsets[row] : words.offsets[row + 1]]
            results[row] = (
                len(row_matches),
                np.flatnonzero(row_matches).tolist(),
                list(ids),
            )
        return results

    def _collect(
        self, words: TokenizedTexts, items: np.ndarray, width: int
    ) -> NgramTable:
        item_idx, positions = segment_indices(words.counts[items] - width + 1)
        starts = words.offsets[items[item_idx]] + positions
        ngram_keys = (
            _gather_ngrams(self.codes, starts, width)
            .view(f"V{self.codes.itemsize * width}")
            .ravel()
        )
        _, first_idx, ngram_ids = np.unique(
            ngram_keys, return_index=True, return_inverse=True
        )
        postings = pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.bincount(ngram_ids)),
            items[item_idx[np.argsort(ngram_ids)]].astype(np.int32),
        )
        hashes = _hash_code_ngrams(self.codes, width)[starts[first_idx]]
        order = np.argsort(hashes)
        return NgramTable(
            width, hashes[order], starts[first_idx][order], postings.take(order)
        )

    def _occurrences(
        self, table: NgramTable, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start in ``codes`` and row in ``table``, verified word by word."""
        width = table.width
        n_unknown = lengths_to_offsets(codes < 0)
        starts = np.flatnonzero(n_unknown[width:] == n_unknown[:-width])
        starts = starts[
            starts + width <= offsets[np.searchsorted(offsets, starts, "right")]
        ]
        hashes = _hash_code_ngrams(codes, width)[starts]
        low = np.searchsorted(table.hashes, hashes)
        query_idx, positions = segment_indices(
            np.searchsorted(table.hashes, hashes, "right") - low
        )
        starts = starts[query_idx]
        ngram_idx = low[query_idx] + positions
        expected = _gather_ngrams(self.codes, table.starts[ngram_idx], width)
        is_match = (_gather_ngrams(codes, starts, width) == expected).all(axis=1)
        return starts[is_match], ngram_idx[is_match]


def cut_words(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Remove the word spans at the ascending positions in ``places``. Null texts stay null."""
    cleaned = [
        (
            b"".join(_split_at_positions(text, np.array(positions.as_py())))
            if text.is_valid
            else None
        )
        for text, positions in zip(texts, places)
    ]
    return pa.array(cleaned, pa.string())


def _split_at_positions(text: pa.Scalar, places: np.ndarray) -> Iterator[bytes]:
    text_array = pa.array([text])
    words, (data, _) = split_words(text_array), to_bytes_and_offsets(text_array)
    cursor = 0
    for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
        yield data[cursor : words.starts[run[0]]]
        cursor = words.ends[run[-1]]
    yield data[cursor:]


def _hash_code_ngrams(codes: np.ndarray, width: int) -> np.ndarray:
    return hash_windows(mix(codes.astype(np.uint64) + GOLDEN_RATIO_64), width)


def _gather_ngrams(codes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return np.stack([codes[starts + offset] for offset in range(width)], axis=1)
