"""Dictionary-encoded document blocks: distinct words plus an index (slot) per word position."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmark.llm.kernels.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    slice_by_bytes,
)
from reelmark.llm.kernels.byte_pairs import pre_tokenize

Batches = Iterator[pa.RecordBatch]

LONG_LIST_TYPE = pa.list_(pa.int64())
RUNS_TYPE = pa.list_(
    pa.struct(
        {"doc_ids": LONG_LIST_TYPE, "n_words": LONG_LIST_TYPE, "slots": pa.binary()}
    )
)


def split_into_blocks(
    documents: Batches, char_classes: np.ndarray, block_bytes: int
) -> Batches:
    """Yield one row per block with its distinct ``words`` and ``runs`` of encoded documents."""
    for batch in documents:
        for part in slice_by_bytes(batch["text"], block_bytes):
            yield _build_block(batch[part], char_classes)


def bundle(answers: Batches) -> Batches:
    """Pack token rows, sorted by block and slot, into one row per block at a third of the size."""
    for batch in answers:
        blocks, block_starts = np.unique(batch["block"], return_index=True)
        tokens, offsets = to_bytes_and_offsets(batch["tokens"])
        slots = batch["slot"].to_numpy()
        lengths = np.diff(offsets)
        indexes, token_chunks = [], []
        for start, stop in pairwise([*block_starts, len(batch)]):
            slot_deltas = np.diff(slots[start:stop], prepend=0)
            indexes.append(
                b"".join(
                    _to_byte_planes(np.concatenate([slot_deltas, lengths[start:stop]]))
                )
            )
            token_chunks.append(tokens[offsets[start] : offsets[stop]])
        yield pa.record_batch(
            {"block": blocks, "index": indexes, "tokens": token_chunks}
        )


def reassemble_documents(blocks: Batches, id_dtype: str) -> Batches:
    """Rebuild each document's ``doc_id`` and ``ids`` from its block's ``runs`` and ``bundles``."""
    for batch in blocks:
        for runs, bundles in zip(batch["runs"], batch["bundles"]):
            tokens = _tokens_by_slot(bundles.as_py() or [{"index": b"", "tokens": b""}])
            for run in runs.as_py():
                word_offsets = lengths_to_offsets(run["n_words"])
                slots = _from_byte_planes(
                    pa.decompress(run["slots"], 4 * word_offsets[-1], "zstd")
                )
                data, offsets = to_bytes_and_offsets(tokens.take(slots))
                ids = np.frombuffer(data, id_dtype)
                id_lists = pa.ListArray.from_arrays(
                    offsets[word_offsets] // ids.itemsize, ids.astype("i4")
                )
                doc_ids = pa.array(run["doc_ids"], pa.int64())
                yield pa.record_batch({"doc_id": doc_ids, "ids": id_lists})


def join_strips(strips: Batches) -> Batches:
    """Concatenate each document's segments. Relies on broadcast joins keeping them adjacent."""
    pending = []
    for batch in strips:
        starts = np.flatnonzero(batch["position"].to_numpy() == 0)
        if len(starts):
            yield _merge_segments(pa.concat_batches([*pending, batch[: starts[-1]]]))
            pending, batch = [], batch[starts[-1] :]
        pending.append(batch)
    if pending:
        yield _merge_segments(pa.concat_batches(pending))


def _build_block(documents: pa.RecordBatch, char_classes: np.ndarray) -> pa.RecordBatch:
    runs, chunks = [], []
    for chunk in slice_by_bytes(documents["text"], 1 << 20):
        words, counts = pre_tokenize(documents["text"][chunk], char_classes)
        runs.append(
            {"doc_ids": documents["doc_id"][chunk].to_pylist(), "n_words": counts}
        )
        chunks.append(words.cast(pa.binary()).dictionary_encode())
    chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
    words = chunks[0].dictionary
    frequencies = sum(
        np.bincount(chunk.indices, minlength=len(words)) for chunk in chunks
    )

    # Assign low slots to frequent words and sort words of similar frequency in byte order, so that
    # both the slots and the words compress well.
    sort_keys = pa.table({"frequency": np.log2(frequencies) // 3, "word": words})
    order = pc.sort_indices(
        sort_keys, [("frequency", "descending"), ("word", "ascending")]
    )
    slot_by_word = np.argsort(order)
    for run, chunk in zip(runs, chunks):
        planes = _to_byte_planes(slot_by_word[chunk.indices])
        run["slots"] = b"".join(
            pa.compress(plane, "zstd", asbytes=True) for plane in planes
        )
    words = pa.ListArray.from_arrays([0, len(words)], words.take(order))
    return pa.record_batch({"words": words, "runs": pa.array([runs], RUNS_TYPE)})


def _tokens_by_slot(bundles: list[dict]) -> pa.Array:
    slot_deltas, lengths = zip(
        *(_from_byte_planes(packed["index"]).reshape(2, -1) for packed in bundles)
    )
    data = b"".join(packed["tokens"] for packed in bundles)
    tokens = to_binary_array(data, lengths_to_offsets(np.concatenate(lengths)))
    return tokens.take(np.argsort(np.concatenate([*map(np.cumsum, slot_deltas)])))


def _merge_segments(strips: pa.RecordBatch) -> pa.RecordBatch:
    positions = strips["position"].to_numpy()
    if ((positions > 0) & (np.diff(positions, prepend=-1) != 1)).any():
        raise RuntimeError("the strips of a document did not arrive in order")
    starts = np.flatnonzero(positions == 0)
    segment_offsets = np.append(starts, len(strips))
    id_offsets = lengths_to_offsets(pc.list_value_length(strips["ids"]).to_numpy())[
        segment_offsets
    ]
    return pa.record_batch(
        {
            "doc_id": strips["doc_id"].take(starts),
            "ids": pa.ListArray.from_arrays(id_offsets, strips["ids"].flatten()),
            "decoded": pc.binary_join(
                pa.ListArray.from_arrays(segment_offsets, strips["decoded"]), b""
            ),
        }
    )


def _to_byte_planes(values: np.ndarray) -> list[bytes]:
    """Split uint32 values into byte planes, lowest byte first. High planes are mostly zeros."""
    return [
        plane.tobytes()
        for plane in values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    ]


def _from_byte_planes(data: bytes | pa.Buffer) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).ravel().view("<u4")
