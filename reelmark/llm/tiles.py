"""Pairwise comparison within buckets of any size, without materializing a row per pair.

A bucket that is too large for one task is split into chunks, and each pair of chunks forms a tile.
A kernel compares the rows of a tile and returns at most one output row per input row.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmark.operators.joins import lookup_join
from reelmark.session import get_shuffle_partitions
from reelmark.sources.scratch import materialize

TILE_KEY = ("bucket", "low_chunk", "high_chunk")
TILES_PER_BATCH = 1_000
EDGES_SCHEMA = "node long, root long"

# Approximate size of a batch of tiles. A batch may also include one tile that exceeds this size.
BYTES_PER_LOT = 8 << 20


def assign_tiles(
    members: DataFrame, load: Column, is_settled: Column | None = None
) -> DataFrame:
    """Replicate each member (``bucket``, ``node``) to every tile that contains its chunk.

    ``load`` is the fraction of a chunk's capacity that a member uses. Members matching
    ``is_settled`` go into separate chunks, which are paired only with chunks of unresolved members.
    ``members`` is scanned twice.
    """
    is_open = F.lit(True) if is_settled is None else ~is_settled
    bucket_sizes = members.groupBy("bucket").agg(
        _count_chunks(load, is_open).alias("n_open"),
        _count_chunks(load, ~is_open).alias("n_settled"),
    )
    large_buckets = materialize(
        bucket_sizes.where("n_open > 1 OR n_settled > 0"), "large-buckets"
    )
    n_open = F.coalesce("n_open", F.lit(1))
    n_settled = F.zeroifnull("n_settled")
    chunk = F.when(is_open, _hash_to_chunk(n_open)).otherwise(
        n_open + _hash_to_chunk(n_settled)
    )
    n_tiles = F.when(is_open, n_open + n_settled).otherwise(n_open)
    with_sizes = lookup_join(members, large_buckets, "bucket", "left").where(
        n_tiles > 0
    )
    chunk_pairs = with_sizes.select(
        *members.columns,
        chunk.alias("chunk"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("other"),
    )
    return chunk_pairs.select(
        *members.columns,
        F.least("chunk", "other").alias("low_chunk"),
        F.greatest("chunk", "other").alias("high_chunk"),
        F.signum(F.col("chunk") - F.col("other")).cast("byte").alias("side"),
    )


def connect_members(
    members: DataFrame,
    load: Column,
    kernel: Callable[..., tuple],
    inputs: Iterable[str],
    in_bulk: bool = False,
) -> DataFrame:
    """Return edges (node, root) spanning the connected components ``kernel`` finds in each bucket.

    The kernel pairs nodes with the smallest node in their component. The smallest node of a large
    bucket, its pivot, is first compared with every chunk. Members connected to the pivot need not
    be compared with each other, so a large cluster of near-duplicates has roughly linear cost.
    """
    bucket_sizes = members.groupBy("bucket").agg(
        _count_chunks(load, F.lit(True)).alias("n_chunks"), F.min("node").alias("pivot")
    )
    large_buckets = materialize(bucket_sizes.where(F.col("n_chunks") > 1), "pivots")
    if large_buckets.isEmpty():
        return compare_tiles(
            _assign_diagonal_tiles(members, F.lit(0)),
            kernel,
            inputs,
            EDGES_SCHEMA,
            in_bulk,
        )
    large_bucket_members = materialize(
        lookup_join(members, large_buckets, "bucket"), "crowd"
    )
    all_chunks = F.sequence(F.lit(0), F.col("n_chunks") - 1)
    assigned_chunk = _hash_to_chunk(F.col("n_chunks"))
    chunks = F.when(F.col("node") == F.col("pivot"), all_chunks).otherwise(
        F.array(assigned_chunk)
    )
    pivot_tiles = _assign_diagonal_tiles(
        large_bucket_members.withColumn("chunk", F.explode(chunks)), F.col("chunk")
    )
    initial_edges = compare_tiles(pivot_tiles, kernel, inputs, EDGES_SCHEMA, in_bulk)
    initial_edges = materialize(initial_edges.distinct(), "first-links")

    reachable = initial_edges.select(
        "node", F.col("root").alias("pivot"), F.lit(True).alias("is_reached")
    )
    flagged_members = large_bucket_members.join(reachable, ["node", "pivot"], "left")
    remaining_tiles = assign_tiles(
        flagged_members, load, is_settled=F.col("is_reached").isNotNull()
    )
    small_bucket_tiles = _assign_diagonal_tiles(
        lookup_join(members, large_buckets, "bucket", "anti"), F.lit(0)
    )
    tiles = small_bucket_tiles.union(remaining_tiles.select(small_bucket_tiles.columns))
    return initial_edges.union(
        compare_tiles(tiles, kernel, inputs, EDGES_SCHEMA, in_bulk)
    )


def compare_tiles(
    df: DataFrame,
    kernel: Callable[..., tuple],
    inputs: Iterable[str],
    output_schema: str,
    in_bulk: bool = False,
) -> DataFrame:
    """Call ``kernel`` with each tile's ``inputs`` as NumPy arrays. It must return a tuple of columns.

    The ``side`` input is 0 when a chunk is paired with itself; otherwise -1 or 1 identifies the chunk.
    With ``in_bulk``, each call receives the concatenated rows of multiple tiles and their ``sizes``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def to_record_batch(results: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [*map(np.concatenate, zip(*results))], schema=arrow_schema
        )

    def run_per_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for tile in _iter_tiles(batches):
            if len(tile[0]) > 1:
                results.append(kernel(*tile))
            if len(results) == TILES_PER_BATCH:
                yield to_record_batch(results)
                results = []
        if results:
            yield to_record_batch(results)

    def run_in_bulk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, offsets in _iter_tile_batches(batches):
            yield to_record_batch([kernel(*columns, sizes=np.diff(offsets))])

    # Tiles are far more compute-intensive than their size suggests, so partitions must not be coalesced.
    partitioned = df.select(*TILE_KEY, *inputs).repartition(
        get_shuffle_partitions(df.sparkSession), *TILE_KEY
    )
    map_func = run_in_bulk if in_bulk else run_per_tile
    return partitioned.sortWithinPartitions(*TILE_KEY).mapInArrow(
        map_func, output_schema
    )


def _assign_diagonal_tiles(members: DataFrame, chunk: Column) -> DataFrame:
    """Pair each ``chunk`` of a bucket only with itself."""
    return members.withColumns({"low_chunk": chunk, "high_chunk": chunk})


def _count_chunks(load: Column, condition: Column) -> Column:
    return F.ceil(F.sum(F.when(condition, F.least(load, F.lit(1))).otherwise(0)))


def _hash_to_chunk(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_chunks)


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the input columns of each tile from batches sorted by tile key.

    Most tiles are tiny, so the per-group messaging overhead of ``applyInArrow`` would dominate.
    """
    for columns, offsets in _iter_tile_batches(batches):
        for start, stop in pairwise(offsets.tolist()):
            yield [column[start:stop] for column in columns]


def _iter_tile_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Yield batches of complete tiles as (input columns, tile offsets)."""
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        rows_per_slice = max(len(batch) * BYTES_PER_LOT // (8 * batch.nbytes), 1)
        for start in range(0, len(batch), rows_per_slice):
            batch_slice = batch.slice(start, rows_per_slice)
            n_bytes += batch_slice.nbytes
            if buffer and n_bytes >= BYTES_PER_LOT:
                boundary = _tile_offsets([buffer[-1][-1:], batch_slice])[-2] - 1
                if boundary >= 0:
                    yield _to_tile_batch([*buffer, batch_slice[:boundary]])
                    buffer, batch_slice, n_bytes = (
                        [],
                        batch_slice[boundary:],
                        batch_slice[boundary:].nbytes,
                    )
            buffer.append(batch_slice)
    if buffer:
        yield _to_tile_batch(buffer)


def _to_tile_batch(
    batches: list[pa.RecordBatch],
) -> tuple[list[np.ndarray], np.ndarray]:
    inputs = pa.Table.from_batches(batches).columns[len(TILE_KEY) :]
    return [column.to_numpy().copy() for column in inputs], _tile_offsets(batches)


def _tile_offsets(batches: list[pa.RecordBatch]) -> np.ndarray:
    """Return the start offset of each tile, followed by the total row count."""
    keys = np.stack(
        [
            key.to_numpy()
            for key in pa.Table.from_batches(batches).columns[: len(TILE_KEY)]
        ]
    )
    return np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True])
