"""Remove exact and near-duplicate lines across the corpus.

1. Normalize and hash every line. Identical lines collapse into one node.
2. In the same pass, compute MinHash bands and four 64-bit SimHashes from each line's character
   n-grams. Shuffle nodes by band and compare the SimHashes of nodes that share one.
3. Fetch the text and verify edit similarity only for candidates with similar SimHashes.
4. Keep the first occurrence in each connected component.
"""

from contextvars import copy_context
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.llm.columns import let, pack_columns, sanitize_text, unpack_columns
from reelmark.llm.kernels.simhash import (
    BAND_COLUMNS,
    SIMHASH_COLUMNS,
    cluster_packed_entries,
    cluster_tile,
    normalise,
    pack_entries,
    sketch_lines,
    verify_tile,
)
from reelmark.llm.tasks import map_slices
from reelmark.llm.tiles import EDGES_SCHEMA, connect_members
from reelmark.operators.components import connected_components
from reelmark.operators.joins import shuffle_hash_join, lookup_join
from reelmark.session import get_core_count
from reelmark.sources.scratch import (
    materialize,
    materialize_and_release,
    materialize_and_clean_up,
    materialize_hashes,
    scratch_scope,
)

DOCUMENT_KEY = ["rank", "text_hash"]
LINE_KEY = [*DOCUMENT_KEY, "line_no"]
CONTENT_KEY = ["digest", "checksum"]
NULL_ID_RANK = (1 << 63) - 1

LINE_FIELDS = ["line_no: int", "step: int", *(f"{name}: long" for name in CONTENT_KEY)]
SKETCH_FIELDS = [
    *(f"{name}: long" for name in SIMHASH_COLUMNS),
    *(f"{name}: int" for name in BAND_COLUMNS),
]
SKETCHES_SCHEMA = (
    f"array<struct<{', '.join([*LINE_FIELDS, 'sketch: long', *SKETCH_FIELDS])}>>"
)
ENTRY_FIELDS = [
    "node: long",
    "band: int",
    *(f"{name}: long" for name in SIMHASH_COLUMNS),
]
EDGES_AND_SKEWED_SCHEMA = (
    f"{EDGES_SCHEMA}, crowd array<struct<{', '.join(ENTRY_FIELDS)}>>"
)

# Identical lines are sketched only once within this many bytes of text.
SEEN_CACHE_BYTES = 32 << 20

# Target shard size. Band entries are packed into blobs because shuffling one row per entry is slow.
ENTRIES_PER_SHARD = 250_000

# Python task startup costs about as much as processing a shard, so each task handles several.
SHARDS_PER_TASK = 4

# Skewed bands, with more sketches than fit in a chunk, are split across tiles instead. The largest
# are detected by sampling about this many sketches per chunk; any others are still compared in full
# within their shard.
SAMPLE_PER_CHUNK = 64
MAX_SKEWED_BANDS = 100_000

# Bucket members are shuffled once per chunk of the bucket, so chunks must stay large.
FINGERPRINTS_PER_CHUNK = 16_384
LINES_PER_CHUNK = 4_096
BYTES_PER_CHUNK = 8 << 20

# Process the bands of a large corpus in several passes to limit peak shuffle disk usage.
ENTRIES_PER_PASS = 12_000_000
MAX_PASSES = 16


class LineSimilarityConfig(NamedTuple):
    """Thresholds for treating two lines as near duplicates.

    Edit similarity must be at least ``min_percent``. It is computed for lines that share a band
    and whose 256-bit SimHashes are within Hamming distance ``max_bits``. Changing a fifth of a
    line's words flips about 70 bits; unrelated lines differ in about 120.
    """

    max_bits: int = 88
    min_percent: int = 80


def dedup_lines(
    docs: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` and ``n_removed_lines``.

    Lines are split on line feeds and compared in full, ignoring case, punctuation and extra spaces.
    Each cluster of similar lines keeps its first line in the document with the smallest id. Null
    ids sort last, and ties on id are broken by a hash of the text.

    Lines without a letter or digit are always kept. Null text stays null and, like empty text, has
    no lines. Rows with the same id and text are treated as one document and get the same result.
    Empty input produces empty output.
    """
    keys = _document_keys()
    keyed_docs = docs.select("doc_id", "text").withColumns(keys)
    lines, candidates = _scan_lines(docs, config)
    removals = _find_lines_to_remove(
        lines, _link_similar_lines(candidates, keyed_docs, lines, config)
    )

    joined = shuffle_hash_join(
        pack_columns(docs, **keys), removals, DOCUMENT_KEY, "left", skew_of=lines
    )
    text = F.col("row.text").cast("string")
    removed = F.col("removed")
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return unpack_columns(
        joined,
        text=F.when(removed.isNull(), text).otherwise(_remove_lines(text, removed)),
        n_lines=F.when(text != "", n_newlines + 1).otherwise(0).cast("long"),
        n_removed_lines=F.coalesce(F.array_size(removed), F.lit(0)).cast("long"),
    )


def _document_keys() -> dict[str, Column]:
    return {
        "rank": F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_RANK)),
        "text_hash": F.xxhash64("doc_id", "text"),
    }


def _scan_lines(
    docs: DataFrame, config: LineSimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Materialize all lines containing a word and the near-duplicate candidates in one text scan."""
    # The sketches dominate disk usage and are deleted when the scratch scope exits. Both results
    # are materialized in the outer context so that they outlive it.
    materialize_outside_scope = partial(copy_context().run, materialize_hashes)
    with scratch_scope(docs.sparkSession):
        sketches = _compute_sketches(docs, config.min_percent)
        candidates = _find_candidate_lines(
            sketches.filter("sketch IS NOT NULL"), config.max_bits
        )
        candidates = materialize_outside_scope(candidates, "wanted-lines")
        lines = sketches.filter("step = 0").select("line_id", *LINE_KEY, *CONTENT_KEY)
        return materialize_outside_scope(lines, "lines"), candidates


def _link_similar_lines(
    candidates: DataFrame,
    keyed_docs: DataFrame,
    lines: DataFrame,
    config: LineSimilarityConfig,
) -> DataFrame:
    """Return (node, root) edges connecting every similar pair from `_find_candidate_lines`."""
    candidate_docs = shuffle_hash_join(
        keyed_docs, candidates, DOCUMENT_KEY, "inner", skew_of=lines
    )
    candidate_lines = let(
        F.split(sanitize_text(), "\n"),
        lambda doc_lines: F.transform(
            "wanted", lambda entry: entry.withField("line", doc_lines[entry.line_no])
        ),
    )
    # Deduplicate: duplicate input rows would repeat a node, with all copies landing in one tile.
    texts = candidate_docs.select(F.inline(candidate_lines)).distinct()
    texts = texts.withColumn("n_bytes", F.octet_length("line"))
    texts = texts.withColumn("line", map_slices(F.col("line"), normalise, "string"))
    texts = materialize_and_release(texts, "near-lines").withColumn(
        "bucket", F.explode("buckets")
    )
    chunk_fraction = F.greatest(
        F.lit(1 / LINES_PER_CHUNK), F.col("n_bytes") / BYTES_PER_CHUNK
    )
    verify = partial(
        verify_tile, max_bits=config.max_bits, min_percent=config.min_percent
    )
    # Most buckets have only two or three lines, and edit distances are much cheaper in batches.
    input_cols = ["node", "line", *SIMHASH_COLUMNS]
    batched = True
    build_edges = partial(
        connect_members,
        texts.drop("buckets"),
        chunk_fraction,
        verify,
        input_cols,
        batched,
    )
    return materialize_and_clean_up(keyed_docs.sparkSession, build_edges, "line-links")


def _find_candidate_lines(sketches: DataFrame, max_bits: int) -> DataFrame:
    """Collect each document's candidate nodes: those that share ``buckets`` with similar nodes.

    Identical lines are represented by the one with the smallest ``line_id``.
    """
    # A sketch's rows come from different shards, so map-side aggregation would save little.
    members = (
        _bucket_similar_sketches(sketches, max_bits).repartition("sketch").distinct()
    )
    buckets = members.groupBy("sketch").agg(F.collect_list("bucket").alias("buckets"))
    occurrences = buckets.hint("shuffle_hash").join(sketches, "sketch")
    representative = F.min(
        F.struct(F.col("line_id").alias("node"), *LINE_KEY, *SIMHASH_COLUMNS, "buckets")
    )
    candidates = (
        occurrences.groupBy("sketch", "checksum")
        .agg(representative.alias("least"))
        .select("least.*")
    )
    return candidates.groupBy(DOCUMENT_KEY).agg(
        F.collect_list(F.struct("line_no", "node", *SIMHASH_COLUMNS, "buckets")).alias(
            "wanted"
        )
    )


def _compute_sketches(docs: DataFrame, min_percent: int) -> DataFrame:
    """Materialize all lines with their sketches. Identical lines far apart are sketched again."""
    keys = (key.alias(name) for name, key in _document_keys().items())
    sketch_fn = partial(sketch_lines, min_percent=min_percent)
    sketches_col = map_slices(
        sanitize_text(), sketch_fn, SKETCHES_SCHEMA, SEEN_CACHE_BYTES
    )
    sketches = docs.select(*keys, "text").select(*DOCUMENT_KEY, F.inline(sketches_col))
    line_id = F.monotonically_increasing_id() - F.col("step")
    return materialize_hashes(sketches.withColumn("line_id", line_id), "line-sketches")


def _bucket_similar_sketches(sketches: DataFrame, max_bits: int) -> DataFrame:
    """Return (sketch, bucket) rows where every similar pair with a common band shares a bucket."""
    n_sketches = sketches.count()
    n_passes = min(n_sketches * len(BAND_COLUMNS) // ENTRIES_PER_PASS + 1, MAX_PASSES)
    spark = sketches.sparkSession
    skewed_bands = np.int32(_crowded_bands(sketches))
    nodes = sketches.withColumnRenamed("sketch", "node")

    def cluster_bands(bands: list[str]) -> DataFrame:
        n_shards = n_sketches * len(bands) // ENTRIES_PER_SHARD + 1
        n_tasks = max(n_shards // SHARDS_PER_TASK, min(n_shards, get_core_count(spark)))
        pack = partial(
            pack_entries, bands=bands, crowded=skewed_bands, n_shards=n_shards
        )
        entries = nodes.select("node", *bands, *SIMHASH_COLUMNS).coalesce(n_tasks)
        packed = entries.mapInArrow(pack, "shard long, parcel binary").repartition(
            n_tasks, "shard"
        )
        members = packed.groupBy("shard").applyInArrow(
            lambda shard: cluster_packed_entries(shard, skewed_bands, max_bits),
            EDGES_AND_SKEWED_SCHEMA,
        )
        return materialize_hashes(members, "near-sketches")

    def cluster_skewed_bands() -> DataFrame:
        entries = clustered.select(F.inline("crowd")).distinct()
        skewed_entries = materialize(entries, "crowded-bands")
        bucketed = skewed_entries.withColumn("bucket", F.col("band").cast("long"))
        cluster = partial(cluster_tile, max_bits=max_bits)
        return connect_members(
            bucketed, F.lit(1 / FINGERPRINTS_PER_CHUNK), cluster, entries.columns
        )

    clustered = reduce(
        DataFrame.union,
        [cluster_bands(BAND_COLUMNS[i::n_passes]) for i in range(n_passes)],
    )
    edges = clustered.filter("node IS NOT NULL").select("node", "root")
    if len(skewed_bands):
        edges = edges.union(
            materialize_and_clean_up(spark, cluster_skewed_bands, "near-sketches")
        )
    return edges.toDF("sketch", "bucket")


def _crowded_bands(sketches: DataFrame) -> list[int]:
    """Estimate from a sample which band values have more sketches than fit in a chunk."""
    sample_interval = max(FINGERPRINTS_PER_CHUNK // SAMPLE_PER_CHUNK, 1)
    sample = (
        sketches.filter(F.col("sketch") % sample_interval == 0)
        .select("sketch", *BAND_COLUMNS)
        .distinct()
    )
    band_counts = (
        sample.select(F.explode(F.array(*BAND_COLUMNS)).alias("band"))
        .groupBy("band")
        .count()
    )
    skewed_bands = band_counts.filter(
        F.col("count") * sample_interval > FINGERPRINTS_PER_CHUNK
    )
    return [
        row.band
        for row in skewed_bands.orderBy(F.desc("count"), "band").take(MAX_SKEWED_BANDS)
    ]


def _find_lines_to_remove(lines: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each document's ``removed`` line numbers: all but the first line of each cluster."""
    roots = connected_components(edges)
    roots = roots.union(roots.select("root", "root").distinct())
    nodes = lines.groupBy(CONTENT_KEY).agg(
        F.min("line_id").alias("node"), F.count("*").alias("n_copies")
    )
    duplicates = nodes.join(roots, "node", "left")
    duplicates = duplicates.filter("root IS NOT NULL OR n_copies > 1")
    clusters = duplicates.select(*CONTENT_KEY, F.coalesce("root", "node").alias("root"))
    clusters = materialize_hashes(clusters, "line-groups")

    # Finding the first occurrence requires a sort, so only do it for lines that have duplicates.
    clustered_lines = lookup_join(lines, clusters, CONTENT_KEY).select(
        "root", *LINE_KEY
    )
    clustered_lines = materialize_hashes(clustered_lines, "grouped-lines")
    line_key = F.struct(*LINE_KEY)
    first_occurrences = clustered_lines.groupBy("root").agg(
        F.min(line_key).alias("keeper")
    )
    first_occurrences = materialize_hashes(first_occurrences, "keepers")
    lines_to_remove = lookup_join(clustered_lines, first_occurrences, "root").filter(
        line_key != F.col("keeper")
    )
    removals = lines_to_remove.groupBy(DOCUMENT_KEY).agg(
        F.collect_set("line_no").alias("removed")
    )
    return materialize_and_release(removals, "removals")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_idx = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.concat_ws(
            "\n", F.transform(remaining_idx, lambda line_no: lines[line_no])
        )

    return let(F.split(text, "\n"), join_remaining_lines)
