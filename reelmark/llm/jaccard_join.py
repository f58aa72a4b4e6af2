"""Jaccard similarity self-join on the word n-grams of documents, using MinHash LSH.

1. Deduplicate identical texts into one node, so exact duplicates add no further cost.
2. Shuffle nodes into buckets by band hash. The smallest node in a bucket is its leader.
3. Merge buckets with the same leader, so a text is shuffled once per leader, not once per band.
4. Verify pairs that share a band against their full n-gram sets, in tiles of bounded size. Each
   tile emits only link counts and a spanning forest, never the pairs themselves.

Counting every link takes quadratic time in the number of distinct near duplicates in a cluster.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.llm.columns import pack_columns, sanitize_text, unpack_columns
from reelmark.llm.kernels.minhash import (
    NO_LEADER,
    compute_band_hashes,
    connect_texts,
    count_links,
)
from reelmark.llm.tasks import map_slices
from reelmark.llm.tiles import assign_tiles, compare_tiles, connect_members
from reelmark.operators.components import connected_components
from reelmark.operators.joins import shuffle_hash_join, lookup_join
from reelmark.sources.scratch import materialize, materialize_and_release

TEXTS_PER_CHUNK = 256
BYTES_PER_CHUNK = 2 << 20


class LshBanding(NamedTuple):
    """Band layout of a MinHash signature. Texts are compared if all rows of any band match."""

    n_bands: int
    n_rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Self:
        """Choose the most rows per band that still reach ``recall``, to minimize false positives."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        for n_rows in range(max_hashes, 0, -1):
            for n_bands in range(1, max_hashes // n_rows + 1):
                if cls(n_bands, n_rows).recall_at(threshold) >= recall:
                    return cls(n_bands, n_rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall_at(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity become a candidate pair."""
        return 1 - math.pow(1 - similarity**self.n_rows, self.n_bands)


class SimilarityConfig(NamedTuple):
    """Near-duplicate match criteria and the target recall for pairs exactly at the threshold."""

    n_gram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 256


def cluster_by_jaccard(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each row of ``docs``.

    Two documents are linked if their texts are identical or the Jaccard similarity of their n-gram
    sets is at least the threshold. Case and punctuation are ignored. A cluster is a connected
    component whose ``class_id`` is its smallest id. ``n_links`` counts a document's direct links.

    A text shorter than an n-gram counts as one n-gram. Texts without words link only to identical
    texts, and null text is treated as empty. Long texts are not truncated. Repeated rows count as
    ordinary duplicates. Null ids are ignored when choosing ``class_id``, so it is null only if all
    ids in the cluster are null. Empty input gives empty output, and other columns are not read.
    """
    sketches, clusters = _cluster_documents(docs, config, _find_all_edges)
    return lookup_join(sketches.select("doc_id", "digest"), clusters, "digest").select(
        "doc_id", "class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, as defined by `cluster_by_jaccard`.

    Null ids sort last. Ties are broken by text digest, then arbitrarily. Links are not counted, so
    even a very large cluster of near duplicates is cheap to process.
    """
    sketches, clusters = _cluster_documents(docs, config, _find_spanning_edges)
    duplicates = clusters.filter(F.col("class_size") > 1)
    lookup = materialize(
        duplicates.select("digest", "class_id", "is_first"), "repeated-texts"
    )
    packed = pack_columns(docs, doc_id=F.col("doc_id"), digest=_text_digest())
    joined = shuffle_hash_join(packed, lookup, ["digest"], "left", skew_of=sketches)
    is_canonical = F.col("is_first") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    deduped = joined.filter(F.col("is_first").isNull() | is_canonical)
    duplicate_keys = (
        sketches.groupBy("doc_id", "digest").count().filter(F.col("count") > 1)
    )
    # dropDuplicates shuffles the texts, so run it only if some rows share both id and text.
    return unpack_columns(
        deduped if duplicate_keys.isEmpty() else deduped.dropDuplicates(["digest"])
    )


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, find_edges: Callable[..., DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return each row's sketch, including its text ``digest``, and the cluster of each digest."""
    ngram_size = config.n_gram_words
    threshold = config.threshold
    if ngram_size < 1:
        raise ValueError("an n-gram needs at least one word")
    banding = LshBanding.for_recall(threshold, config.recall, config.max_hashes)
    bands = map_slices(
        sanitize_text(),
        lambda batch: compute_band_hashes(batch, ngram_size, *banding),
        "array<long>",
    )
    hashed = docs.select(
        "doc_id", _text_digest(), F.octet_length(sanitize_text()), bands
    )
    sketches = materialize(
        hashed.toDF("doc_id", "digest", "n_bytes", "bands"), "sketches"
    )
    distinct = sketches.groupBy("digest", "n_bytes", "bands").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies")
    )
    nodes = materialize(
        distinct.withColumn("node", F.monotonically_increasing_id()), "texts"
    )

    members = _attach_texts(_find_candidates(nodes, banding), docs, sketches)
    distinct_leaders = F.array_remove(F.array_distinct("leaders"), NO_LEADER)
    load = F.greatest(F.lit(1 / TEXTS_PER_CHUNK), F.col("n_bytes") / BYTES_PER_CHUNK)
    members = members.withColumn("bucket", F.explode(distinct_leaders))
    edges = find_edges(members, load, width=ngram_size, threshold=threshold)
    return sketches, _assign_cluster_ids(nodes, materialize(edges, "links"))


def _find_all_edges(members: DataFrame, load: Column, **measure: float) -> DataFrame:
    return compare_tiles(
        assign_tiles(members, load),
        partial(count_links, **measure),
        ["node", "text", "n_copies", "leaders", "bucket", "side"],
        "node long, n_links long, root long",
    )


def _find_spanning_edges(
    members: DataFrame, load: Column, **measure: float
) -> DataFrame:
    connect = partial(connect_texts, **measure)
    edges = connect_members(members, load, connect, ["node", "text", "leaders"])
    return edges.withColumn("n_links", F.lit(0))


def _find_candidates(nodes: DataFrame, banding: LshBanding) -> DataFrame:
    """Return the nodes that share a bucket with another node, with their leader for each band."""
    node_bands = nodes.select("node", F.posexplode("bands").alias("band", "band_hash"))
    buckets = node_bands.groupBy("band_hash").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = materialize(
        buckets.filter(F.col("size") > 1).drop("size"), "buckets"
    )
    leader_by_band = F.map_from_entries(
        F.collect_list(F.struct("band", "leader"))
    ).alias("by_band")
    leaders = F.transform(
        F.sequence(F.lit(0), F.lit(banding.n_bands - 1)),
        lambda band: F.coalesce(F.try_element_at("by_band", band), F.lit(NO_LEADER)),
    )
    candidates = (
        lookup_join(node_bands, shared_buckets, "band_hash")
        .groupBy("node")
        .agg(leader_by_band)
    )
    return candidates.select("node", leaders.alias("leaders")).join(
        nodes.drop("bands"), "node"
    )


def _attach_texts(
    candidates: DataFrame, docs: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Join each candidate to a single copy of its text and materialize the result."""
    candidates = materialize_and_release(candidates, "candidates")
    texts = docs.select(
        "doc_id", _text_digest().alias("digest"), sanitize_text().alias("text")
    )
    candidate_keys = candidates.select("digest", "first_id")
    matched = shuffle_hash_join(
        texts, candidate_keys, ["digest"], "inner", skew_of=sketches
    )
    canonical = matched.filter(F.col("doc_id").eqNullSafe(F.col("first_id"))).select(
        "digest", "text"
    )
    members = canonical.dropDuplicates(["digest"]).join(candidates, "digest")
    return materialize_and_release(members, "members")


def _assign_cluster_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    roots = connected_components(edges.select("node", "root"))
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labeled_nodes = nodes.join(roots, "node", "left").join(link_counts, "node", "left")
    labeled_nodes = labeled_nodes.select(
        "n_copies",
        F.struct(F.isnull("first_id").alias("is_unnamed"), "first_id", "digest").alias(
            "rank"
        ),
        F.coalesce("root", "node").alias("root"),
        (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
    )
    labeled_nodes = materialize(labeled_nodes, "linked-texts")
    cluster_stats = labeled_nodes.groupBy("root").agg(
        F.min("rank").alias("first"), F.sum("n_copies").alias("class_size")
    )
    clusters = lookup_join(labeled_nodes, cluster_stats, "root").select(
        "rank.digest",
        F.col("first.first_id").alias("class_id"),
        "class_size",
        "n_links",
        (F.col("rank.digest") == F.col("first.digest")).alias("is_first"),
    )
    return materialize(clusters, "classes")


def _text_digest() -> Column:
    """Return a 128-bit text digest, wide enough to make collisions negligible at any scale."""
    return F.substring(F.unhex(F.sha2(sanitize_text(), 256)), 1, 16)
