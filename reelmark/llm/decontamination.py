"""Find and remove benchmark passages in training documents.

The benchmark's word n-grams are broadcast as a hash set, so documents are scanned without a
shuffle. Each hash match is verified word by word to rule out collisions.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.llm.columns import (
    pack_columns,
    sanitize_text,
    unpack_columns,
    expand_struct,
)
from reelmark.llm.kernels.window_set import NgramIndex, cut_words
from reelmark.llm.sharding import assign_shards
from reelmark.llm.tasks import map_slices, broadcast_with_code
from reelmark.sources.scratch import materialize

# The hash set is about six times the size of the benchmark text it is built from.
MAX_BENCHMARK_BYTES = 16 << 20

MATCHES_SCHEMA = "struct<n_words: long, new_hits: array<int>, new_items: array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    min_hit_percent: int = 5,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Flag the words in each document covered by an n-gram from ``benchmark`` (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. An n-gram
    is ``width`` consecutive words of an item, or the whole item if it is shorter. Added columns:

    - ``n_words`` and ``n_hit``: the total word count and the count covered by matching n-grams;
    - ``item_ids``: the sorted ids of the matched items, as strings;
    - ``contaminated``: true if ``n_hit`` is positive and at least ``min_hit_percent`` of all words;
    - ``clean_text``: the text with matched passages removed.

    A benchmark larger than ``max_benchmark_bytes`` is split into shards within that limit, each
    requiring one scan of the documents. Sharding does not affect the result.

    Each row is scanned independently and in full, so duplicate rows and null ids are processed
    normally, and empty input produces empty output. Null document or benchmark text has no words,
    and an empty benchmark matches nothing. Items sharing an id are listed once; items with a null
    id can match but are not listed.
    """
    df = pack_columns(
        docs,
        text=sanitize_text(),
        hits=F.array().cast("array<int>"),
        items=F.array().cast("array<string>"),
    )
    for shard_idx, shard_df in enumerate(
        _split_benchmark(benchmark, max_benchmark_bytes)
    ):
        if shard_idx:
            # Materialize between scans so an executor does not hold several shards at once.
            df = materialize(df, "contamination")
        df = expand_struct(
            df, _match_ngrams(F.col("text"), shard_df, width)
        ).withColumns(
            {
                "hits": F.array_union("hits", "new_hits"),
                "items": F.array_union("items", "new_items"),
            }
        )

    n_words = F.col("n_words")
    n_hit = F.size("hits").cast("long")
    cleaned = F.arrow_udf(cut_words, "string")(
        F.when(n_hit > 0, F.col("text")), F.sort_array("hits")
    )
    return unpack_columns(
        df,
        n_words=n_words,
        n_hit=n_hit,
        item_ids=F.sort_array("items"),
        contaminated=(n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words),
        clean_text=F.coalesce(cleaned, "text"),
    )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Yield the deduplicated items in one or more shards small enough to collect and broadcast."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    )
    items = items.filter(F.col("text") != "").distinct()
    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) <= max_bytes:
        yield items
        return
    sharded = materialize(assign_shards(items, max_bytes, key="item_id"), "benchmark")
    for (shard,) in sharded.select("shard").distinct().toLocalIterator():
        yield sharded.filter(F.col("shard") == shard).select(items.columns)


def _match_ngrams(texts: Column, items: DataFrame, width: int) -> Column:
    item_ids, item_texts = (
        column.combine_chunks() for column in items.toArrow().columns
    )
    ngram_index = broadcast_with_code(
        items.sparkSession, NgramIndex(item_ids, item_texts, width)
    )
    return map_slices(
        texts, lambda chunk: ngram_index.value.scan(chunk), MATCHES_SCHEMA
    )
