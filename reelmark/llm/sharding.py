"""Size-bounded sharding using extendible hashing.

All documents start in one bucket. Only buckets that exceed the byte limit are split, using the next
bit of the document hash. The directory maps hash prefixes to the final buckets and is stored as a
table, so its size is not limited. Prefixes that still overflow at the directory's depth are
resolved by a deeper directory built for those prefixes only.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.llm.columns import pack_columns, unpack_columns
from reelmark.operators.joins import lookup_join
from reelmark.sources import files
from reelmark.sources.scratch import materialize

MAX_SHARD_BYTES = 64 << 20
HASH_BITS = 62

# Extra directory bits beyond what uniform buckets would need, so one pass is almost always enough.
SPARE_BITS = 4


def assign_shards(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 text size), ``shard`` and ``shard_bytes`` to each document.

    A shard name is ``s`` followed by a prefix of the hash of ``key``, such as ``s0110``. Adding
    documents therefore only reassigns rows in shards that overflow, and row order has no effect.

    Each shard holds at most ``max_bytes``, except that an oversized text gets its own shard.
    Rows with the same key, including null, are colocated if they fit in one shard; otherwise they
    are salted and distributed like distinct keys. Null or empty text counts as zero bytes, and
    empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    df = pack_columns(docs, hash=_hash_with_sentinel(F.col(key)), n_bytes=n_bytes)
    key_sizes = _aggregate_sizes(df)
    skewed_keys = key_sizes.filter(
        (F.col("n_bytes") > max_bytes) & (F.col("n_rows") > 1)
    )
    if not skewed_keys.isEmpty():
        df = _salt_skewed_keys(
            df, materialize(skewed_keys.select("hash"), "crowded-keys")
        )
        key_sizes = _aggregate_sizes(df)

    df = df.withColumn("found", F.lit(None).cast("struct<bucket: long, n_bytes: long>"))
    depth = -1
    largest_bytes = key_sizes.agg(F.sum("n_bytes")).first()[0]
    while largest_bytes is not None:
        required_bits = math.ceil(math.log2(max(largest_bytes / max_bytes, 1)))
        depths = range(
            depth + 1, min(depth + 1 + required_bits + SPARE_BITS, HASH_BITS) + 1
        )
        depth = depths[-1]
        slot = F.shiftright("hash", HASH_BITS - depth)
        directory = _build_shard_directory(
            key_sizes.withColumn("slot", slot), len(depths), max_bytes
        )
        df = lookup_join(
            df.withColumn("slot", slot), directory.drop("load"), "slot", "left"
        )
        df = df.withColumn("found", F.coalesce("found", "target")).drop(
            "slot", "target"
        )
        overflow_slots = directory.filter(F.col("target").isNull())
        largest_bytes = overflow_slots.agg(F.max("load")).first()[0]
        if largest_bytes is not None:
            unassigned = lookup_join(
                key_sizes.withColumn("slot", slot), overflow_slots, "slot", "semi"
            )
            key_sizes = materialize(unassigned, "shard-weights")

    shard_name = F.concat(F.lit("s"), F.substring(F.bin("found.bucket"), 2, HASH_BITS))
    return unpack_columns(
        df,
        n_bytes=F.col("n_bytes"),
        shard=shard_name,
        shard_bytes=F.col("found.n_bytes"),
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Write the result of `assign_shards` to the new directory ``path`` and read it back.

    Each shard is one Parquet file in the partition directory ``shard=<name>``.
    """
    sharded = assign_shards(docs, max_bytes, key)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return files.read_table(docs.sparkSession, sharded.schema, path)


def _hash_with_sentinel(*cols: Column) -> Column:
    """Hash the columns and prepend a 1 bit so that prefixes of different lengths never collide."""
    hash_bits = F.shiftrightunsigned(F.xxhash64(*cols), 64 - HASH_BITS)
    return hash_bits.bitwiseOR(F.lit(1 << HASH_BITS))


def _aggregate_sizes(df: DataFrame) -> DataFrame:
    aggregates = F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows")
    return materialize(df.groupBy("hash").agg(*aggregates), "shard-weights")


def _salt_skewed_keys(df: DataFrame, crowded: DataFrame) -> DataFrame:
    """Give each row of a skewed key its own hash. Materializing keeps the generated ids stable."""
    salted = lookup_join(df, crowded, "hash", "semi").withColumn(
        "hash", _hash_with_sentinel(F.col("hash"), F.monotonically_increasing_id())
    )
    unsalted = lookup_join(df, crowded, "hash", "anti")
    return unsalted.unionByName(materialize(salted, "crowded-rows"))


def _build_shard_directory(
    key_sizes: DataFrame, n_levels: int, max_bytes: int
) -> DataFrame:
    """Return each slot's size (``load``) and its shortest prefix that needs no split (``target``).

    Bucket sizes for all ``n_levels`` depths are computed in one aggregation instead of one per
    split. The target is null if the slot itself is too large.
    """
    slots = key_sizes.groupBy("slot").agg(
        F.sum("n_bytes").alias("load"), F.count("*").alias("keys")
    )
    prefixes = F.array(*(F.shiftright("slot", level) for level in range(n_levels)))
    slot_prefixes = materialize(slots, "shard-slots").withColumn(
        "bucket", F.explode(prefixes)
    )
    buckets = slot_prefixes.groupBy("bucket").agg(
        F.sum("load").alias("n_bytes"), F.sum("keys").alias("n")
    )
    valid_buckets = buckets.filter((F.col("n_bytes") <= max_bytes) | (F.col("n") == 1))
    candidates = lookup_join(
        slot_prefixes, materialize(valid_buckets, "shard-buckets"), "bucket", "left"
    )
    target = F.min(F.when(F.col("n").isNotNull(), F.struct("bucket", "n_bytes")))
    return materialize(
        candidates.groupBy("slot", "load").agg(target.alias("target")), "directory"
    )
