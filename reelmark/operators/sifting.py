"""Filter a large table by a much smaller batch of keys, preserving its column order.

Spark chooses the join strategy and any runtime filter. For skewed keys, use `lookup_join` instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.operators.joins import fits_broadcast
from reelmark.session import create_isolated_session, rebind_to_session
from reelmark.sources.scratch import materialize

BLOOM_FILTER_CONF_PREFIX = "spark.sql.optimizer.runtime.bloomFilter"

# Cap the runtime Bloom filter at 32 MB. Additional keys only raise its false positive rate.
MAX_FILTER_KEYS = 32_000_000
FILTER_BITS_PER_KEY = 8


def rows_with_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows of ``table`` that match the materialized ``keys`` on all key columns."""
    return table.join(keys, keys.columns, "semi").select(table.columns)


def rows_without_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows of ``table`` with no match in ``keys``, the complement of `rows_with_keys`."""
    return table.join(keys, keys.columns, "anti").select(table.columns)


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return `rows_with_keys`, plus rare hash collisions, without shuffling all of ``table``.

    If ``keys`` is too large to broadcast, Spark's runtime Bloom filter prunes rows during the scan.
    """
    if fits_broadcast(keys):
        return rows_with_keys(table, keys)
    n_keys = min(keys.count() + 1, MAX_FILTER_KEYS)
    bloom_conf = {
        "creationSideThreshold": 1 << 62,
        "applicationSideScanSizeThreshold": 0,
        **dict.fromkeys(["expectedNumItems", "maxNumItems"], n_keys),
        **dict.fromkeys(["numBits", "maxNumBits"], n_keys * FILTER_BITS_PER_KEY),
    }
    spark = table.sparkSession
    key_hash = F.xxhash64(*keys.columns).alias("_key")
    bloom_session = create_isolated_session(
        spark, {f"{BLOOM_FILTER_CONF_PREFIX}.{k}": v for k, v in bloom_conf.items()}
    )
    # Spark only builds single-column Bloom filters, and only from a join side with a predicate.
    hashed_keys = keys.select(key_hash).filter(F.col("_key") >= -(1 << 63))
    candidates = (
        table.select("*", key_hash).join(hashed_keys, "_key", "semi").drop("_key")
    )
    return rebind_to_session(
        spark, materialize(rebind_to_session(bloom_session, candidates), "candidates")
    )
