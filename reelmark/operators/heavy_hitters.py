"""Find the values that make up a large share of a column, without shuffling the column."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketches are merged in this many groups first, so that no single task has to merge them all.
MERGE_GROUPS = 1_024

# A frequent-items sketch with k counters undercounts by less than this factor times N / k.
ERROR_FACTOR = 3.5


def find_heavy_hitters(
    rows: DataFrame, value: Column, min_share: float, error: float
) -> DataFrame:
    """Find, in one pass, the non-null values that may account for ``min_share`` of the rows.

    Returns ``value``, ``approx_rows`` and the exact ``total_rows``. Counts are off by at most
    ``error`` of the total. Every value that reaches the share is reported, and none that misses
    it by more than twice the error.
    """
    cutoff = min_share - error
    if not 0 < error < cutoff:
        raise ValueError("error must be positive and less than half of min_share")
    n_counters = F.lit(math.ceil(ERROR_FACTOR / error))
    merge_group = F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
    sketches = (
        rows.filter(value.isNotNull())
        .select(value.alias("value"), merge_group.alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), n_counters
            ).alias("sketch"),
            F.count("*").alias("n_rows"),
        )
    )
    # Unlike a global aggregate, grouping by a constant yields no row for empty input.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), n_counters).alias(
            "sketch"
        ),
        F.sum("n_rows").alias("total_rows"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / cutoff))
    )
    counts = merged.select(F.inline(top_k).alias("value", "approx_rows"), "total_rows")
    return counts.filter(F.col("approx_rows") >= cutoff * F.col("total_rows"))
