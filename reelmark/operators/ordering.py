"""Ranks, running totals and sequences computed without moving a whole group into one task."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.functions.positions import get_partition_id, get_row_offset
from reelmark.session import get_core_count
from reelmark.sources.scratch import materialize

# Minimum chunk size that `explode_sequence` uses when splitting a sequence across tasks.
MIN_CHUNK_SIZE = 1_024


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a task emits at most ``n`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_by``.

    Rows are sorted in parallel and numbered within each partition. Only the partition sizes are
    collected to the driver, to convert those local offsets into global row numbers.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "_row_id", F.monotonically_increasing_id()
    )
    materialized = materialize(sorted_df, "sorted")
    partition_id = get_partition_id(F.col("_row_id"))
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    partition_starts = np.cumsum(
        [1, *(sizes.get(index, 0) for index in range(max(sizes, default=0)))]
    )
    row_number = F.lit(partition_starts)[partition_id] + get_row_offset(
        F.col("_row_id")
    )
    return materialized.select(*df.columns, row_number.alias(output_col))


def add_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    running: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums, lead values and group totals for groups of any size.

    ``order_by`` sorts ascending and must be unique within a group. Each mapping pairs output
    column names with expressions: ``running`` sums non-null values up to and including the current
    row, ``overall`` sums over the whole group, and ``following`` takes the next row's value.

    Rows are range-partitioned evenly, so a large group spans several partitions. Windows are
    evaluated per partition, then corrected for groups that cross a partition boundary.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges")

    segment_window = Window.partitionBy(*group_cols, "_range")
    group_window = Window.partitionBy(*group_cols)
    within_segment = segment_window.orderBy(*order_by)
    across_segments = group_window.orderBy("_range")
    segment_aggs = []
    correction_cols = {"_is_cut": F.count("*").over(group_window) > 1}
    output_cols = []
    for name, value in (running or {}).items():
        agg_col = f"_{name}"
        segment_aggs.append(F.sum(value).alias(agg_col))
        correction_cols[agg_col] = F.sum(agg_col).over(across_segments) - F.col(agg_col)
        output_cols.append(
            (F.sum(value).over(within_segment) + F.zeroifnull(agg_col)).alias(name)
        )
    for name, value in (following or {}).items():
        # Wrap the value in a struct to distinguish a null next value from a missing next row.
        agg_col = f"_{name}"
        wrapped = F.struct(value.alias("value"))
        segment_aggs.append(F.min_by(wrapped, F.struct(*order_by)).alias(agg_col))
        correction_cols[agg_col] = F.lead(agg_col).over(across_segments)
        output_cols.append(
            F.coalesce(F.lead(wrapped).over(within_segment), agg_col)["value"].alias(
                name
            )
        )
    for name, value in (overall or {}).items():
        agg_col = f"_{name}"
        segment_aggs.append(F.sum(value).alias(agg_col))
        correction_cols[agg_col] = F.sum(agg_col).over(group_window)
        output_cols.append(
            F.coalesce(agg_col, F.sum(value).over(segment_window)).alias(name)
        )

    # Only a partition's first and last groups can be split, which bounds the broadcast size.
    corrections = (
        materialized.groupBy(*group_cols, "_range")
        .agg(*segment_aggs)
        .withColumns(correction_cols)
    )
    join_key = F.struct(*group_cols, "_range").alias("_piece")
    corrections = F.broadcast(
        corrections.filter("_is_cut").select(join_key, *correction_cols)
    )
    corrected = materialized.select("*", join_key).join(corrections, "_piece", "left")
    return corrected.select(*df.columns, *output_cols)


def explode_sequence(df: DataFrame, stop_col: str, output_col: str) -> DataFrame:
    """Repeat each row with ``output_col`` running from 1 to the row's ``stop_col`` value.

    Long sequences are split into chunks and repartitioned across the cluster before exploding.
    """
    stop = F.col(stop_col).cast("long")
    chunk_size = F.greatest(F.ceil(F.sqrt(stop)), F.lit(MIN_CHUNK_SIZE))
    chunks = (
        df.filter(stop > 0)
        .withColumn(
            "_from", F.explode(F.sequence(F.lit(1).cast("long"), stop, chunk_size))
        )
        .repartition(get_core_count(df.sparkSession), *df.columns, "_from")
    )
    chunk_values = F.sequence("_from", F.least(F.col("_from") + chunk_size - 1, stop))
    return chunks.select(*df.columns, F.explode(chunk_values).alias(output_col))
