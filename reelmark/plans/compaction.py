"""Compact the year partitions of a silver table that have too many small files."""

import logging
import math
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.sources.schemas import RATING_KEY
from reelmark.sources.tables import create_small_df
from reelmark.sources.year_table import YEAR_COLUMN, YearTable, in_years

logger = logging.getLogger(__name__)

# About 100 MB of Parquet.
ROWS_PER_FILE = 8_000_000

REPORT_SCHEMA = "rating_year int, n_rows bigint, rating_sum double, files_before bigint, files_after bigint"


class YearStats(NamedTuple):
    """Statistics for one year partition. The checksum is independent of row order."""

    n_files: int
    n_rows: int
    checksum: int
    rating_sum: float


StatsByYear = dict[int | None, YearStats]


def compact(table: YearTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact each year partition to its target file count and return a report on all years.

    New files are staged and validated against the originals before being committed. Partitions
    already at or below their target are left untouched.
    """
    table.recover()
    stats_before = _collect_year_stats(table)
    required_files = {
        year: math.ceil(stats.n_rows / rows_per_file)
        for year, stats in stats_before.items()
    }
    target_counts = {
        year: count
        for year, count in required_files.items()
        if count < stats_before[year].n_files
    }
    stats_after = stats_before
    if target_counts:
        staged = table.stage(_deal_into_files(table.read(), target_counts))
        staged_stats = _collect_year_stats(staged)
        _verify_rows_unchanged(
            {year: stats_before[year] for year in target_counts}, staged_stats
        )
        table.commit(staged, table.files_of(target_counts))
        stats_after = stats_before | staged_stats
    logger.info(
        "compacted %d of %d years of %s",
        len(target_counts),
        len(stats_before),
        table.path,
    )
    report_rows = [
        (
            year,
            stats.n_rows,
            stats.rating_sum,
            stats_before[year].n_files,
            stats.n_files,
        )
        for year, stats in stats_after.items()
    ]
    return create_small_df(table.spark, report_rows, REPORT_SCHEMA)


def _collect_year_stats(table: YearTable) -> StatsByYear:
    df = table.read()
    file_stats = df.groupBy(YEAR_COLUMN, F.col("_metadata.file_path")).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.hash(*df.columns)).cast("decimal(20)").alias("checksum"),
        F.sum("rating").alias("rating_sum"),
    )
    year_stats = file_stats.groupBy(YEAR_COLUMN).agg(
        F.count("*"), F.sum("n_rows"), F.sum("checksum"), F.sum("rating_sum")
    )
    return {year: YearStats(*metrics) for year, *metrics in year_stats.collect()}


def _deal_into_files(df: DataFrame, target_counts: dict[int | None, int]) -> DataFrame:
    """Repartition to one partition per output file, each holding an even share of a single year."""
    layout = list(
        zip(
            target_counts,
            accumulate(target_counts.values(), initial=0),
            target_counts.values(),
        )
    )
    layout_df = create_small_df(
        df.sparkSession, layout, "year int, first_file int, n_files int"
    )
    partition_id = F.col("first_file") + F.pmod(F.hash(*RATING_KEY), F.col("n_files"))
    return (
        df.filter(in_years(target_counts))
        .join(F.broadcast(layout_df), F.col(YEAR_COLUMN).eqNullSafe(F.col("year")))
        .repartitionById(sum(target_counts.values()), partition_id)
        .select(df.columns)
    )


def _verify_rows_unchanged(expected: StatsByYear, actual: StatsByYear) -> None:
    def get_fingerprints(stats_by_year: StatsByYear) -> set[tuple]:
        return {
            (year, stats.n_rows, stats.checksum)
            for year, stats in stats_by_year.items()
        }

    mismatched_years = {
        year for year, *_ in get_fingerprints(expected) ^ get_fingerprints(actual)
    }
    if mismatched_years:
        raise RuntimeError(
            f"compaction would change the rows of the years {mismatched_years}"
        )
