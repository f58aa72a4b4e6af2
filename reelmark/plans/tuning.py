"""Benchmarks for choosing a join strategy and shuffle settings for a given data size.

Timing a bare ``count`` would let the optimizer prune the mean, the titles and most of the work, so
each benchmark forces evaluation of every column.
"""

import logging
import re
import time
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.operators import rankings
from reelmark.operators.joins import estimate_size_in_bytes
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.session import create_isolated_session
from reelmark.sources.tables import create_small_df
from reelmark.sources.year_table import YearTable

logger = logging.getLogger(__name__)

# Join hint to apply to the movie catalog for each strategy.
JOIN_HINTS = {
    "shuffle": "merge",
    "shuffle_hash": "shuffle_hash",
    "broadcast": "broadcast",
}

# Spark's default size limit for a broadcast table, which applies even with a broadcast hint.
MAX_BROADCAST_BYTES = 8 * 1024**3

JOIN_REPORT_SCHEMA = "strategy string, n_movies bigint, n_votes bigint, seconds double, plan_summary string"
SHUFFLE_REPORT_SCHEMA = (
    "shuffle_partitions int, adaptive boolean, n_movies bigint, n_votes bigint, "
    "actual_partitions int, seconds double"
)


class ShuffleSetting(NamedTuple):
    """A shuffle partition count, and whether adaptive execution (AQE) may coalesce partitions."""

    partitions: int
    adaptive: bool


# Spark's default partition count and two lower counts with AQE, plus the default without AQE.
SHUFFLE_SETTINGS = (
    ShuffleSetting(200, True),
    ShuffleSetting(64, True),
    ShuffleSetting(8, True),
    ShuffleSetting(200, False),
)


class _BenchmarkResult(NamedTuple):
    n_movies: int
    n_votes: int
    seconds: float
    plan: str


def compare_joins(
    ratings: DataFrame,
    movies: DataFrame,
    strategies: Sequence[str] = ("shuffle", "broadcast"),
    rules: Rules = DEFAULT_RULES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Benchmark joining the catalog to the eligible means with each given `JOIN_HINTS` strategy.

    There is no fallback between strategies: if ``broadcast`` is requested and the catalog exceeds
    ``max_broadcast_bytes``, this fails before anything runs. Full query plans are logged.
    """
    if (
        "broadcast" in strategies
        and (n_bytes := estimate_size_in_bytes(movies)) > max_broadcast_bytes
    ):
        raise ValueError(
            f"the catalog is too large to broadcast: {n_bytes} bytes, the limit is "
            f"{max_broadcast_bytes}; compare the other strategies only"
        )
    means = rankings.compute_eligible_means(
        rankings.compute_movie_totals(ratings), rules
    )
    # Warm up so that compilation and cold caches do not count against the first strategy.
    _run_benchmark(rankings.with_genres(means, movies))
    rows = []
    for strategy in strategies:
        run = _run_benchmark(
            rankings.with_genres(means, movies.hint(JOIN_HINTS[strategy]))
        )
        logger.info("plan of the %s join:\n%s", strategy, run.plan)
        rows.append(
            (
                strategy,
                run.n_movies,
                run.n_votes,
                run.seconds,
                _summarize_plan(run.plan),
            )
        )
    return create_small_df(ratings.sparkSession, rows, JOIN_REPORT_SCHEMA)


def compare_shuffles(
    silver: YearTable, settings: Sequence[ShuffleSetting] = SHUFFLE_SETTINGS
) -> DataFrame:
    """Benchmark computing movie means from silver, using an isolated session for each setting."""
    rows = []
    for setting in settings:
        session = create_isolated_session(
            silver.spark,
            {
                "spark.sql.shuffle.partitions": setting.partitions,
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum": setting.partitions,
                "spark.sql.adaptive.enabled": setting.adaptive,
            },
        )
        means = rankings.compute_movie_means(
            rankings.compute_movie_totals(YearTable(session, silver.path).read())
        )
        # With AQE, getting the partition count runs the shuffle, which also warms up the session.
        n_partitions = means.rdd.getNumPartitions()
        run = _run_benchmark(means)
        logger.info("plan under %s:\n%s", setting, run.plan)
        rows.append((*setting, run.n_movies, run.n_votes, n_partitions, run.seconds))
    return create_small_df(silver.spark, rows, SHUFFLE_REPORT_SCHEMA)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``. After ``collect``, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def compute_totals_with_checksum(df: DataFrame) -> DataFrame:
    """Return the row count, vote total and a checksum that forces evaluation of every column."""
    checksum = F.bit_xor(F.xxhash64(*df.columns))
    return df.agg(F.count("*"), F.zeroifnull(F.sum("n_votes")), checksum)


def _run_benchmark(df: DataFrame) -> _BenchmarkResult:
    totals = compute_totals_with_checksum(df)
    start_time = time.perf_counter()
    [(n_movies, n_votes, _)] = totals.collect()
    return _BenchmarkResult(
        n_movies, n_votes, time.perf_counter() - start_time, get_executed_plan(totals)
    )


def _summarize_plan(plan: str) -> str:
    nodes = Counter(
        re.findall(r"\w+Join\b|BroadcastExchange|Exchange hashpartitioning", plan)
    )
    return (
        ", ".join(f"{count} x {node}" for node, count in nodes.items())
        or "nothing to join"
    )
