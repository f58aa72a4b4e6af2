"""Profile the cost of computing each gold table, with and without caching silver."""

import time
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame

from reelmark.operators import rankings
from reelmark.operators.joins import estimate_size_in_bytes
from reelmark.plans.tuning import compute_totals_with_checksum
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.session import cached
from reelmark.sources.tables import create_small_df
from reelmark.sources.year_table import YearTable

PROFILE_SCHEMA = (
    "gold_table string, cached boolean, n_rows bigint, n_votes bigint, plan_text string, "
    "n_stages int, n_tasks bigint, shuffle_bytes bigint, cache_bytes bigint, seconds double"
)


def profile_gold(
    silver: YearTable, movies: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Profile each gold table, first reading ``silver`` from storage and then from the cache.

    Populating the cache is excluded from the measurements, and the cache is released afterwards.
    """
    tables = _build_gold_tables(silver.read(), movies, rules)
    rows = [_profile_table(name, table, None) for name, table in tables.items()]
    with cached(silver.read()) as cached_silver:
        cached_silver.count()
        cache_bytes = estimate_size_in_bytes(cached_silver.select("*"))
        tables = _build_gold_tables(cached_silver, movies, rules)
        rows += [
            _profile_table(name, table, cache_bytes) for name, table in tables.items()
        ]
    return create_small_df(silver.spark, rows, PROFILE_SCHEMA)


def _build_gold_tables(
    ratings: DataFrame, movies: DataFrame, rules: Rules
) -> dict[str, DataFrame]:
    totals = rankings.compute_movie_totals(ratings)
    catalog_means = rankings.with_genres(
        rankings.compute_eligible_means(totals, rules), movies
    )
    return {
        "top_rated": rankings.top_rated(totals, movies, rules),
        "with_genres": catalog_means,
        "top_per_genre": rankings.top_per_genre(catalog_means, rules),
    }


def _profile_table(name: str, table: DataFrame, cache_bytes: int | None) -> tuple:
    """Return a `PROFILE_SCHEMA` row for ``table``, using a job tag to exclude concurrent jobs."""
    sc = table.sparkSession.sparkContext
    tag = uuid.uuid4().hex
    totals = compute_totals_with_checksum(table)
    sc.addJobTag(tag)
    try:
        start_time = time.perf_counter()
        [(n_rows, n_votes, _)] = totals.collect()
        seconds = time.perf_counter() - start_time
    finally:
        sc.removeJobTag(tag)
    plan = sc._jvm.PythonSQLUtils.explainString(
        totals._jdf.queryExecution(), "formatted"
    )
    metrics = _collect_job_metrics(sc, tag)
    return (
        name,
        cache_bytes is not None,
        n_rows,
        n_votes,
        plan,
        *metrics,
        cache_bytes or 0,
        seconds,
    )


def _collect_job_metrics(sc: SparkContext, tag: str) -> tuple[int, int, int]:
    """Return the executed stage count, task count and shuffle write bytes of the tagged jobs."""
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = filter(None, map(sc.statusTracker().getStageInfo, stage_ids))
    executed = [stage for stage in stages if stage.numCompletedTasks]
    attempts = (
        jvm_context.statusStore().lastStageAttempt(stage.stageId) for stage in executed
    )
    shuffle_bytes = sum(attempt.shuffleWriteBytes() for attempt in attempts)
    return (
        len(executed),
        sum(stage.numCompletedTasks for stage in executed),
        shuffle_bytes,
    )
