"""Command implementations. `reelmark.cli` exposes each command's parameters as CLI options."""

from pyspark.sql import DataFrame, SparkSession

from reelmark.models.taste import TasteModel, TasteTrainer
from reelmark.operators.cleaning import clean, get_rejected_rows
from reelmark.operators.integrity import audit_files, compare_year_checksums
from reelmark.plans import compaction, tuning
from reelmark.plans.medallion import MedallionPipeline, run_from_csv
from reelmark.plans.silver import backfill_year, merge_into_silver
from reelmark.plans.vote_ledger import VoteLedger, refresh_top_rated
from reelmark.queries.registry import QUERIES
from reelmark.rules import Rules
from reelmark.session import create_isolated_session
from reelmark.sources import schemas
from reelmark.sources.csv_files import LAYOUTS, MOVIES_CSV, RATINGS_CSV, read_lines
from reelmark.sources.year_table import YEAR_COLUMN, YearTable
from reelmark.streaming.activity import GenreActivity, RatingSessions
from reelmark.streaming.charts import GenreChart, TrendingChart
from reelmark.streaming.ingest import (
    EventDeduplicator,
    OrphanRatingBuffer,
    QualityRouter,
    SilverUpsert,
)
from reelmark.streaming.job import ROCKSDB_STATE_SETTINGS
from reelmark.streaming.scoring import ModelScoring

# Streaming jobs on the rating feed, with the options each requires in addition to the feed.
STREAM_JOBS = {
    "distinct-events": (EventDeduplicator, ()),
    "sessions": (RatingSessions, ()),
    "trending": (TrendingChart, ()),
    "quality-routing": (QualityRouter, ("movies",)),
    "genre-activity": (GenreActivity, ("movies",)),
    "genre-chart": (GenreChart, ("movies",)),
    "orphan-release": (OrphanRatingBuffer, ("movies", "changes")),
    "scoring": (ModelScoring, ("model",)),
}


class UsageError(ValueError):
    """Raised when a command cannot run with the given options."""


def run(
    spark: SparkSession,
    ratings: str,
    movies: str,
    silver: str,
    gold: str,
    rules: Rules,
    run_id: str | None = None,
    strict: bool = False,
    gold_files: int = 1,
) -> DataFrame:
    """Load CSV files into silver and publish the gold rankings."""
    result = run_from_csv(
        spark, ratings, movies, silver, gold, rules, run_id, strict, gold_files
    )
    return result.gold.top_per_genre


def publish(
    spark: SparkSession,
    silver: str,
    movies: str,
    gold: str,
    rules: Rules,
    strict: bool = False,
    gold_files: int = 1,
) -> DataFrame:
    """Publish the gold rankings from the existing silver table."""
    job = MedallionPipeline(
        YearTable(spark, silver), gold, rules, strict=strict, gold_files=gold_files
    )
    job.silver.recover()
    if job.silver.read().isEmpty():
        raise UsageError(
            f"{silver} has no rows, as after a failed load; gold is left as it was"
        )
    return job.build_gold(
        MOVIES_CSV.read(spark, movies, check_header=strict)
    ).top_per_genre


def merge(spark: SparkSession, ratings: str, silver: str, rules: Rules) -> DataFrame:
    """Merge new rating files into silver."""
    table = YearTable(spark, silver)
    merge_into_silver(RATINGS_CSV.read(spark, ratings), table, rules)
    return table.year_counts().orderBy(YEAR_COLUMN)


def watch(
    spark: SparkSession,
    ratings: str,
    silver: str,
    state: str,
    rules: Rules,
    every: str | None = None,
) -> DataFrame:
    """Upsert rating files that have arrived since the last run into silver."""
    job = SilverUpsert(spark, state, silver, rules)
    job.run(RATINGS_CSV.read_stream(spark, ratings), every=every)
    return job.silver.year_counts().orderBy(YEAR_COLUMN)


def reconcile(
    spark: SparkSession, ratings: str, silver: str, rules: Rules
) -> DataFrame:
    """Report which silver year partitions differ from a rebuild from all rating files."""
    expected_df = clean(RATINGS_CSV.read(spark, ratings), rules)
    return compare_year_checksums(YearTable(spark, silver).read(), expected_df).orderBy(
        YEAR_COLUMN
    )


def backfill(
    spark: SparkSession, ratings: str, silver: str, year: int, rules: Rules
) -> DataFrame:
    """Recompute one silver year partition from all rating files."""
    table = YearTable(spark, silver)
    backfill_year(RATINGS_CSV.read(spark, ratings), table, year, rules)
    return table.year_counts().orderBy(YEAR_COLUMN)


def compact(
    spark: SparkSession, silver: str, rows_per_file: int = compaction.ROWS_PER_FILE
) -> DataFrame:
    """Compact silver year partitions that have too many small files."""
    return compaction.compact(YearTable(spark, silver), rows_per_file).orderBy(
        YEAR_COLUMN
    )


def refresh(
    spark: SparkSession,
    ratings: str,
    batch_id: int,
    movies: str,
    state: str,
    gold: str,
    rules: Rules,
) -> DataFrame:
    """Incrementally update the top-rated table with a batch of rating files."""
    batch_df = RATINGS_CSV.read(spark, ratings)
    movies_df = MOVIES_CSV.read(spark, movies)
    ledger = VoteLedger(spark, state, rules)
    return refresh_top_rated(ledger, batch_df, batch_id, movies_df, f"{gold}/top_rated")


def stream(
    spark: SparkSession,
    job: str,
    feed: str,
    state: str,
    rules: Rules,
    movies: str | None = None,
    changes: str | None = None,
    model: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming job on the Parquet files that land in a feed folder."""
    job_class, required = STREAM_JOBS[job]
    options = {"movies": movies, "changes": changes, "model": model}
    if {name for name, value in options.items() if value} != set(required):
        raise UsageError(
            f"of {', '.join(options)}, {job} takes {' and '.join(required) or 'none'}"
        )
    inputs = [MOVIES_CSV.read(spark, movies)] if movies else [model] if model else []
    streaming_job = job_class(spark, state, *inputs, rules=rules)

    session = create_isolated_session(spark, ROCKSDB_STATE_SETTINGS)
    streams = [session.readStream.schema(schemas.RATING_FEED).parquet(feed)]
    if changes:
        streams.append(
            session.readStream.schema(schemas.MOVIE_CHANGES).parquet(changes)
        )
    streaming_job.run(*streams, every=every)
    return streaming_job.result()


def audit(spark: SparkSession, kind: str, files: str) -> DataFrame:
    """Check CSV files for invalid headers and malformed lines."""
    return audit_files(read_lines(spark, files), LAYOUTS[kind]).orderBy("file_name")


def quarantine(spark: SparkSession, ratings: str, rules: Rules) -> DataFrame:
    """List the rating rows rejected during cleaning, with the rejection reason."""
    return get_rejected_rows(RATINGS_CSV.read(spark, ratings), rules)


def train(spark: SparkSession, silver: str, model: str) -> DataFrame:
    """Train a taste model on the silver table and save it."""
    return TasteTrainer(YearTable(spark, silver).read()).fit(path=model).movies


def recommend(
    spark: SparkSession, model: str, silver: str, movies: str, rules: Rules
) -> DataFrame:
    """Recommend ten unrated movies to each active user using a saved taste model."""
    ratings_df = YearTable(spark, silver).read()
    movies_df = MOVIES_CSV.read(spark, movies)
    return TasteModel.load(spark, model).recommend(ratings_df, movies_df, rules=rules)


def compare_joins(
    spark: SparkSession, silver: str, movies: str, rules: Rules
) -> DataFrame:
    """Benchmark each strategy for joining the catalog to the movie averages."""
    ratings_df = YearTable(spark, silver).read()
    movies_df = MOVIES_CSV.read(spark, movies)
    return tuning.compare_joins(ratings_df, movies_df, list(tuning.JOIN_HINTS), rules)


def compare_shuffles(spark: SparkSession, silver: str) -> DataFrame:
    """Benchmark the per-movie aggregation under several shuffle settings."""
    return tuning.compare_shuffles(YearTable(spark, silver))


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a predefined query on a folder of raw Parquet tables."""
    return QUERIES[name](spark, data)


COMMANDS = (
    run,
    publish,
    merge,
    watch,
    reconcile,
    backfill,
    compact,
    refresh,
    stream,
    audit,
    quarantine,
    train,
    recommend,
    compare_joins,
    compare_shuffles,
    query,
)
