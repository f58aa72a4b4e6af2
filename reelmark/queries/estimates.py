"""Approximate queries using sketches and samples, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.operators import sketches
from reelmark.operators.cleaning import clean
from reelmark.operators.heavy_hitters import find_heavy_hitters
from reelmark.operators.users import sample_users
from reelmark.queries.inputs import load_genre_ratings
from reelmark.sources.schemas import RATING_KEY, RATING_COLUMNS
from reelmark.sources.scratch import materialize
from reelmark.sources.tables import RawTables

PERCENTILES = (10, 25, 50, 75, 90, 99)


def approx_genre_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per genre, by year and overall, from stored yearly sketches."""
    genre_ratings = load_genre_ratings(
        RawTables(spark, data_dir), [*RATING_KEY, "rating_year"]
    )
    yearly_sketches = materialize(
        sketches.build_rater_sketches(genre_ratings), "rater-sketches"
    )
    return sketches.estimate_distinct_raters(yearly_sketches)


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the votes per movie and per user, to help choose a threshold."""
    return sketches.estimate_vote_quantiles(
        clean(RawTables(spark, data_dir).ratings), PERCENTILES
    )


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies that account for at least 0.5% of the raw rows, before any cleaning."""
    raw = RawTables(spark, data_dir).ratings
    heavy_hitters = find_heavy_hitters(
        raw, F.col("movie_id"), min_share=0.005, error=0.0004
    )
    return heavy_hitters.withColumnRenamed("value", "movie_id")


def user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean ratings of a deterministic 10% sample of users, for trial runs."""
    return clean(sample_users(RawTables(spark, data_dir).ratings, 0.1)).select(
        RATING_COLUMNS
    )
