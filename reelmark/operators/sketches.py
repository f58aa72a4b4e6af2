"""Approximate distinct counts and quantiles using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers take 8 KiB and give a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_rater_sketches(genre_ratings: DataFrame) -> DataFrame:
    """Compute the vote count and a HyperLogLog sketch of user ids per genre and year."""
    dated_ratings = genre_ratings.filter(F.col("rating_year").isNotNull())
    return dated_ratings.groupBy("genre", "rating_year").agg(
        F.count("*").alias("n_votes"),
        F.hll_sketch_agg("user_id", REGISTER_BITS).alias("raters"),
    )


def estimate_distinct_raters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct raters from `build_rater_sketches`; a null year is the all-years rollup."""
    all_years = sketches.groupBy("genre").agg(
        F.sum("n_votes").alias("n_votes"), F.hll_union_agg("raters").alias("raters")
    )
    return sketches.unionByName(all_years, allowMissingColumns=True).select(
        "genre",
        "rating_year",
        "n_votes",
        F.hll_sketch_estimate("raters").alias("approx_raters"),
    )


def estimate_vote_quantiles(
    ratings: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the rating count per movie and per user in a single pass."""
    probabilities = [percentile / 100 for percentile in percentiles]
    entity_ids = ratings.select(
        F.col("movie_id").alias("movie"), F.col("user_id").alias("user")
    )
    counts = (
        entity_ids.unpivot([], ["movie", "user"], "entity", "id")
        .groupBy("entity", "id")
        .count()
    )
    quantiles = counts.groupBy("entity").agg(
        F.lit(list(percentiles)).alias("percentile"),
        F.percentile_approx("count", probabilities, QUANTILE_ACCURACY).alias("n_votes"),
    )
    return quantiles.select("entity", F.inline(F.arrays_zip("percentile", "n_votes")))
