"""Estimate the stability of genre rankings with bootstrap resampling (Efron, 1979)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.kernels.redraws import redraw_means
from reelmark.operators.genres import get_genre_sets
from reelmark.operators.joins import lookup_join
from reelmark.operators.ordering import top_n_per_group
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.session import get_shuffle_partitions
from reelmark.sources.scratch import materialize

# Ratings are binned at this precision and sampled as the bin mean, bounding the bins per movie.
RATING_DECIMALS = 3

BOOTSTRAP_SCHEMA = (
    "movie_id bigint, n_votes bigint, genre_set array<string>, means array<int>"
)


def bootstrap_chart_probabilities(
    ratings: DataFrame,
    movies: DataFrame,
    rules: Rules = DEFAULT_RULES,
    n_redraws: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Return, per eligible movie and genre, the fraction of resamples that rank it in the top N.

    Each resample draws a movie's ratings with replacement. Sampling uses rating counts, so its cost
    does not grow with the number of votes. The standard error is at most ``0.5 / sqrt(n_redraws)``.
    """
    if n_redraws < 1:
        raise ValueError("n_redraws must be at least 1")
    histograms = _build_rating_histograms(ratings, rules).join(
        get_genre_sets(movies), "movie_id"
    )
    partitioned = histograms.repartition(
        get_shuffle_partitions(ratings.sparkSession), "movie_id"
    )
    resampled = partitioned.mapInArrow(
        partial(redraw_means, n_redraws=n_redraws, seed=seed), BOOTSTRAP_SCHEMA
    )
    genre_samples = materialize(resampled, "redraws").withColumn(
        "genre", F.explode("genre_set")
    )

    order_by = [F.desc("mean"), F.desc("n_votes"), F.asc("movie_id")]
    candidates = _get_top_n_candidates(genre_samples, rules.top_n)
    ranked = top_n_per_group(
        candidates, ["genre", "redraw"], order_by, rules.top_n, "place"
    )
    top_n_counts = ranked.groupBy("genre", "movie_id").count()
    return genre_samples.join(top_n_counts, ["genre", "movie_id"], "left").select(
        "genre",
        "movie_id",
        "n_votes",
        (F.zeroifnull("count") / n_redraws).alias("top_chance"),
    )


def _build_rating_histograms(ratings: DataFrame, rules: Rules) -> DataFrame:
    """Build a rating histogram for each movie that meets the vote threshold."""
    histogram = F.sort_array(F.collect_list(F.struct("stars", "n")))
    return (
        ratings.groupBy("movie_id", F.round("rating", RATING_DECIMALS))
        .agg(F.avg("rating").alias("stars"), F.count("*").alias("n"))
        .groupBy("movie_id")
        .agg(F.sum("n").alias("n_votes"), histogram.alias("levels"))
        .filter(F.col("n_votes") >= rules.min_votes)
    )


def _get_top_n_candidates(genre_samples: DataFrame, top_n: int) -> DataFrame:
    """Explode to one row per genre, movie and resample, pruning rows that cannot make the top N.

    A row is pruned if its mean is below the minimum mean of each of ``top_n`` movies in its genre.
    """
    min_means = genre_samples.select("genre", F.array_min("means").alias("worst"))
    top_min_means = top_n_per_group(
        min_means, ["genre"], [F.desc("worst")], top_n, "place"
    )
    cutoffs = materialize(
        top_min_means.groupBy("genre").agg(F.min("worst").alias("bar")), "chart-bars"
    )
    resamples = F.posexplode("means").alias("redraw", "mean")
    return (
        lookup_join(genre_samples, cutoffs, "genre")
        .filter(F.array_max("means") >= F.col("bar"))
        .select("genre", "movie_id", "n_votes", "bar", resamples)
        .filter(F.col("mean") >= F.col("bar"))
    )
