"""Item-item movie similarity based on shared raters and their ratings. All results are exact."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.operators.co_rating import find_co_rated_pairs
from reelmark.operators.components import assign_groups
from reelmark.operators.ordering import top_n_per_group
from reelmark.rules import DEFAULT_RULES, Rules

MIN_OVERLAP = Fraction(3, 10)


def find_similar_movies(
    ratings: DataFrame,
    movies: DataFrame,
    top_n: int = 10,
    min_shared: int = 5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find each movie's ``top_n`` nearest neighbors by cosine similarity.

    Only catalog movies that meet the vote threshold are considered, and each pair must share at
    least ``min_shared`` raters.
    """
    eligible_movies = _compute_audience_stats(ratings, rules).join(
        movies.select("movie_id"), "movie_id", "semi"
    )
    pairs = find_co_rated_pairs(
        ratings, eligible_movies.withColumn("min_shared", F.lit(max(min_shared, 1)))
    )
    cosine = F.try_divide("product", F.sqrt(F.col("a.squares") * F.col("b.squares")))
    symmetric_pairs = F.stack(
        F.lit(2), "a.movie_id", "b.movie_id", "b.movie_id", "a.movie_id"
    )
    neighbors = pairs.withColumn("similarity", F.round(cosine, 6)).select(
        symmetric_pairs.alias("movie_id", "similar_movie_id"), "n_shared", "similarity"
    )
    order_by = [F.desc("similarity"), F.asc("similar_movie_id")]
    nearest = top_n_per_group(neighbors, ["movie_id"], order_by, top_n, "list_rank")
    return nearest.select(
        "movie_id", "list_rank", "similar_movie_id", "n_shared", "similarity"
    )


def find_shared_audiences(
    ratings: DataFrame,
    min_overlap: Fraction = MIN_OVERLAP,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find pairs of movies with enough votes whose Jaccard ``overlap`` is at least ``min_overlap``.

    Qualifying pairs have similar audience sizes and many shared raters, which allows most other
    pairs to be pruned before the shuffle.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")
    eligible_movies = _compute_audience_stats(ratings, rules).select(
        "movie_id", "n_votes", F.lit(1).alias("min_shared")
    )
    n_shared = F.col("n_shared")
    n_union = F.col("a.n_votes") + F.col("b.n_votes") - n_shared
    return find_co_rated_pairs(
        ratings, eligible_movies, min_overlap=min_overlap
    ).select(
        F.least("a.movie_id", "b.movie_id").alias("movie_a"),
        F.greatest("a.movie_id", "b.movie_id").alias("movie_b"),
        n_shared,
        (n_shared / n_union).alias("overlap"),
    )


def cluster_by_audience(
    ratings: DataFrame,
    min_overlap: Fraction = MIN_OVERLAP,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Group movies with enough votes into connected components of `find_shared_audiences` pairs."""
    edges = find_shared_audiences(ratings, min_overlap, rules).select(
        "movie_a", "movie_b"
    )
    return assign_groups(
        _compute_audience_stats(ratings, rules).select("movie_id"), edges
    )


def _compute_audience_stats(ratings: DataFrame, rules: Rules) -> DataFrame:
    """Return ``n_votes`` and the sum of squared ratings for each movie with enough votes."""
    rating = F.col("rating")
    movie_stats = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_votes"), F.sum(rating * rating).alias("squares")
    )
    return movie_stats.filter(F.col("n_votes") >= rules.min_votes)
