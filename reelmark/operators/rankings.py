"""Average movie ratings and the rankings derived from them.

Ratings are aggregated to one row per movie before joining the catalog, so popular movies do not
skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmark.functions.catalog import (
    decade,
    split_genres,
    genre_set,
    extract_release_year,
)
from reelmark.functions.votes import ranking_order, mean_rating, round_mean
from reelmark.operators.ordering import (
    add_window_columns,
    top_n_per_group,
    add_global_row_number,
)
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.sources.schemas import MOVIE_COLUMNS
from reelmark.sources.scratch import materialize

CHART_COLUMNS = ["movie_id", "title", "avg_rating", "n_votes"]

# Rating histograms have one bin per half star, up to five stars.
BINS_PER_STAR = 2
N_BINS = 10


def compute_movie_totals(ratings: DataFrame, *by: str) -> DataFrame:
    """Aggregate ``n_votes`` and ``rating_sum`` by movie and any additional ``by`` columns."""
    return ratings.groupBy("movie_id", *by).agg(
        F.count("*").alias("n_votes"), F.sum("rating").alias("rating_sum")
    )


def compute_global_mean(ratings: DataFrame) -> float | None:
    """Return the mean of all ratings, or None if there are none."""
    return ratings.agg(F.avg("rating")).first()[0]


def compute_movie_means(totals: DataFrame) -> DataFrame:
    """Return the unrounded mean rating and vote count of each rated movie."""
    return totals.select("movie_id", mean_rating().alias("avg_rating"), "n_votes")


def compute_eligible_means(
    totals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the rounded mean used in rankings for totals that meet the vote threshold."""
    key_cols = totals.drop("n_votes", "rating_sum").columns
    eligible_totals = totals.filter(F.col("n_votes") >= rules.min_votes)
    return eligible_totals.select(
        *key_cols, round_mean(mean_rating()).alias("avg_rating"), "n_votes"
    )


def top_rated(
    totals: DataFrame, movies: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the mean ratings of catalog movies that meet the vote threshold, one row per movie."""
    return compute_eligible_means(totals, rules).join(
        movies.select("movie_id"), "movie_id", "semi"
    )


def with_genres(means: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach title and genres; a movie appears once for each of its catalog rows."""
    return movies.select(MOVIE_COLUMNS).join(means, "movie_id")


def top_overall(rated_movies: DataFrame, top_n: int) -> DataFrame:
    """Return the best ``top_n`` rows of `with_genres`. Each task emits only its local top N."""
    rank = F.row_number().over(Window.orderBy(ranking_order()))
    return (
        rated_movies.orderBy(ranking_order())
        .limit(top_n)
        .select(rank.alias("list_rank"), *CHART_COLUMNS)
    )


def top_per_genre(
    rated_movies: DataFrame,
    rules: Rules = DEFAULT_RULES,
    once: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top rows of `with_genres` per genre and any additional ``by`` columns.

    A movie that lists a genre twice is ranked twice in it. Set ``once`` to deduplicate its genres.
    """
    exploded = rated_movies.withColumn(
        "genre", F.explode(genre_set() if once else split_genres())
    )
    order_by = [*ranking_order(), F.asc_nulls_first("title")]
    ranked = top_n_per_group(
        exploded, [*by, "genre"], order_by, rules.top_n, "genre_rank"
    )
    return ranked.select(*by, "genre", "genre_rank", *CHART_COLUMNS)


def top_per_year(
    ratings: DataFrame, movies: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top movies for each year, based on the ratings given in that year."""
    yearly_totals = compute_movie_totals(
        ratings.filter(F.col("rating_year").isNotNull()), "rating_year"
    )
    rated_movies = with_genres(compute_eligible_means(yearly_totals, rules), movies)
    ranked = top_n_per_group(
        rated_movies, ["rating_year"], ranking_order(), rules.top_n, "year_rank"
    )
    return ranked.select("rating_year", "year_rank", *CHART_COLUMNS)


def top_per_decade(rated_movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the top rows of `with_genres` per release decade (null for titles without a year)."""
    with_year = rated_movies.withColumn("release_year", extract_release_year())
    with_decade = with_year.withColumn("release_decade", decade(F.col("release_year")))
    ranked = top_n_per_group(
        with_decade, ["release_decade"], ranking_order(), rules.top_n, "decade_rank"
    )
    return ranked.select(
        "release_decade",
        "decade_rank",
        "movie_id",
        "title",
        "release_year",
        "avg_rating",
        "n_votes",
    )


def compute_rank_changes(
    rated_movies: DataFrame, is_new: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare per-genre movie ranks between two snapshots of `with_genres`.

    ``is_new`` names the column flagging the newer one. A movie is ranked at most once per genre.
    """
    ranked = top_per_genre(rated_movies, rules, once=True, by=[is_new])
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    movement = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    rank_pairs = ranked.groupBy("genre", "movie_id").agg(
        F.max(F.when(~F.col(is_new), F.col("genre_rank"))).alias("old_rank"),
        F.max(F.when(F.col(is_new), F.col("genre_rank"))).alias("new_rank"),
    )
    return rank_pairs.withColumn("movement", movement)


def compute_weighted_scores(
    totals: DataFrame, movies: DataFrame, prior_votes: int = DEFAULT_RULES.min_votes
) -> DataFrame:
    """Rank rated catalog movies by Bayesian average, adding ``prior_votes`` at the global mean."""
    catalog_totals = materialize(
        totals.join(movies.select("movie_id"), "movie_id", "semi"), "movie-totals"
    )
    global_mean = (
        catalog_totals.agg(F.sum("rating_sum") / F.sum("n_votes")).first()[0] or 0.0
    )
    score = (F.col("rating_sum") + prior_votes * global_mean) / (
        F.col("n_votes") + prior_votes
    )
    scored = catalog_totals.select("movie_id", "n_votes", score.alias("score"))
    return add_global_row_number(
        scored, [F.desc("score"), F.desc("n_votes"), "movie_id"], "overall_rank"
    )


def sweep_vote_thresholds(
    totals: DataFrame, movies: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Return the eligible movie count, total votes and best mean per genre and vote threshold."""
    return (
        totals.join(movies, "movie_id")
        .withColumn("genre", F.explode(genre_set()))
        .withColumn("min_votes", F.explode(F.lit(sorted(set(thresholds)))))
        .filter(F.col("n_votes") >= F.col("min_votes"))
        .groupBy("genre", "min_votes")
        .agg(
            F.count("*").alias("n_movies"),
            F.sum("n_votes").alias("n_votes"),
            round_mean(F.max(mean_rating())).alias("best_avg_rating"),
        )
    )


def compute_rating_distribution(
    ratings: DataFrame, movies: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the histogram, exact median and standard deviation for each movie with enough votes.

    All three are derived from counts per distinct rating, so raw ratings are never collected.
    """
    rating = F.col("rating")
    frequency = F.col("n")
    n_votes = F.col("n_votes")
    rating_counts = add_window_columns(
        ratings.groupBy("movie_id", "rating").agg(F.count("*").alias("n")),
        ["movie_id"],
        ["rating"],
        running={"up_to": frequency},
        overall={"n_votes": frequency, "rating_sum": rating * frequency},
    )
    # A rating value contributes to the median if at most half of the votes lie on either side.
    is_median = (2 * (F.col("up_to") - frequency) <= n_votes) & (
        2 * F.col("up_to") >= n_votes
    )
    bin_index = F.ceil(rating * BINS_PER_STAR)
    bin_counts = [
        F.sum(F.when(bin_index == k, frequency).otherwise(0))
        for k in range(1, N_BINS + 1)
    ]
    sum_squared_deviations = F.sum(frequency * (rating - mean_rating()) ** 2)
    return (
        rating_counts.filter(n_votes >= rules.min_votes)
        .groupBy("movie_id", "n_votes")
        .agg(
            F.array(*bin_counts).alias("histogram"),
            F.avg(F.when(is_median, rating)).alias("median_rating"),
            F.sqrt(F.try_divide(sum_squared_deviations, n_votes - 1)).alias(
                "stddev_rating"
            ),
        )
        .join(movies.select("movie_id"), "movie_id", "semi")
    )
