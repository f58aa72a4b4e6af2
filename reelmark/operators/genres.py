"""Statistics by genre. A rating counts once in each distinct genre of its movie."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmark.functions.catalog import (
    NO_GENRES,
    normalize_name,
    split_genres,
    genre_set,
)
from reelmark.functions.votes import mean_rating
from reelmark.operators.joins import (
    repartition_for_aggregation,
    partitioned_lookup_join,
)
from reelmark.operators.rankings import compute_movie_totals


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one row per movie and element of its genre list, including duplicates."""
    return movies.select("movie_id", F.explode(split_genres()).alias("genre"))


def get_genre_sets(movies: DataFrame) -> DataFrame:
    """Return each movie's distinct genres as the array ``genre_set``, which may be empty."""
    return movies.select(
        "movie_id", F.coalesce(genre_set(), F.array()).alias("genre_set")
    )


def count_movies_per_genre(movies: DataFrame) -> DataFrame:
    """Count the catalog movies in each genre."""
    exploded = movies.select(F.explode(genre_set()).alias("genre"))
    return exploded.groupBy("genre").agg(F.count("*").alias("n_movies"))


def find_spelling_variants(movies: DataFrame) -> DataFrame:
    """Find case, whitespace and Unicode variants of a more common genre or of the placeholder.

    Genres are compared verbatim everywhere else, so each variant gets a chart of its own.
    """
    counts = count_movies_per_genre(movies).withColumn(
        "folded", normalize_name("genre")
    )
    most_common = F.first("genre").over(
        Window.partitionBy("folded").orderBy(F.desc("n_movies"), "genre")
    )
    canonical = F.when(F.col("folded") == NO_GENRES, NO_GENRES).otherwise(most_common)
    spellings = counts.select("genre", canonical.alias("usual_spelling"), "n_movies")
    return spellings.filter(F.col("genre") != F.col("usual_spelling"))


def explode_ratings_by_genre(
    ratings: DataFrame, movies: DataFrame, skew_of: DataFrame | None = None
) -> DataFrame:
    """Return one row per rating and ``genre`` of its movie, with a zero-based ``genre_no``.

    ``skew_of`` is passed on to `partitioned_lookup_join`.
    """
    joined = partitioned_lookup_join(
        ratings, get_genre_sets(movies), "movie_id", skew_of=skew_of
    )
    return joined.select(
        *ratings.columns, F.posexplode("genre_set").alias("genre_no", "genre")
    )


def compute_user_genre_totals(genre_ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``rating_sum`` per user and genre.

    ``n_leading`` counts a rating only under its movie's first genre, so its sum per user is the
    number of that user's ratings of movies that have a genre.
    """
    return (
        repartition_for_aggregation(genre_ratings, "user_id")
        .groupBy("user_id", "genre")
        .agg(
            F.count("*").alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
            F.count_if(F.col("genre_no") == 0).alias("n_leading"),
        )
    )


def compute_genre_stats(genre_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each catalog genre's movie count, vote count, exact rater count and mean rating."""
    rating_stats = (
        compute_user_genre_totals(genre_ratings)
        .groupBy("genre")
        .agg(
            F.sum("n_ratings").alias("n_votes"),
            F.count("*").alias("n_raters"),
            (F.sum("rating_sum") / F.sum("n_ratings")).alias("avg_rating"),
        )
    )
    return (
        count_movies_per_genre(movies)
        .join(rating_stats, "genre", "left")
        .fillna(0, ["n_votes", "n_raters"])
    )


def compute_yearly_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute votes, vote share and mean rating per genre and year, with the prior year's mean."""
    yearly = compute_movie_totals(
        ratings.filter(F.col("rating_year").isNotNull()), "rating_year"
    )
    # Every movie also counts under a null genre, which yields the year's total in the same pass.
    genres_and_total = F.array_append("genre_set", F.lit(None).cast("string"))
    genre_year_totals = (
        yearly.join(get_genre_sets(movies), "movie_id")
        .withColumn("genre", F.explode(genres_and_total))
        .groupBy("genre", "rating_year")
        .agg(F.sum("n_votes").alias("n_votes"), F.sum("rating_sum").alias("rating_sum"))
    )
    share = F.col("n_votes") / F.max("n_votes").over(Window.partitionBy("rating_year"))
    prev_year_window = (
        Window.partitionBy("genre").orderBy("rating_year").rangeBetween(-1, -1)
    )
    return (
        genre_year_totals.withColumns(
            {"avg_rating": mean_rating(), "vote_share": share}
        )
        .filter(F.col("genre").isNotNull())
        .withColumn("prev_avg_rating", F.max("avg_rating").over(prev_year_window))
        .drop("rating_sum")
    )


def compute_genre_pair_stats(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the movie count, vote count and mean rating of each genre pair that shares a movie.

    Movies with the same genres are aggregated first, so each combination is exploded only once.
    """
    sums = [F.sum(name).alias(name) for name in ("n_movies", "n_votes", "rating_sum")]
    combinations = (
        get_genre_sets(movies)
        .filter(F.size("genre_set") > 1)
        .join(totals, "movie_id", "left")
        .withColumn("n_movies", F.lit(1))
        .groupBy(F.sort_array("genre_set").alias("genres"))
        .agg(*sums)
    )
    subsequent_genres = F.slice("genres", F.col("index") + 2, F.size("genres"))
    return (
        combinations.select("*", F.posexplode("genres").alias("index", "genre_a"))
        .withColumn("genre_b", F.explode(subsequent_genres))
        .groupBy("genre_a", "genre_b")
        .agg(*sums)
        .fillna(0, ["n_votes"])
        .select(
            "genre_a",
            "genre_b",
            "n_movies",
            "n_votes",
            mean_rating().alias("avg_rating"),
        )
    )
