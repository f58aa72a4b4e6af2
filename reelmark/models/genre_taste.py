"""User segmentation and movie genre inference based on users' genre preferences."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmark.operators.genres import (
    get_genre_sets,
    count_movies_per_genre,
    explode_ratings_by_genre,
    compute_user_genre_totals,
)
from reelmark.operators.joins import lookup_join, repartition_for_aggregation
from reelmark.operators.ordering import top_n_per_group, add_global_row_number
from reelmark.operators.rankings import compute_movie_totals
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.sources.files import read_table
from reelmark.sources.schemas import RATING_KEY
from reelmark.sources.scratch import materialize, new_folder

KMEANS_ITERATIONS = 20

# Total weight of a rater's profile. Integers let a movie's own contribution be subtracted exactly.
PROFILE_WEIGHT = 1_000_000

# Movies with more raters are salted (``lane``) so their profiles are aggregated across several tasks.
RATERS_PER_LANE = 50_000


def build_genre_profiles(
    by_genre: DataFrame, movies: DataFrame, min_ratings: int
) -> DataFrame:
    """Return a materialized table of each user's ``n_ratings`` and fraction of ratings per genre.

    The fractions are stored in the sparse vector ``features``, with one dimension per catalog genre.
    """
    genre_index = _build_genre_index(movies)
    genre_counts = (
        repartition_for_aggregation(by_genre, "user_id")
        .groupBy("user_id", "genre")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("genre_no") == 0).alias("n_leading"),
        )
    )
    users = (
        lookup_join(genre_counts, genre_index, "genre")
        .groupBy("user_id")
        .agg(
            F.sum("n_leading").alias("n_ratings"),
            F.sort_array(F.collect_list(F.struct("dimension", "n"))).alias("entries"),
        )
        .filter(F.col("n_ratings") >= min_ratings)
    )
    # Spark SQL cannot build a sparse vector, so write its underlying struct and read it as VectorUDT.
    sparse_vector = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(genre_index.count()).alias("size"),
        F.col("entries.dimension").alias("indices"),
        F.transform("entries.n", lambda n: n / F.col("n_ratings")).alias("values"),
    )
    path = new_folder(movies.sparkSession, "profiles")
    users.select("user_id", "n_ratings", sparse_vector.alias("features")).write.parquet(
        path
    )
    schema = StructType.fromDDL("user_id bigint, n_ratings bigint").add(
        "features", VectorUDT()
    )
    return read_table(movies.sparkSession, schema, path)


def segment_users(
    by_genre: DataFrame,
    movies: DataFrame,
    n_segments: int = 8,
    min_ratings: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Cluster users by the fraction of their ratings in each genre.

    Only ratings of catalog movies with a genre count. Users with fewer than ``min_ratings`` such
    ratings are excluded.
    """
    profiles = build_genre_profiles(by_genre, movies, min_ratings)
    if profiles.isEmpty():
        segmented = profiles.withColumn("segment", F.lit(0))
    else:
        # The block solver fails if there are fewer distinct profiles than segments.
        kmeans = KMeans(
            k=n_segments, maxIter=KMEANS_ITERATIONS, seed=seed, solver="row"
        )
        segmented = kmeans.setPredictionCol("segment").fit(profiles).transform(profiles)
    return segmented.select("user_id", "n_ratings", "segment")


def infer_genres_from_audience(
    ratings: DataFrame, movies: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Suggest a genre for each catalog movie with enough votes, based on its raters' other movies.

    Each rater's vote is distributed over the genres of the other movies they rated. Profiles are
    computed once and each movie's contribution is subtracted, so its own genres never leak into
    its suggestion.
    """
    catalog = get_genre_sets(movies).join(
        compute_movie_totals(ratings).drop("rating_sum"), "movie_id", "left"
    )
    catalog = materialize(
        catalog.withColumn("has_genres", F.size("genre_set") > 0), "catalog"
    )
    eligible_movies = catalog.filter(F.col("n_votes") >= rules.min_votes)

    by_genre = explode_ratings_by_genre(ratings.select(*RATING_KEY, "rating"), movies)
    genre_index = _build_genre_index(movies)
    entries = F.sort_array(F.collect_list(F.struct("dimension", "n_ratings")))
    profiles = (
        lookup_join(compute_user_genre_totals(by_genre), genre_index, "genre")
        .groupBy("user_id")
        .agg(F.sum("n_leading").alias("n_movies"), entries.alias("entries"))
        .withColumn("dimensions", F.col("entries.dimension"))
        .withColumn("counts", F.col("entries.n_ratings").cast("array<int>"))
        .drop("entries")
    )
    n_salts = F.ceil(F.col("n_votes") / RATERS_PER_LANE).alias("n_lanes")
    movie_lookup = eligible_movies.select("movie_id", "has_genres", n_salts)
    raters = lookup_join(ratings.select(RATING_KEY), movie_lookup, "movie_id")
    raters = lookup_join(
        raters, materialize(profiles, "profiles"), "user_id", skew_of=ratings
    )
    # Explode profiles only after repartitioning by movie, so each task holds sums for few movies.
    raters = raters.withColumn("lane", F.pmod(F.xxhash64("user_id"), "n_lanes"))
    profile_entry = F.inline(F.arrays_zip("dimensions", "counts")).alias(
        "dimension", "n_ratings"
    )

    n_other_movies = F.col("n_movies") - F.col("has_genres").cast("long")
    weight = F.ceil(PROFILE_WEIGHT / n_other_movies)
    self_contribution = F.when(
        F.array_contains("genre_set", F.col("genre")), F.col("weight")
    ).otherwise(0)
    weighted_sums = (
        repartition_for_aggregation(raters, "movie_id", "lane")
        .filter(n_other_movies > 0)
        .select("movie_id", weight.alias("weight"), profile_entry)
        .withColumn("support", F.col("weight") * F.col("n_ratings"))
        .groupBy("movie_id", "dimension")
        .agg(F.sum("support").alias("support"), F.sum("weight").alias("weight"))
    )
    support = (
        lookup_join(
            materialize(weighted_sums, "genre-support"), genre_index, "dimension"
        )
        .join(eligible_movies.select("movie_id", "genre_set"), "movie_id")
        .withColumn("support", F.col("support") - self_contribution)
        .filter(F.col("support") > 0)
    )
    top_genres = top_n_per_group(
        support, ["movie_id"], [F.desc("support"), F.asc("genre")], 1, "place"
    )
    suggested_genre = F.coalesce("genre", _fallback_genre(catalog))
    suggestions = eligible_movies.join(
        top_genres.select("movie_id", "genre"), "movie_id", "left"
    )
    return suggestions.select(
        "movie_id", "has_genres", suggested_genre.alias("suggested_genre")
    )


def _build_genre_index(movies: DataFrame) -> DataFrame:
    """Return a materialized table that maps each catalog genre to a zero-based index."""
    numbered = add_global_row_number(
        count_movies_per_genre(movies).select("genre"), ["genre"], "number"
    )
    return numbered.select(
        "genre", (F.col("number") - 1).cast("int").alias("dimension")
    )


def _fallback_genre(catalog: DataFrame) -> Column:
    """Return the fallback genre for a movie whose raters have rated no other movie with a genre."""
    most_rated = (
        catalog.filter("has_genres").orderBy(F.desc("n_votes"), "movie_id").take(2)
    )
    candidates = [
        F.when(F.col("movie_id") != row.movie_id, row.genre_set[0])
        for row in most_rated
    ]
    return F.coalesce(*candidates, F.lit(None).cast("string"))
