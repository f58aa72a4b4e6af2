"""Queries for user activity, retention, preferences and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from reelmark.operators import rankings, users
from reelmark.operators.cleaning import clean
from reelmark.queries.inputs import load_genre_ratings, materialize_clean_ratings
from reelmark.queries.sql_parts import (
    RANKING_ORDER,
    CLEAN_RATINGS,
    MOVIE_GENRES,
    ROUNDED_MEAN,
    catalog_means_sql,
)
from reelmark.sources.schemas import RATING_KEY
from reelmark.sources.tables import RawTables


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's rating count, active period and mean rating versus those movies' averages."""
    ratings = materialize_clean_ratings(
        RawTables(spark, data_dir), [*RATING_KEY, "rating", "rating_date"]
    )
    return users.activity(ratings)


USER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating, avg(movie_mean) AS crowd_avg,
       min(rating_date) AS first_date, max(rating_date) AS last_date,
       count(DISTINCT rating_date) AS active_days
FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_mean FROM {CLEAN_RATINGS})
GROUP BY user_id
"""


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention for cohorts of users grouped by the year of their first rating."""
    return users.retention(clean(RawTables(spark, data_dir).ratings))


RATER_RETENTION_SQL = f"""
WITH dated AS (FROM {CLEAN_RATINGS} WHERE ts > 0),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY first_year) AS size
            FROM (SELECT user_id, min(rating_year) AS first_year FROM dated GROUP BY user_id))
SELECT first_year, rating_year, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) / any_value(size) AS retained_share
FROM dated JOIN cohorts USING (user_id) GROUP BY first_year, rating_year
"""


def user_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three genres by mean rating."""
    return users.favourite_genres(load_genre_ratings(RawTables(spark, data_dir)))


USER_TOP_GENRES_SQL = f"""
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, n_ratings DESC, genre)
            AS INTEGER) AS genre_rank,
       genre, avg_rating, n_ratings
FROM (SELECT user_id, genre, {ROUNDED_MEAN} AS avg_rating, count(*) AS n_ratings
      FROM {CLEAN_RATINGS} JOIN {MOVIE_GENRES} USING (movie_id) GROUP BY ALL HAVING count(*) >= 3)
QUALIFY genre_rank <= 3
"""


def unseen_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-ranked movies that each user has not yet rated."""
    tables = RawTables(spark, data_dir)
    ratings = materialize_clean_ratings(tables)
    top_rated = rankings.top_rated(
        rankings.compute_movie_totals(ratings), tables.movies
    )
    return users.best_unseen(ratings, top_rated)


UNSEEN_TOP_MOVIES_SQL = f"""
WITH clean AS {CLEAN_RATINGS},
ranking AS (SELECT *, row_number() OVER (ORDER BY {RANKING_ORDER}) AS place FROM {catalog_means_sql("ratings")}),
reach AS (SELECT user_id, unnest(range(1, count(*) + 11)) AS place FROM clean GROUP BY user_id)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY place) AS INTEGER) AS list_rank,
       movie_id, avg_rating, n_votes
FROM reach JOIN ranking USING (place) ANTI JOIN clean USING (user_id, movie_id)
QUALIFY list_rank <= 10
"""
