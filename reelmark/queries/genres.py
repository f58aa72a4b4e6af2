"""Queries for genre statistics and trends over time."""

from pyspark.sql import DataFrame, SparkSession

from reelmark.operators import genres
from reelmark.operators.cleaning import clean
from reelmark.queries.inputs import compute_clean_totals, load_genre_ratings
from reelmark.queries.sql_parts import CLEAN_RATINGS, MOVIE_GENRES
from reelmark.sources.tables import RawTables


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog's genre lists into one row per movie and genre."""
    return genres.explode_genres(RawTables(spark, data_dir).movies)


MOVIE_GENRES_SQL = """
SELECT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
WHERE genre <> '(no genres listed)'
"""


def genre_spelling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of a more common genre name, which would split that genre's chart."""
    return genres.find_spelling_variants(RawTables(spark, data_dir).movies)


GENRE_SPELLING_CHECK_SQL = f"""
SELECT genre,
       CASE WHEN folded = '(no genres listed)' THEN folded
            ELSE first_value(genre) OVER (PARTITION BY folded ORDER BY n_movies DESC, genre)
            END AS usual_spelling,
       n_movies
FROM (SELECT genre, nfc_normalize(lower(trim(genre))) AS folded, count(*) AS n_movies
      FROM {MOVIE_GENRES} GROUP BY ALL)
QUALIFY genre <> usual_spelling
"""


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's movie count, vote count, distinct rater count and mean rating."""
    tables = RawTables(spark, data_dir)
    return genres.compute_genre_stats(load_genre_ratings(tables), tables.movies)


GENRE_STATS_SQL = f"""
SELECT genre, count(DISTINCT movie_id) AS n_movies, count(rating) AS n_votes,
       count(DISTINCT user_id) AS n_raters, avg(rating) AS avg_rating
FROM {MOVIE_GENRES} LEFT JOIN {CLEAN_RATINGS} USING (movie_id) GROUP BY genre
"""


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's vote share and mean rating by year."""
    tables = RawTables(spark, data_dir)
    return genres.compute_yearly_trends(clean(tables.ratings), tables.movies)


GENRE_YEAR_TRENDS_SQL = f"""
WITH kept AS (FROM {CLEAN_RATINGS} SEMI JOIN movies USING (movie_id) WHERE ts IS NOT NULL),
years AS (SELECT rating_year, count(*) AS n_all FROM kept GROUP BY ALL),
cells AS (SELECT genre, rating_year, count(*) AS n_votes, avg(rating) AS avg_rating
          FROM kept JOIN {MOVIE_GENRES} USING (movie_id) GROUP BY ALL)
SELECT cells.*, cells.n_votes / n_all AS vote_share, earlier.avg_rating AS prev_avg_rating
FROM cells JOIN years ON years.rating_year = cells.rating_year
LEFT JOIN cells AS earlier
    ON earlier.genre = cells.genre AND earlier.rating_year = cells.rating_year - 1
"""


def genre_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, vote count and mean rating for each pair of co-occurring genres."""
    tables = RawTables(spark, data_dir)
    return genres.compute_genre_pair_stats(
        compute_clean_totals(tables.ratings), tables.movies
    )


GENRE_PAIR_STATS_SQL = f"""
SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT movie_id) AS n_movies,
       count(rating) AS n_votes, avg(rating) AS avg_rating
FROM {MOVIE_GENRES} AS a JOIN {MOVIE_GENRES} AS b USING (movie_id)
LEFT JOIN {CLEAN_RATINGS} USING (movie_id)
WHERE a.genre < b.genre GROUP BY ALL
"""
