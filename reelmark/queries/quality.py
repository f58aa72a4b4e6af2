"""Queries that read, clean and validate the raw data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelmark.operators import catalog, cleaning, integrity, timelines
from reelmark.queries.inputs import compute_clean_totals, restore_csv_files
from reelmark.queries.sql_parts import (
    ARRIVAL_DATE,
    CLEAN_RATINGS,
    IS_COMPLETE,
    CSV_FIELDS,
    CSV_MOVIES,
    CSV_RATINGS,
    IS_RECORD,
    RATING_DATE,
    parse_double_sql,
    parse_bigint_sql,
)
from reelmark.sources.csv_files import MOVIES_CSV, RATINGS_CSV
from reelmark.sources.schemas import RATING_COLUMNS
from reelmark.sources.scratch import materialize
from reelmark.sources.tables import RawTables

logger = logging.getLogger(__name__)


def read_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating CSV files as typed rows, with null for any field that fails to parse."""
    csv_dir = restore_csv_files(RawTables(spark, data_dir).rating_lines, RATINGS_CSV)
    return RATINGS_CSV.read(spark, csv_dir)


READ_RATINGS_CSV_SQL = f"SELECT * FROM {CSV_RATINGS}"


def read_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog CSV files as typed rows, preserving commas, quotes and Unicode."""
    csv_dir = restore_csv_files(RawTables(spark, data_dir).movie_lines, MOVIES_CSV)
    return MOVIES_CSV.read(spark, csv_dir)


READ_MOVIES_CSV_SQL = f"SELECT * FROM {CSV_MOVIES}"


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each CSV file for invalid headers and malformed lines, which a positional load hides."""
    tables = RawTables(spark, data_dir)
    ratings_audit = integrity.audit_files(tables.rating_lines, RATINGS_CSV)
    return ratings_audit.union(integrity.audit_files(tables.movie_lines, MOVIES_CSV))


CSV_FILE_AUDIT_SQL = f"""
WITH judged AS (
    SELECT 'ratings' AS file_kind, *, 'userId,movieId,rating,timestamp' AS header,
           len(f) = 4 AND list_count(f) = list_count([
               {parse_bigint_sql("f[1]")}, {parse_bigint_sql("f[2]")},
               {parse_double_sql("f[3]")}, {parse_bigint_sql("f[4]")}]) AS is_sound
    FROM (SELECT *, {CSV_FIELDS} AS f FROM rating_lines)
    UNION ALL
    SELECT 'movies', *, 'movieId,title,genres',
           len(f) = 3 AND (f[1] IS NULL OR {parse_bigint_sql("f[1]")} IS NOT NULL)
    FROM (SELECT *, {CSV_FIELDS} AS f FROM movie_lines))
SELECT file_kind, file_name,
       bool_or(line_no = 1 AND raw_line = header) AS header_ok,
       count(*) FILTER (line_no <> 1 AND NOT ({IS_RECORD})) AS n_blank,
       count(*) FILTER ({IS_RECORD}) AS n_records,
       count(*) FILTER ({IS_RECORD} AND NOT is_sound) AS n_malformed
FROM judged GROUP BY ALL
"""


def catalog_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or unparseable IDs in the catalog files, which duplicate or drop gold rows."""
    return integrity.find_key_violations(read_movies_csv(spark, data_dir))


CATALOG_KEY_CHECK_SQL = f"""
SELECT movie_id, count(*) AS n_rows, count(DISTINCT (title, genres)) AS n_versions
FROM {CSV_MOVIES} GROUP BY movie_id HAVING count(*) > 1 OR movie_id IS NULL
"""


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog entries that share a title and may be one movie with votes split across IDs."""
    tables = RawTables(spark, data_dir)
    return catalog.find_duplicate_titles(
        compute_clean_totals(tables.ratings), tables.movies
    )


DUPLICATE_TITLES_SQL = f"""
SELECT movie_id, title, n_votes,
       first_value(movie_id) OVER (PARTITION BY name ORDER BY n_votes DESC, movie_id)
           AS main_movie_id,
       count(*) OVER (PARTITION BY name) AS n_entries,
       CAST(sum(n_votes) OVER (PARTITION BY name) AS BIGINT) AS combined_votes
FROM (SELECT movie_id, title, nfc_normalize(lower(trim(title))) AS name, count(rating) AS n_votes
      FROM movies LEFT JOIN {CLEAN_RATINGS} USING (movie_id) GROUP BY ALL)
WHERE name <> '' QUALIFY n_entries > 1
"""


def derive_date_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC date and partition year to every raw rating."""
    return cleaning.add_date_columns(RawTables(spark, data_dir).ratings)


DERIVE_DATE_YEAR_SQL = f"""
SELECT *, {RATING_DATE} AS rating_date, CAST(year(rating_date) AS INTEGER) AS rating_year
FROM ratings
"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows missing a user, movie or rating (first cleaning stage)."""
    return cleaning.drop_incomplete(RawTables(spark, data_dir).ratings)


DROP_INCOMPLETE_SQL = f"SELECT * FROM ratings WHERE {IS_COMPLETE}"


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest complete row per user and movie, even if out of range (second cleaning stage)."""
    return cleaning.latest_per_pair(drop_incomplete(spark, data_dir))


DEDUP_LATEST_SQL = f"""
SELECT DISTINCT ON (user_id, movie_id) * FROM ratings WHERE {IS_COMPLETE}
ORDER BY ts DESC NULLS LAST, rating DESC
"""


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete rating per user and movie, if in range, with date columns."""
    return cleaning.clean(RawTables(spark, data_dir).ratings)


CLEAN_RATINGS_SQL = f"SELECT * FROM {CLEAN_RATINGS}"


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained and dropped at each cleaning stage in a single pass."""
    return cleaning.count_rows_by_stage(
        cleaning.deduplicate_with_counts(RawTables(spark, data_dir).ratings)
    )


CLEANING_REPORT_SQL = f"""
SELECT *, coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_dropped
FROM (SELECT 0 AS stage_no, 'raw' AS stage, count(*) AS n_rows FROM ratings
      UNION ALL SELECT 1, 'complete', count(*) FROM ratings WHERE {IS_COMPLETE}
      UNION ALL SELECT 2, 'deduplicated', count(DISTINCT (user_id, movie_id))
                FROM ratings WHERE {IS_COMPLETE}
      UNION ALL SELECT 3, 'in_range', count(*) FROM {CLEAN_RATINGS})
"""


def rejected_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a quarantine table of all rows rejected by cleaning, with the reason for each."""
    return materialize(
        cleaning.get_rejected_rows(RawTables(spark, data_dir).ratings), "quarantine"
    )


REJECTED_RATINGS_SQL = f"""
SELECT *, 'incomplete' AS reason FROM ratings WHERE NOT ({IS_COMPLETE})
UNION ALL
SELECT *, CASE WHEN row_number() OVER (PARTITION BY user_id, movie_id
                                       ORDER BY ts DESC NULLS LAST, rating DESC) > 1
               THEN 'duplicate'
               WHEN rating NOT BETWEEN 0.5 AND 5 THEN 'out_of_range' END AS reason
FROM ratings WHERE {IS_COMPLETE} QUALIFY reason IS NOT NULL
"""


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rating changes for user-movie pairs that have multiple rows before deduplication."""
    return cleaning.summarize_revisions(RawTables(spark, data_dir).ratings)


RATING_REVISIONS_SQL = f"""
SELECT user_id, movie_id, len(marks) AS n_rows,
       len([1 FOR i IN range(1, len(marks)) IF marks[i] <> marks[i + 1]]) AS n_changes,
       marks[1] AS first_rating, marks[-1] AS last_rating
FROM (SELECT user_id, movie_id, list(rating ORDER BY ts NULLS FIRST, rating) AS marks
      FROM ratings WHERE {IS_COMPLETE} GROUP BY ALL HAVING count(*) > 1)
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, user and movie counts and date and rating ranges before and after cleaning."""
    raw = RawTables(spark, data_dir).ratings
    return cleaning.summarize(raw, "raw").union(
        cleaning.summarize(cleaning.clean(raw), "clean")
    )


DATASET_SUMMARY_SQL = " UNION ALL ".join(f"""
    SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
           count(DISTINCT movie_id) AS n_movies, count(*) - count(ts) AS n_undated,
           min({RATING_DATE}) AS first_date, max({RATING_DATE}) AS last_date,
           min(rating) FILTER (NOT isnan(rating)) AS min_rating,
           max(rating) FILTER (NOT isnan(rating)) AS max_rating
    FROM {source}
    """ for stage, source in (("raw", "ratings"), ("clean", CLEAN_RATINGS)))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean ratings whose movie is missing from the catalog.

    The deduplication key includes ``movie_id``, so it is safe to filter to orphans first and
    deduplicate only those rows.
    """
    tables = RawTables(spark, data_dir)
    return cleaning.clean(integrity.find_orphans(tables.ratings, tables.movies)).select(
        RATING_COLUMNS
    )


ORPHAN_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, ts FROM {CLEAN_RATINGS} ANTI JOIN movies USING (movie_id)
"""


def orphan_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean ratings for each movie ID missing from the catalog."""
    return (
        orphan_ratings(spark, data_dir)
        .groupBy("movie_id")
        .count()
        .toDF("movie_id", "n_orphans")
    )


ORPHAN_MOVIE_IDS_SQL = f"""
SELECT movie_id, count(*) AS n_orphans FROM ({ORPHAN_RATINGS_SQL}) GROUP BY movie_id
"""


def drop_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean ratings of catalog movies and log the number of orphans dropped."""
    tables = RawTables(spark, data_dir)
    n_orphans = orphan_ratings(spark, data_dir).count()
    logger.log(
        logging.WARNING if n_orphans else logging.INFO, "%d orphans dropped", n_orphans
    )
    return cleaning.clean(integrity.filter_to_catalog(tables.ratings, tables.movies))


DROP_ORPHANS_SQL = f"SELECT * FROM {CLEAN_RATINGS} SEMI JOIN movies USING (movie_id)"


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings-to-catalog referential integrity in one row, to review before publishing gold."""
    tables = RawTables(spark, data_dir)
    return integrity.build_integrity_report(
        compute_clean_totals(tables.ratings), tables.movies
    )


INTEGRITY_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM {CLEAN_RATINGS}) AS n_ratings,
       count(*) AS n_orphans,
       count(DISTINCT movie_id) AS n_orphan_movies,
       (SELECT count(*) FROM movies) AS n_movies,
       (SELECT count(*) FROM movies ANTI JOIN {CLEAN_RATINGS} USING (movie_id)) AS n_unrated_movies,
       count(*) = 0 AS is_consistent
FROM ({ORPHAN_RATINGS_SQL})
"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rating arrival delays, which determine how long results must accept late data."""
    return timelines.summarize_lateness(RawTables(spark, data_dir).rating_feed)


FEED_LATENESS_SQL = f"""
SELECT arrival_date, count(*) AS n_rows, count(*) - count(ts) AS n_undated,
       count(*) FILTER (delay > 3600) AS n_late, count(*) FILTER (delay < 0) AS n_ahead,
       count(*) FILTER (year({RATING_DATE}) < year(arrival_date)) AS n_earlier_year,
       max(delay) AS max_delay_seconds
FROM (SELECT ts, {ARRIVAL_DATE} AS arrival_date,
             CAST(floor(epoch(arrived_at)) AS BIGINT) - ts AS delay
      FROM rating_feed)
GROUP BY arrival_date
"""
