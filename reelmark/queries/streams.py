"""Queries that replay recorded feeds through the streaming jobs, restarting after each batch."""

from pyspark.sql import DataFrame, SparkSession

from reelmark.models.taste import TasteTrainer
from reelmark.queries.inputs import materialize_clean_ratings
from reelmark.queries.sql_parts import (
    ARRIVAL_DATE,
    IS_COMPLETE,
    CSV_RATINGS,
    MOVIE_GENRES,
    RATING_DATE,
    IS_VALID,
    clean_rows_sql,
    genre_chart_sql,
)
from reelmark.sources.csv_files import RATINGS_CSV
from reelmark.sources.scratch import new_folder
from reelmark.sources.tables import RawTables
from reelmark.streaming.activity import GenreActivity, RatingSessions
from reelmark.streaming.charts import GenreChart, TrendingChart
from reelmark.streaming.ingest import (
    EventDeduplicator,
    OrphanRatingBuffer,
    QualityRouter,
    SilverUpsert,
)
from reelmark.streaming.replay import CsvReplaySource, ParquetReplaySource, replay
from reelmark.streaming.scoring import ModelScoring

EVENTS = (
    f"(SELECT DISTINCT user_id, movie_id, rating, ts FROM rating_feed WHERE {IS_VALID})"
)


def stream_csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rating CSV files into silver as they arrive in a landing directory."""
    job = SilverUpsert(spark, new_folder(spark, "silver-feed"))
    return replay(
        job, CsvReplaySource(RawTables(spark, data_dir).rating_lines, RATINGS_CSV)
    )


STREAM_CSV_TO_SILVER_SQL = f"SELECT * FROM {clean_rows_sql(CSV_RATINGS)}"


def stream_quality_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and quarantined rows by arrival date and rejection reason."""
    tables = RawTables(spark, data_dir)
    job = QualityRouter(spark, new_folder(spark, "quality-routing"), tables.movies)
    return replay(job, ParquetReplaySource(tables.rating_feed))


STREAM_QUALITY_ROUTING_SQL = f"""
SELECT arrival_date, route, count(*) AS n_rows
FROM (SELECT {ARRIVAL_DATE} AS arrival_date,
             CASE WHEN NOT ({IS_COMPLETE}) THEN 'incomplete'
                  WHEN NOT ({IS_VALID}) THEN 'out_of_range'
                  WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'orphan'
                  ELSE 'accepted' END AS route
      FROM rating_feed)
GROUP BY ALL
"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered rating events so that each is stored once."""
    job = EventDeduplicator(spark, new_folder(spark, "distinct-events"))
    return replay(job, ParquetReplaySource(RawTables(spark, data_dir).rating_feed))


STREAM_DROP_REDELIVERIES_SQL = f"""
SELECT DISTINCT user_id, movie_id, rating, ts FROM rating_feed WHERE {IS_COMPLETE}
"""


def stream_release_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer orphan ratings and release them once their movie arrives on the catalog stream."""
    tables = RawTables(spark, data_dir)
    job = OrphanRatingBuffer(spark, new_folder(spark, "orphan-release"), tables.movies)
    changes = ParquetReplaySource(tables.movie_changes, order="changed_at")
    return replay(job, ParquetReplaySource(tables.rating_feed), changes)


STREAM_RELEASE_ORPHANS_SQL = f"""
SELECT *, CASE WHEN movie_id IN (SELECT movie_id FROM movie_changes WHERE NOT is_deleted)
               THEN 'released' ELSE 'waiting' END AS status
FROM {EVENTS} ANTI JOIN movies USING (movie_id)
"""


def stream_top_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three movies per genre after the last batch of the feed."""
    tables = RawTables(spark, data_dir)
    job = GenreChart(spark, new_folder(spark, "genre-chart"), tables.movies)
    return replay(job, ParquetReplaySource(tables.rating_feed))


STREAM_TOP_PER_GENRE_SQL = f"""SELECT * FROM {genre_chart_sql("rating_feed")}"""


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the most distinct raters in each seven-day sliding window."""
    job = TrendingChart(spark, new_folder(spark, "trending"))
    return replay(job, ParquetReplaySource(RawTables(spark, data_dir).rating_feed))


STREAM_TRENDING_MOVIES_SQL = f"""
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY n_raters DESC, movie_id)
            AS INTEGER) AS trend_rank,
       movie_id, n_raters
FROM (SELECT {RATING_DATE} - days_before AS window_start, movie_id,
             count(DISTINCT user_id) AS n_raters
      FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_before FROM {EVENTS})
      WHERE ts IS NOT NULL GROUP BY ALL HAVING n_raters >= 5)
QUALIFY trend_rank <= 10
"""


def stream_daily_genre_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of the feed's ratings per genre and event date."""
    tables = RawTables(spark, data_dir)
    job = GenreActivity(spark, new_folder(spark, "genre-activity"), tables.movies)
    return replay(job, ParquetReplaySource(tables.rating_feed))


STREAM_DAILY_GENRE_ACTIVITY_SQL = f"""
SELECT {RATING_DATE} AS rating_date, genre, count(*) AS n_events, avg(rating) AS avg_rating
FROM {EVENTS} JOIN {MOVIE_GENRES} USING (movie_id) WHERE ts IS NOT NULL GROUP BY ALL
"""


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's incoming ratings using a 30-minute inactivity gap."""
    job = RatingSessions(spark, new_folder(spark, "rating-sessions"))
    return replay(job, ParquetReplaySource(RawTables(spark, data_dir).rating_feed))


STREAM_RATING_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800 AS follows_gap
    FROM {EVENTS} WHERE ts IS NOT NULL)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events,
       avg(rating) AS avg_rating
FROM (SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY user_id ORDER BY ts) AS session_no
      FROM marked)
GROUP BY user_id, session_no
"""


def stream_score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed's valid ratings with a saved model trained on historical ratings."""
    tables = RawTables(spark, data_dir)
    model_path = new_folder(spark, "taste-model")
    TasteTrainer(materialize_clean_ratings(tables)).fit(path=model_path)
    job = ModelScoring(spark, new_folder(spark, "model-scoring"), model_path)
    return replay(job, ParquetReplaySource(tables.rating_feed))
