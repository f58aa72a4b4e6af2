"""Queries that build and maintain the silver, gold and catalog tables."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.operators import catalog, integrity, rankings
from reelmark.operators.cleaning import clean
from reelmark.plans import tuning
from reelmark.plans.catalog_store import CatalogStore
from reelmark.plans.gold import publish_gold
from reelmark.plans.gold_profile import profile_gold
from reelmark.plans.medallion import run_from_csv
from reelmark.plans.purge import find_dormant_users, purge_users
from reelmark.plans.silver import backfill_year, load_silver, merge_into_silver
from reelmark.plans.vote_ledger import VoteLedger, refresh_top_rated
from reelmark.queries.inputs import (
    compute_clean_totals,
    create_silver_table,
    restore_csv_files,
    materialize_clean_ratings,
    materialize_silver,
)
from reelmark.queries.sql_parts import (
    CLEAN_RATINGS,
    CSV_MOVIES,
    CSV_RATINGS,
    ROUNDED_MEAN,
    RATINGS_WITH_FEED,
    clean_rows_sql,
    genre_chart_sql,
    catalog_means_sql,
)
from reelmark.session import run_concurrently
from reelmark.sources.csv_files import MOVIES_CSV, RATINGS_CSV
from reelmark.sources.scratch import materialize, new_folder
from reelmark.sources.tables import RawTables
from reelmark.sources.year_table import YearTable
from reelmark.streaming.replay import split_by_range

N_FEED_BATCHES = 2

DORMANT_SINCE = datetime(2010, 1, 1, tzinfo=UTC)

GOLD_COLUMNS = [
    "movie_id",
    "title",
    "genres",
    "genre",
    "genre_rank",
    "avg_rating",
    "n_votes",
]


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from CSV to silver and gold, and return the stored top movies per genre."""
    tables = RawTables(spark, data_dir)
    ratings_csv, movies_csv = run_concurrently(
        spark,
        lambda: restore_csv_files(tables.rating_lines, RATINGS_CSV),
        lambda: restore_csv_files(tables.movie_lines, MOVIES_CSV),
    )
    silver_path = new_folder(spark, "silver")
    gold_path = new_folder(spark, "gold")
    return run_from_csv(
        spark, ratings_csv, movies_csv, silver_path, gold_path
    ).gold.top_per_genre


MEDALLION_RUN_SQL = f"SELECT * FROM {genre_chart_sql(CSV_RATINGS, CSV_MOVIES)}"


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating CSV files into the silver table and return its contents."""
    csv_dir = restore_csv_files(RawTables(spark, data_dir).rating_lines, RATINGS_CSV)
    silver = create_silver_table(spark)
    load_silver(RATINGS_CSV.read(spark, csv_dir), silver)
    return silver.read()


BRONZE_TO_SILVER_SQL = f"SELECT * FROM {clean_rows_sql(CSV_RATINGS)}"


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three gold tables from silver and return their union, tagged by ``gold_table``."""
    tables = RawTables(spark, data_dir)
    gold = publish_gold(
        materialize_silver(tables).read(), tables.movies, new_folder(spark, "gold")
    )
    tagged_tables = [
        gold.top_rated.withColumn("gold_table", F.lit("top_rated")),
        gold.with_genres.withColumn("gold_table", F.lit("with_genres")),
        gold.top_per_genre.withColumn("gold_table", F.lit("top_per_genre")),
    ]
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_tables
    )
    return combined.select("gold_table", *GOLD_COLUMNS)


SILVER_TO_GOLD_SQL = f"""
SELECT gold_table, {", ".join(GOLD_COLUMNS)}
FROM (SELECT 'top_rated' AS gold_table, movie_id, avg_rating, n_votes FROM {catalog_means_sql("ratings")}
      UNION ALL BY NAME SELECT 'with_genres' AS gold_table, * FROM {catalog_means_sql("ratings")}
      UNION ALL BY NAME SELECT 'top_per_genre' AS gold_table, * FROM {genre_chart_sql("ratings")})
"""


def silver_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per year in a freshly written silver table."""
    return (
        materialize_silver(RawTables(spark, data_dir))
        .year_counts()
        .orderBy("rating_year")
    )


SILVER_YEAR_COUNTS_SQL = (
    f"SELECT rating_year, count(*) AS n_rows FROM {CLEAN_RATINGS} GROUP BY ALL"
)


def silver_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's mean rating for 2020 to 2022, reading only those silver partitions."""
    period_ratings = materialize_silver(RawTables(spark, data_dir)).read_period(
        2020, 2022
    )
    return rankings.compute_movie_means(rankings.compute_movie_totals(period_ratings))


SILVER_PERIOD_STATS_SQL = f"""
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_votes
FROM {CLEAN_RATINGS} WHERE rating_year BETWEEN 2020 AND 2022 GROUP BY movie_id
"""


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating feed into silver batch by batch and return the updated table."""
    tables = RawTables(spark, data_dir)
    silver = create_silver_table(spark)
    load_silver(tables.ratings, silver)
    for batch in split_by_range(tables.rating_feed, "arrived_at", N_FEED_BATCHES):
        merge_into_silver(batch, silver)
    return silver.read()


SILVER_UPSERT_SQL = f"SELECT * FROM {clean_rows_sql(RATINGS_WITH_FEED)}"


def silver_year_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only the 2024 partition from the ratings and feed, and return all of silver."""
    tables = RawTables(spark, data_dir)
    silver = materialize_silver(tables)
    backfill_year(tables.ratings_with_feed, silver, 2024)
    return silver.read()


SILVER_YEAR_BACKFILL_SQL = f"""
SELECT * FROM {CLEAN_RATINGS} WHERE rating_year IS DISTINCT FROM 2024
UNION ALL SELECT * FROM {clean_rows_sql(RATINGS_WITH_FEED)} WHERE rating_year = 2024
"""


def stale_silver_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the silver partitions that differ from a rebuild with the feed and need a backfill."""
    tables = RawTables(spark, data_dir)
    return integrity.compare_year_checksums(
        materialize_silver(tables).read(), clean(tables.ratings_with_feed)
    )


STALE_SILVER_YEARS_SQL = f"""
SELECT rating_year, count(*) FILTER (is_stored) AS n_stored,
       count(*) FILTER (is_expected) AS n_expected, bool_or(is_stored <> is_expected) AS is_stale
FROM (SELECT rating_year, bool_or(side = 1) AS is_stored, bool_or(side = 2) AS is_expected
      FROM (SELECT *, 1 AS side FROM {CLEAN_RATINGS} UNION ALL SELECT *, 2 FROM {clean_rows_sql(RATINGS_WITH_FEED)})
      GROUP BY rating_year, user_id, movie_id, rating, ts)
GROUP BY rating_year
"""


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top-rated table from historical ratings and refresh it with each feed batch."""
    tables = RawTables(spark, data_dir)
    gold_path = new_folder(spark, "gold")
    ledger = VoteLedger(spark, f"{gold_path}/ledger")
    batches = [
        tables.ratings,
        *split_by_range(tables.rating_feed, "arrived_at", N_FEED_BATCHES),
    ]
    for batch_id, batch in enumerate(batches):
        top_rated = refresh_top_rated(
            ledger, batch, batch_id, tables.movies, f"{gold_path}/top_rated"
        )
    return top_rated


GOLD_INCREMENTAL_REFRESH_SQL = (
    f"SELECT movie_id, avg_rating, n_votes FROM {catalog_means_sql(RATINGS_WITH_FEED)}"
)


def purge_dormant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge users last active before 2010 and report the impact on silver and gold."""
    tables = RawTables(spark, data_dir)
    base_path = new_folder(spark, "purge")
    silver = YearTable(spark, f"{base_path}/silver")
    gold_path = f"{base_path}/gold"
    load_silver(tables.ratings, silver)
    publish_gold(silver.read(), tables.movies, gold_path)
    dormant_users = find_dormant_users(
        tables.ratings, tables.rating_feed, DORMANT_SINCE
    )
    return purge_users(dormant_users, silver, tables.movies, gold_path)


PURGE_DORMANT_USERS_SQL = f"""
WITH before AS {CLEAN_RATINGS},
dormant AS (SELECT user_id FROM ratings ANTI JOIN rating_feed USING (user_id)
            GROUP BY user_id HAVING max(ts) > 0 AND max(ts) < epoch(DATE '2010-01-01')),
votes AS (SELECT rating_year, movie_id, CASE WHEN dormant.user_id IS NULL THEN rating END AS rating
          FROM before LEFT JOIN dormant ON before.user_id = dormant.user_id)
SELECT 'silver' AS layer, rating_year, CAST(NULL AS BIGINT) AS movie_id, count(*) AS votes_before,
       count(rating) AS votes_after, {ROUNDED_MEAN} AS avg_after
FROM votes GROUP BY rating_year
UNION ALL
SELECT 'gold', NULL, movie_id, count(*),
       CASE WHEN count(rating) >= 50 THEN count(rating) ELSE 0 END,
       CASE WHEN count(rating) >= 50 THEN {ROUNDED_MEAN} END
FROM votes SEMI JOIN movies USING (movie_id) GROUP BY movie_id HAVING count(*) >= 50
"""


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all inserts, updates and deletes into the stored catalog and return it."""
    tables = RawTables(spark, data_dir)
    store = CatalogStore(spark, new_folder(spark, "catalog"))
    store.load(tables.movies)
    store.merge(tables.movie_changes)
    return store.read()


CATALOG_UPSERT_SQL = """
SELECT movie_id, title, genres FROM movies ANTI JOIN movie_changes USING (movie_id)
UNION ALL
SELECT movie_id, title, genres FROM movie_changes
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT is_deleted
"""


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the catalog's version history (SCD Type 2), used to explain past rankings."""
    tables = RawTables(spark, data_dir)
    return materialize(
        catalog.build_version_history(tables.movies, tables.movie_changes),
        "catalog-history",
    )


CATALOG_HISTORY_SQL = """
WITH timeline AS (
    SELECT movie_id, title, genres, is_deleted, changed_at FROM movie_changes
    QUALIFY row_number() OVER (PARTITION BY movie_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL SELECT movie_id, title, genres, false, NULL FROM movies)
SELECT movie_id, CAST(count(*) FILTER (NOT is_deleted) OVER in_time AS INTEGER) AS version_no,
       title, genres, changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM timeline
WINDOW in_time AS (PARTITION BY movie_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT is_deleted
"""


def orphan_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated movies recovered or orphaned by catalog changes, with clean rating counts."""
    tables = RawTables(spark, data_dir)
    listing_changes = materialize(
        catalog.get_listing_changes(tables.movies, tables.movie_changes), "relisted"
    )
    totals = compute_clean_totals(
        integrity.filter_to_catalog(tables.ratings, listing_changes)
    )
    return listing_changes.join(
        totals.select("movie_id", F.col("n_votes").alias("n_ratings")), "movie_id"
    )


ORPHAN_STATUS_CHANGES_SQL = f"""
SELECT movie_id, CASE WHEN is_listed THEN 'recovered' ELSE 'orphaned' END AS status, n_ratings
FROM (SELECT movie_id, count(*) AS n_ratings,
             movie_id IN (SELECT movie_id FROM movies) AS was_listed,
             movie_id IN (SELECT movie_id FROM ({CATALOG_UPSERT_SQL})) AS is_listed
      FROM {CLEAN_RATINGS} GROUP BY movie_id)
WHERE is_listed <> was_listed
"""


def join_strategy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runtime and plan for shuffle and broadcast joins of movie averages to the catalog."""
    tables = RawTables(spark, data_dir)
    return tuning.compare_joins(materialize_clean_ratings(tables), tables.movies)


def shuffle_settings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the per-movie aggregation's runtime and partition count for four shuffle configs."""
    return tuning.compare_shuffles(materialize_silver(RawTables(spark, data_dir)))


def gold_run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each gold table's plan, stages, tasks and shuffle bytes, with and without caching silver."""
    tables = RawTables(spark, data_dir)
    return profile_gold(materialize_silver(tables), tables.movies)
