"""Queries for movie averages, rankings and ranking history."""

from pyspark.sql import DataFrame, SparkSession

from reelmark.functions.votes import ranking_order
from reelmark.operators import chart_history, rankings, stability, timelines
from reelmark.operators.cleaning import clean, clean_before_and_after
from reelmark.queries.inputs import compute_clean_totals, compute_catalog_means
from reelmark.queries.sql_parts import (
    ARRIVAL_DATE,
    RANKING_ORDER,
    CLEAN_RATINGS,
    IS_COMPLETE,
    MOVIE_GENRES,
    ROUNDED_MEAN,
    RATINGS_WITH_FEED,
    genre_chart_sql,
    catalog_means_sql,
)
from reelmark.sources.scratch import materialize
from reelmark.sources.tables import RawTables

VOTE_THRESHOLDS = (1, 10, 25, 50, 100, 500)


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote count and unrounded mean rating of every rated movie."""
    return rankings.compute_movie_means(
        compute_clean_totals(RawTables(spark, data_dir).ratings)
    )


MOVIE_STATS_SQL = f"""
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_votes FROM {CLEAN_RATINGS} GROUP BY movie_id
"""


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog movies that meet the vote threshold, highest average first."""
    tables = RawTables(spark, data_dir)
    return rankings.top_rated(
        compute_clean_totals(tables.ratings), tables.movies
    ).orderBy(ranking_order())


TOP_RATED_MOVIES_SQL = f"""
SELECT movie_id, avg_rating, n_votes FROM {catalog_means_sql("ratings")} ORDER BY {RANKING_ORDER}
"""


def top_rated_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movies with their titles and genres, highest average first."""
    tables = RawTables(spark, data_dir)
    return compute_catalog_means(tables.ratings, tables.movies).orderBy(ranking_order())


TOP_RATED_WITH_GENRES_SQL = (
    f"""SELECT * FROM {catalog_means_sql("ratings")} ORDER BY {RANKING_ORDER}"""
)


def top_ten_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies overall."""
    tables = RawTables(spark, data_dir)
    return rankings.top_overall(
        compute_catalog_means(tables.ratings, tables.movies), 10
    )


TOP_TEN_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {RANKING_ORDER}) AS INTEGER) AS list_rank,
       movie_id, title, avg_rating, n_votes
FROM {catalog_means_sql("ratings")} QUALIFY list_rank <= 10
"""


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three movies per genre, ordered by genre and rank."""
    tables = RawTables(spark, data_dir)
    chart = rankings.top_per_genre(compute_catalog_means(tables.ratings, tables.movies))
    return chart.orderBy("genre", "genre_rank")


TOP_MOVIES_PER_GENRE_SQL = (
    f"""SELECT * FROM {genre_chart_sql("ratings")} ORDER BY genre, genre_rank"""
)


def top_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three movies per year, based on the ratings given in that year."""
    tables = RawTables(spark, data_dir)
    return rankings.top_per_year(clean(tables.ratings), tables.movies)


TOP_MOVIES_PER_YEAR_SQL = f"""
SELECT rating_year,
       CAST(row_number() OVER (PARTITION BY rating_year ORDER BY {RANKING_ORDER}) AS INTEGER)
           AS year_rank,
       movie_id, title, avg_rating, n_votes
FROM (SELECT rating_year, movie_id, {ROUNDED_MEAN} AS avg_rating, count(*) AS n_votes
      FROM {CLEAN_RATINGS} WHERE ts IS NOT NULL GROUP BY ALL HAVING count(*) >= 50)
JOIN movies USING (movie_id) QUALIFY year_rank <= 3
"""


def top_movies_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three movies per release decade, using the year parsed from the title."""
    tables = RawTables(spark, data_dir)
    return rankings.top_per_decade(compute_catalog_means(tables.ratings, tables.movies))


TOP_MOVIES_PER_DECADE_SQL = f"""
SELECT release_year // 10 * 10 AS release_decade,
       CAST(row_number() OVER (PARTITION BY release_year // 10 ORDER BY {RANKING_ORDER}) AS INTEGER)
           AS decade_rank,
       movie_id, title, release_year, avg_rating, n_votes
FROM (SELECT *, try_cast(regexp_extract(title, '[(]([0-9]{{4}})[)] *$', 1) AS INTEGER)
                    AS release_year
      FROM {catalog_means_sql("ratings")})
QUALIFY decade_rank <= 3
"""


def gold_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's top three before and after the rating feed is applied."""
    tables = RawTables(spark, data_dir)
    ratings = clean_before_and_after(tables.ratings, tables.rating_feed)
    means = rankings.compute_eligible_means(
        rankings.compute_movie_totals(ratings, "with_batch")
    )
    return rankings.compute_rank_changes(
        rankings.with_genres(means, tables.movies), is_new="with_batch"
    )


GOLD_RANK_CHANGES_SQL = f"""
WITH earlier AS {genre_chart_sql("ratings", once=True)},
later AS {genre_chart_sql(RATINGS_WITH_FEED, once=True)}
SELECT genre, movie_id, earlier.genre_rank AS old_rank, later.genre_rank AS new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            WHEN new_rank < old_rank THEN 'up' WHEN new_rank > old_rank THEN 'down'
            ELSE 'same' END AS movement
FROM earlier FULL JOIN later USING (genre, movie_id)
"""


def weighted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated catalog movies by Bayesian average, with the global mean as the prior."""
    tables = RawTables(spark, data_dir)
    return rankings.compute_weighted_scores(
        compute_clean_totals(tables.ratings), tables.movies
    )


WEIGHTED_RANKING_SQL = f"""
WITH listed AS (FROM {CLEAN_RATINGS} SEMI JOIN movies USING (movie_id))
SELECT *, row_number() OVER (ORDER BY score DESC, n_votes DESC, movie_id) AS overall_rank
FROM (SELECT movie_id, count(*) AS n_votes,
             (sum(rating) + 50 * (SELECT avg(rating) FROM listed)) / (count(*) + 50) AS score
      FROM listed GROUP BY movie_id)
"""


def vote_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's eligible movie count and highest average at each vote threshold."""
    tables = RawTables(spark, data_dir)
    return rankings.sweep_vote_thresholds(
        compute_clean_totals(tables.ratings), tables.movies, VOTE_THRESHOLDS
    )


VOTE_THRESHOLD_SWEEP_SQL = f"""
SELECT genre, min_votes, count(*) AS n_movies, CAST(sum(votes) AS BIGINT) AS n_votes,
       max(avg_rating) AS best_avg_rating
FROM (SELECT movie_id, {ROUNDED_MEAN} AS avg_rating, count(*) AS votes FROM {CLEAN_RATINGS} GROUP BY ALL)
JOIN {MOVIE_GENRES} USING (movie_id)
JOIN (SELECT unnest([1, 10, 25, 50, 100, 500]) AS min_votes) ON votes >= min_votes
GROUP BY ALL
"""


def movie_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating histogram, median and standard deviation of each ranked movie."""
    tables = RawTables(spark, data_dir)
    return rankings.compute_rating_distribution(clean(tables.ratings), tables.movies)


MOVIE_RATING_SPREAD_SQL = f"""
SELECT movie_id, len(marks) AS n_votes,
       [len([1 FOR x IN marks IF x > (k - 1) / 2 AND x <= k / 2]) FOR k IN range(1, 11)]
           AS histogram,
       list_median(marks) AS median_rating, list_stddev_samp(marks) AS stddev_rating
FROM (SELECT movie_id, list(rating) AS marks FROM {CLEAN_RATINGS} SEMI JOIN movies USING (movie_id)
      GROUP BY movie_id HAVING count(*) >= 50)
"""


def movie_running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's running votes and average by month, flagging when it becomes eligible."""
    return timelines.compute_running_averages(clean(RawTables(spark, data_dir).ratings))


MOVIE_RUNNING_AVERAGE_SQL = f"""
SELECT movie_id, rating_month, n_votes, CAST(sum(n_votes) OVER so_far AS BIGINT) AS total_votes,
       sum(rating_sum) OVER so_far / total_votes AS running_avg,
       total_votes >= 50 AND total_votes - n_votes < 50 AS reaches_threshold
FROM (SELECT movie_id, CAST(date_trunc('month', rating_date) AS DATE) AS rating_month,
             count(*) AS n_votes, sum(rating) AS rating_sum
      FROM {CLEAN_RATINGS} WHERE ts IS NOT NULL GROUP BY ALL)
WINDOW so_far AS (PARTITION BY movie_id ORDER BY rating_month)
"""


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a movie's vote count spiked, a possible sign of vote manipulation."""
    return timelines.detect_bursts(clean(RawTables(spark, data_dir).ratings))


RATING_BURSTS_SQL = f"""
WITH clean AS {CLEAN_RATINGS}
SELECT *, (SELECT count(*) FROM clean
           WHERE clean.movie_id = busy.movie_id
             AND clean.rating_date BETWEEN busy.rating_date - 30 AND busy.rating_date - 1)
          AS prior_votes
FROM (SELECT movie_id, rating_date, count(*) AS n_votes, avg(rating) AS avg_rating
      FROM clean WHERE ts IS NOT NULL GROUP BY ALL HAVING count(*) >= 20) AS busy
WHERE 3 * n_votes >= prior_votes
"""


def daily_chart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize point-in-time snapshots of the genre charts as of the end of each day."""
    tables = RawTables(spark, data_dir)
    charts = chart_history.build_daily_charts(
        tables.ratings, tables.rating_feed, tables.movies, tables.movie_changes
    )
    return materialize(charts, "chart-history")


DAILY_CHART_HISTORY_SQL = f"""
WITH arrivals AS (SELECT *, {ARRIVAL_DATE} AS known_on FROM rating_feed),
edits AS (SELECT *, DATE '1970-01-01' + CAST(floor(epoch(changed_at) / 86400) AS INTEGER)
                    AS known_on FROM movie_changes),
days AS (SELECT known_on AS chart_date FROM arrivals UNION SELECT known_on FROM edits),
votes AS (
    SELECT chart_date, movie_id, rating
    FROM (FROM arrivals UNION ALL BY NAME SELECT *, DATE '-infinity' AS known_on FROM ratings)
    JOIN days ON known_on <= chart_date WHERE {IS_COMPLETE}
    QUALIFY row_number() OVER (
        PARTITION BY chart_date, user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1),
means AS (
    SELECT chart_date, movie_id, {ROUNDED_MEAN} AS avg_rating, count(*) AS n_votes
    FROM votes WHERE rating BETWEEN 0.5 AND 5 GROUP BY ALL HAVING count(*) >= 50),
listed AS (
    SELECT chart_date, movie_id, title, genres
    FROM (FROM edits UNION ALL BY NAME
          SELECT *, false AS is_deleted, DATE '-infinity' AS known_on FROM movies)
    JOIN days ON known_on <= chart_date
    QUALIFY NOT is_deleted AND row_number() OVER (
        PARTITION BY chart_date, movie_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)
SELECT chart_date, genre,
       CAST(row_number() OVER (PARTITION BY chart_date, genre ORDER BY {RANKING_ORDER}) AS INTEGER)
           AS genre_rank,
       movie_id, title, avg_rating, n_votes
FROM (SELECT *, unnest(string_split(genres, '|')) AS genre
      FROM means JOIN listed USING (chart_date, movie_id))
WHERE genre <> '(no genres listed)' QUALIFY genre_rank <= 3
"""


def chart_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ranked movie's probability of reaching a genre's top three by bootstrapping."""
    tables = RawTables(spark, data_dir)
    return stability.bootstrap_chart_probabilities(clean(tables.ratings), tables.movies)
