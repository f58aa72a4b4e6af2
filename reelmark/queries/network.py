"""Graph queries on the bipartite network of users and the movies they rate."""

from pyspark.sql import DataFrame, SparkSession

from reelmark.operators import network, rings, similarity
from reelmark.operators.cleaning import clean
from reelmark.queries.inputs import materialize_clean_ratings
from reelmark.queries.sql_parts import CLEAN_RATINGS, ROUNDED_MEAN
from reelmark.sources.schemas import RATING_COLUMNS
from reelmark.sources.tables import RawTables


def bias_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating adjusted for rater bias."""
    return network.adjust_for_rater_bias(
        materialize_clean_ratings(RawTables(spark, data_dir))
    )


_OFFSET_STEPS = ", ".join(
    f"""
    movies_{step} AS MATERIALIZED (
        SELECT movie_id, sum(rating - mean - shift) / (count(*) + 25) AS shift
        FROM edges JOIN users_{step - 1} USING (user_id) GROUP BY movie_id),
    users_{step} AS MATERIALIZED (
        SELECT user_id, sum(rating - mean - shift) / (count(*) + 10) AS shift
        FROM edges JOIN movies_{step} USING (movie_id) GROUP BY user_id)"""
    for step in range(1, 11)
)
BIAS_ADJUSTED_SCORES_SQL = f"""
WITH edges AS MATERIALIZED (SELECT *, avg(rating) OVER () AS mean FROM {CLEAN_RATINGS}),
users_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM edges), {_OFFSET_STEPS}
SELECT movie_id, count(*) AS n_votes, avg(rating) AS avg_rating,
       any_value(mean + shift) AS adjusted_rating
FROM edges JOIN movies_10 USING (movie_id) GROUP BY movie_id
"""


def movie_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's PageRank in the graph of users and the movies they like."""
    return network.pagerank(clean(RawTables(spark, data_dir).ratings))


_PAGERANK_STEPS = ", ".join(
    f"""
    scores_{step} AS MATERIALIZED (
        SELECT NOT is_movie AS is_movie, neighbour AS node, count(*) AS n_likes,
               0.15 / (SELECT count(*) FROM scores_0) + 0.85 * sum(s.score / s.n_likes) AS score
        FROM edges JOIN scores_{step - 1} AS s USING (is_movie, node) GROUP BY 1, 2)"""
    for step in range(1, 11)
)
MOVIE_PAGERANK_SQL = f"""
WITH likes AS (FROM {CLEAN_RATINGS} WHERE rating >= 4),
edges AS MATERIALIZED (
    SELECT true AS is_movie, movie_id AS node, user_id AS neighbour FROM likes
    UNION ALL SELECT false, user_id, movie_id FROM likes),
scores_0 AS MATERIALIZED (
    SELECT is_movie, node, count(*) AS n_likes, 1 / count(*) OVER () AS score
    FROM edges GROUP BY is_movie, node), {_PAGERANK_STEPS}
SELECT node AS movie_id, n_likes, score FROM scores_10 WHERE is_movie
"""


def established_rater_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-rated table on the graph's k-core, so throwaway accounts cannot affect it."""
    tables = RawTables(spark, data_dir)
    return network.compute_k_core_means(
        materialize_clean_ratings(tables), tables.movies
    )


ESTABLISHED_RATER_RANKING_SQL = f"""
WITH RECURSIVE peeled AS (
    SELECT user_id, movie_id, rating, false AS is_stable
    FROM {CLEAN_RATINGS} SEMI JOIN movies USING (movie_id)
    UNION ALL
    SELECT user_id, movie_id, rating, bool_and(stays) OVER () AS is_stable
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) >= 5
                    AND count(*) OVER (PARTITION BY movie_id) >= 50 AS stays
          FROM peeled WHERE NOT is_stable)
    QUALIFY stays)
SELECT movie_id, {ROUNDED_MEAN} AS avg_rating, count(*) AS n_votes
FROM peeled WHERE is_stable GROUP BY movie_id
"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar movies, by cosine similarity, for each movie with enough votes."""
    tables = RawTables(spark, data_dir)
    return similarity.find_similar_movies(
        materialize_clean_ratings(tables), tables.movies
    )


SIMILAR_MOVIES_SQL = f"""
WITH known AS (
    SELECT *, sqrt(sum(rating * rating) OVER movie) AS norm
    FROM {CLEAN_RATINGS} SEMI JOIN movies USING (movie_id)
    WINDOW movie AS (PARTITION BY movie_id) QUALIFY count(*) OVER movie >= 50)
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id)
            AS INTEGER) AS list_rank,
       similar_movie_id, n_shared, similarity
FROM (SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_shared,
             round(sum(a.rating * b.rating) / any_value(a.norm * b.norm), 6) AS similarity
      FROM known AS a JOIN known AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
      GROUP BY ALL HAVING count(*) >= 5)
QUALIFY list_rank <= 10
"""


def approx_shared_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs with high Jaccard overlap of raters (e.g. sequels), with no false negatives."""
    return similarity.find_shared_audiences(
        materialize_clean_ratings(RawTables(spark, data_dir))
    )


APPROX_SHARED_AUDIENCES_SQL = f"""
WITH known AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM {CLEAN_RATINGS} QUALIFY size >= 50)
SELECT movie_a, movie_b, n_shared, n_shared / n_either AS overlap
FROM (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_shared,
             any_value(a.size + b.size) - count(*) AS n_either
      FROM known AS a JOIN known AS b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
      GROUP BY ALL)
WHERE 10 * n_shared >= 3 * n_either
"""


def audience_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group movies into connected components by audience overlap to find series and fan communities."""
    return similarity.cluster_by_audience(
        materialize_clean_ratings(RawTables(spark, data_dir))
    )


AUDIENCE_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({APPROX_SHARED_AUDIENCES_SQL}),
links AS (SELECT movie_a, movie_b FROM pairs UNION ALL SELECT movie_b, movie_a FROM pairs),
reached AS (
    SELECT movie_id, movie_id AS other FROM {CLEAN_RATINGS} GROUP BY movie_id HAVING count(*) >= 50
    UNION
    SELECT movie_id, movie_b FROM reached JOIN links ON other = movie_a)
SELECT movie_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY movie_id
"""


def vote_ring_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return votes from account groups that rate the same movies the same way at the same time."""
    return rings.find_rings(
        materialize_clean_ratings(RawTables(spark, data_dir), RATING_COLUMNS)
    )


def vote_ring_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of vote rings on each targeted movie and flag movies ranked only due to them."""
    ratings = materialize_clean_ratings(RawTables(spark, data_dir), RATING_COLUMNS)
    return rings.compute_ring_impact(ratings, rings.find_rings(ratings))
