"""Iterative algorithms on the bipartite user-movie rating graph.

Each step joins one value per node to the ratings and aggregates by the opposite endpoint. Partial
aggregation before the shuffle and salting of hot keys keep skewed nodes from overloading one task.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.kernels.offsets import (
    OFFSET_UPDATES_SCHEMA,
    OFFSETS_SCHEMA,
    PARTIAL_SUMS_SCHEMA,
    OffsetSums,
)
from reelmark.operators.blocks import Blocks
from reelmark.operators.joins import HotKeys, RepeatedJoin, lookup_join
from reelmark.operators.rankings import (
    compute_movie_totals,
    compute_global_mean,
    compute_eligible_means,
)
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.session import cached
from reelmark.sources.schemas import RATING_KEY
from reelmark.sources.scratch import (
    materialize,
    materialize_and_release,
    materialize_steps,
)

# A movie is shuffled once per block that rates it, so blocks are as large as a task can hold.
RATINGS_PER_BLOCK = 5_000_000

# Checkpoint the partial sums at this interval to limit recomputation after an executor is lost.
ITERATIONS_PER_CHECKPOINT = 4


def adjust_for_rater_bias(
    ratings: DataFrame,
    iterations: int = 10,
    movie_damping: int = 25,
    user_damping: int = 10,
) -> DataFrame:
    """Compute each movie's rating adjusted for user bias.

    Movie and user offsets from the global mean are fitted alternately. Damping acts like that many
    neutral ratings, shrinking the offsets of movies and users with few ratings toward zero.

    Ratings stay partitioned into blocks by user, so user offsets are fitted locally. Only partial
    sums and offsets are shuffled, for movies and for the few hot users that span multiple blocks.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    global_mean = compute_global_mean(ratings)
    edges = ratings.select(*RATING_KEY, "rating")
    blocks = Blocks.for_rows(ratings.sparkSession, edges.count(), RATINGS_PER_BLOCK)
    kernel = OffsetSums(
        global_mean, {"movie_id": movie_damping, "user_id": user_damping}, blocks.count
    )
    hot_users = HotKeys.find(edges, ["user_id"], blocks.count)
    block_id = blocks.of("user_id", hot_users.salt(F.xxhash64("movie_id")))
    blocked_edges = edges.select(
        block_id.alias("block"), "*", hot_users.is_hot().alias("is_spread")
    )
    user_blocks = blocks.deliver(blocked_edges).sortWithinPartitions("block")

    def compute_offset_updates(partial_sums: DataFrame, key: str) -> DataFrame:
        return blocks.apply(
            blocks.deliver(partial_sums),
            partial(kernel.answer, key=key),
            OFFSET_UPDATES_SCHEMA,
        )

    def run_iterations(movie_sums: DataFrame, n_iterations: int) -> DataFrame:
        for _ in range(n_iterations):
            updates = compute_offset_updates(movie_sums, "movie_id")
            if hot_users.salts:
                user_sums = blocks.meet(
                    user_blocks,
                    blocks.deliver(updates),
                    kernel.report_users,
                    PARTIAL_SUMS_SCHEMA,
                )
                updates = updates.union(compute_offset_updates(user_sums, "user_id"))
            movie_sums = blocks.meet(
                user_blocks,
                blocks.deliver(updates),
                kernel.report_movies,
                PARTIAL_SUMS_SCHEMA,
            )
        return movie_sums

    # With hot users, each iteration reads the previous result twice, so checkpoint every iteration.
    checkpoint_interval = 1 if hot_users.salts else ITERATIONS_PER_CHECKPOINT
    n_checkpoints, n_remaining = divmod(iterations - 1, checkpoint_interval)
    with cached(user_blocks):
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        user_blocks.count()
        initial_sums = blocks.apply(
            user_blocks, kernel.report_movies, PARTIAL_SUMS_SCHEMA
        )
        checkpoint = materialize_steps(
            initial_sums,
            [partial(run_iterations, n_iterations=checkpoint_interval)] * n_checkpoints,
            "iteration",
        )
        offsets = blocks.apply(
            blocks.deliver(run_iterations(checkpoint, n_remaining)),
            kernel.movie_offsets,
            OFFSETS_SCHEMA,
        )
        movie_stats = edges.groupBy("movie_id").agg(
            F.count("*").alias("n_votes"), F.avg("rating").alias("avg_rating")
        )
        adjusted_rating = (F.lit(global_mean).cast("double") + F.col("offset")).alias(
            "adjusted_rating"
        )
        scores = movie_stats.join(offsets.hint("merge"), "movie_id").select(
            *movie_stats.columns, adjusted_rating
        )
        return materialize_and_release(scores, "adjusted-ratings")


def pagerank(
    ratings: DataFrame,
    min_like_rating: float = 4.0,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute movie PageRank on the undirected graph of users and the movies they like.

    Movie scores depend only on the previous iteration's user scores, and vice versa, so each
    iteration computes only one side. The starting side is chosen so the last one scores movies.
    """
    likes = materialize(
        ratings.filter(F.col("rating") >= min_like_rating).select(RATING_KEY), "likes"
    )
    n_nodes = max(
        sum(likes.agg(*(F.count_distinct(key) for key in RATING_KEY)).first()), 1
    )
    degree = F.count("*").alias("n_likes")
    contribution = (F.col("score") / F.col("n_likes")).alias("share")
    score = ((1 - damping) / n_nodes + damping * F.sum("share")).alias("score")

    src_key, dst_key = RATING_KEY if iterations % 2 else reversed(RATING_KEY)
    scores = likes.groupBy(src_key).agg(degree, F.lit(1 / n_nodes).alias("score"))
    with RepeatedJoin(likes) as graph:
        for _ in range(iterations):
            scores = (
                graph.join(scores.select(src_key, contribution), src_key)
                .groupBy(dst_key)
                .agg(degree, score)
            )
            src_key, dst_key = dst_key, src_key
        return materialize(scores, "pagerank")


def compute_k_core_means(
    ratings: DataFrame,
    movies: DataFrame,
    min_user_ratings: int = 5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute mean ratings of catalog movies over the k-core of the rating graph.

    The core is the largest subgraph in which every user has at least ``min_user_ratings`` ratings
    and every movie at least ``rules.min_votes``. Users and movies below their threshold are pruned
    alternately until no more movies are removed.
    """
    edges = ratings.select(*RATING_KEY, "rating")

    def get_eligible_movies(votes: DataFrame, candidates: DataFrame) -> DataFrame:
        eligible_totals = compute_movie_totals(votes).filter(
            F.col("n_votes") >= rules.min_votes
        )
        return materialize(
            eligible_totals.join(candidates.select("movie_id"), "movie_id", "semi"),
            "core",
        )

    def get_eligible_users(votes: DataFrame) -> DataFrame:
        user_counts = votes.groupBy("user_id").count()
        return user_counts.filter(F.col("count") >= min_user_ratings).select("user_id")

    # The first pass prunes by far the most rows, so later passes scan only its output.
    core_movies = get_eligible_movies(edges, movies)
    core_edges = lookup_join(edges, core_movies, "movie_id", "semi")
    core_users = materialize(get_eligible_users(core_edges), "core")
    edges = materialize(
        lookup_join(core_edges, core_users, "user_id", "semi", edges), "core-ratings"
    )
    n_previous = core_movies.count()
    core_movies = get_eligible_movies(edges, core_movies)
    with RepeatedJoin(edges) as graph:
        while (n_movies := core_movies.count()) not in (0, n_previous):
            core_users = get_eligible_users(
                graph.join(core_movies.select("movie_id"), "movie_id")
            )
            n_previous, core_movies = n_movies, get_eligible_movies(
                graph.join(core_users, "user_id"), core_movies
            )
    return compute_eligible_means(core_movies, rules)
