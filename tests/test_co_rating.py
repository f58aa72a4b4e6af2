import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from reelmark import Rules
from reelmark.operators import co_rating
from reelmark.operators.co_rating import find_co_rated_pairs
from reelmark.operators.components import assign_groups
from reelmark.operators.similarity import cluster_by_audience, find_shared_audiences
from reelmark.queries.inputs import materialize_clean_ratings
from reelmark.session import create_isolated_session
from reelmark.sources.tables import RawTables, create_small_df
from tests.support import assert_same_rows, make_raw_df, collect_tuples


def generate_skewed_ratings():
    """Return skewed ratings as ``{movie: {user: rating}}``.

    One movie is rated by every user, and three users rate nearly every movie.
    """
    rng = random.Random(3)
    movies = [2**63 - 1, *range(-2, 38)]
    users = [-(2**63), *range(90)]
    rating_prob = {
        user: 0.95 if user < 2 else rng.choice([0.05, 0.15, 0.4]) for user in users
    }
    return {
        movie: {
            user: rng.randint(1, 10) / 2
            for user in users
            if movie == 0 or rng.random() < rating_prob[user]
        }
        for movie in movies
    }


@pytest.mark.parametrize(
    "limits",
    [{}, {"chunk_size": 7}, {"chunk_size": 7, "votes_per_lane": 20}],
    ids=["plain", "long histories", "long histories and hot movies"],
)
def test_co_rated_pairs_match_brute_force(at_scale, limits):
    spark = create_isolated_session(
        at_scale, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    )
    ratings = generate_skewed_ratings()
    rows = [
        (user, movie, rating, 0)
        for movie in ratings
        for user, rating in ratings[movie].items()
    ]
    thresholds = {movie: 3 + movie % 6 for movie in sorted(ratings) if movie != 5}
    movie_stats = [
        (movie, len(ratings[movie]), min_shared)
        for movie, min_shared in thresholds.items()
    ]
    movie_stats = create_small_df(
        spark, movie_stats, "movie_id bigint, n_votes bigint, min_shared bigint"
    )

    expected = []
    for a, b in combinations(thresholds, 2):
        products = [
            ratings[a][user] * ratings[b][user]
            for user in ratings[a].keys() & ratings[b].keys()
        ]
        if len(products) >= max(thresholds[a], thresholds[b]):
            expected.append((a, b, len(products), sum(products)))
    pairs_df = find_co_rated_pairs(make_raw_df(spark, rows), movie_stats, **limits)
    actual = collect_tuples(pairs_df, "a.movie_id", "b.movie_id", "n_shared", "product")
    assert 0 < len(expected) < len(thresholds) * (len(thresholds) - 1) / 2
    assert_same_rows([(*sorted(row[:2]), *row[2:]) for row in actual], expected)


@pytest.mark.parametrize("limits", [{}, {"chunk_size": 7, "votes_per_lane": 20}])
def test_overlap_pruning_keeps_all_qualifying_pairs(at_scale, limits):
    ratings = generate_skewed_ratings()
    rows = [
        (user, movie, rating, 0)
        for movie in ratings
        for user, rating in ratings[movie].items()
    ]
    movie_stats = [(movie, len(ratings[movie]), 1) for movie in ratings]
    movie_stats = create_small_df(
        at_scale, movie_stats, "movie_id bigint, n_votes bigint, min_shared bigint"
    )
    expected = [
        (a, b, len(ratings[a].keys() & ratings[b].keys()))
        for a, b in combinations(sorted(ratings), 2)
        if 3 * len(ratings[a].keys() & ratings[b].keys())
        >= len(ratings[a] | ratings[b])
    ]
    pairs_df = find_co_rated_pairs(
        make_raw_df(at_scale, rows), movie_stats, min_overlap=Fraction(1, 3), **limits
    )
    actual = collect_tuples(pairs_df, "a.movie_id", "b.movie_id", "n_shared")
    assert 0 < len(expected) < len(ratings) * (len(ratings) - 1) / 4
    assert_same_rows([(*sorted(row[:2]), row[2]) for row in actual], expected)


def test_overlap_search_shuffles_under_one_third_of_co_occurrences(spark, data_dir):
    ratings_df = materialize_clean_ratings(RawTables(spark, data_dir))
    with patch.object(
        co_rating, "_add_up", side_effect=co_rating._add_up
    ) as aggregate_spy:
        find_shared_audiences(ratings_df)
    [(n_shuffled,)] = (
        aggregate_spy.call_args.args[0].agg(F.sum(F.size("partners"))).collect()
    )
    eligible_movies_df = ratings_df.groupBy("movie_id").count().filter("count >= 50")
    counts_per_user = collect_tuples(
        ratings_df.join(eligible_movies_df, "movie_id").groupBy("user_id").count(),
        "count",
    )
    assert 3 * n_shuffled < sum(n * (n - 1) / 2 for (n,) in counts_per_user)


def test_only_nonstandard_ratings_are_shuffled_unpacked(spark):
    ratings = {1: [4.0, 3.7, 0.0, 2.5, 99.0], 2: [1.25, 5.0, 0.5, -1.0, 3.0]}
    rows = [
        (user, movie, rating, 0)
        for user in ratings
        for movie, rating in enumerate(ratings[user])
    ]
    movie_stats = [(movie, 2, 1) for movie in range(5)]
    movie_stats = create_small_df(
        spark, movie_stats, "movie_id bigint, n_votes bigint, min_shared bigint"
    )
    with patch.object(
        co_rating, "_add_up", side_effect=co_rating._add_up
    ) as aggregate_spy:
        pairs_df = find_co_rated_pairs(make_raw_df(spark, rows), movie_stats)
    expected = [
        (
            a,
            b,
            sum(user_ratings[a] * user_ratings[b] for user_ratings in ratings.values()),
        )
        for a, b in combinations(range(5), 2)
    ]
    assert_same_rows(
        collect_tuples(pairs_df, "a.movie_id", "b.movie_id", "product"), expected
    )
    shuffled_df = aggregate_spy.call_args.args[0]
    assert dict(shuffled_df.dtypes)["partners"] == "array<int>"
    assert {
        rating for (rating,) in collect_tuples(shuffled_df, F.explode("odd_marks"))
    } == {3.7, 0.0, 99.0, -1.0}


def test_ratings_are_materialized_without_movie_stats(spark):
    ratings_df = make_raw_df(
        spark, [(user, movie, 3.0, 0) for user in range(4) for movie in (1, 2)]
    )
    with patch.object(
        co_rating, "materialize", side_effect=co_rating.materialize
    ) as materialize_spy:
        clusters_df = cluster_by_audience(ratings_df, rules=Rules(min_votes=2))
    assert_same_rows(clusters_df, [(1, 1, 2), (2, 1, 2)])
    column_sets = [set(call.args[0].columns) for call in materialize_spy.call_args_list]
    assert not any(
        "user_id" in columns and columns & {"needed", "n_votes"}
        for columns in column_sets
    )


def test_single_movie_users_count_toward_overlap_without_anti_join(spark):
    ratings_df = make_raw_df(
        spark, [(*pair, 3.0, 0) for pair in [(1, 1), (1, 2), (2, 1), (3, 2)]]
    )
    with patch.object(
        co_rating, "lookup_join", side_effect=co_rating.lookup_join
    ) as join_spy:
        pairs_df = find_shared_audiences(ratings_df, rules=Rules(min_votes=2))
    assert_same_rows(pairs_df, [(1, 2, 1, 1 / 3)])
    assert not any(call.args[3:] == ("anti",) for call in join_spy.call_args_list)


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 500)),
        (5, 5),
        (999, 200),
    ]
    groups = [chain, [999, *range(200, 500)], [5], [-1]]
    nodes_df = create_small_df(
        spark, [(node,) for group in groups for node in group], "node bigint"
    )
    result_df = assign_groups(
        nodes_df, create_small_df(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(
        result_df,
        [(node, min(group), len(group)) for group in groups for node in group],
    )
