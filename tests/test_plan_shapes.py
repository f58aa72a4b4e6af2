"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from unittest.mock import patch

import pytest

from reelmark.operators import joins
from reelmark.operators.cleaning import clean, repartition_by_pair
from reelmark.operators.genres import explode_ratings_by_genre
from reelmark.plans.tuning import get_executed_plan
from reelmark.queries import charts, layers, quality
from reelmark.queries.registry import QUERIES
from reelmark.sources.scratch import materialize
from tests.support import make_movies_df, get_partition_sizes, make_raw_df

CORE_QUERIES = [
    "clean_ratings",
    "movie_stats",
    "top_rated_with_genres",
    "top_movies_per_genre",
    "top_movies_per_year",
    "genre_stats",
    "genre_year_trends",
    "genre_pair_stats",
    "user_top_genres",
]


def get_shuffle_and_reduce_steps(plan):
    """Return the plan's shuffles and map-side reductions in execution order."""
    pattern = r"Exchange \w+|WindowGroupLimit(?=.*Partial)|HashAggregate(?=.*partial_)"
    return re.findall(pattern, plan)[::-1]


def test_movie_stats_reduces_rows_before_both_shuffles(at_scale, data_dir):
    assert get_shuffle_and_reduce_steps(
        get_executed_plan(charts.movie_stats(at_scale, data_dir))
    ) == [
        "WindowGroupLimit",
        "Exchange hashpartitioning",
        "HashAggregate",
        "Exchange hashpartitioning",
    ]


def test_top_movies_per_genre_limits_before_shuffle_and_sorts_only_result(
    at_scale, data_dir
):
    steps = get_shuffle_and_reduce_steps(
        get_executed_plan(charts.top_movies_per_genre(at_scale, data_dir))
    )
    expected_tail = [
        "WindowGroupLimit",
        "Exchange hashpartitioning",
        "Exchange rangepartitioning",
    ]
    assert (
        steps[-3:] == expected_tail and steps.count("Exchange rangepartitioning") == 1
    )


def test_top_ten_movies_avoids_global_sort(at_scale, data_dir):
    plan = get_executed_plan(charts.top_ten_movies(at_scale, data_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_orphan_check_prunes_catalog_columns_and_pushes_down_filters(spark, data_dir):
    plan = get_executed_plan(quality.orphan_ratings(spark, data_dir))
    assert "ReadSchema: struct<movie_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(user_id)" in plan


def test_period_stats_prunes_year_partitions_and_columns(spark, awkward_dir):
    plan = get_executed_plan(layers.silver_period_stats(spark, awkward_dir))
    assert re.search(r"PartitionFilters: \[.*>= 2020.*<= 2022", plan)
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_core_queries_avoid_broadcast_single_partition_and_python_at_scale(
    at_scale, data_dir, name
):
    plan = get_executed_plan(QUERIES[name](at_scale, data_dir))
    assert not re.search("Broadcast|SinglePartition|Cartesian|Python|Arrow", plan)


def get_user_shuffle_partition_counts(plan):
    """Return the partition count of each shuffle keyed only on `user_id`."""
    return [
        int(n) for n in re.findall(r"hashpartitioning\(user_id#\d+L, (\d+)\)", plan)
    ]


def test_genre_stats_user_shuffle_partitions_scale_with_input_size(at_scale, data_dir):
    partition_counts = []
    for bytes_per_task in (20_000, 2_000):
        with patch.object(joins, "INPUT_BYTES_PER_TASK", bytes_per_task):
            partition_counts += get_user_shuffle_partition_counts(
                get_executed_plan(QUERIES["genre_stats"](at_scale, data_dir))
            )
    assert len(partition_counts) == 2 and partition_counts[1] > 9 * partition_counts[0]


def test_genre_join_partitions_scale_with_input_size(at_scale):
    rows = [(user, user % 200 * (user % 3 > 0), 3.0, 0) for user in range(6_000)]
    ratings = materialize(make_raw_df(at_scale, rows), "test")
    movies = make_movies_df(at_scale, [(movie, "Yal", "Heist") for movie in range(200)])
    with patch.object(
        joins, "INPUT_BYTES_PER_TASK", joins.estimate_size_in_bytes(ratings) // 60
    ):
        sizes = get_partition_sizes(explode_ratings_by_genre(ratings, movies))
    assert sum(sizes) == len(rows) and max(sizes) < len(rows) / 12


def test_repartition_by_pair_keeps_partitions_small_despite_hot_key(at_scale):
    rows = [(user * (user % 2), 1, 3.0, user) for user in range(6_000)]
    raw_df = materialize(make_raw_df(at_scale, rows), "test")
    with patch.object(
        joins, "INPUT_BYTES_PER_TASK", joins.estimate_size_in_bytes(raw_df) // 30
    ):
        repartitioned_df = repartition_by_pair(raw_df)
    assert max(get_partition_sizes(repartitioned_df)) < len(rows) / 30
    assert sorted(clean(repartitioned_df).collect()) == sorted(clean(raw_df).collect())


def test_user_top_genres_aggregates_and_ranks_after_one_shuffle_by_user(
    at_scale, data_dir
):
    plan = get_executed_plan(QUERIES["user_top_genres"](at_scale, data_dir))
    steps = get_shuffle_and_reduce_steps(plan)
    assert len(get_user_shuffle_partition_counts(plan)) == 1
    assert "Exchange hashpartitioning" not in steps[steps.index("HashAggregate") :]
