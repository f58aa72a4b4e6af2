"""Small cases with hand-computed results, which also cross-check the reference SQL."""

from datetime import UTC, date, datetime

import pytest

from reelmark import Rules
from reelmark.operators import catalog, network, rankings, timelines
from reelmark.queries import charts
from reelmark.sources import schemas
from reelmark.sources.tables import create_small_df
from tests.support import (
    assert_same_rows,
    epoch,
    make_movies_df,
    collect_tuples,
    make_silver_df,
)


def noon(day):
    return datetime(2025, 1, day, 12, tzinfo=UTC)


def test_weighted_scores_with_few_votes_shrink_toward_catalog_mean(spark):
    ratings = {1: [5.0], 2: [4.5] * 4, 3: [1.0] * 4, 99: [0.5]}
    rows = [
        (user, movie, rating, 0)
        for movie in ratings
        for user, rating in enumerate(ratings[movie])
    ]
    movies_df = make_movies_df(spark, [(movie, "Yal", "") for movie in (1, 2, 3)])
    result_df = rankings.compute_weighted_scores(
        rankings.compute_movie_totals(make_silver_df(spark, rows)), movies_df, 2
    )
    assert_same_rows(
        result_df, [(2, 4, 24 / 6, 1), (1, 1, 11 / 3, 2), (3, 4, 10 / 6, 3)]
    )


def test_rating_distribution_of_four_ratings(spark):
    ratings_df = make_silver_df(
        spark,
        [(user, 1, rating, 0) for user, rating in enumerate([1.0, 2.2, 3.8, 5.0])],
    )
    movies_df = make_movies_df(spark, [(1, "Yal", "")])
    result_df = rankings.compute_rating_distribution(
        ratings_df, movies_df, Rules(min_votes=4)
    )
    assert_same_rows(
        result_df, [(1, 4, [0, 1, 0, 0, 1, 0, 0, 1, 0, 1], 3.0, (9.28 / 3) ** 0.5)]
    )


def test_burst_requires_ten_times_trailing_30_day_average(spark):
    votes = {
        (1, 1, 1): 61,
        (1, 1, 31): 20,
        (2, 1, 1): 60,
        (2, 1, 31): 20,
        (3, 1, 31): 19,
    }
    votes |= {(4, 1, 1): 61, (4, 2, 1): 20}
    rows = [
        (user, key[0], 4.0, epoch(2024, *key[1:]))
        for key in votes
        for user in range(votes[key])
    ]
    result_df = timelines.detect_bursts(make_silver_df(spark, rows)).filter(
        "rating_date > '2024-01-01'"
    )
    expected = [(2, date(2024, 1, 31), 20, 4.0, 60), (4, date(2024, 2, 1), 20, 4.0, 0)]
    assert_same_rows(result_df, expected)


def test_row_is_late_when_delay_exceeds_one_hour(spark):
    now = int(noon(1).timestamp())
    event_times = [None, now + 1, now - 3_600, now - 3_601, now - 43_201]
    feed_df = create_small_df(
        spark, [(1, 1, 3.0, ts, noon(1)) for ts in event_times], schemas.RATING_FEED
    )
    assert_same_rows(
        timelines.summarize_lateness(feed_df),
        [(date(2025, 1, 1), 5, 1, 2, 1, 1, 43_201)],
    )


def test_delete_closes_current_version_without_opening_new_one(spark):
    edits = [(5, "Loser", 2), (6, "Renamed", 2), (3, None, 4), (4, "Back", 6)]
    changes = [
        (change_id, 1, title, "", title is None, noon(day))
        for change_id, title, day in edits
    ]
    movies_df = make_movies_df(spark, [(1, "First", "")])
    result_df = catalog.build_version_history(
        movies_df, create_small_df(spark, changes, schemas.MOVIE_CHANGES)
    )
    expected = [
        ("First", None, noon(2)),
        ("Renamed", noon(2), noon(4)),
        ("Back", noon(6), None),
    ]
    assert_same_rows(
        result_df,
        [(1, version, row[0], "", *row[1:]) for version, row in enumerate(expected, 1)],
    )


def test_pagerank_after_two_iterations(spark):
    rows = [(1, 1, 4.0, 0), (1, 2, 5.0, 0), (2, 1, 4.5, 0), (2, 2, 3.5, 0)]
    result_df = network.pagerank(make_silver_df(spark, rows), iterations=2, damping=0.5)
    # All four nodes start at 1/4. After one iteration, the user ranks are 5/16 and 3/16.
    assert_same_rows(
        result_df, [(1, 2, 1 / 8 + (5 / 32 + 3 / 16) / 2), (2, 1, 1 / 8 + 5 / 64)]
    )


@pytest.mark.parametrize(
    "query", [charts.top_rated_movies, charts.top_rated_with_genres]
)
def test_rankings_are_sorted_by_rating_descending(at_scale, data_dir, query):
    rows = collect_tuples(
        query(at_scale, data_dir), "avg_rating", "n_votes", "movie_id"
    )
    assert len(rows) > 100 and rows == sorted(
        rows, key=lambda row: (-row[0], -row[1], row[2])
    )


def test_genre_chart_is_sorted_by_genre_and_rank(at_scale, data_dir):
    rows = collect_tuples(
        charts.top_movies_per_genre(at_scale, data_dir), "genre", "genre_rank"
    )
    assert rows == sorted(rows)
