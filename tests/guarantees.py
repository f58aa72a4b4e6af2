"""Plain Python invariant checks for queries that have no reference SQL statement.

Each check takes its query's collected rows and the `Facts` for the input directory. Model
checks also return the evaluation metric that they assert on.
"""

import math
from collections import Counter, defaultdict
from functools import cached_property
from statistics import fmean

import numpy as np
from pytest import approx

from tests.support import (
    assert_same_rows,
    compute_expected_clean_rows,
    parse_genres,
    read_table_rows,
    year_of,
)

MIN_VOTES = 50
MIN_RATINGS = 5

CHECKS = {}


def check(function):
    CHECKS[function.__name__] = function
    return function


class Facts:
    """The raw tables in a data directory and the expected values derived from them."""

    def __init__(self, data_dir):
        self.raw = read_table_rows(data_dir, "ratings")
        self.feed = read_table_rows(data_dir, "rating_feed")
        self.genres = {
            movie: parse_genres(text)
            for movie, _, text in read_table_rows(data_dir, "movies")
        }
        self.clean = compute_expected_clean_rows(self.raw)
        self.by_user = _group_by(self.clean, lambda row: row[0])
        self.by_movie = _group_by(self.clean, lambda row: row[1])
        self.known = {
            movie for movie, rows in self.by_movie.items() if len(rows) >= MIN_VOTES
        }
        self.ranked = self.known & self.genres.keys()
        self.active = {
            user for user, rows in self.by_user.items() if len(rows) >= MIN_RATINGS
        }

    @cached_property
    def held_out(self):
        def recency_key(row):
            return (row[3] is not None, row[3] or 0, row[1])

        return {user: max(self.by_user[user], key=recency_key) for user in self.active}

    @cached_property
    def training(self):
        return [row for row in self.clean if row != self.held_out.get(row[0])]

    @cached_property
    def baseline_rmse(self):
        mean = _mean_rating(self.training)
        return _rmse(row[2] - mean for row in self.held_out.values())


@check
def join_strategy_report(rows, facts):
    n_votes = sum(len(facts.by_movie[movie]) for movie in facts.ranked)
    assert {(row.n_movies, row.n_votes) for row in rows} == {
        (len(facts.ranked), n_votes)
    }
    assert all(row.seconds > 0 for row in rows)
    plans = {row.strategy: row.plan_summary for row in rows}
    assert "SortMergeJoin" in plans["shuffle"] and "Broadcast" not in plans["shuffle"]
    assert (
        "BroadcastHashJoin" in plans["broadcast"]
        and "SortMerge" not in plans["broadcast"]
    )


@check
def shuffle_settings_report(rows, facts):
    assert [row[:2] for row in rows] == [
        (200, True),
        (64, True),
        (8, True),
        (200, False),
    ]
    for row in rows:
        assert (row.n_movies, row.n_votes) == (len(facts.by_movie), len(facts.clean))
        assert row.seconds > 0 and 1 <= row.actual_partitions <= row.shuffle_partitions
        assert row.adaptive or row.actual_partitions == row.shuffle_partitions


@check
def gold_run_profile(rows, facts):
    totals = {(row.gold_table, row.cached): (row.n_rows, row.n_votes) for row in rows}
    expected = (
        len(facts.ranked),
        sum(len(facts.by_movie[movie]) for movie in facts.ranked),
    )
    assert len(rows) == len(totals) == 6
    assert totals.pop(("top_per_genre", True)) == totals.pop(("top_per_genre", False))
    assert set(totals.values()) == {expected}
    for row in rows:
        assert (
            2 <= row.n_stages <= row.n_tasks
            and row.shuffle_bytes > 0
            and row.seconds > 0
        )
        assert (
            row.cached == (row.cache_bytes > 0) == ("InMemoryRelation" in row.plan_text)
        )


@check
def chart_stability(rows, facts):
    rng = np.random.default_rng(5)
    n_resamples = 2_000
    means = {}
    for movie in sorted(
        facts.ranked, key=lambda movie: (-len(facts.by_movie[movie]), movie)
    ):
        ratings = [row[2] for row in facts.by_movie[movie]]
        sums = rng.choice(ratings, (n_resamples, len(ratings))).sum(axis=1)
        means[movie] = (200 * sums + len(ratings)) // (2 * len(ratings))
    expected_rows = [
        (g, m, len(facts.by_movie[m])) for m in means for g in facts.genres[m]
    ]
    assert_same_rows([row[:3] for row in rows], expected_rows)
    for genre, genre_rows in _group_by(rows, lambda row: row.genre).items():
        candidates = [movie for movie in means if genre in facts.genres[movie]]
        top_indices = np.argsort(
            [-means[movie] for movie in candidates], axis=0, kind="stable"
        )[:3]
        expected = dict(
            zip(
                candidates,
                np.bincount(top_indices.ravel(), minlength=len(candidates))
                / n_resamples,
            )
        )
        assert {row.movie_id: row.top_chance for row in genre_rows} == approx(
            expected, abs=0.07
        )
        assert sum(row.top_chance for row in genre_rows) == approx(
            min(3, len(candidates))
        )


@check
def recommender_backtest(rows, facts):
    def get_mean_in_hundredths(movie):
        votes = facts.by_movie[movie]
        return (200 * sum(row[2] for row in votes) + len(votes)) // (2 * len(votes))

    most_rated = sorted(
        facts.ranked, key=lambda movie: (-len(facts.by_movie[movie]), movie)
    )
    top_rated = sorted(most_rated, key=lambda movie: -get_mean_in_hundredths(movie))
    unrated = {
        u: facts.ranked - {row[1] for row in facts.by_user[u]} for u in facts.active
    }
    targets = defaultdict(set)
    for user, movie, rating, _ in compute_expected_clean_rows(
        [row[:4] for row in facts.feed]
    ):
        if rating >= 4 and movie in unrated.get(user, ()):
            targets[user].add(movie)
    assert sorted(row.user_id for row in rows) == sorted(targets)
    expected_random_hits = 0
    for row in rows:
        relevant, candidates, recs = (
            targets[row.user_id],
            unrated[row.user_id],
            row.model_movie_ids,
        )
        assert (
            len(recs) == len(candidates.intersection(recs)) == min(10, len(candidates))
        )
        top_k_lists = (
            [m for m in ranking if m in candidates][:10]
            for ranking in (top_rated, most_rated, recs)
        )
        hits = [len(relevant.intersection(top_k)) for top_k in top_k_lists]
        assert [row.top_rated_hits, row.most_rated_hits, row.model_hits] == hits
        assert row.n_targets == len(relevant)
        expected_random_hits += len(relevant) * len(recs) / len(candidates)
    lift = sum(row.model_hits for row in rows) / expected_random_hits
    assert lift >= 2 or min(len(facts.ranked), len(rows)) < 200
    return lift


@check
def approx_genre_raters(rows, facts):
    raters = defaultdict(list)
    for user, movie, _, ts in facts.clean:
        for genre in facts.genres.get(movie, ()) if ts is not None else ():
            raters[genre, year_of(ts)].append(user)
            raters[genre, None].append(user)
    exact_counts = [(*key, len(users)) for key, users in raters.items()]
    assert_same_rows([row[:3] for row in rows], exact_counts)
    for row in rows:
        assert row.approx_raters == approx(len(set(raters[row[:2]])), rel=0.05, abs=3)


@check
def approx_vote_quantiles(rows, facts):
    for entity, groups in (("movie", facts.by_movie), ("user", facts.by_user)):
        counts = np.array([len(group) for group in groups.values()])
        quantiles = dict(sorted(row[1:] for row in rows if row.entity == entity))
        assert list(quantiles) == [10, 25, 50, 75, 90, 99]
        assert list(quantiles.values()) == sorted(quantiles.values())
        for percentile, n_votes in quantiles.items():
            assert n_votes in counts
            assert (counts < n_votes).sum() <= (percentile / 100 + 0.005) * len(
                counts
            ) + 1
            assert (counts <= n_votes).sum() >= (percentile / 100 - 0.005) * len(
                counts
            ) - 1


@check
def approx_most_rated(rows, facts):
    counts = Counter(movie for _, movie, _, _ in facts.raw if movie is not None)
    total = counts.total()
    heavy_hitters = {movie for movie, count in counts.items() if count >= 0.005 * total}
    assert heavy_hitters and heavy_hitters <= {row.movie_id for row in rows}
    for row in rows:
        assert row.total_rows == total and counts[row.movie_id] >= 0.004 * total
        assert row.approx_rows == approx(counts[row.movie_id], abs=0.001 * total)


@check
def user_sample(rows, facts):
    sampled_users = {row.user_id for row in rows}
    n_users = len(facts.by_user)
    assert len(sampled_users) == approx(0.1 * n_users, abs=1.5 * math.sqrt(n_users) + 1)
    assert_same_rows(rows, [row for row in facts.clean if row[0] in sampled_users])


@check
def vote_ring_detection(rows, facts):
    votes = [(row.user_id, row.movie_id, row.rating, row.ts) for row in rows]
    assert votes and len(set(votes)) == len(votes) and set(votes) <= set(facts.clean)
    for ring_id, ring_rows in _group_by(rows, lambda row: row.ring_id).items():
        members = {row.user_id for row in ring_rows}
        assert ring_id == min(members) and {row.ring_size for row in ring_rows} == {
            len(members)
        }


@check
def vote_ring_impact(rows, facts):
    assert rows
    for row in rows:
        votes = facts.by_movie[row.movie_id]
        assert 0 < row.n_ring_votes <= row.n_votes == len(votes)
        assert row.avg_rating == approx(_mean_rating(votes), abs=0.00501)
        assert row.needs_rings == (
            row.n_votes - row.n_ring_votes < MIN_VOTES <= row.n_votes
        )


@check
def predict_ratings(rows, facts):
    assert_same_rows(
        [row[:3] for row in rows], [row[:3] for row in facts.held_out.values()]
    )
    training_movies = {row[1] for row in facts.training}
    mean = _mean_rating(facts.training)
    for row in rows:
        assert 0.5 <= row.prediction <= 5
        assert row.movie_id in training_movies or row.prediction == approx(mean)
    rmse_ratio = (
        _rmse(row.rating - row.prediction for row in rows) / facts.baseline_rmse
    )
    assert rmse_ratio <= 0.9
    return rmse_ratio


@check
def recommender_tuning(rows, facts):
    assert sorted(row[:2] for row in rows) == [
        (4, 0.05),
        (4, 0.2),
        (16, 0.05),
        (16, 0.2),
    ]
    for row in rows:
        assert (row.n_train, row.n_test) == (len(facts.training), len(facts.held_out))
        assert row.baseline_rmse == approx(facts.baseline_rmse)
    [best_rmse] = [row.rmse for row in rows if row.is_best]
    assert best_rmse == min(row.rmse for row in rows) <= 0.9 * facts.baseline_rmse
    return best_rmse / facts.baseline_rmse


@check
def recommend_movies(rows, facts):
    for recs in _assert_valid_recommendations(
        rows, facts.active, facts.ranked, facts.clean
    ).values():
        scores = [row.score for row in recs]
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    assert len({row.score for row in rows}) > len(facts.ranked)
    means = {movie: _mean_rating(facts.by_movie[movie]) for movie in facts.ranked}
    rating_gain = fmean(means[row.movie_id] for row in rows) - fmean(means.values())
    assert rating_gain > 0
    return rating_gain


@check
def predict_next_movies(rows, facts):
    vote_counts = Counter(row[1] for row in facts.training)
    eligible = {movie for movie, count in vote_counts.items() if count >= MIN_VOTES}
    _assert_valid_recommendations(rows, facts.active, eligible, facts.training)
    assert all(row.held_out_movie_id == facts.held_out[row.user_id][1] for row in rows)
    n_rated = Counter(user for user, movie, _, _ in facts.training if movie in eligible)
    expected_random_hits = sum(
        min(1, 10 / (len(eligible) - n_rated[user]))
        for user, movie, _, _ in facts.held_out.values()
        if movie in eligible
    )
    lift = (
        sum(row.movie_id == row.held_out_movie_id for row in rows)
        / expected_random_hits
    )
    assert lift >= 2
    return lift


@check
def stream_score_ratings(rows, facts):
    valid_rows = [
        row[:4] for row in facts.feed if None not in row[:3] and 0.5 <= row[2] <= 5
    ]
    assert_same_rows([row[:4] for row in rows], valid_rows)
    mean = _mean_rating(facts.clean)
    for row in rows:
        assert row.is_known == (
            row.user_id in facts.by_user and row.movie_id in facts.by_movie
        )
        assert 0.5 <= row.prediction <= 5 and (
            row.is_known or row.prediction == approx(mean)
        )
    known_rows = [row for row in rows if row.is_known]
    model_rmse = _rmse(row.rating - row.prediction for row in known_rows)
    rmse_ratio = model_rmse / _rmse(row.rating - mean for row in known_rows)
    assert rmse_ratio <= 0.95
    return rmse_ratio


@check
def taste_segments(rows, facts):
    genre_names = sorted(set().union(*facts.genres.values()))
    genre_sets_by_user = {
        user: [facts.genres[row[1]] for row in history if facts.genres.get(row[1])]
        for user, history in facts.by_user.items()
    }
    expected = [
        (user, len(sets))
        for user, sets in genre_sets_by_user.items()
        if len(sets) >= 10
    ]
    assert_same_rows([row[:2] for row in rows], expected)

    def build_profile(genre_sets):
        counts = Counter(genre for genres in genre_sets for genre in genres)
        return [counts[name] / len(genre_sets) for name in genre_names]

    profiles = np.array(
        [build_profile(genre_sets_by_user[row.user_id]) for row in rows]
    )
    labels = np.array([row.segment for row in rows])
    assert set(labels) <= set(range(8))
    sse_ratio = sum(
        _sum_squared_deviations(profiles[labels == label]) for label in set(labels)
    ) / _sum_squared_deviations(profiles)
    assert sse_ratio <= 0.7
    return sse_ratio


@check
def suggest_genres(rows, facts):
    expected = [(movie, bool(facts.genres[movie])) for movie in facts.ranked]
    assert_same_rows([row[:2] for row in rows], expected)
    assert {row.suggested_genre for row in rows} <= set().union(*facts.genres.values())
    genre_counts = Counter(
        genre for movie in facts.ranked for genre in facts.genres[movie]
    )
    n_correct = sum(row.suggested_genre in facts.genres[row.movie_id] for row in rows)
    assert n_correct >= 1.5 * max(genre_counts.values())
    return n_correct / max(genre_counts.values())


@check
def movie_taste_vectors(rows, facts):
    vote_counts = [(movie, len(group)) for movie, group in facts.by_movie.items()]
    assert_same_rows([row[:2] for row in rows], vote_counts)
    assert all(np.linalg.norm(row.taste_vector) == approx(1) for row in rows)
    ranked_rows = [row for row in rows if row.movie_id in facts.ranked]
    vectors = np.array([row.taste_vector for row in ranked_rows])
    nearest = (vectors @ vectors.T - 3 * np.eye(len(ranked_rows))).argmax(axis=1)
    neighbours = [
        (row.movie_id, ranked_rows[index].movie_id)
        for row, index in zip(ranked_rows, nearest)
    ]
    return _assert_most_pairs_share_genre(neighbours, facts)


@check
def related_movies(rows, facts):
    related_by_movie = _group_by(sorted(rows), lambda row: row.movie_id)
    assert related_by_movie.keys() == facts.by_movie.keys()
    for movie, related in related_by_movie.items():
        assert [row.list_rank for row in related] == list(range(1, 11))
        assert (
            len(({row.related_movie_id for row in related} & facts.known) - {movie})
            == 10
        )
    neighbours = [
        (movie, related_by_movie[movie][0].related_movie_id)
        for movie in sorted(facts.ranked)
    ]
    return _assert_most_pairs_share_genre(neighbours, facts)


def _assert_most_pairs_share_genre(pairs, facts):
    """Assert that pairs share a genre at least twice as often as shuffled pairs; return the lift.

    Genres are not a model input, so genre overlap is evidence that it learned real similarity.
    """

    def compute_overlap_rate(left_ids, right_ids):
        genres = defaultdict(set, facts.genres)
        return fmean(bool(genres[a] & genres[b]) for a, b in zip(left_ids, right_ids))

    left_ids, right_ids = zip(*pairs)
    lift = compute_overlap_rate(left_ids, right_ids) / compute_overlap_rate(
        left_ids, np.random.default_rng(1).permutation(right_ids)
    )
    assert lift >= 2
    return lift


def _assert_valid_recommendations(rows, users, eligible, ratings):
    """Assert that each user gets up to ten distinct ``eligible`` movies they have not rated."""
    recs_by_user = _group_by(sorted(rows), lambda row: row.user_id)
    ratings_by_user = _group_by(ratings, lambda row: row[0])
    assert recs_by_user.keys() <= users
    for user in users:
        rated_movies = {row[1] for row in ratings_by_user[user]} & eligible
        recs = recs_by_user.get(user, [])
        n_expected = min(10, len(eligible) - len(rated_movies))
        assert [row.list_rank for row in recs] == list(range(1, n_expected + 1))
        assert (
            len(({row.movie_id for row in recs} & eligible) - rated_movies)
            == n_expected
        )
    return recs_by_user


def _group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def _mean_rating(rows):
    return fmean(row[2] for row in rows)


def _rmse(errors):
    return math.sqrt(fmean(error**2 for error in errors))


def _sum_squared_deviations(points):
    return ((points - points.mean(axis=0)) ** 2).sum()
