from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from reelmark.operators import network
from reelmark.operators.network import adjust_for_rater_bias
from reelmark.sources import scratch
from tests.support import assert_same_rows, make_raw_df, get_shuffled_columns


def compute_expected_adjusted_ratings(rows, iterations):
    global_mean = np.mean([row[2] for row in rows])
    user_biases = Counter()
    user_counts, movie_counts = (
        Counter(row[key_index] for row in rows) for key_index in (0, 1)
    )
    for _ in range(iterations):
        movie_biases, movie_means = Counter(), Counter()
        for user, movie, rating, _ in rows:
            movie_biases[movie] += (rating - global_mean - user_biases[user]) / (
                movie_counts[movie] + 25
            )
            movie_means[movie] += rating / movie_counts[movie]
        user_biases = Counter()
        for user, movie, rating, _ in rows:
            user_biases[user] += (rating - global_mean - movie_biases[movie]) / (
                user_counts[user] + 10
            )
    return [
        (
            movie,
            movie_counts[movie],
            movie_means[movie],
            float(global_mean + movie_biases[movie]),
        )
        for movie in movie_counts
    ]


def generate_random_ratings(n_first_user_ratings):
    rng = np.random.default_rng(1)
    is_rated = rng.random((200, 900)) < 0.004
    is_rated[0, :n_first_user_ratings] = is_rated[:, 0] = True
    pairs = np.argwhere(is_rated).tolist()
    return [
        (user << 40, (movie - 450) << 54, rng.uniform(0.5, 5), 0)
        for user, movie in pairs
    ]


def test_bias_iterations_do_not_shuffle_user_ids_or_ratings(at_scale):
    rows = generate_random_ratings(0)
    shuffled_columns = []
    original_releasing_shuffles = scratch.releasing_shuffles

    def record_shuffled_columns(df):
        shuffled_columns.append(get_shuffled_columns(df))
        return original_releasing_shuffles(df)

    with patch.object(scratch, "releasing_shuffles", record_shuffled_columns):
        scores = adjust_for_rater_bias(make_raw_df(at_scale, rows))
    assert_same_rows(scores, compute_expected_adjusted_ratings(rows, 10))
    assert shuffled_columns and not any(
        {"user_id", "rating"} & columns for columns in shuffled_columns
    )
