from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from reelmark import Rules
from reelmark.models import genre_taste
from reelmark.models.genre_taste import (
    build_genre_profiles,
    infer_genres_from_audience,
    segment_users,
)
from reelmark.operators import joins
from reelmark.operators.genres import explode_ratings_by_genre
from reelmark.sources.scratch import materialize
from reelmark.sources.tables import create_small_df
from tests.support import (
    make_movies_df,
    get_partition_sizes,
    make_raw_df,
    collect_tuples,
    get_shuffled_columns,
)

FACTORS_SCHEMA = "bias double, factors array<double>"


def make_unit_vectors(spark, key, count, seed):
    """Directions around a few dozen tastes. Without biases or lengths, no bound can skip any."""
    tastes = np.random.default_rng(0).normal(size=(40, 16))
    rng = np.random.default_rng(seed)
    vectors = rng.choice(tastes, count) + rng.normal(size=(count, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(number, 0.0, vector) for number, vector in enumerate(vectors.tolist())]
    return create_small_df(spark, rows, f"{key} bigint, {FACTORS_SCHEMA}"), vectors


def make_sparse_ratings(spark):
    """4,000 users with ten of 997 movies each."""
    columns = (
        "id div 10 AS user_id",
        "(id * 89 + id div 10) % 997 AS movie_id",
        "sin(id) AS value",
    )
    return spark.range(40_000).selectExpr(*columns)


@pytest.mark.parametrize("own_genres", [None, "Dance", "Sea|Dance|Heist"])
def test_a_suggestion_ignores_the_movies_own_genres(spark, own_genres):
    catalog = [(1, own_genres), (2, "Heist"), (3, "Heist|Dance"), (4, "Road")]
    rated = [(1, 1), (2, 1), (3, 1), (4, 1), (1, 2), (2, 3)]
    ratings = make_raw_df(spark, [(*pair, 3.0, 0) for pair in rated])
    movies = make_movies_df(
        spark, [(movie, "Yal", genres) for movie, genres in catalog]
    )
    suggestions = infer_genres_from_audience(ratings, movies, Rules(min_votes=4))
    assert collect_tuples(suggestions) == [(1, own_genres is not None, "Heist")]


def test_equal_profiles_share_a_segment_even_among_very_many_genres(spark):
    movies = make_movies_df(
        spark, [(movie, "Yal", f"Genre {movie}") for movie in range(200)]
    )
    rows = [
        (user, movie, 3.0, 0) for user in range(6) for movie in range(user % 2, 200, 2)
    ]
    segments = segment_users(
        explode_ratings_by_genre(make_raw_df(spark, rows), movies), movies
    )
    labels = [row.segment for row in sorted(segments.collect())]
    assert labels == labels[:2] * 3 and labels[0] != labels[1]


def test_each_of_three_hundred_genres_has_its_own_dimension(any_scale):
    movies = make_movies_df(
        any_scale, [(movie, "Yal", f"All|Genre {movie}") for movie in range(299)]
    )
    ratings = make_raw_df(any_scale, [(movie, movie, 3.0, 0) for movie in range(299)])
    profiles = build_genre_profiles(
        explode_ratings_by_genre(ratings, movies), movies, min_ratings=1
    )
    shares = np.array([row.features.toArray() for row in profiles.collect()])
    assert shares.sum(axis=0).tolist() == [299, *[1] * 299]


def test_profiles_are_counted_in_tasks_of_bounded_input(spark):
    movies = make_movies_df(spark, [(0, "Yal", "Heist|Road")])
    ratings = materialize(
        make_raw_df(spark, [(user, 0, 3.0, 0) for user in range(500)]), "test"
    )
    with (
        patch.object(
            joins, "INPUT_BYTES_PER_TASK", joins.estimate_size_in_bytes(ratings) // 20
        ),
        patch.object(genre_taste, "lookup_join", side_effect=joins.lookup_join) as join,
    ):
        profiles = build_genre_profiles(
            explode_ratings_by_genre(ratings, movies), movies, min_ratings=1
        )
    assert (
        profiles.count() == 500
        and len(get_partition_sizes(join.call_args.args[0])) >= 20
    )


def test_whole_profiles_travel_to_the_lanes_of_their_movies(at_scale):
    catalog = [(1, "Yal", None), (2, "Yal", "Heist"), (3, "Yal", "Road|Sea")]
    rated = [
        (user, movie, 3.0, 0) for user in range(9) for movie in (1, 2 + (user > 3))
    ]
    ratings = make_raw_df(at_scale, rated)
    shuffled = set()

    def note_shuffles(frame, label):
        shuffled.update(get_shuffled_columns(frame))
        return materialize(frame, label)

    with patch.multiple(genre_taste, RATERS_PER_LANE=2, materialize=note_shuffles):
        found = infer_genres_from_audience(
            ratings, make_movies_df(at_scale, catalog), Rules(min_votes=9)
        )
    assert (
        collect_tuples(found) == [(1, False, "Road")] and {"lane", "counts"} <= shuffled
    )
