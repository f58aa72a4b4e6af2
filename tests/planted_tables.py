"""Synthetic raw tables with known genre preferences and collusion rings for models to detect."""

import math
import random
from datetime import UTC, datetime

GENRES = ["Heist", "Dance", "Féerie", "Space", "Court", "Sea", "", "Road"]
MOVIES_PER_GENRE = 30
N_USERS = 800

START_TS = 1_500_000_000
SECONDS_PER_DAY = 86_400

# These IDs need more than 32 bits and collide if truncated to 32 bits.
MOVIE_IDS = [
    (index << 32) + 1 for index in range(-20, len(GENRES) * MOVIES_PER_GENRE - 20)
]
USER_IDS = [(index << 32) + 1 for index in range(-50, N_USERS - 50)]
GENRE_BY_MOVIE = {
    movie: GENRES[index % len(GENRES)] for index, movie in enumerate(MOVIE_IDS)
}

# Two rings of throwaway accounts, each as (user IDs, target movie IDs, rating).
COLLUSION_RINGS = [
    (range(1_000, 1_025), MOVIE_IDS[40:43], 5.0),
    (range(2_000, 2_015), MOVIE_IDS[50:52], 0.5),
]


def build(seed=11):
    """Generate rows for the ratings, movies and rating feed tables, keyed by table name."""
    rng = random.Random(seed)
    movie_bias = {movie: rng.gauss(0, 0.5) for movie in MOVIE_IDS}
    history_rows, feed_rows = [], []
    for index, user in enumerate(USER_IDS):
        preferred_genre, user_bias = GENRES[index % len(GENRES)], rng.gauss(0, 0.4)
        genre_movies = [
            movie for movie in MOVIE_IDS if GENRE_BY_MOVIE[movie] == preferred_genre
        ]
        rated_movies = sorted(
            {*rng.sample(genre_movies, 17), *rng.sample(MOVIE_IDS, 10)}
        )
        rng.shuffle(rated_movies)
        for position, movie in enumerate(rated_movies):
            score = (
                2.5
                + movie_bias[movie]
                + user_bias
                + (movie in genre_movies)
                + rng.gauss(0, 0.3)
            )
            rating = min(max(round(2 * score) / 2, 0.5), 5.0)
            ts = START_TS + rng.randrange(900 * SECONDS_PER_DAY)
            (feed_rows if position < 3 else history_rows).append(
                (user, movie, rating, ts)
            )
    for day, (members, targets, rating) in enumerate(COLLUSION_RINGS, start=300):
        history_rows += [
            (
                user,
                movie,
                rating,
                START_TS + day * SECONDS_PER_DAY + rng.randrange(7_200),
            )
            for user in members
            for movie in targets
        ]
    edge_case_rows = [
        (None, MOVIE_IDS[0], 4.0, START_TS),
        (USER_IDS[0], None, 4.0, START_TS),
        (USER_IDS[1], MOVIE_IDS[1], math.nan, START_TS),
        (USER_IDS[2], MOVIE_IDS[2], 9.0, START_TS + 999 * SECONDS_PER_DAY),
        (USER_IDS[3], MOVIE_IDS[3], 2.75, None),
        (USER_IDS[4], 5, 3.0, START_TS + 999 * SECONDS_PER_DAY),
        *((3_000 + user, MOVIE_IDS[4], 5.0, 0) for user in range(15)),
        *[history_rows[0]] * 500,
    ]
    cold_start_rows = [
        (7, MOVIE_IDS[0], 3.0, None),
        (USER_IDS[0], 7, 3.0, START_TS),
    ] * 2
    genres = GENRE_BY_MOVIE | {MOVIE_IDS[0]: None, MOVIE_IDS[1]: "(no genres listed)"}
    return {
        "ratings": history_rows + edge_case_rows,
        "movies": [(movie, None, genres[movie]) for movie in MOVIE_IDS[:-1]],
        "rating_feed": [
            (
                *row,
                datetime.fromtimestamp(
                    START_TS + rng.randrange(3 * SECONDS_PER_DAY), UTC
                ),
            )
            for row in feed_rows + edge_case_rows[:30] + cold_start_rows
        ],
    }
