from statistics import fmean

import pytest
from pytest import approx

from reelmark.operators.rings import find_rings, compute_ring_impact
from reelmark.sources.scratch import materialize
from tests.planted_tables import (
    SECONDS_PER_DAY,
    MOVIE_IDS,
    COLLUSION_RINGS,
    START_TS,
    USER_IDS,
)
from tests.support import (
    assert_same_rows,
    compute_expected_clean_rows,
    make_raw_df,
    read_table_rows,
)


def test_detects_injected_collusion_rings_and_ignores_premiere_spike(
    spark, planted_dir
):
    premiere_rows = [
        (user, MOVIE_IDS[9], 5.0, START_TS + 950 * SECONDS_PER_DAY)
        for user in USER_IDS[:200]
    ]
    rows = compute_expected_clean_rows(
        read_table_rows(planted_dir, "ratings") + premiere_rows
    )
    ratings = materialize(make_raw_df(spark, rows), "ratings")

    ring_votes = find_rings(ratings)
    expected = [
        (members[0], len(members), user, movie, "up" if rating > 3 else "down")
        for members, targets, rating in COLLUSION_RINGS
        for user in members
        for movie in targets
    ]
    assert_same_rows(ring_votes.drop("rating", "ts"), expected)

    impact_by_movie = {
        row.movie_id: row for row in compute_ring_impact(ratings, ring_votes).collect()
    }
    for members, targets, _ in COLLUSION_RINGS:
        for movie in targets:
            non_ring_ratings = [
                row[2] for row in rows if row[1] == movie and row[0] not in members
            ]
            assert impact_by_movie[movie].n_ring_votes == len(members)
            assert impact_by_movie[movie].avg_without_rings == approx(
                fmean(non_ring_ratings), abs=0.00501
            )


@pytest.mark.parametrize(
    ("marks", "n_reported"), [((3.0, 4.0, 5.0, 4.0), 40), ((2.0, 3.5), 0)]
)
def test_new_users_at_premiere_are_flagged_as_ring_if_ratings_agree(
    spark, marks, n_reported
):
    rows = [
        (user, 1, marks[user % len(marks)], START_TS + 1_000 * user)
        for user in range(40)
    ]
    assert (
        find_rings(materialize(make_raw_df(spark, rows), "ratings")).count()
        == n_reported
    )
