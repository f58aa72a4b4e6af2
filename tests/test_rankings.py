from reelmark import Rules
from reelmark.operators import rankings
from reelmark.sources import schemas
from reelmark.sources.tables import create_small_df
from tests.support import assert_same_rows, make_movies_df, collect_tuples


def make_totals_df(spark, rows):
    return create_small_df(spark, rows, schemas.MOVIE_TOTALS)


def test_means_round_half_up_and_min_votes_is_inclusive(spark):
    totals = make_totals_df(
        spark,
        [
            (1, 200, 825.0),
            (2, 200, 853.0),
            (3, 200, 201.0),
            (4, 50, 50.0),
            (5, 49, 245.0),
        ],
    )
    means = dict(
        collect_tuples(
            rankings.compute_eligible_means(totals), "movie_id", "avg_rating"
        )
    )
    assert means == {1: 4.13, 2: 4.27, 3: 1.01, 4: 1.0}


def test_rankings_order_by_rounded_mean_then_votes_then_id(spark):
    totals = make_totals_df(
        spark, [(1, 1000, 4004.0), (3, 2000, 7992.0), (2, 2000, 7992.0)]
    )
    movies = make_movies_df(spark, [(movie, "Velmor", "Heist") for movie in (1, 2, 3)])
    enriched_df = rankings.with_genres(rankings.compute_eligible_means(totals), movies)
    ranked_df = rankings.top_per_genre(enriched_df, Rules(top_n=2))
    assert_same_rows(ranked_df.select("genre_rank", "movie_id"), [(1, 2), (2, 3)])
    assert collect_tuples(rankings.top_overall(enriched_df, 10), "movie_id") == [
        (2,),
        (3,),
        (1,),
    ]


def test_duplicate_catalog_row_fans_out_only_the_genre_join(spark):
    totals = make_totals_df(spark, [(1, 50, 200.0), (2, 50, 200.0)])
    movies = make_movies_df(spark, [(1, "Velmor", None), (1, None, "Heist")])
    assert collect_tuples(rankings.top_rated(totals, movies)) == [(1, 4.0, 50)]
    assert (
        rankings.with_genres(rankings.compute_eligible_means(totals), movies).count()
        == 2
    )


def test_duplicate_genre_is_ranked_twice_unless_deduplicated(spark):
    movies = make_movies_df(spark, [(1, "Velmor", "Heist|Heist|(no genres listed)|")])
    means = rankings.compute_eligible_means(make_totals_df(spark, [(1, 50, 200.0)]))
    enriched_df = rankings.with_genres(means, movies)
    duplicated_df, deduplicated_df = (
        rankings.top_per_genre(enriched_df, once=deduplicate)
        for deduplicate in (False, True)
    )
    assert_same_rows(
        duplicated_df.select("genre", "genre_rank"),
        [("Heist", 1), ("Heist", 2), ("", 1)],
    )
    assert_same_rows(
        deduplicated_df.select("genre", "genre_rank"), [("Heist", 1), ("", 1)]
    )
