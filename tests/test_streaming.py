"""Batch-by-batch tests of streaming jobs with late-arriving data."""

from datetime import UTC, date, datetime

from reelmark.sources import schemas
from reelmark.sources.tables import create_small_df
from reelmark.streaming.activity import RatingSessions
from reelmark.streaming.charts import TrendingChart
from reelmark.streaming.ingest import OrphanRatingBuffer
from reelmark.streaming.replay import ParquetReplaySource, split_by_range
from tests.support import (
    assert_same_rows,
    epoch,
    make_movies_df,
    make_raw_df,
    collect_tuples,
)


def deliver(job, *batches):
    """Append one batch to each of the job's sources, run the job and return its result."""
    sources = {
        f"{job.folder}/in-{index}": ParquetReplaySource(batch_df)
        for index, batch_df in enumerate(batches)
    }
    for folder, source in sources.items():
        source.deliver(source.rows.coalesce(1), folder)
    job.run(*(source.open(job.spark, folder) for folder, source in sources.items()))
    return job.result()


def test_late_rating_merges_two_sessions(spark, tmp_path):
    job = RatingSessions(spark, str(tmp_path))
    initial_ratings = make_raw_df(
        spark, [(1, 1, 1.0, -1_800), (1, 2, 2.0, 1_800), (1, 3, 5.0, 3_601)]
    )
    assert deliver(job, initial_ratings).count() == 3
    merged_sessions = deliver(
        job, make_raw_df(spark, [(1, 4, 3.0, 0), (1, 1, 1.0, -1_800)])
    )
    assert_same_rows(
        merged_sessions, [(1, -1_800, 1_800, 3, 2.0), (1, 3_601, 3_601, 1, 5.0)]
    )


def test_user_is_counted_once_per_window_despite_late_ratings(spark, tmp_path):
    def make_ratings_on_days(*days):
        return make_raw_df(spark, [(1, 1, 3.0, epoch(2024, 3, day)) for day in days])

    job = TrendingChart(spark, str(tmp_path), window_days=3, min_raters=1)
    deliver(job, make_ratings_on_days(10, 16))
    chart = deliver(job, make_ratings_on_days(9, 10, 11, 15))
    window_starts = [*range(7, 12), *range(13, 17)]
    assert_same_rows(
        chart, [(date(2024, 3, start), 1, 1, 1) for start in window_starts]
    )


def test_orphan_ratings_are_matched_to_movies_regardless_of_arrival_order(
    spark, tmp_path
):
    def make_changes_df(*changes):
        changed_at = datetime(2025, 1, 1, tzinfo=UTC)
        rows = [
            (movie, movie, "Yal", "Heist", is_deleted, changed_at)
            for movie, is_deleted in changes
        ]
        return create_small_df(spark, rows, schemas.MOVIE_CHANGES)

    def run_and_get_statuses(movie_ids, changes_df):
        ratings = make_raw_df(
            spark, [(1, movie_id, 3.0, None) for movie_id in movie_ids]
        )
        return sorted(
            collect_tuples(deliver(job, ratings, changes_df), "movie_id", "status")
        )

    job = OrphanRatingBuffer(
        spark, str(tmp_path), make_movies_df(spark, [(1, "Velmor", "Heist")])
    )
    assert run_and_get_statuses([1, 2, 4], make_changes_df((3, False), (4, True))) == [
        (2, "waiting"),
        (4, "waiting"),
    ]
    updated_statuses = run_and_get_statuses(
        [2, 3], make_changes_df((2, False), (3, True))
    )
    assert updated_statuses == [(2, "released"), (3, "released"), (4, "waiting")]


def test_split_by_range_preserves_all_rows(spark):
    rows = [(1, 1, 3.0, ts) for ts in (None, *[5] * 6, *range(12))]
    batches = [
        collect_tuples(batch_df)
        for batch_df in split_by_range(make_raw_df(spark, rows), "ts", 3)
    ]
    assert_same_rows(sum(batches, []), rows)
    assert batches[0] and batches[-1]
