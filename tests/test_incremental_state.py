"""Idempotency tests for persisted state: replayed batches take effect exactly once."""

from datetime import UTC, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from reelmark.plans.catalog_store import CatalogStore
from reelmark.plans.vote_ledger import VoteLedger
from reelmark.sources import batch_tables, files, schemas
from reelmark.sources.batch_tables import (
    BATCHES_PER_FOLD,
    BatchLog,
    CompactingLog,
    Snapshot,
)
from reelmark.sources.tables import create_small_df
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_movies_df,
    make_raw_df,
    collect_tuples,
)


def test_batch_log_keeps_one_copy_of_each_committed_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log [1]"), "id bigint")
    for batch_id in (2, 10, 10):
        log.write(batch_id, spark.range(batch_id, batch_id + 1))
    with pytest.raises(Exception, match="stopped"):
        log.write(
            11,
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "stopped").isNull()),
        )
    assert_same_rows(log.read(), [(2,), (10,)])


def test_compacting_log_reads_bounded_number_of_files(spark, tmp_path):
    n_segments, even_keys_df = 2, spark.range(1)
    log = CompactingLog(
        spark, str(tmp_path / "log [1]"), "id bigint", F.col("id") % n_segments
    )
    for batch_id in (*range(26), 25):
        log.fold(before=batch_id)
        assert (
            len(log.read(before=batch_id).inputFiles()) < n_segments + BATCHES_PER_FOLD
        )
        log.write(batch_id, spark.range(batch_id, batch_id + 2, numPartitions=1))
    assert_same_rows(
        log.read(before=25), [(row_id,) for row_id in (*range(25), 24, 25)]
    )
    assert_same_rows(
        log.read(24, near=even_keys_df), [(row_id,) for row_id in range(0, 25, 2)]
    )
    assert len(list((tmp_path / "log [1]" / "recent").iterdir())) == BATCHES_PER_FOLD


@patch.object(batch_tables, "BATCHES_PER_FOLD", 1)
def test_interrupted_compaction_does_not_lose_data(spark, tmp_path):
    log = CompactingLog(spark, str(tmp_path), "id bigint", F.col("id"))
    for batch_id in range(2):
        log.fold(before=batch_id)
        log.write(batch_id, spark.range(batch_id, batch_id + 1))
    with patch.object(files, "write_note", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        log.fold(before=2)
    assert_same_rows(log.read(), [(0,), (1,)])


def test_snapshot_updates_are_atomic_and_idempotent(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path), "id bigint")

    def append_version(version):
        snapshot.update(lambda df: df.union(spark.range(version, version + 1)), version)

    append_version(0)
    append_version(1)
    with patch.object(files, "write_note", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        append_version(2)
    assert_same_rows(snapshot.read(), [(0,), (1,)])
    for version in (2, 2, 1):
        append_version(version)
    assert_same_rows(snapshot.read(), [(0,), (1,), (2,)])


@patch.object(batch_tables, "BATCHES_PER_FOLD", 2)
def test_ledger_upserts_and_retracts_votes(any_scale, tmp_path):
    ledger = VoteLedger(any_scale, str(tmp_path))
    first_df = make_raw_df(
        any_scale, [(1, 1, 2.0, 10), (2, 1, 3.0, 10), (1, 2, 4.0, 10)]
    )
    second_df = make_raw_df(
        any_scale, [(1, 1, 5.0, 20), (2, 1, 1.0, 5), (1, 2, 9.0, 20)]
    )
    ledger.apply(first_df, 0)
    with patch.object(Snapshot, "update", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        ledger.apply(second_df, 1)
    for batch_df, batch_id in ((second_df, 1), (second_df, 1), (first_df, 2)):
        ledger.apply(batch_df, batch_id)
        assert collect_tuples(ledger.totals()) == [(1, 2, 8.0)]


def test_ledger_does_not_silently_skip_unapplied_batches(spark, tmp_path):
    ledger = VoteLedger(spark, str(tmp_path))

    def apply_batch(batch_id):
        ledger.apply(make_raw_df(spark, [(batch_id, 1, 2.0, 10)]), batch_id)

    with patch.object(Snapshot, "update", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        apply_batch(1)
    apply_batch(3)
    apply_batch(1)
    with pytest.raises(ValueError, match="batch 2 is new"):
        apply_batch(2)
    assert collect_tuples(ledger.totals()) == [(1, 2, 4.0)]


def test_catalog_merge_handles_out_of_order_and_replayed_changes(spark, tmp_path):
    def make_change(change_id, movie_id, title, day):
        return (
            change_id,
            movie_id,
            title,
            "",
            title is None,
            datetime(2025, 1, day, tzinfo=UTC),
        )

    newer = [
        make_change(1, 1, None, 9),
        make_change(2, 2, "Back again", 9),
        make_change(9, 4, "Later id", 9),
    ]
    older = [
        make_change(3, 1, "Renamed", 1),
        make_change(4, 2, None, 1),
        make_change(5, 4, "Earlier id", 9),
    ]
    store = CatalogStore(spark, str(tmp_path))
    store.load(
        make_movies_df(spark, [(movie_id, "Listed", "") for movie_id in (1, 2, 3)])
    )
    for changes in (newer, older, older):
        store.merge(create_small_df(spark, changes, schemas.MOVIE_CHANGES))
    titles = dict(collect_tuples(store.read(), "movie_id", "title"))
    assert titles == {2: "Back again", 3: "Listed", 4: "Later id"}
