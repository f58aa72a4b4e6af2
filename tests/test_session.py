"""Tests that the caller's Spark config, caches and scratch folders are left unchanged."""

from types import SimpleNamespace

import pytest

from reelmark.plans import tuning
from reelmark.session import cached, create_isolated_session, run_concurrently
from reelmark.sources import files
from reelmark.sources.scratch import (
    materialize_and_release,
    materialize_bucketed,
    new_folder,
    scratch_scope,
    get_shared_folder,
)
from reelmark.sources.year_table import YearTable
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    get_final_plan,
    make_movies_df,
    make_silver_df,
)

RATINGS = [(user, 1, 4.0, 0) for user in range(50)]


def test_isolated_session_inherits_config_without_leaking_overrides(at_scale):
    session = create_isolated_session(at_scale, {"spark.sql.shuffle.partitions": 3})
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert at_scale.conf.get("spark.sql.shuffle.partitions") == "5"


def test_compare_shuffles_leaves_config_unchanged(spark, tmp_path):
    table = YearTable(spark, str(tmp_path))
    table.overwrite(make_silver_df(spark, RATINGS))
    original_conf = spark.conf.getAll
    [row] = tuning.compare_shuffles(
        table, [tuning.ShuffleSetting(3, adaptive=False)]
    ).collect()
    assert row.actual_partitions == 3 and spark.conf.getAll == original_conf


def test_compare_joins_rejects_oversized_broadcast_and_uses_requested_strategy(
    at_scale,
):
    ratings = make_silver_df(at_scale, RATINGS)
    movies = make_movies_df(at_scale, [(1, "Yal", "Heist")])
    with pytest.raises(ValueError, match="too large to broadcast"):
        tuning.compare_joins(ratings, movies, max_broadcast_bytes=1)
    [shuffle_result] = tuning.compare_joins(
        ratings, movies, ["shuffle"], max_broadcast_bytes=1
    ).collect()
    [broadcast_result] = tuning.compare_joins(ratings, movies, ["broadcast"]).collect()
    assert "SortMergeJoin" in shuffle_result.plan_summary
    assert "BroadcastHashJoin" in broadcast_result.plan_summary
    assert (broadcast_result.n_movies, broadcast_result.n_votes) == (1, 50)


def test_dataframe_is_unpersisted_only_by_the_context_that_cached_it(spark):
    df = spark.range(3)
    with pytest.raises(SimulatedCrash), cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
        raise SimulatedCrash
    assert not df.storageLevel.useMemory


def test_scratch_scope_removes_only_its_own_folders_and_only_on_success(spark):
    def create_nonempty_folder():
        path = new_folder(spark, "test")
        files.write_note(spark, f"{path}/note")
        return path

    unscoped_path = create_nonempty_folder()
    with scratch_scope(spark):
        scoped_paths = [
            create_nonempty_folder(),
            *run_concurrently(spark, create_nonempty_folder, create_nonempty_folder),
        ]
    with pytest.raises(SimulatedCrash), scratch_scope(spark):
        failed_scope_path = create_nonempty_folder()
        raise SimulatedCrash
    assert all(path.startswith(get_shared_folder(spark)) for path in scoped_paths)
    assert not any(files.exists(spark, path) for path in scoped_paths)
    assert files.exists(spark, unscoped_path) and files.exists(spark, failed_scope_path)


def test_shared_folder_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_reuses_one_temp_folder_without_setting_checkpoint_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert get_shared_folder(session) == get_shared_folder(session)


def test_materialization_does_not_leak_config_views_or_tables(at_scale):
    original_conf = at_scale.conf.getAll
    counts = at_scale.range(20).groupBy("id").count()
    materialized_df = materialize_and_release(counts, "test")
    bucketed_df = materialize_bucketed(counts, "test", "id")
    assert_same_rows(bucketed_df, materialized_df.collect())
    assert (
        get_final_plan(bucketed_df.join(materialized_df, "id")).count("Exchange") == 1
    )
    assert at_scale.conf.getAll == original_conf and at_scale.catalog.listTables() == []
    assert at_scale.catalog.listTables("global_temp") == []
