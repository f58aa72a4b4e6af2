from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from reelmark.plans.gold import publish_gold
from reelmark.plans.purge import find_dormant_users, purge_users
from reelmark.plans.silver import load_silver, merge_into_silver
from reelmark.rules import Rules
from reelmark.sources.year_table import YearTable
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    epoch,
    make_movies_df,
    make_raw_df,
    collect_tuples,
)

RULES = Rules(min_votes=1)
OLD, NEW = epoch(2005, 1, 1), epoch(2010, 1, 1)
HISTORY = [
    (1, 7, 1.0, OLD),
    (1, 8, 2.0, None),
    (1, 9, 45.0, OLD),
    (2, 7, 4.0, NEW),
    (2, 8, 9.0, NEW),
]


@pytest.fixture
def purge(spark, tmp_path):
    """Return a callable that purges user 1, who also has a withheld rating and one in a superseded file."""
    silver = YearTable(spark, f"{tmp_path}/silver")
    gold_path = f"{tmp_path}/gold"
    movies = make_movies_df(spark, [(7, "Seven", "Sea"), (8, "Eight", "Sea")])
    load_silver(make_raw_df(spark, HISTORY), silver)
    merge_into_silver(make_raw_df(spark, [(1, 7, 2.0, OLD + 1)]), silver)
    publish_gold(silver.read(), movies, gold_path, RULES)
    return lambda: purge_users(
        spark.range(1, 2).toDF("user_id"), silver, movies, gold_path, RULES
    )


def read_stored_user_ids(folder):
    tables = [
        pq.ParquetFile(path).read().to_pydict() for path in folder.rglob("*.parquet")
    ]
    return {user for table in tables for user in table.get("user_id", ())}


def test_only_users_with_confirmed_inactivity_are_dormant(spark):
    extra_rows = [
        (3, 7, 3.0, 0),
        (4, 7, 3.0, None),
        (5, 7, 3.0, OLD),
        (None, 7, 3.0, OLD),
    ]
    feed = make_raw_df(spark, [(5, None, None, None), (None, 7, 3.0, NEW)])
    history = make_raw_df(spark, HISTORY + extra_rows)
    dormant_users = find_dormant_users(history, feed, datetime(2010, 1, 1, tzinfo=UTC))
    assert collect_tuples(dormant_users) == [(1,)]


def test_purge_removes_user_ratings_from_all_files(purge, tmp_path):
    expected = [
        ("silver", None, None, 1, 0, None),
        ("silver", 2005, None, 1, 0, None),
        ("silver", 2010, None, 1, 1, 4.0),
        ("gold", None, 7, 2, 1, 4.0),
        ("gold", None, 8, 1, 0, None),
    ]
    assert_same_rows(collect_tuples(purge()), expected)
    assert (
        read_stored_user_ids(tmp_path)
        == read_stored_user_ids(tmp_path / "silver/_state/withheld")
        == {2}
    )


def test_purge_recovers_without_data_loss_after_crash_leaves_silver_empty(
    purge, tmp_path, monkeypatch
):
    original_overwrite = YearTable.overwrite

    def truncate_and_crash(table, df):
        original_overwrite(table, df.limit(0))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(YearTable, "overwrite", truncate_and_crash)
        purge()
    remaining = collect_tuples(
        purge().filter("votes_after > 0"), "layer", "votes_after", "avg_after"
    )
    assert_same_rows(remaining, [("silver", 1, 4.0), ("gold", 1, 4.0)])
    assert read_stored_user_ids(tmp_path) == {2}
