"""End-to-end tests of the batch pipeline on synthetic CSV files."""

import logging

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmark import Rules
from reelmark.plans.gold import OrphanRatingsError
from reelmark.plans.medallion import MedallionPipeline, run_from_csv
from reelmark.sources.csv_files import MOVIES_CSV, RATINGS_CSV
from reelmark.sources.sorted_table import write_sorted
from reelmark.sources.year_table import YearTable
from tests.support import (
    list_data_files,
    epoch,
    make_movies_df,
    make_raw_df,
    collect_tuples,
    write_lines,
)

RULES = Rules(min_votes=2, top_n=1)
IN_2000 = epoch(2000, 1, 1)
IN_2001 = epoch(2001, 1, 1)


@pytest.fixture
def paths(tmp_path):
    ratings = [
        f"1,10,5.0,{IN_2000}",
        f"2,10,1.0,{IN_2000}",
        f"2,10,4.0,{IN_2001}",
        f"1,20,3.0,{IN_2001}",
        "2,20,3.5,",
        f"3,20,7.0,{IN_2001}",
        f"1,99,2.0,{IN_2001}",
        f"x,10,2.0,{IN_2001}",
    ]
    movies = ['10,"Velmor, The (1987)",Heist', "20,Yal (2001),Heist|Dance"]
    return (
        write_lines(tmp_path / "ratings.csv", RATINGS_CSV.header, *ratings),
        write_lines(tmp_path / "movies.csv", MOVIES_CSV.header, *movies),
        str(tmp_path / "silver"),
        str(tmp_path / "gold"),
    )


def test_run_reports_stage_counts_and_publishes_sorted_files(
    spark, paths, tmp_path, caplog
):
    original_conf = spark.conf.getAll
    with caplog.at_level(logging.INFO, "reelmark"):
        result = run_from_csv(spark, *paths, RULES)

    assert result.load.rows_left == {
        "raw": 8,
        "complete": 7,
        "deduplicated": 6,
        "in_range": 5,
    }
    assert list(result.load.rows_dropped.values()) == [0, 1, 1, 1]
    assert result.load.rows_per_year == {2000: 1, 2001: 3, None: 1}
    assert result.gold.n_orphans == 1 and collect_tuples(result.gold.orphan_movies) == [
        (99, 1)
    ]
    assert (
        "stage in_range: 5 rows left, 1 dropped" in caplog.text
        and "[99]" in caplog.text
    )

    assert collect_tuples(result.gold.top_rated) == [(10, 4.5, 2), (20, 3.25, 2)]
    assert collect_tuples(result.gold.with_genres, "title") == [
        ("Velmor, The (1987)",),
        ("Yal (2001)",),
    ]
    assert collect_tuples(result.gold.top_per_genre, "genre", "movie_id") == [
        ("Dance", 20),
        ("Heist", 10),
    ]
    folders = [name.split("/")[0] for name in list_data_files(tmp_path / "gold")]
    assert folders == ["top_per_genre", "top_rated", "with_genres"]
    assert spark.conf.getAll == original_conf


def test_strict_run_with_orphans_fails_before_publishing(spark, paths, tmp_path):
    with pytest.raises(OrphanRatingsError):
        run_from_csv(spark, *paths, RULES, strict=True)
    assert list_data_files(tmp_path / "gold") == []


def test_load_is_skipped_only_if_completed_for_same_run_id(spark, tmp_path):
    silver = YearTable(spark, str(tmp_path / "silver"))
    movies = make_movies_df(spark, [(10, "Velmor", "Heist"), (20, "Yal", "Heist")])
    old_df = make_raw_df(spark, [(1, 10, 5.0, IN_2000), (2, 10, 5.0, IN_2000)])
    new_df = make_raw_df(spark, [(1, 20, 3.0, IN_2001), (2, 20, 3.0, IN_2001)])
    failing_df = new_df.repartition(2).withColumn(
        "ts", F.raise_error("stopped").cast("long")
    )

    def run_pipeline(run_id, raw_df):
        return MedallionPipeline(silver, str(tmp_path / "gold"), RULES, run_id).run(
            raw_df, movies
        )

    run_pipeline("monday", old_df)
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("tuesday", failing_df)
    assert run_pipeline("tuesday", new_df).load.rows_per_year == {2001: 2}
    rerun = run_pipeline("tuesday", failing_df)
    assert rerun.load is None and collect_tuples(rerun.gold.top_rated) == [(20, 3.0, 2)]


@pytest.mark.parametrize(("n_rows", "n_files"), [(2_100_000, []), (1_000, [4])])
def test_write_sorted_writes_one_file_unless_more_are_requested(
    spark, tmp_path, n_rows, n_files
):
    write_sorted(spark.range(n_rows), str(tmp_path), [F.desc("id")], *n_files)
    ids_per_file = [
        pq.read_table(tmp_path / name)["id"].to_numpy()
        for name in list_data_files(tmp_path)
    ]
    assert [len(ids_per_file)] == (n_files or [1])
    assert np.array_equal(np.concatenate(ids_per_file), np.arange(n_rows)[::-1])
