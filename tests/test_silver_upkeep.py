"""Tests for silver table merges, backfills and compaction, including crash recovery."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from reelmark.plans import compaction, silver
from reelmark.session import create_isolated_session
from reelmark.sources import files
from reelmark.sources.schemas import RATING_COLUMNS
from reelmark.sources.year_table import YearTable
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    compute_expected_clean_rows,
    list_data_files,
    epoch,
    make_raw_df,
    make_silver_df,
)

IN_2018, IN_2019, IN_2020, IN_2021 = (epoch(year, 6, 1) for year in range(2018, 2022))

HISTORY = [
    (1, 1, 3.0, IN_2018),
    (2, 1, 3.0, IN_2019),
    (3, 1, 3.0, IN_2020),
    (4, 1, 9.0, IN_2020),
    (5, 1, 3.0, None),
    (6, 1, 3.0, IN_2020),
]
BATCH = [
    (1, 1, 5.0, IN_2018 - 1),
    (2, 1, 4.0, IN_2021),
    (3, 1, 0.0, IN_2021),
    (4, 1, 4.0, IN_2019),
    (5, 1, 1.0, IN_2021),
    (None, 1, 1.0, IN_2018),
]


@pytest.fixture
def table(spark, tmp_path):
    table = YearTable(spark, str(tmp_path / "silver"))
    silver.load_silver(make_raw_df(spark, HISTORY), table)
    return table


def merge(table, rows):
    return silver.merge_into_silver(make_raw_df(table.spark, rows), table)


def assert_table_rows(table, expected):
    assert_same_rows(table.read().select(RATING_COLUMNS), expected)


def files_of(table, year):
    return [
        name
        for name in list_data_files(table.path)
        if name.startswith(f"rating_year={year}/")
    ]


def test_merge_matches_full_rebuild_and_rewrites_only_affected_partitions(table):
    unaffected_files = files_of(table, 2018)
    assert merge(table, BATCH) == {2019, 2020, 2021, None}
    assert_table_rows(table, compute_expected_clean_rows(HISTORY + BATCH))
    assert files_of(table, 2018) == unaffected_files

    merged_files = list_data_files(table.path)
    assert merge(table, BATCH + HISTORY) == set()
    assert list_data_files(table.path) == merged_files


def test_merge_rewrites_only_files_with_updated_keys_in_a_single_write(spark, table):
    merge(table, [(7, 1, 3.0, IN_2020)])
    files_before = set(files_of(table, 2020))
    with patch.object(
        YearTable, "_write", autospec=True, side_effect=YearTable._write
    ) as write_spy:
        merge(table, [(7, 1, 4.0, IN_2021)])
    [(staging_table, _)] = [call.args for call in write_spy.call_args_list]
    assert (
        staging_table.path.startswith(table.path)
        and list_data_files(staging_table.path) == []
    )
    assert (
        len(files_before) == 2 and len(files_before - set(files_of(table, 2020))) == 1
    )
    assert_table_rows(
        table, compute_expected_clean_rows([*HISTORY, (7, 1, 4.0, IN_2021)])
    )


@pytest.mark.parametrize(
    "n_moved", [0, 2, -1], ids=["before", "among the old", "among the new"]
)
def test_next_merge_recovers_from_crash_during_file_moves(table, n_moved):
    original_move = files.move_within

    def move_partially_and_crash(spark, folder, moves):
        original_move(spark, folder, dict(list(moves.items())[:n_moved]))
        if moves:
            raise SimulatedCrash

    with patch.object(files, "move_within", move_partially_and_crash), pytest.raises(
        SimulatedCrash
    ):
        merge(table, BATCH)
    merge(table, BATCH)
    merge(table, HISTORY)
    assert_table_rows(table, compute_expected_clean_rows(HISTORY + BATCH))


def test_merge_ignores_truncated_pending_manifest(spark, table):
    files.write_note(spark, table.state_path("pending"), '{"rating_year=2018/pa')
    merge(table, BATCH)
    assert_table_rows(table, compute_expected_clean_rows(HISTORY + BATCH))


def test_load_reads_input_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = make_raw_df(spark, HISTORY)
    table = YearTable(spark, str(tmp_path))
    silver.load_silver(raw_df.mapInArrow(count_rows, raw_df.schema), table)
    assert rows_read.value == len(HISTORY)
    assert_same_rows(table.read_withheld().drop("file"), [(4, 1, 9.0, IN_2020)])


def test_backfill_corrects_withheld_rows_only_for_target_year(spark, tmp_path):
    table = YearTable(spark, str(tmp_path / "silver [1]"))
    silver.load_silver(
        make_raw_df(spark, [(1, 1, 45.0, IN_2020), (2, 1, 9.0, IN_2019)]), table
    )
    silver.backfill_year(make_raw_df(spark, [(1, 1, 4.5, IN_2020)]), table, 2020)
    merge(table, [(1, 1, 2.0, IN_2020 + 5), (2, 1, 3.0, IN_2018)])
    assert_table_rows(table, [(1, 1, 2.0, IN_2020 + 5)])


def test_backfill_overwrites_only_target_year_even_with_empty_result(spark, table):
    raw_df = make_raw_df(spark, HISTORY + BATCH)
    unaffected_files = {year: files_of(table, year) for year in (2018, 2020)}
    for year in (2019, 2021, 2021):
        silver.backfill_year(raw_df, table, year)
    retained_rows = [
        row for row in compute_expected_clean_rows(HISTORY) if row[3] != IN_2019
    ]
    assert_table_rows(
        table, [*retained_rows, (2, 1, 4.0, IN_2021), (5, 1, 1.0, IN_2021)]
    )
    assert {
        year: files_of(table, year) for year in unaffected_files
    } == unaffected_files


class TestCompaction:
    ROWS = [
        *((user, 1, 2.5, IN_2020) for user in range(250)),
        *((user, 2, 1.0, None) for user in range(40)),
        (1, 3, 4.0, IN_2018),
    ]

    @pytest.fixture
    def fragmented(self, spark, tmp_path):
        table = YearTable(spark, str(tmp_path))
        table.overwrite(make_silver_df(spark, self.ROWS).repartition(6, "user_id"))
        return table

    def test_compacts_each_partition_to_target_file_count(self, fragmented):
        already_compact = files_of(fragmented, 2018)
        report = compaction.compact(fragmented, rows_per_file=100)
        expected = [
            (2018, 1, 4.0, 1, 1),
            (2020, 250, 625.0, 6, 3),
            (None, 40, 40.0, 6, 1),
        ]
        assert_same_rows(report, expected)
        assert len(list_data_files(fragmented.path)) == 5
        assert files_of(fragmented, 2018) == already_compact
        assert_table_rows(fragmented, self.ROWS)

    def test_keeps_multi_row_group_files_whole_and_is_idempotent(self, spark, tmp_path):
        small_split_conf = {
            "parquet.block.size": 2_000,
            "spark.sql.files.maxPartitionBytes": 4_000,
        }
        table = YearTable(
            create_isolated_session(spark, small_split_conf), str(tmp_path)
        )
        rows = [(user * 2**40, user, 2.5, IN_2020 + user) for user in range(1_500)]
        table.overwrite(make_silver_df(spark, rows).repartition(3))
        assert_same_rows(
            compaction.compact(table, 1_000), [(2020, 1_500, 3_750.0, 3, 2)]
        )
        compacted_files = list_data_files(table.path)
        assert (
            len(compacted_files) == 2
            and pq.ParquetFile(tmp_path / compacted_files[0]).num_row_groups > 2
        )
        compaction.compact(table, 1_000)
        assert list_data_files(table.path) == compacted_files

    def test_rewrite_that_loses_rows_is_not_committed(self, fragmented):
        def drop_one_user(df, _):
            return df.filter("user_id <> 7")

        files_before = list_data_files(fragmented.path)
        with patch.object(compaction, "_deal_into_files", drop_one_user), pytest.raises(
            RuntimeError
        ):
            compaction.compact(fragmented)
        assert list_data_files(fragmented.path) == files_before
