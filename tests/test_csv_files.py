"""CSV source tests. All input files, including the malformed lines, are synthetic."""

import gzip
import math

import pytest

from reelmark.session import create_isolated_session
from reelmark.sources import schemas
from reelmark.sources.csv_files import MOVIES_CSV, RATINGS_CSV, read_lines
from reelmark.sources.tables import create_small_df
from tests.support import assert_same_rows, collect_tuples, write_lines


def test_malformed_field_becomes_null_without_affecting_other_fields(spark, tmp_path):
    expected_by_line = {
        "1,2,3.5,4": (1, 2, 3.5, 4),
        '"+1","-2"," 35e-1 ",9223372036854775807': (1, -2, 3.5, 2**63 - 1),
        "1,x,NaN,9223372036854775808": (1, None, math.nan, None),
        '1,2,"3,5",2020-01-01': (1, 2, None, None),
        "1,2": (1, 2, None, None),
        "1,2,3,4,5,6": (1, 2, 3.0, 4),
        "1;2;3.5;4": (None,) * 4,
        RATINGS_CSV.header: (None,) * 4,
    }
    path = write_lines(
        tmp_path / "ratings.csv", RATINGS_CSV.header, "", "  ", *expected_by_line
    )
    assert_same_rows(RATINGS_CSV.read(spark, path), expected_by_line.values())


def test_batch_and_stream_reads_skip_only_first_line_of_each_file(spark, tmp_path):
    write_lines(tmp_path / "in" / "a.csv", "", "1,2,3.0,4", "\t", "5,6,4.0,7")
    write_lines(tmp_path / "in" / "b.csv", *["8,8,1.0,8"] * 30)
    write_lines(tmp_path / "in" / "c.csv", "9,9,1.0,9")
    (tmp_path / "in" / "d.csv.gz").write_bytes(
        gzip.compress(b"header\r\n3,3,3.0,3\r\n")
    )
    expected = [
        (1, 2, 3.0, 4),
        (None,) * 4,
        (5, 6, 4.0, 7),
        (3, 3, 3.0, 3),
        *[(8, 8, 1.0, 8)] * 29,
    ]
    partition_conf = {
        "maxPartitionBytes": 100,
        "openCostInBytes": 0,
        "maxPartitionNum": 2,
    }
    session = create_isolated_session(
        spark, {f"spark.sql.files.{k}": v for k, v in partition_conf.items()}
    )
    assert_same_rows(RATINGS_CSV.read(session, str(tmp_path / "in")), expected)

    writer = RATINGS_CSV.read_stream(session, str(tmp_path / "in")).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/state"
    )
    writer.start(f"{tmp_path}/out").awaitTermination()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_restored_lines_are_unchanged(spark, tmp_path):
    lines = [RATINGS_CSV.header, "\t", "", ' "1",2 ']
    archive_df = create_small_df(
        spark, [("a", *line) for line in enumerate(lines, 1)], schemas.CSV_LINES
    )
    RATINGS_CSV.restore(archive_df.coalesce(1), str(tmp_path))
    assert [path.read_text().splitlines() for path in tmp_path.glob("part-*")] == [
        lines
    ]


def test_titles_preserve_special_characters(spark, tmp_path):
    expected_by_line = {
        '1,"Velmor, The (1987)",Heist|Dance': (1, "Velmor, The (1987)", "Heist|Dance"),
        '2,"Say ""yal"", twice",': (2, 'Say "yal", twice', None),
        '3,"Back\\",""': (3, "Back\\", None),
        "x, Féerie 🎬 ,Dance": (None, " Féerie 🎬 ", "Dance"),
    }
    path = write_lines(tmp_path / "movies.csv", MOVIES_CSV.header, *expected_by_line)
    assert collect_tuples(MOVIES_CSV.read(spark, path)) == list(
        expected_by_line.values()
    )


def test_swapped_columns_load_by_position_unless_header_is_checked(spark, tmp_path):
    path = write_lines(
        tmp_path / "ratings.csv", "movieId,userId,rating,timestamp", "1,2,3.0,4"
    )
    assert collect_tuples(RATINGS_CSV.read(spark, path), "user_id", "movie_id") == [
        (1, 2)
    ]
    with pytest.raises(Exception, match="header does not conform"):
        RATINGS_CSV.read(spark, path, check_header=True).collect()


def test_lines_are_numbered_across_file_splits_and_round_trip(spark, tmp_path):
    records = [f"{index},1,3.0,{index}" for index in range(300)]
    files = {
        "long.csv": [RATINGS_CSV.header, *records],
        "short.csv": ["other", "", "7,7,1.0,7"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / "in" / name, *lines)
    small_split_session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": 700}
    )

    archive_df = read_lines(small_split_session, str(tmp_path / "in"))
    actual = [
        (path.rsplit("/", 1)[1], *rest) for path, *rest in collect_tuples(archive_df)
    ]
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert_same_rows(actual, expected)

    RATINGS_CSV.restore(archive_df, str(tmp_path / "out"))
    source_rows = RATINGS_CSV.read(spark, str(tmp_path / "in")).collect()
    assert_same_rows(RATINGS_CSV.read(spark, str(tmp_path / "out")), source_rows)
