"""CLI command tests using synthetic CSV files."""

import itertools
from datetime import date
from unittest.mock import patch

import pytest
from pytest import approx

from reelmark import cli
from reelmark.sources.csv_files import MOVIES_CSV, RATINGS_CSV
from reelmark.streaming.scoring import ModelScoring
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    epoch,
    make_raw_df,
    collect_tuples,
    write_lines,
)

IN_2000 = epoch(2000, 1, 1)
IN_2001 = epoch(2001, 1, 1)


@pytest.fixture
def call(spark, tmp_path, monkeypatch):
    """Provide a function that runs a CLI command and returns its sorted output rows.

    Each directory name is passed to the command as ``--<name>=<tmp_path>/<name>``.
    """
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    write_lines(
        tmp_path / "movies/all.csv", MOVIES_CSV.header, "1,Velmor,Heist", "2,Yal,Heist"
    )
    initial_lines = [f"1,1,4.0,{IN_2000}", f"2,1,5.0,{IN_2000}", "3,1,?,0"]
    write_lines(tmp_path / "ratings/first.csv", RATINGS_CSV.header, *initial_lines)
    output_paths = (str(tmp_path / f"output-{index}") for index in itertools.count())

    def run_command(command, *dir_names):
        output_path = next(output_paths)
        path_args = [f"--{dir_name}={tmp_path / dir_name}" for dir_name in dir_names]
        cli.main([*command.split(), *path_args, f"--output={output_path}"])
        return sorted(collect_tuples(spark.read.parquet(output_path)))

    return run_command


def write_ratings_csv(tmp_path, filename, *lines):
    write_lines(tmp_path / "ratings" / filename, RATINGS_CSV.header, *lines)


def test_table_lifecycle_end_to_end(call, tmp_path):
    chart = call("run --min-votes 2", "ratings", "movies", "silver", "gold")
    assert chart == [("Heist", 1, 1, "Velmor", 4.5, 2)]
    write_ratings_csv(tmp_path, "second.csv", f"1,2,5.0,{IN_2001}")
    assert call("merge", "ratings", "silver") == [(2000, 2), (2001, 1)]
    write_ratings_csv(tmp_path, "third.csv", f"2,1,1.0,{IN_2001}")
    assert call("watch", "ratings", "silver", "state") == [(2000, 1), (2001, 2)]
    write_ratings_csv(tmp_path, "late.csv", f"4,1,1.0,{IN_2000}")
    assert call("reconcile", "ratings", "silver") == [
        (2000, 1, 2, True),
        (2001, 2, 2, False),
    ]
    assert call("backfill --year 2000", "ratings", "silver") == [(2000, 2), (2001, 2)]
    assert [row[-1] for row in call("compact", "silver")] == [1, 1]
    chart = call("publish --min-votes 1 --top-n 1 --strict", "silver", "movies", "gold")
    assert chart == [("Heist", 1, 2, "Yal", 5.0, 1)]
    assert {
        row[1:3] for row in call("compare-joins --min-votes 1", "silver", "movies")
    } == {(2, 4)}
    assert {row[2:4] for row in call("compare-shuffles", "silver")} == {(2, 4)}


def test_saved_model_recommends_movies_and_scores_feed(spark, call, tmp_path):
    write_ratings_csv(
        tmp_path, "avid.csv", *(f"7,{movie},3.0,{IN_2000}" for movie in range(2, 7))
    )
    call("merge", "ratings", "silver")
    assert len(call("train", "silver", "model")) == 6
    [recommendation] = call("recommend --min-votes 1", "model", "silver", "movies")
    assert recommendation[:3] == (7, 1, 1)

    make_raw_df(spark, [(7, 1, 5.0, 0), (8, 1, 1.0, None)]).write.parquet(
        str(tmp_path / "feed")
    )
    known_row, cold_start_row = call("stream --job scoring", "feed", "state", "model")
    mean = 24 / 7
    assert known_row[4:] == (True, approx(recommendation[3])) and cold_start_row[
        4:
    ] == (False, approx(mean))
    daily_error_df = ModelScoring(
        spark, str(tmp_path / "state"), str(tmp_path / "model")
    ).daily_error()
    expected = [
        (date(1970, 1, 1), 1, 1, 5 - known_row[5], 5 - mean),
        (None, 1, 0, mean - 1, mean - 1),
    ]
    assert_same_rows(daily_error_df, expected)


def test_audit_quarantine_and_refresh_commands(call, tmp_path):
    [report] = call(f"audit --kind ratings --files {tmp_path / 'ratings'}")
    assert report[2:] == (True, 0, 3, 1)
    assert call("quarantine", "ratings") == [(3, 1, None, 0, "incomplete")]
    top_rated = call(
        "refresh --batch-id 0 --min-votes 1", "ratings", "movies", "state", "gold"
    )
    assert top_rated == [(1, 4.5, 2)]


def test_empty_silver_table_is_not_published(call, tmp_path):
    (tmp_path / "silver").mkdir()
    with pytest.raises(SystemExit):
        call("publish", "silver", "movies", "gold")
    assert not (tmp_path / "gold").exists()


def test_conf_options_are_passed_to_session():
    with patch.object(
        cli, "build_session", side_effect=SimulatedCrash
    ) as mock_build, pytest.raises(SimulatedCrash):
        cli.main(
            [
                "compact",
                "--silver",
                "x",
                "--conf",
                "spark.a=1",
                "--conf",
                "spark.b=-Dc=2",
            ]
        )
    mock_build.assert_called_once_with(
        "reelmark compact", {"spark.a": "1", "spark.b": "-Dc=2"}
    )


def test_query_prints_to_stdout_without_output_path(call, awkward_dir, capsys):
    cli.main(["query", "--name", "cleaning_report", "--data", awkward_dir])
    assert "deduplicated" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "",
        "compact",
        "quarantine --ratings x --min-rating 9",
        "stream --job genre-chart --feed x --state y",
    ],
)
def test_invalid_arguments_exit_with_error_message(call, line, capsys):
    with pytest.raises(SystemExit):
        cli.main(line.split())
    assert "error:" in capsys.readouterr().err
