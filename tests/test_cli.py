"""Tests for the command-line interface."""

from datetime import date

import pytest

from matchframe import cli
from matchframe.catalog import JOBS


def test_options_match_job_parameters():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        [
            "player_stat_model",
            "--data-dir",
            "in",
            "--features",
            "fga",
            "fta",
            "--target",
            "reb",
        ]
    )
    assert (args.features, args.target, args.output_dir) == (
        ["fga", "fta"],
        "reb",
        None,
    )
    assert parse_args(
        ["game_features", "--data-dir", "in", "--start", "2021-10-01"]
    ).start == date(2021, 10, 1)
    assert (
        parse_args(
            ["participant_history", "--data-dir", "in", "--game-id", "7"]
        ).game_id
        == 7
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_writes_result_and_job_tables_to_output_dir(spark, tiny_dir, tmp_path):
    cli.main(["validate_games", "--data-dir", tiny_dir, "--output-dir", str(tmp_path)])
    assert {path.name for path in tmp_path.iterdir()} == {"result", "checked"}
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "row_no",
        "id",
        "reasons",
    ]


def test_prints_result_without_output_dir(spark, tiny_dir, capsys):
    cli.main(["feature_moments", "--data-dir", tiny_dir])
    assert "turnover" in capsys.readouterr().out
