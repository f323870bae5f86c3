"""Tests for the command-line interface."""

import json

import pytest

from shelfspark.cli import COMMANDS, main


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_job_prints_metrics(spark, tiny, tmp_path, capsys):
    main(
        [
            "sample-negatives",
            f"--search-docs={tiny}/search_docs.parquet",
            f"--blocklist={tiny}/list_entries.parquet",
            f"--phrases={tiny}/screen_phrases.parquet",
            f"--output-dir={tmp_path}",
            '--quotas={"2025": 2}',
            "--seed=7",
        ]
    )
    assert json.loads(capsys.readouterr().out) == {"rows_per_year": {"2025": 2}}


def test_streaming_job_processes_available_data(spark, tiny, tmp_path):
    main(
        [
            "screen-arrivals",
            f"--feed={tiny}/search_docs.parquet",
            f"--screen={tiny}",
            f"--output-dir={tmp_path}",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "pool")).count() > 0


def test_query_prints_or_writes_results(spark, tiny, tmp_path, capsys):
    main(["query", "--name=class_balance", f"--data-dir={tiny}"])
    assert "positive_bestseller" in capsys.readouterr().out
    main(
        [
            "query",
            "--name=class_balance",
            f"--data-dir={tiny}",
            f"--output={tmp_path}/balance.json",
        ]
    )
    assert spark.read.json(f"{tmp_path}/balance.json").count() == 2


def test_invalid_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["describe-model", f"--model-dir={tmp_path}"])
    assert "no saved model" in capsys.readouterr().err
