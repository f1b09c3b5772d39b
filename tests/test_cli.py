import json

import pytest

from cliptally import cli
from cliptally.registry import JOBS
from cliptally.streaming.runner import TriggerConfig


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda _: spark)


def parse_job_arguments(*args):
    return cli._build_job_arguments(
        cli._build_parser().parse_args([*args, "--sources", "raw"])
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_writes_output_and_rejects_existing_directory(spark, messy_dir, tmp_path):
    command = [
        "instagram_permalinks",
        "--sources",
        messy_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    assert cli.main(command) == 0
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        cli.main(command)


def test_stale_sources_return_nonzero_exit_code(messy_dir, capsys):
    assert (
        cli.main(
            ["source_freshness", "--sources", messy_dir, "--as-of", "2025-02-27T12:00"]
        )
        == 0
    )
    assert (
        cli.main(["source_freshness", "--sources", messy_dir, "--as-of", "2025-06-01"])
        == 1
    )
    assert "error" in capsys.readouterr().out


def test_stream_and_database_options_are_passed_to_job(tmp_path):
    assert parse_job_arguments("stream_comment_feed", "--every", "5 minutes")[
        "pace"
    ] == TriggerConfig(interval="5 minutes")
    # The JDBC URL and password are dummy test values.
    settings = {
        "url": "jdbc:postgresql://db.example/app",
        "schema": "main",
        "options": {"password": "made-up"},
    }
    (tmp_path / "database.json").write_text(json.dumps(settings))
    database = parse_job_arguments(
        "extract_sources", "--database", str(tmp_path / "database.json")
    )["database"]
    assert database.options == settings["options"] and "made-up" not in repr(database)


def test_error_message_identifies_missing_mart(messy_dir, tmp_path, capsys):
    assert (
        cli.main(["view_spikes", "--sources", messy_dir, "--warehouse", str(tmp_path)])
        == 1
    )
    assert f"No complete table at {tmp_path / 'daily_gains'}" in capsys.readouterr().err
