"""Check that each job with a SQL definition returns the same result as that SQL."""

import pytest

from cliptally import cli
from cliptally.definitions import list_statement_names, get_job_sql
from cliptally.llm import jobs
from cliptally.registry import discover_jobs
from tests.comparison import assert_matches_sql

JOBS = discover_jobs(jobs)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name in list_statement_names()]
)
def test_job_matches_sql_on_sample_corpus(spark, data_dir, name):
    source_dir = str(data_dir / "sf0.01")
    assert_matches_sql(JOBS[name](spark, source_dir), get_job_sql(name), source_dir)


def test_cli_runs_corpus_job(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda _: spark)
    argv = [
        "token_counts",
        "--sources",
        str(data_dir / "sf0.001"),
        "--output",
        str(tmp_path / "counts"),
    ]
    assert len(JOBS) == 10 and cli.main(argv, JOBS) == 0
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 200
