"""Tests that each job with a SQL definition returns exactly the same result as its SQL."""

import pytest

from cliptally.definitions import list_statement_names, get_job_sql
from cliptally.learning import jobs as learning
from cliptally.marts.catalog import MARTS, Catalog
from cliptally.quality import jobs as quality
from cliptally.registry import JOBS, parameters
from cliptally.reports import jobs as reports
from tests.comparison import assert_matches_sql

DEFINED_JOBS = [name for name in JOBS if name in list_statement_names()]
READ_ONLY_JOBS = {*vars(quality), *vars(reports), *vars(learning)}
WAREHOUSE_READER_JOBS = [
    name
    for name in DEFINED_JOBS
    if name in READ_ONLY_JOBS and "warehouse_dir" in parameters(JOBS[name])
]


@pytest.fixture(scope="module")
def sample_dir(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def sample_warehouse(spark, sample_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    JOBS["marts_full_refresh"](spark, sample_dir, warehouse_dir)
    JOBS["video_history"](spark, sample_dir, warehouse_dir)
    return warehouse_dir


@pytest.mark.parametrize("name", [*MARTS, "video_history"])
def test_stored_table_matches_sql(spark, sample_dir, sample_warehouse, name):
    assert_matches_sql(
        Catalog(spark, sample_dir, sample_warehouse)[name],
        get_job_sql(name),
        sample_dir,
    )


@pytest.mark.parametrize("name", WAREHOUSE_READER_JOBS)
def test_job_on_stored_marts_matches_sql(spark, sample_dir, sample_warehouse, name):
    assert_matches_sql(
        JOBS[name](spark, sample_dir, sample_warehouse), get_job_sql(name), sample_dir
    )
