import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from cliptally.session import start_session
from tests.builders import write_sources
from tests.messy import generate_messy_tables

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Reduce the overhead of running thousands of tiny queries without affecting query plans or results.
TINY_DATA_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a session in a time zone with daylight saving time, to expose any dependence on the session time zone."""
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("working")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            **TINY_DATA_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )
