"""Build and query the warehouse.

A build can be limited to selected `marts`; unselected upstream marts are then read as currently stored.
"""

import logging
from collections.abc import Iterable
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cliptally.marts.catalog import HISTORY_TABLE, MARTS, VIEWS, Catalog
from cliptally.marts.refresh import (
    advance_history,
    for_each_mart,
    replace_mart,
    update_mart,
)
from cliptally.plans.run_report import run_report
from cliptally.quality.suite import get_failed_checks
from cliptally.sources.schemas import MART_SOURCES
from cliptally.sources.warehouse import MissingTableError, Warehouse, publish_view

log = logging.getLogger(__name__)


class BuildResult(NamedTuple):
    status: str
    row_count: int | None = None
    failed_checks: int | None = None


def _publish_views(catalog: Catalog) -> None:
    """Publish the raw tables and views for SQL queries.

    This also reads every raw table's schema, so a missing column fails the build before anything is written.
    """
    for name in (*MART_SOURCES, *VIEWS):
        publish_view(catalog[name], name)


def marts_full_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    marts: Iterable[str] = MARTS
) -> DataFrame:
    """Publish the views, fully rebuild the marts and report row counts, without running data quality checks."""
    catalog = Catalog.stored(spark, source_dir, warehouse_dir)
    _publish_views(catalog)

    def rebuild(name: str, _: list[int]) -> int:
        replace_mart(catalog, name)
        return catalog[name].count()

    tables = [
        (name, "table", row_count)
        for name, row_count in for_each_mart(catalog, rebuild, marts).items()
    ]
    views = [(name, "view", spark.table(name).count()) for name in VIEWS]
    return run_report(
        spark, tables + views, model_name="string", kind="string", row_count="bigint"
    )


def video_history_snapshot(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Snapshot the current publishing records into the SCD Type 2 history, without building any marts."""
    catalog = Catalog.stored(spark, source_dir, warehouse_dir)
    advance_history(catalog)
    return catalog[HISTORY_TABLE]


def hourly_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    marts: Iterable[str] = MARTS
) -> DataFrame:
    """Update the video history, then update and test each mart, skipping those downstream of a failure.

    A mart that fails a check is not rolled back; a skipped mart is left unchanged.
    """
    catalog = Catalog.stored(spark, source_dir, warehouse_dir)
    _publish_views(catalog)
    advance_history(catalog)

    def update_and_test(name: str, upstream_results: list[BuildResult]) -> BuildResult:
        if any(result.status != "passed" for result in upstream_results):
            log.warning("Skipping %s because a mart it reads did not pass", name)
            return BuildResult("skipped")
        update_mart(catalog, name)
        failed_checks = get_failed_checks(catalog, name)
        if failed_checks:
            log.warning("%s has failures: %s", name, failed_checks)
        return BuildResult(
            "failed" if failed_checks else "passed",
            catalog[name].count(),
            len(failed_checks),
        )

    results = {
        HISTORY_TABLE: BuildResult(
            "passed", catalog[HISTORY_TABLE].count(), failed_checks=0
        )
    }
    results |= for_each_mart(catalog, update_and_test, marts)
    rows = [(name, *result) for name, result in results.items()]
    return run_report(
        spark,
        rows,
        model_name="string",
        status="string",
        row_count="bigint",
        failed_checks="bigint",
    )


def superseded_files(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    keep: int = 2
) -> DataFrame:
    """List the source and warehouse paths not needed by the latest `keep` versions of each table.

    Nothing is deleted here, because only the caller knows when readers of older versions have finished.
    """
    if keep < 1:
        raise ValueError("At least the current copy must be kept.")
    warehouses = [
        Warehouse(spark, directory)
        for directory in (source_dir, warehouse_dir)
        if directory
    ]
    tables = [table for warehouse in warehouses for table in warehouse.tables()]
    paths = [
        (table.location.name, path.uri)
        for table in tables
        for path in table.superseded(keep)
    ]
    return spark.createDataFrame(paths, "table_name string, path string")


def sql(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    statement: str
) -> DataFrame:
    """Run a Spark SQL statement against the raw tables, the views and any marts that have been built."""
    catalog = Catalog(spark, source_dir, warehouse_dir)
    _publish_views(catalog)
    for name in (*MARTS, HISTORY_TABLE) if warehouse_dir else MARTS:
        with suppress(MissingTableError):
            publish_view(catalog[name], name)
    return spark.sql(statement)
