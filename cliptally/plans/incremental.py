"""Incremental jobs that update stored tables one load at a time.

Each table commits a checkpoint of its last processed load together with that load's rows. Rerunning a job,
after an interruption or when new loads have arrived, resumes from the checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cliptally.marts.catalog import HISTORY_TABLE, MARTS, Catalog, get_mart_table
from cliptally.marts.history import HistoryStore
from cliptally.marts.metrics import (
    SNAPSHOT_KEY,
    daily_deltas,
    daily_metrics,
    video_lifecycle,
)
from cliptally.operators.changes import filter_since
from cliptally.plans.baselines import BaselineTable
from cliptally.plans.loads import (
    INITIAL_LOAD_MARKER,
    Readings,
    loads_after,
    filter_by_load,
)
from cliptally.sources.warehouse import MonthlyTable, Table, Warehouse


def video_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge captured publishing records into the SCD Type 2 history, one capture run at a time."""
    captures = Catalog(spark, source_dir)["video_captures"]
    history = HistoryStore(Warehouse(spark, warehouse_dir), HISTORY_TABLE)
    for run in loads_after(
        captures, "captured_at", history.table.progress() or INITIAL_LOAD_MARKER
    ):
        history.advance(filter_by_load(captures, "captured_at", run), progress=run)
    if not history.table.exists():
        history.advance(captures.limit(0))
    return history.read()


def snapshot_source_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each load of new, late and revised counter readings into the merged snapshots table."""
    return merge_loads(
        Warehouse(spark, warehouse_dir), Readings.of(Catalog(spark, source_dir))
    ).read()


def merge_loads(warehouse: Warehouse, readings: Readings) -> Table:
    """Upsert all pending loads into the merged snapshots table and return the table."""
    table = MonthlyTable(
        warehouse.location / "merged_snapshots", partition_by="snapshot_date"
    )
    if table.progress() is None:
        table.replace(readings.after(INITIAL_LOAD_MARKER), INITIAL_LOAD_MARKER)
    for load in readings.loads_after(table.progress()):
        table.upsert(readings.brought_by(load), SNAPSHOT_KEY, load)
    return table


def daily_metrics_incremental(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the daily metrics mart for each pending load, recomputing only from its latest stored date."""
    table = get_mart_table(Warehouse(spark, warehouse_dir), "daily_metrics")
    readings = Readings.of(Catalog(spark, source_dir))

    def initialize() -> None:
        table.replace(
            daily_metrics(readings.after(INITIAL_LOAD_MARKER)), INITIAL_LOAD_MARKER
        )

    return _apply_pending_loads(
        table, readings, initialize, partial(update_daily_metrics, table, readings)
    )


def update_daily_metrics(
    table: Table, readings: Readings, load: str | None = None
) -> None:
    """Recompute and upsert metrics from the latest stored date onward. Older revisions require a drift repair."""
    incremental = MARTS["daily_metrics"].incremental
    table.upsert(
        daily_metrics(readings.after(load, incremental.reprocess_from(table))),
        incremental.keys,
        load,
    )


def video_lifecycle_incremental(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the lifecycle mart for each pending load, with a three-day lookback to pick up recent revisions."""
    warehouse = Warehouse(spark, warehouse_dir)
    catalog = Catalog(spark, source_dir)
    table = get_mart_table(warehouse, "video_lifecycle")
    incremental = MARTS["video_lifecycle"].incremental
    readings = Readings.of(catalog)
    baselines = BaselineTable(warehouse, readings)

    def build_lifecycle(snapshots: DataFrame) -> DataFrame:
        return video_lifecycle(
            daily_deltas(daily_metrics(snapshots), has_copies=False),
            catalog["generated_videos"],
        )

    def initialize() -> None:
        table.replace(
            build_lifecycle(readings.after(INITIAL_LOAD_MARKER)), INITIAL_LOAD_MARKER
        )
        if since := incremental.reprocess_from(table):
            baselines.start(since, INITIAL_LOAD_MARKER)

    def apply_load(load: str) -> None:
        since = incremental.reprocess_from(table)
        recent = readings.after(load, since)
        if since:
            recent = recent.unionByName(
                baselines.before(since, load), allowMissingColumns=True
            )
        table.upsert(
            filter_since(build_lifecycle(recent), "snapshot_date", since),
            incremental.keys,
            load,
        )

    return _apply_pending_loads(table, readings, initialize, apply_load)


def _apply_pending_loads(
    table: Table,
    readings: Readings,
    start: Callable[[], None],
    apply_load: Callable[[str], None],
) -> DataFrame:
    """Apply each load after the table's checkpoint and return the updated rows.

    A table last written without a checkpoint may contain duplicates and lack revisions, so it is reinitialized.
    """
    if table.progress() is None:
        start()
    for load in readings.loads_after(table.progress()):
        apply_load(load)
    return table.read()
