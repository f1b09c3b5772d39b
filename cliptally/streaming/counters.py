"""Streaming jobs over counter snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.marts.metrics import SNAPSHOT_KEY, daily_metrics
from cliptally.marts.platforms import platform_views
from cliptally.operators.dedupe import (
    max_per_key,
    descending_nulls_last,
    latest_per_key,
)
from cliptally.operators.joins import lookup_join, null_safe_semi_join
from cliptally.operators.reshape import union_all
from cliptally.operators.timeseries import counter_gains, series_window
from cliptally.sources.files import stream_source
from cliptally.sources.warehouse import Table, Warehouse, cached
from cliptally.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_VIDEO_KEY = ("video_id", "channel_type")


def stream_daily_metrics(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Update daily metrics from new, late-arriving and revised snapshots, keeping the latest load per key."""
    warehouse = Warehouse(spark, warehouse_dir)
    metrics_table = warehouse.table("live_daily_metrics", partition_by="snapshot_date")
    source_names = ("video_snapshots", "snapshot_updates")
    snapshots = union_all(
        stream_source(spark, source_dir, name, pace.files_per_batch)
        for name in source_names
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        metrics_table.fold(
            batch,
            lambda df: latest_per_key(
                df, SNAPSHOT_KEY, descending_nulls_last("loaded_at")
            ),
        )

    run_stream(
        daily_metrics(snapshots, carry=["loaded_at"]),
        process_batch,
        warehouse,
        metrics_table,
        pace,
    )
    return metrics_table.read().drop("loaded_at")


def stream_counter_gains(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Convert lifetime view counters to non-negative gains. A late snapshot also corrects the following gain.

    A state table holds each video's latest snapshot. Historical gains are scanned only for snapshots no newer than it.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    state_table = warehouse.table("live_counter_gains_last")
    gains_table = warehouse.table("live_counter_gains", partition_by="snapshot_date")
    snapshots = stream_source(
        spark, source_dir, "video_snapshots", pace.files_per_batch
    ).select(
        "channel_type",
        "video_id",
        "snapshot_date",
        platform_views().alias("lifetime_views"),
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(batch.distinct()) as incoming:
            latest = state_table.read() if state_table.exists() else incoming.limit(0)
            # Write the gains first. Recomputing them after a restart is idempotent, whichever writes had committed.
            gains_table.upsert(
                _changed_gains(
                    incoming, _find_adjacent_readings(incoming, latest, gains_table)
                ),
                SNAPSHOT_KEY,
            )
            state_table.replace(
                latest_per_key(
                    latest.unionByName(incoming),
                    _VIDEO_KEY,
                    descending_nulls_last("snapshot_date"),
                )
            )

    run_stream(
        snapshots.filter(F.col("lifetime_views").isNotNull()),
        process_batch,
        warehouse,
        gains_table,
        pace,
    )
    return gains_table.read()


def _find_adjacent_readings(
    incoming: DataFrame, latest: DataFrame, gains_table: Table
) -> DataFrame:
    """Return a superset of the existing snapshots immediately before and after each incoming snapshot.

    For late-arriving snapshots, read the partitions from their earliest date onward, then extend the range back
    to the minimum `previous_date` in those rows.
    """
    latest_dates = latest.select(*_VIDEO_KEY, F.col("snapshot_date").alias("last_date"))
    late = lookup_join(
        incoming,
        latest_dates,
        _VIDEO_KEY,
        "inner",
        condition=F.col("snapshot_date") <= F.col("last_date"),
    )
    adjacent = null_safe_semi_join(latest, incoming, _VIDEO_KEY)
    min_date = late.agg(F.min("snapshot_date")).first()[0]
    if min_date is None:
        return adjacent
    lookback_date = (
        null_safe_semi_join(gains_table.read_since(min_date), late, _VIDEO_KEY)
        .agg(F.min("previous_date"))
        .first()[0]
    )
    history = gains_table.read_since(min(min_date, lookback_date or min_date)).select(
        *incoming.columns
    )
    return adjacent.unionByName(null_safe_semi_join(history, late, _VIDEO_KEY))


def _changed_gains(incoming: DataFrame, adjacent: DataFrame) -> DataFrame:
    """Compute gains for the incoming snapshots and for existing snapshots that immediately follow one."""
    snapshots = union_all([incoming.withColumn("is_new", F.lit(True)), adjacent])
    deduplicated = max_per_key(snapshots, SNAPSHOT_KEY, ["lifetime_views", "is_new"])
    gains = counter_gains(
        deduplicated, _VIDEO_KEY, "snapshot_date", {"lifetime_views": "views_gain"}
    )
    previous_is_new = F.lag("is_new").over(series_window(_VIDEO_KEY, "snapshot_date"))
    changed = gains.withColumn("is_changed", F.col("is_new") | previous_is_new).filter(
        "is_changed"
    )
    return changed.select(
        *incoming.columns,
        F.col("lifetime_views_previous_on").alias("previous_date"),
        "views_gain"
    )
