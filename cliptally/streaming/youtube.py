"""Streaming jobs for YouTube's daily traffic and retention metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.marts.insights import (
    TRAFFIC_SOURCE_BUCKETS,
    VIDEO_DAY_KEY,
    feed_completeness,
)
from cliptally.marts.staging import stage_traffic
from cliptally.operators.dedupe import descending_nulls_last, latest_per_key
from cliptally.operators.reshape import union_all
from cliptally.sources.files import stream_source
from cliptally.sources.warehouse import Warehouse
from cliptally.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def stream_traffic_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert traffic metrics, keeping the most recently fetched row per day, video and traffic source type."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table("live_traffic", partition_by="snapshot_date")
    traffic = stream_source(spark, source_dir, "traffic_sources", pace.files_per_batch)
    newest_first = descending_nulls_last(
        "fetched_at", "views", "generated_video_id", "owner_user_id", "brand_id"
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.fold(
            batch_df,
            lambda df: latest_per_key(
                df, [*VIDEO_DAY_KEY, "traffic_source_type"], newest_first
            ),
        )

    run_stream(stage_traffic(traffic), upsert_batch, warehouse, table, pace)
    return table.read()


def stream_daily_insights(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Merge the traffic and retention feeds into one row per video and day, marked complete once both arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table("live_daily_insights", partition_by="metric_date")

    is_shorts_feed = (
        F.col("traffic_source_type") == TRAFFIC_SOURCE_BUCKETS["shorts_feed_views"]
    )
    traffic = stream_source(
        spark, source_dir, "traffic_sources", pace.files_per_batch
    ).select(
        *VIDEO_DAY_KEY,
        "fetched_at",
        F.col("views").alias("source_attributed_views"),
        F.when(is_shorts_feed, F.col("views")).alias("shorts_feed_views"),
    )
    retention = stream_source(
        spark, source_dir, "video_retention", pace.files_per_batch
    ).select(*VIDEO_DAY_KEY, "fetched_at", "views", "average_view_percentage")
    reports = union_all([traffic, retention]).withColumnsRenamed(
        {
            "snapshot_date": "metric_date",
            "video_id": "youtube_video_id",
            "fetched_at": "effective_at",
        }
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch would double-count the sums, so the table records the last batch ID it merged.
        if not table.has_reached(batch_id):
            table.fold(batch_df, _combine_reports, progress=batch_id)

    run_stream(reports, merge_batch, warehouse, table, pace)
    return table.read()


def _combine_reports(reports: DataFrame) -> DataFrame:
    """Aggregate reports per video and day. Accepts both raw and previously aggregated rows."""
    grouped = reports.groupBy("metric_date", "youtube_video_id")
    metrics = grouped.agg(
        F.max("views").alias("views"),
        F.max("average_view_percentage").alias("average_view_percentage"),
        F.sum("source_attributed_views").alias("source_attributed_views"),
        F.sum("shorts_feed_views").alias("shorts_feed_views"),
        F.max("effective_at").alias("effective_at"),
    )
    return metrics.select(
        *metrics.columns[:-1],
        feed_completeness().alias("completeness_status"),
        "effective_at",
    )
