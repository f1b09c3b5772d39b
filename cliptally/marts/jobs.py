"""Entry points that each compute one model from a directory of raw tables.

A job given a `warehouse_dir` overwrites its table there and returns the stored rows. Otherwise it
writes to a new directory in working storage.
"""

from pyspark.sql import DataFrame, SparkSession

from cliptally.marts import (
    channels,
    comments,
    gains,
    insights,
    scorecard,
    staging,
    videos,
)
from cliptally.marts.catalog import Catalog, get_mart_table
from cliptally.sources.schemas import MART_SOURCES
from cliptally.sources.warehouse import Warehouse, publish_view


def _rebuild_mart(
    name: str, spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    table = get_mart_table(Warehouse(spark, warehouse_dir), name)
    table.replace(Catalog(spark, source_dir)[name])
    return table.read()


def _publish_catalog_view(name: str, spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_view(Catalog(spark, source_dir)[name], name)


def source_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the eight raw tables as views and report row counts and per-column null counts."""
    return staging.build_load_report(
        {name: _publish_catalog_view(name, spark, source_dir) for name in MART_SOURCES}
    )


def stage_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the view of traffic rows with their source category."""
    return _publish_catalog_view("stage_traffic", spark, source_dir)


def stage_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the view of retention rows with their loop flag."""
    return _publish_catalog_view("stage_retention", spark, source_dir)


def video_content(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the view of each clip's latest title, description, excerpt and transcript."""
    return _publish_catalog_view("video_content", spark, source_dir)


def video_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension table of each clip's latest publishing record."""
    return _rebuild_mart("video_dimension", spark, source_dir, warehouse_dir)


def daily_metrics(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of lifetime counters with exposure and engagement."""
    return _rebuild_mart("daily_metrics", spark, source_dir, warehouse_dir)


def daily_deltas(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of signed counter deltas between consecutive snapshots."""
    return _rebuild_mart("daily_deltas", spark, source_dir, warehouse_dir)


def video_lifecycle(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of daily YouTube views by days since planned publication."""
    return _rebuild_mart("video_lifecycle", spark, source_dir, warehouse_dir)


def channel_growth(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of subscriber counts and deltas, and return it sorted by date descending."""
    # The file row index breaks ties between duplicates, so the sort can split a large group across partitions.
    return channels.sort_growth_rows(
        _rebuild_mart("channel_growth", spark, source_dir, warehouse_dir),
        "_metadata.row_index",
    )


def daily_gains(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the main mart: daily view, like and comment gains for each publication."""
    return _rebuild_mart("daily_gains", spark, source_dir, warehouse_dir)


def daily_insights(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of daily YouTube retention joined with traffic by source."""
    return _rebuild_mart("daily_insights", spark, source_dir, warehouse_dir)


def performance_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the lifetime scorecard of published YouTube videos."""
    return _rebuild_mart("performance_summary", spark, source_dir, warehouse_dir)


def content_type_daily(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of each brand's daily Shorts, on-demand and live views."""
    return _rebuild_mart("content_type_daily", spark, source_dir, warehouse_dir)


def social_comments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the cross-platform comment feed."""
    return _rebuild_mart("social_comments", spark, source_dir, warehouse_dir)


def traffic_retention_mix(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of daily views and estimated watch time per source category."""
    catalog = Catalog(spark, source_dir)
    table = Warehouse(spark, warehouse_dir).table("traffic_retention_mix")
    table.replace(
        insights.traffic_retention_mix(
            catalog["stage_traffic"], catalog["stage_retention"]
        )
    )
    return table.read()


def platform_publications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per published clip and platform, with its local publish dates."""
    return Catalog(spark, source_dir)["platform_publications"]


def pacific_day_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each video's latest counter snapshot per Los Angeles day."""
    return gains.get_pacific_day_snapshots(
        Catalog(spark, source_dir)["video_snapshots"]
    )


def collection_horizon(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the last snapshot collection date for each brand and platform."""
    return gains.compute_collection_horizon(
        Catalog(spark, source_dir)["video_snapshots"]
    )


def publication_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the dates on which a snapshot is expected for each publication."""
    catalog = Catalog(spark, source_dir)
    return gains.build_publication_calendar(
        catalog["platform_publications"], catalog["video_snapshots"]
    )


def instagram_permalinks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current permalink of each Instagram post."""
    return videos.instagram_permalinks(Catalog(spark, source_dir)["instagram_queue"])


def lifetime_traffic_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum each video's traffic by category and assign a discovery label."""
    return scorecard.compute_lifetime_traffic_mix(
        Catalog(spark, source_dir)["stage_traffic"]
    )


def weighted_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each video's view-weighted retention and retention tier."""
    return scorecard.weighted_retention(Catalog(spark, source_dir)["stage_retention"])


def latest_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the comment cache, keeping each comment's latest version."""
    return Catalog(spark, source_dir)["latest_comments"]


def comment_times_normalized(
    spark: SparkSession, source_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse the comment cache's timestamps, flagging invalid values or, with `strict`, failing on them."""
    return comments.normalize_comment_times(
        Catalog(spark, source_dir)["comment_cache"], strict
    )
