"""Audits of the raw feeds: freshness, internal consistency and cross-feed reconciliation."""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.functions.times import hours_between, utc_wall_time, wall_time_literal
from cliptally.marts.insights import VIDEO_DAY_KEY
from cliptally.operators.dedupe import max_per_key
from cliptally.operators.joins import lookup_join
from cliptally.operators.reshape import union_all
from cliptally.quality.checks import check_referential_integrity

# The load time column of each timestamped feed, and the staleness thresholds in hours.
LOAD_TIME_COLUMNS = {
    "video_snapshots": "effective_at",
    "channel_subscribers": "effective_at",
    "traffic_sources": "fetched_at",
    "video_retention": "fetched_at",
    "channel_content_types": "fetched_at",
}
WARN_AFTER_HOURS = 25
ERROR_AFTER_HOURS = 48

# Daily views mismatch if the spread across feeds exceeds both the absolute and the relative tolerance.
VIEW_TOLERANCE = 5
VIEW_TOLERANCE_PERCENT = 10

# Allowed difference, in percentage points, between the reported percentage watched and that implied by watch time.
PERCENTAGE_TOLERANCE = 5


def check_freshness(
    feeds: Mapping[str, DataFrame], as_of: datetime.datetime
) -> DataFrame:
    """Return the age and status of each feed's latest load at `as_of`. A naive `as_of` is treated as UTC."""
    latest_loads = union_all(
        _get_latest_load(name, feed) for name, feed in feeds.items()
    )
    age = hours_between("newest_load_at", wall_time_literal(as_of))
    status = (
        F.when(age <= WARN_AFTER_HOURS, "pass")
        .when(age <= ERROR_AFTER_HOURS, "warn")
        .otherwise("error")
    )
    return latest_loads.withColumns({"age_hours": age, "status": status})


def _get_latest_load(name: str, feed: DataFrame) -> DataFrame:
    latest_load_at = F.max(LOAD_TIME_COLUMNS[name])
    if dict(feed.dtypes)[LOAD_TIME_COLUMNS[name]] == "timestamp":
        latest_load_at = utc_wall_time(latest_load_at)
    return feed.agg(
        F.lit(name).alias("source_name"), latest_load_at.alias("newest_load_at")
    )


def compare_views_across_feeds(
    traffic: DataFrame, retention: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Compare each YouTube video-day's views across traffic, retention and the lifetime counter deltas."""
    is_reported = F.lit(True).alias("is_reported")
    feed_views = union_all(
        [
            traffic.select(
                *VIDEO_DAY_KEY, F.col("views").alias("traffic_views"), is_reported
            ),
            retention.select(
                *VIDEO_DAY_KEY,
                F.col("views").cast("bigint").alias("retention_views"),
                is_reported
            ),
            deltas.filter(F.col("channel_type") == "youtube").select(
                *VIDEO_DAY_KEY, F.col("views").alias("snapshot_views")
            ),
        ]
    )
    agg_by_column = {
        "traffic_views": F.sum,
        "retention_views": F.max,
        "snapshot_views": F.sum,
    }
    daily_views = feed_views.groupBy(*VIDEO_DAY_KEY).agg(
        F.bool_or("is_reported").alias("is_reported"),
        *(agg_fn(name).alias(name) for name, agg_fn in agg_by_column.items())
    )
    max_views = F.greatest(*agg_by_column)
    non_null_feed_count = sum(F.isnotnull(name).cast("int") for name in agg_by_column)
    spread = F.when(non_null_feed_count >= 2, max_views - F.least(*agg_by_column))
    is_mismatch = (spread > VIEW_TOLERANCE) & (
        spread * 100 > max_views * VIEW_TOLERANCE_PERCENT
    )
    status = (
        F.when(spread.isNull(), "incomplete")
        .when(is_mismatch, "mismatch")
        .otherwise("ok")
    )
    return daily_views.filter("is_reported").select(
        *VIDEO_DAY_KEY, *agg_by_column, spread.alias("spread"), status.alias("status")
    )


def find_inconsistent_retention(retention: DataFrame, summary: DataFrame) -> DataFrame:
    """Return retention rows whose watch time and percentage watched are inconsistent with the video duration."""
    duration = F.col("video_duration_sec")
    watch_seconds = F.col("average_view_duration_seconds")
    percentage = F.col("average_view_percentage")
    videos = summary.filter(duration > 0).withColumnRenamed(
        "youtube_video_id", "video_id"
    )
    with_duration = lookup_join(
        retention,
        max_per_key(videos, ["video_id"], ["video_duration_sec"]),
        ["video_id"],
        "inner",
    )
    # Multiply through by the duration to keep the comparison in exact decimal arithmetic.
    is_mismatch = (
        F.abs(100 * watch_seconds - percentage * duration)
        > PERCENTAGE_TOLERANCE * duration
    )
    implied_percentage = (100 * watch_seconds).cast("double") / duration.cast("double")
    return with_duration.filter(is_mismatch).select(
        "video_id",
        "snapshot_date",
        duration,
        watch_seconds,
        percentage,
        implied_percentage.alias("implied_percentage"),
    )


def find_orphan_keys(
    brands: DataFrame,
    videos: DataFrame,
    snapshots: DataFrame,
    subscribers: DataFrame,
    traffic: DataFrame,
    retention: DataFrame,
) -> DataFrame:
    """Return brand and YouTube video IDs referenced by the feeds but missing from the brands or publishing records."""
    reference_keys = {
        "brand_id": brands.select("id"),
        "video_id": videos.select("youtube_video_id"),
    }
    foreign_keys = [
        ("generated_videos", "brand_id", videos),
        ("video_snapshots", "brand_id", snapshots),
        ("channel_subscribers", "brand_id", subscribers),
        ("traffic_sources", "video_id", traffic),
        ("video_retention", "video_id", retention),
        (
            "video_snapshots",
            "video_id",
            snapshots.filter(F.col("channel_type") == "youtube"),
        ),
    ]
    return union_all(
        check_referential_integrity(df, column, reference_keys[column]).select(
            F.lit(name).alias("source_name"), F.lit(column).alias("column_name"), "*"
        )
        for name, column, df in foreign_keys
    )


def find_inconsistent_subscriber_net(subscribers: DataFrame) -> DataFrame:
    """Return channel-days whose reported net change does not equal subscribers gained minus lost."""
    expected = F.col("subscribers_gained") - F.col("subscribers_lost")
    mismatches = subscribers.filter(F.col("subscribers_net") != expected)
    return mismatches.select(
        "channel_type",
        "channel_id",
        "snapshot_date",
        "brand_id",
        "subscribers_net",
        expected.alias("expected_net"),
    ).distinct()
