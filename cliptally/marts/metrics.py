"""Snapshot-level metrics: engagement, signed deltas and views by video age."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.marts.platforms import platform_views
from cliptally.marts.videos import is_published
from cliptally.operators.joins import all_not_null, lookup_join
from cliptally.operators.skew import (
    SALT,
    ROWS_PER_SALT,
    collapse_duplicates,
    hot_keys,
    restore_duplicates,
    salt_hot_keys,
)
from cliptally.operators.timeseries import counter_deltas

SNAPSHOT_KEY = ("video_id", "channel_type", "snapshot_date")
DELTA_SERIES_KEY = ("video_id", "channel_type", "brand_id")
DELTA_COUNTERS = ("views", "likes", "comments", "shares", "reach", "saved")


def engagement_count() -> Column:
    return F.col("likes") + F.col("comments") + F.col("shares") + F.col("saved")


def engagement_rate() -> Column:
    return F.try_divide(engagement_count(), platform_views())


def daily_metrics(snapshots: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return each snapshot with its exposure and engagement metrics, followed by the `carry` columns.

    Engagement is null if any of likes, comments, shares or saves is null.
    """
    views = platform_views()
    return snapshots.select(
        "snapshot_date",
        "brand_id",
        "channel_type",
        "video_id",
        "impressions",
        views.alias("views"),
        "comments",
        "likes",
        "shares",
        "reach",
        "saved",
        "stats_source",
        views.alias("primary_exposure"),
        engagement_count().alias("engagement_count"),
        engagement_rate().alias("engagement_rate"),
        *carry,
    )


def daily_deltas(metrics: DataFrame, has_copies: bool = True) -> DataFrame:
    """Replace each snapshot's six counters with their signed deltas from the previous snapshot."""
    snapshots = metrics.select(
        "snapshot_date", "brand_id", "channel_type", "video_id", *DELTA_COUNTERS
    )
    return counter_deltas(
        snapshots,
        DELTA_SERIES_KEY,
        "snapshot_date",
        DELTA_COUNTERS,
        has_copies=has_copies,
    )


def video_lifecycle(deltas: DataFrame, videos: DataFrame) -> DataFrame:
    """Return daily YouTube views by days since planned publication, once per published record of the video."""
    return compute_views_by_age(
        deltas, get_youtube_plans(videos).drop("generated_title")
    )


def get_youtube_plans(videos: DataFrame) -> DataFrame:
    """Return the YouTube ID, planned publish date and title of each published record, keeping duplicates."""
    return videos.filter(
        is_published() & all_not_null(["youtube_video_id", "planned_publish_at"])
    ).select(
        F.col("youtube_video_id").alias("video_id"),
        F.col("planned_publish_at").cast("date").alias("publish_date"),
        "generated_title",
    )


def compute_views_by_age(
    deltas: DataFrame, plans: DataFrame, in_lanes: bool = False
) -> DataFrame:
    """Join each YouTube delta to its video's plans dated on or before the snapshot, keeping the plan columns.

    If `plans` has a hot key, duplicate plans are collapsed into one row with a count and restored only after
    the joined rows are spread across all tasks. Dates alone have low cardinality per video; if other columns
    give a video many distinct plans, set `in_lanes` to salt the join.
    """
    passthrough_columns = plans.drop("video_id", "publish_date").columns
    youtube_deltas = deltas.filter(F.col("channel_type") == "youtube")
    join_keys = ["video_id"]
    is_skewed = not hot_keys(plans, join_keys, ROWS_PER_SALT).isEmpty()
    plan_lookup = collapse_duplicates(plans) if is_skewed else plans
    if in_lanes:
        plan_lookup, youtube_deltas = salt_hot_keys(
            plan_lookup, youtube_deltas, join_keys, spread_by=plans.columns
        )
        join_keys = [*join_keys, SALT]
    joined = lookup_join(
        youtube_deltas,
        plan_lookup,
        join_keys,
        "inner",
        condition=F.col("snapshot_date") >= F.col("publish_date"),
    )
    return (restore_duplicates(joined) if is_skewed else joined).select(
        "video_id",
        "snapshot_date",
        "publish_date",
        F.datediff("snapshot_date", "publish_date").alias("days_since_publish"),
        F.col("views").alias("daily_views"),
        "brand_id",
        *passthrough_columns,
    )
