"""Reports on clip performance by content attributes and publish time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.functions.aggregates import sum_where
from cliptally.functions.times import local_time
from cliptally.marts.metrics import compute_views_by_age, get_youtube_plans
from cliptally.marts.platforms import PUBLISHED_AT_COLUMNS, TRACKED_PLATFORMS
from cliptally.marts.videos import is_published
from cliptally.operators.joins import lookup_join
from cliptally.operators.medians import summarize_with_median
from cliptally.operators.skew import ROWS_PER_SALT, hot_keys
from cliptally.reports.publications import cross_platform_totals, launch_window_views
from cliptally.storage import materialize


def lifecycle_enriched(
    deltas: DataFrame, videos: DataFrame, summary: DataFrame
) -> DataFrame:
    """Enrich lifecycle rows with the record's title and the video's retention, discovery label and total views."""
    performance = summary.select(
        F.col("youtube_video_id").alias("video_id"),
        "avg_retention_pct",
        "retention_tier",
        "discovery_label",
        F.col("total_views").alias("video_total_views"),
    )
    plans = get_youtube_plans(videos)
    has_hot_keys = not hot_keys(plans, ["video_id"], ROWS_PER_SALT).isEmpty()
    # Join performance metrics to the plans first to avoid a second join on the much larger daily table.
    return compute_views_by_age(
        deltas,
        lookup_join(plans, performance.distinct(), ["video_id"]),
        in_lanes=has_hot_keys,
    )


def lifecycle_curves(lifecycle: DataFrame) -> DataFrame:
    """Compute mean and median daily views by age for each retention tier and discovery label."""
    group_cols = ["retention_tier", "discovery_label", "days_since_publish"]
    observed_views = lifecycle.filter(F.col("daily_views").isNotNull()).select(
        *group_cols, "video_id", "daily_views"
    )
    return summarize_with_median(
        materialize(observed_views),
        group_cols,
        "daily_views",
        "median_views",
        F.count("*").alias("row_count"),
        F.count_distinct("video_id").alias("videos"),
        F.avg("daily_views").alias("mean_views"),
    )


def content_strategy_matrix(summary: DataFrame) -> DataFrame:
    """Aggregate each brand's videos, views and new subscribers by discovery label, retention tier and looping."""
    group_cols = ["brand_id", "discovery_label", "retention_tier", "ever_looped"]
    videos = summary.select(
        "youtube_video_id", *group_cols, "total_views", "total_subs_gained"
    ).distinct()
    subs_gained = F.sum("total_subs_gained")
    views_with_subs_data = sum_where(
        "total_views", F.col("total_subs_gained").isNotNull()
    )
    return videos.groupBy(*group_cols).agg(
        F.count("*").alias("videos"),
        F.sum("total_views").alias("total_views"),
        subs_gained.alias("subs_gained"),
        F.try_divide(1000 * subs_gained, views_with_subs_data).alias(
            "subs_per_1000_views"
        ),
    )


def publish_slot_performance(gains: DataFrame, video_dim: DataFrame) -> DataFrame:
    """Summarize first-week views by platform and local publish weekday (1 is Monday) and hour."""
    first_week_views = launch_window_views(gains).filter(F.col("views_7d").isNotNull())
    publish_times = [
        F.when(F.col("platform") == platform, F.col(PUBLISHED_AT_COLUMNS[platform]))
        for platform in TRACKED_PLATFORMS
    ]
    local_published_at = local_time(F.coalesce(*publish_times))
    with_publish_slot = first_week_views.join(video_dim, "generated_video_id").select(
        "platform",
        (F.weekday(local_published_at.cast("date")) + 1).alias("publish_weekday"),
        F.hour(local_published_at).alias("publish_hour"),
        "views_7d",
    )
    return summarize_with_median(
        materialize(with_publish_slot),
        ["platform", "publish_weekday", "publish_hour"],
        "views_7d",
        "median_views_7d",
        F.count("*").alias("publications"),
        F.avg("views_7d").alias("mean_views_7d"),
    )


def source_video_yield(gains: DataFrame, video_dim: DataFrame) -> DataFrame:
    """Return clip counts, total views and the most viewed clip for each source video."""
    clip_views = cross_platform_totals(gains).select(
        "generated_video_id", F.col("total_views").alias("clip_views")
    )
    clips = video_dim.filter(F.col("source_video_id").isNotNull()).join(
        clip_views, "generated_video_id", "left"
    )
    # Bitwise NOT reverses the ID order, so ties go to the smaller ID.
    sort_key = F.when(
        F.col("clip_views").isNotNull(),
        F.struct("clip_views", F.bitwise_not("generated_video_id")),
    )
    return clips.groupBy("source_video_id").agg(
        F.count("*").alias("clips"),
        F.count_if(is_published()).alias("published_clips"),
        F.count_if(F.col("publish_status") == "failed").alias("failed_clips"),
        F.sum("clip_views").alias("total_views"),
        F.max_by("generated_video_id", sort_key).alias("best_video_id"),
        F.max("clip_views").alias("best_video_views"),
    )
