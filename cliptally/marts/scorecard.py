"""The lifetime scorecard of each published YouTube video."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.functions.aggregates import bucket_sums, weighted_average
from cliptally.functions.numbers import json_number, rounded_ratio, round_to_tenths
from cliptally.marts.videos import is_published
from cliptally.operators.joins import lookup_join

# The scorecard column for each traffic source category, and the columns also reported as percentages.
LIFETIME_BUCKETS = {
    "algorithm_views": "feed_algorithm",
    "search_views": "organic_search",
    "external_views": "organic_external",
    "channel_views": "organic_channel",
    "subscriber_views": "subscriber",
    "other_views": "other",
}
PERCENTAGE_COLUMNS = {
    "algorithm_pct": "algorithm_views",
    "search_pct": "search_views",
    "subscriber_pct": "subscriber_views",
}

# Exclusive lower bounds: traffic share for the discovery labels, percent watched for the
# retention tiers, and daily views for a day to be included in the weighted averages.
ALGORITHM_SHARE_THRESHOLD = 0.7
DEMAND_SHARE_THRESHOLD = 0.3
HIGH_RETENTION_THRESHOLD = 75
MID_RETENTION_THRESHOLD = 50
NOISE_VIEWS_THRESHOLD = 5


def compute_lifetime_traffic_mix(traffic: DataFrame) -> DataFrame:
    """Sum each video's staged traffic by source category and assign a discovery label."""
    buckets = {
        column: F.col("source_category") == category
        for column, category in LIFETIME_BUCKETS.items()
    }
    totals = traffic.groupBy("video_id").agg(
        F.sum("views").alias("traffic_total_views"),
        *bucket_sums("views", buckets, empty=0),
    )
    total_views = F.col("traffic_total_views")
    label = (
        F.when(
            F.try_divide("algorithm_views", total_views) > ALGORITHM_SHARE_THRESHOLD,
            "algorithm_driven",
        )
        .when(
            F.try_divide(F.col("search_views") + F.col("external_views"), total_views)
            > DEMAND_SHARE_THRESHOLD,
            "demand_driven",
        )
        .otherwise("mixed")
    )
    percentages = {
        name: rounded_ratio(F.col(bucket) * 100, total_views)
        for name, bucket in PERCENTAGE_COLUMNS.items()
    }
    return totals.withColumns({**percentages, "discovery_label": label})


def weighted_retention(retention: DataFrame) -> DataFrame:
    """Compute view-weighted retention per video from staged rows. The tier uses the rounded percentage."""
    totals = retention.groupBy("video_id").agg(
        weighted_average(
            "average_view_percentage", "views", NOISE_VIEWS_THRESHOLD
        ).alias("avg_retention_pct"),
        weighted_average(
            "average_view_duration_seconds", "views", NOISE_VIEWS_THRESHOLD
        ).alias("avg_duration_sec"),
        F.sum("subscribers_gained").alias("total_subs_gained"),
        F.coalesce(F.bool_or("is_loop_video"), F.lit(False)).alias("ever_looped"),
    )
    retention_pct = F.col("avg_retention_pct")
    tier = (
        F.when(retention_pct > HIGH_RETENTION_THRESHOLD, "high")
        .when(retention_pct > MID_RETENTION_THRESHOLD, "mid")
        .when(retention_pct <= MID_RETENTION_THRESHOLD, "low")
    )
    return totals.withColumn("retention_tier", tier)


def get_latest_youtube_counts(metrics: DataFrame) -> DataFrame:
    """Return each YouTube video's latest view count and number of snapshots."""
    youtube_metrics = metrics.filter(F.col("channel_type") == "youtube")
    return youtube_metrics.groupBy("video_id").agg(
        F.max_by("views", "snapshot_date").alias("total_views"),
        F.count("*").alias("days_with_data"),
    )


def performance_summary(
    videos: DataFrame, metrics: DataFrame, traffic: DataFrame, retention: DataFrame
) -> DataFrame:
    """Build one scorecard row per published record with a YouTube ID, keeping duplicate records."""
    plan_column = "raw_plan_entry_json"
    records = videos.filter(
        is_published() & F.col("youtube_video_id").isNotNull()
    ).select(
        F.col("youtube_video_id").alias("video_id"),
        "generated_title",
        F.coalesce("youtube_published_at", "planned_publish_at").alias(
            "effective_publish_at"
        ),
        "brand_id",
        round_to_tenths(
            json_number(plan_column, "end") - json_number(plan_column, "start")
        ).alias("video_duration_sec"),
    )
    # Join the co-partitioned aggregates once per ID before joining to the records, which may have duplicate IDs.
    video_stats = (
        records.select("video_id")
        .distinct()
        .join(get_latest_youtube_counts(metrics), "video_id", "left")
        .join(compute_lifetime_traffic_mix(traffic), "video_id", "left")
        .join(weighted_retention(retention), "video_id", "left")
    )
    zero_defaults = dict.fromkeys(
        ["total_views", "days_with_data", *LIFETIME_BUCKETS], 0
    )
    summary = lookup_join(records, video_stats, ["video_id"]).fillna(
        {**zero_defaults, "discovery_label": "mixed", "ever_looped": False}
    )
    return summary.select(
        *records.columns,
        "total_views",
        *LIFETIME_BUCKETS,
        *PERCENTAGE_COLUMNS,
        "discovery_label",
        "avg_retention_pct",
        "avg_duration_sec",
        "total_subs_gained",
        "ever_looped",
        "days_with_data",
        "retention_tier",
    ).withColumnRenamed("video_id", "youtube_video_id")
