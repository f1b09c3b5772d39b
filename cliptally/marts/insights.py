"""Marts that join YouTube's daily traffic source and retention feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.functions.aggregates import bucket_sums
from cliptally.marts.staging import SOURCE_CATEGORIES
from cliptally.operators.dedupe import max_per_key
from cliptally.operators.joins import all_not_null, merge_feeds
from cliptally.operators.reshape import unpivot_column_groups

# Maps daily output columns to traffic source types. Other non-null types are summed into `other_views`.
TRAFFIC_SOURCE_BUCKETS = {
    "shorts_feed_views": "SHORTS",
    "search_views": "YT_SEARCH",
    "subscriber_views": "SUBSCRIBER",
    "notification_views": "NOTIFICATION",
    "channel_page_views": "YT_CHANNEL",
    "external_views": "EXT_URL",
}
DAILY_BUCKETS = (*TRAFFIC_SOURCE_BUCKETS, "other_views")

VIDEO_DAY_KEY = ("video_id", "snapshot_date")

_CLIP_ID_COLUMNS = ("generated_video_id", "owner_user_id", "brand_id")
_AVERAGE_COLUMNS = ("average_view_percentage", "average_view_duration_seconds")


def feed_completeness() -> Column:
    """Return 'pending' if retention views are null, 'partial' if only traffic views are, else 'complete'."""
    missing_retention = F.isnull("views")
    missing_traffic = F.isnull("source_attributed_views")
    return (
        F.when(missing_retention, "pending")
        .when(missing_traffic, "partial")
        .otherwise("complete")
    )


def aggregate_daily_traffic(traffic: DataFrame) -> DataFrame:
    """Sum views by source per video and day. Null types count only toward the total; empty buckets are null."""
    source_type = F.col("traffic_source_type")
    buckets = {
        column: source_type == name for column, name in TRAFFIC_SOURCE_BUCKETS.items()
    }
    buckets["other_views"] = ~source_type.isin(*TRAFFIC_SOURCE_BUCKETS.values())
    return traffic.groupBy(*VIDEO_DAY_KEY).agg(
        *bucket_sums("views", buckets),
        F.sum("views").alias("source_attributed_views"),
        *(F.max(column).alias(column) for column in (*_CLIP_ID_COLUMNS, "fetched_at")),
    )


def daily_insights(
    retention: DataFrame, traffic: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Return one row per video and day in either feed, excluding rows with a null clip, owner or brand ID."""
    measures = ["views", "subscribers_gained", *_AVERAGE_COLUMNS]
    daily_retention = max_per_key(
        retention, VIDEO_DAY_KEY, [*_CLIP_ID_COLUMNS, *measures, "fetched_at"]
    )
    merged = (
        merge_feeds(
            daily_retention,
            aggregate_daily_traffic(traffic),
            VIDEO_DAY_KEY,
            later_of=["fetched_at"],
        )
        .filter(all_not_null(_CLIP_ID_COLUMNS))
        .withColumnRenamed("video_id", "youtube_video_id")
    )
    # Grouping adds no shuffle of the merged feeds and lets Spark eliminate the join when the title is unused.
    join_keys = ["generated_video_id", "brand_id", "youtube_video_id"]
    titles = max_per_key(dimension, join_keys, ["generated_title"])
    return merged.join(titles, join_keys, "left").select(
        F.col("snapshot_date").alias("metric_date"),
        *_CLIP_ID_COLUMNS,
        "youtube_video_id",
        "generated_title",
        "views",
        *DAILY_BUCKETS,
        "source_attributed_views",
        "subscribers_gained",
        *_AVERAGE_COLUMNS,
        feed_completeness().alias("completeness_status"),
        F.col("fetched_at").alias("effective_at"),
    )


def traffic_retention_mix(traffic: DataFrame, retention: DataFrame) -> DataFrame:
    """Compute views, traffic share and estimated watch time per video, day and source category.

    Categories are aggregated as columns and unpivoted after the join, so each feed is shuffled only once.
    """
    category_conditions = {
        category: F.col("source_category") == category
        for category in (*SOURCE_CATEGORIES, "other")
    }
    daily_traffic = traffic.groupBy(*VIDEO_DAY_KEY).agg(
        F.sum("views").alias("day_views"),
        *bucket_sums("views", category_conditions),
        *(
            F.bool_or(condition).alias(f"has_{category}")
            for category, condition in category_conditions.items()
        ),
    )
    unpivoted = unpivot_column_groups(
        daily_traffic.join(
            max_per_key(retention, VIDEO_DAY_KEY, _AVERAGE_COLUMNS),
            list(VIDEO_DAY_KEY),
            "left",
        ),
        [*VIDEO_DAY_KEY, "day_views", *_AVERAGE_COLUMNS],
        "source_category",
        {
            category: {"views": category, "is_present": f"has_{category}"}
            for category in category_conditions
        },
    )
    return unpivoted.filter("is_present").select(
        *VIDEO_DAY_KEY,
        "source_category",
        "views",
        F.try_divide("views", "day_views").alias("traffic_share"),
        *_AVERAGE_COLUMNS,
        (F.col("views") * F.col("average_view_duration_seconds"))
        .cast("double")
        .alias("estimated_watch_seconds"),
    )
