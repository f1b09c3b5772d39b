"""Channel-level marts: subscriber growth and views by content type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.functions.aggregates import bucket_sums
from cliptally.operators.dedupe import descending_nulls_last, latest_per_key
from cliptally.operators.timeseries import with_lag_columns

CHANNEL_KEY = ("channel_id", "channel_type")

# Maps output columns to content types. Unlisted types add no views but still produce a row for the day.
CONTENT_BUCKETS = {
    "shorts_views": "SHORTS",
    "vod_views": "VIDEO_ON_DEMAND",
    "live_views": "LIVE_STREAM",
}


def best_subscriber_count() -> Column:
    """Return the most precise subscriber count available in a snapshot."""
    return F.coalesce(
        "subscriber_count_exact", "subscriber_count", "subscriber_count_api_rounded"
    )


def channel_growth(subscribers: DataFrame, keep_copies: bool = True) -> DataFrame:
    """Return each subscriber snapshot with its previous count and daily delta.

    A net change reported by the platform, even 0, takes precedence over the computed difference. Duplicate
    rows repeat that net change, so set `keep_copies=False` when summing across days.
    """
    counts = subscribers.select(
        "snapshot_date",
        "channel_type",
        "channel_id",
        "channel_name",
        "brand_id",
        "stats_source",
        best_subscriber_count().alias("subscriber_count"),
        "subscribers_gained",
        "subscribers_lost",
        "subscribers_net",
    )
    snapshots = counts if keep_copies else counts.distinct()
    lag_columns = {"subscriber_count": "prev_subscriber_count"}
    count_delta = F.col("subscriber_count") - F.col("prev_subscriber_count")
    lagged = with_lag_columns(
        snapshots, CHANNEL_KEY, "snapshot_date", lag_columns, has_copies=keep_copies
    )
    return lagged.withColumn(
        "daily_subscriber_delta", F.coalesce("subscribers_net", count_delta)
    )


def sort_growth_rows(growth: DataFrame, *tie_breakers: str) -> DataFrame:
    """Sort growth rows for display: by date descending, then by platform and channel name."""
    return growth.orderBy(
        F.desc("snapshot_date"),
        "channel_type",
        F.asc_nulls_last("channel_name"),
        *tie_breakers,
    )


def content_type_daily(content_types: DataFrame) -> DataFrame:
    """Pivot each brand's daily YouTube views into Shorts, on-demand and live columns.

    Rows are deduplicated by brand, date and content type, so only the latest is kept when several channels
    report the same key. A null fetch time or channel ID sorts as the latest.
    """
    newest_first = [
        F.desc_nulls_first("fetched_at"),
        F.desc_nulls_first("channel_id"),
        *descending_nulls_last("views", "owner_user_id"),
    ]
    normalized = content_types.withColumn(
        "content_type", F.upper("creator_content_type")
    )
    latest_reports = latest_per_key(
        normalized, ["brand_id", "metric_date", "content_type"], newest_first
    )
    buckets = {
        column: F.col("content_type") == name
        for column, name in CONTENT_BUCKETS.items()
    }
    daily_views = latest_reports.groupBy("brand_id", "metric_date").agg(
        F.max("owner_user_id").alias("owner_user_id"),
        F.max("channel_id").alias("channel_id"),
        *bucket_sums("views", buckets, empty=0),
        F.max("fetched_at").alias("effective_at"),
    )
    return daily_views.select(
        "brand_id",
        "owner_user_id",
        "channel_id",
        "metric_date",
        *CONTENT_BUCKETS,
        "effective_at",
    )
