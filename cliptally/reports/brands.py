"""Reports per brand and channel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.functions.aggregates import last_non_null
from cliptally.functions.times import local_date, month_start, week_start
from cliptally.marts.channels import CHANNEL_KEY, CONTENT_BUCKETS
from cliptally.marts.gains import COMPLETENESS_STATUSES, GAIN_COLUMNS
from cliptally.operators.dedupe import top_n_per_key
from cliptally.operators.joins import all_not_null, lookup_join
from cliptally.operators.reshape import union_all
from cliptally.operators.timeseries import series_window
from cliptally.storage import materialize

_BRAND_DAY_KEY = ("brand_id", "metric_date")


def _summed_gains() -> list[Column]:
    return [F.sum(gain_col).alias(gain_col) for gain_col in GAIN_COLUMNS.values()]


def _status_counts() -> list[Column]:
    return [
        F.count_if(F.col("completeness_status") == status).alias(f"{status}_count")
        for status in COMPLETENESS_STATUSES
    ]


def brand_daily_gains(gains: DataFrame) -> DataFrame:
    """Aggregate gains per brand, platform and day, with publication counts by completeness status."""
    grouped = gains.groupBy("brand_id", "platform", "metric_date")
    return grouped.agg(
        *_summed_gains(), F.count("*").alias("publications"), *_status_counts()
    )


def brand_daily_overview(
    gains: DataFrame, content: DataFrame, growth: DataFrame, comments: DataFrame
) -> DataFrame:
    """Aggregate clip gains, channel-wide views, subscriber change and new comments per brand and day.

    The four inputs are unioned and aggregated once to avoid joins.
    """
    youtube_views_gain = F.when(F.col("platform") == "youtube", F.col("views_gain"))
    combined = union_all(
        [
            gains.select(
                *_BRAND_DAY_KEY,
                "views_gain",
                youtube_views_gain.alias("youtube_views_gain"),
            ),
            content.select(*_BRAND_DAY_KEY, *CONTENT_BUCKETS),
            growth.select("brand_id", "snapshot_date", "daily_subscriber_delta").toDF(
                *_BRAND_DAY_KEY, "subscriber_delta"
            ),
            comments.select(
                "brand_id", local_date("comment_published_at"), F.lit(1)
            ).toDF(*_BRAND_DAY_KEY, "comment"),
        ]
    )
    measure_cols = [
        "views_gain",
        "youtube_views_gain",
        *CONTENT_BUCKETS,
        "subscriber_delta",
    ]
    grouped = combined.filter(all_not_null(_BRAND_DAY_KEY)).groupBy(*_BRAND_DAY_KEY)
    return grouped.agg(
        *(F.sum(name).alias(name) for name in measure_cols),
        F.count("comment").alias("new_comments"),
    )


def gains_rollup(gains: DataFrame, brands: DataFrame) -> DataFrame:
    """Roll up monthly gains and active clips per platform, with brand and owner subtotals and an overall total."""
    monthly_gains = gains.groupBy(
        month_start("metric_date").alias("month_start"),
        "brand_id",
        "platform",
        "generated_video_id",
    ).agg(*_summed_gains(), F.bool_or(F.col("views_gain") > 0).alias("is_active"))
    with_owner = lookup_join(
        monthly_gains,
        brands.select(F.col("id").alias("brand_id"), "owner_user_id"),
        ["brand_id"],
    )

    hierarchy = ["month_start", "owner_user_id", "brand_id", "platform"]
    rollup_level = (
        F.when(F.grouping("platform") == 0, "platform")
        .when(F.grouping("brand_id") == 0, "brand")
        .when(F.grouping("owner_user_id") == 0, "owner")
        .otherwise("all")
    )
    active_videos = F.count_distinct(
        F.when(F.col("is_active"), F.col("generated_video_id"))
    )
    totals = with_owner.groupingSets(
        [hierarchy[: depth + 1] for depth in range(len(hierarchy))], *hierarchy
    ).agg(
        rollup_level.alias("level"),
        *_summed_gains(),
        active_videos.alias("active_videos"),
    )
    return totals.select(
        "month_start", "level", *hierarchy[1:], *GAIN_COLUMNS.values(), "active_videos"
    )


def top_videos_weekly(gains: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most viewed clips per brand and week, with their previous week's rank.

    Ranking all of a brand's clips would put them in one task, so only the top N are ranked. The previous
    rank may fall far outside the top N and is computed by counting the clips that sort at or above it.
    """
    clip_id_col = "generated_video_id"
    partition_cols = ["brand_id", "week_start"]
    weekly_views = materialize(
        gains.groupBy(
            clip_id_col,
            "brand_id",
            "generated_title",
            week_start("metric_date").alias("week_start"),
        )
        .agg(F.sum("views_gain").alias("views_gain"))
        .filter(F.col("views_gain") > 0)
        .withColumn(
            "earlier_views",
            _previous_week_value("views_gain", [clip_id_col, "brand_id"]),
        )
    )
    top_clips = top_n_per_key(
        weekly_views,
        partition_cols,
        [F.desc("views_gain"), F.asc(clip_id_col)],
        top_n,
        "place",
    )

    peers = weekly_views.select(
        "brand_id",
        F.date_add("week_start", 7).alias("week_start"),
        F.col(clip_id_col).alias("rival"),
        F.col("views_gain").alias("rival_views"),
    )
    prev_views = F.col("earlier_views")
    peer_views = F.col("rival_views")
    at_or_above = (peer_views > prev_views) | (
        (peer_views == prev_views) & (F.col("rival") <= F.col(clip_id_col))
    )
    prev_ranks = (
        lookup_join(
            peers,
            top_clips.select(*partition_cols, clip_id_col, prev_views),
            partition_cols,
            "inner",
            condition=at_or_above,
        )
        .groupBy(clip_id_col, *partition_cols)
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    return top_clips.join(prev_ranks, [clip_id_col, *partition_cols], "left").select(
        *partition_cols,
        "place",
        clip_id_col,
        "generated_title",
        "views_gain",
        "previous_place",
    )


def _previous_week_value(value_col: str, keys: list[str]) -> Column:
    """Return `value_col` lagged by exactly one week, or null if that week is missing."""
    window = series_window(keys, "week_start")
    return F.when(
        F.datediff("week_start", F.lag("week_start").over(window)) == 7,
        F.lag(value_col).over(window),
    )


def channel_growth_weekly(growth: DataFrame) -> DataFrame:
    """Compute each channel's weekly net change, closing subscriber count and week-over-week growth rate."""
    weekly_growth = growth.groupBy(
        "channel_type", "channel_id", week_start("snapshot_date").alias("week_start")
    ).agg(
        F.count("*").alias("days_observed"),
        F.sum("daily_subscriber_delta").alias("net_change"),
        last_non_null("subscriber_count", "snapshot_date").alias("closing_count"),
    )
    opening_count = F.col("opening_count")
    return (
        weekly_growth.withColumn(
            "opening_count", _previous_week_value("closing_count", list(CHANNEL_KEY))
        )
        .withColumn(
            "growth_rate",
            F.try_divide(F.col("closing_count") - opening_count, opening_count),
        )
        .drop("opening_count")
    )


def attribution_coverage(insights: DataFrame) -> DataFrame:
    """Compute the share of each brand's daily YouTube views that the traffic feed attributes to a source."""
    attributed_views = F.when(
        F.col("views").isNotNull(), F.coalesce("source_attributed_views", F.lit(0))
    )
    daily_totals = insights.groupBy(*_BRAND_DAY_KEY).agg(
        *_status_counts(),
        F.sum("views").alias("views"),
        F.sum(attributed_views).alias("attributed_views"),
    )
    return daily_totals.withColumn(
        "coverage", F.try_divide("attributed_views", "views")
    )
