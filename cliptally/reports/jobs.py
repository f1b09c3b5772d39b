"""Entry points for the reports.

Jobs read the stored marts if `warehouse_dir` is given, and otherwise compute them from the raw tables.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from cliptally.marts.catalog import Catalog
from cliptally.reports import (
    brands,
    comments,
    content,
    duplicates,
    estimates,
    publications,
    publishing,
)

# Default date range for the publishing backlog report.
BACKLOG_FIRST_DAY = datetime.date(2024, 10, 20)
BACKLOG_LAST_DAY = datetime.date(2025, 3, 19)


def counters_forward_filled(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forward-fill missing daily values of each lifetime counter so that charts have no gaps."""
    return publications.counters_forward_filled(
        Catalog(spark, source_dir, warehouse_dir)["publication_gains"]
    )


def running_gains(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return view, like and comment gains in long format with running totals, trailing sums and corrections."""
    return publications.running_gains(
        Catalog(spark, source_dir, warehouse_dir)["publication_gains"]
    )


def collection_gaps(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the date ranges in which a publication has no snapshots, for planning backfills."""
    return publications.collection_gaps(
        Catalog(spark, source_dir, warehouse_dir)["publication_gains"]
    )


def view_spikes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect days on which a clip's views spiked relative to its previous seven days."""
    return publications.view_spikes(
        Catalog(spark, source_dir, warehouse_dir)["publication_gains"]
    )


def launch_window_views(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare publications at equal age by their views in the first 3, 7 and 28 days."""
    return publications.launch_window_views(
        Catalog(spark, source_dir, warehouse_dir)["publication_gains"]
    )


def cross_platform_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each clip's current lifetime views across platforms."""
    return publications.cross_platform_totals(
        Catalog(spark, source_dir, warehouse_dir)["publication_gains"]
    )


def brand_daily_gains(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate daily gains per brand and platform, with counts by completeness status."""
    return brands.brand_daily_gains(
        Catalog(spark, source_dir, warehouse_dir)["publication_gains"]
    )


def brand_daily_overview(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the dashboard overview: gains, channel views, subscribers and comments per brand and day."""
    catalog = Catalog(spark, source_dir, warehouse_dir)
    return brands.brand_daily_overview(
        catalog["publication_gains"],
        catalog["content_type_daily"],
        catalog["distinct_channel_growth"],
        catalog["matched_comment_headers"],
    )


def gains_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up monthly gains with platform, brand and owner subtotals and an overall total."""
    catalog = Catalog(spark, source_dir, warehouse_dir)
    return brands.gains_rollup(catalog["publication_gains"], catalog["brands"])


def top_videos_weekly(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank the ten most viewed clips per brand and week, with their previous week's rank."""
    return brands.top_videos_weekly(
        Catalog(spark, source_dir, warehouse_dir)["publication_gains"]
    )


def channel_growth_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each channel's subscriber count, net change and growth rate by week."""
    return brands.channel_growth_weekly(
        Catalog(spark, source_dir)["distinct_channel_growth"]
    )


def attribution_coverage(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the share of each brand's daily YouTube views with a known traffic source."""
    return brands.attribution_coverage(
        Catalog(spark, source_dir, warehouse_dir)["daily_insights"]
    )


def lifecycle_enriched(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return daily YouTube views by age, enriched with the video's title, retention tier and discovery label."""
    catalog = Catalog(spark, source_dir, warehouse_dir)
    return content.lifecycle_enriched(
        catalog["daily_deltas"],
        catalog["generated_videos"],
        catalog["performance_summary"],
    )


def lifecycle_curves(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute mean and median daily views by age for each retention tier and discovery label."""
    return content.lifecycle_curves(
        lifecycle_enriched(spark, source_dir, warehouse_dir)
    )


def content_strategy_matrix(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Break down each brand's views and new subscribers by discovery label, retention tier and looping."""
    return content.content_strategy_matrix(
        Catalog(spark, source_dir, warehouse_dir)["performance_summary"]
    )


def publish_slot_performance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare first-week views by publish weekday and hour."""
    catalog = Catalog(spark, source_dir, warehouse_dir)
    return content.publish_slot_performance(
        catalog["publication_gains"], catalog["video_dimension"]
    )


def source_video_yield(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report clip counts, total views and the most viewed clip for each source video."""
    catalog = Catalog(spark, source_dir, warehouse_dir)
    return content.source_video_yield(
        catalog["publication_gains"], catalog["video_dimension"]
    )


def publish_delays(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure the delay between planned and actual publish times per brand and platform."""
    return publishing.publish_delays(
        Catalog(spark, source_dir, warehouse_dir)["video_dimension"]
    )


def publish_status_transitions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report transitions between publishing statuses and the time clips spend in each."""
    return publishing.publish_status_transitions(
        Catalog(spark, source_dir, warehouse_dir)["video_history"]
    )


def publishing_backlog_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: datetime.date = BACKLOG_FIRST_DAY,
    last_day: datetime.date = BACKLOG_LAST_DAY,
) -> DataFrame:
    """Reconstruct daily clip counts per brand and publishing status."""
    history = Catalog(spark, source_dir, warehouse_dir)["video_history"]
    return publishing.publishing_backlog_daily(history, first_day, last_day)


def duplicate_video_groups(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group clips that share published IDs, directly or transitively."""
    return duplicates.duplicate_video_groups(
        Catalog(spark, source_dir, warehouse_dir)["video_dimension"]
    )


def comment_match_quality(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report how comments are matched to clips on each platform, and how many matches are ambiguous."""
    catalog = Catalog(spark, source_dir, warehouse_dir)
    return comments.comment_match_quality(
        catalog["comment_headers"], catalog["video_dimension"]
    )


def comment_moderation_daily(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report daily comment volume, flags, unchecked backlog and moderation latency."""
    return comments.comment_moderation_daily(
        Catalog(spark, source_dir, warehouse_dir)["social_comments"]
    )


def comment_cache_coverage(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare cached and platform-reported comment counts to identify publications with missing comments."""
    catalog = Catalog(spark, source_dir, warehouse_dir)
    return comments.comment_cache_coverage(
        catalog["publication_gains"], catalog["matched_comment_headers"]
    )


def comments_video_as_of(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each comment to its clip's title and status as of the time the comment was posted."""
    catalog = Catalog(spark, source_dir, warehouse_dir)
    return comments.comments_video_as_of(
        catalog["matched_comment_headers"], catalog["video_history"]
    )


def comment_reply_trees(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild reply threads from parent IDs, resolving each comment's root and depth."""
    return comments.comment_reply_trees(
        Catalog(spark, source_dir, warehouse_dir)["comment_headers"]
    )


def approx_distinct_commenters(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct commenters per brand and platform, by month and overall."""
    return estimates.distinct_commenters(
        Catalog(spark, source_dir, warehouse_dir)["matched_comment_headers"]
    )


def approx_gain_percentiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate benchmark percentiles of daily view gains by platform and age in weeks."""
    return estimates.gain_percentiles(
        Catalog(spark, source_dir, warehouse_dir)["publication_gains"]
    )


def approx_top_commented_videos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the fifty videos that put the most load on the comment cache and its moderation."""
    return estimates.most_commented_videos(Catalog(spark, source_dir)["comment_cache"])
