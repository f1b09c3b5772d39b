"""The main mart: metric gains and completeness status for each publication and reporting day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.functions.numbers import counter_gain
from cliptally.functions.times import local_date
from cliptally.marts.platforms import TRACKED_PLATFORMS, platform_views
from cliptally.marts.videos import instagram_permalinks, platform_publications
from cliptally.operators.calendars import date_spine, fill_calendar
from cliptally.operators.dedupe import descending_nulls_last, latest_per_key
from cliptally.operators.joins import (
    all_not_null,
    lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from cliptally.operators.skew import (
    SALT,
    ROWS_PER_SALT,
    hot_keys,
    is_hot_key,
    is_sampled,
    salt_hot_keys,
    repartition_for_explode,
)
from cliptally.operators.timeseries import deduplicate_by_day, with_previous_observation
from cliptally.storage import materialize

METRICS = ("views", "likes", "comments")
LIFETIME_COLUMNS = {metric: f"lifetime_{metric}" for metric in METRICS}
GAIN_COLUMNS = {metric: f"{metric}_gain" for metric in METRICS}

PUBLICATION_KEY = ("generated_video_id", "platform")
COMPLETENESS_STATUSES = ("complete", "partial", "pending")

_COLLECTOR_KEY = ("brand_id", "platform")
_SERIES_KEY = ("platform_video_id", *_COLLECTOR_KEY)
_RECENCY_COLUMNS = ("effective_at", "snapshot_date")


def age_in_days() -> Column:
    """Return the number of days from the publish date to the metric date, starting at 0."""
    return F.datediff("metric_date", "platform_publish_date")


def _prepare_snapshots(snapshots: DataFrame) -> DataFrame:
    is_valid = all_not_null(["brand_id", "video_id"]) & F.col("channel_type").isin(
        *TRACKED_PLATFORMS
    )
    return snapshots.filter(is_valid).select(
        "brand_id",
        F.col("channel_type").alias("platform"),
        F.col("video_id").alias("platform_video_id"),
        F.coalesce(local_date("effective_at"), "snapshot_date").alias("metric_date"),
        platform_views().alias("lifetime_views"),
        F.col("likes").alias("lifetime_likes"),
        F.col("comments").alias("lifetime_comments"),
        "stats_source",
        "effective_at",
        "snapshot_date",
    )


def _collection_end_date() -> Column:
    # The max timestamp gives the max local date, so each group needs only one time zone conversion.
    max_fallback_date = F.max(F.when(F.isnull("effective_at"), F.col("snapshot_date")))
    return F.greatest(local_date(F.max("effective_at")), max_fallback_date).alias(
        "collection_end_date"
    )


def _get_end_dates_and_skewed_ids(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each collector's end date and the video IDs skewed by duplicates, in one column-pruned scan."""
    sampled = snapshots.withColumn(
        "platform_video_id", F.when(is_sampled(), F.col("platform_video_id"))
    )
    series_stats = materialize(
        sampled.groupBy(*_SERIES_KEY).agg(
            _collection_end_date(), F.count("*").alias("rows")
        )
    )
    end_dates = series_stats.groupBy(*_COLLECTOR_KEY).agg(
        F.max("collection_end_date").alias("collection_end_date")
    )
    return end_dates, series_stats.filter(
        F.col("platform_video_id").isNotNull() & is_hot_key("rows")
    ).select("platform_video_id")


def get_pacific_day_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each video's latest snapshot row per Los Angeles day, even if its counters are null."""
    return _get_latest_per_day(_prepare_snapshots(snapshots)).drop("snapshot_date")


def _get_latest_per_day(snapshots: DataFrame) -> DataFrame:
    return latest_per_key(
        snapshots,
        [*_SERIES_KEY, "metric_date"],
        descending_nulls_last(*_RECENCY_COLUMNS),
    )


def compute_collection_horizon(snapshots: DataFrame) -> DataFrame:
    """Return the last collection date per brand and platform, and its lag behind the latest date overall."""
    horizons = (
        _prepare_snapshots(snapshots)
        .groupBy(*_COLLECTOR_KEY)
        .agg(
            F.max("metric_date").alias("collection_end_date"),
            F.count_distinct("platform_video_id").alias("videos_seen"),
        )
    )
    max_end_date = horizons.agg(F.max("collection_end_date")).scalar()
    return horizons.withColumn(
        "days_behind", F.datediff(max_end_date, "collection_end_date")
    )


def build_publication_calendar(
    publications: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Build a date spine from each publish date to the last collection date for its brand and platform."""
    end_dates = (
        _prepare_snapshots(snapshots)
        .groupBy(*_COLLECTOR_KEY)
        .agg(_collection_end_date())
    )
    date_ranges = repartition_for_explode(
        lookup_join(publications, end_dates, _COLLECTOR_KEY, "inner"), *PUBLICATION_KEY
    )
    return date_spine(
        date_ranges, "platform_publish_date", "collection_end_date", "metric_date"
    ).select(
        *PUBLICATION_KEY,
        "metric_date",
        "brand_id",
        "platform_video_id",
        "platform_publish_date",
        age_in_days().alias("days_since_publish"),
    )


def publication_gains(publications: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build each publication's daily calendar with its snapshot, gains, baseline type and completeness.

    Snapshots are shuffled once, by series key. The daily deduplication, window, join and calendar fill all
    reuse that partitioning. Hot keys (video IDs with many duplicate snapshots or shared by many clips) are
    handled separately: their snapshots are deduplicated by day first and their clips are salted.
    """
    prepared = _prepare_snapshots(snapshots)
    video_key = ["platform_video_id"]
    end_dates, skewed_ids = _get_end_dates_and_skewed_ids(prepared)
    date_ranges = lookup_join(publications, end_dates, _COLLECTOR_KEY, "inner")
    hot_ids = skewed_ids.union(hot_keys(publications, video_key, ROWS_PER_SALT))
    if hot_ids.isEmpty():
        calendar = _build_unsalted_calendar(date_ranges, prepared)
    else:
        hot_ids = materialize(hot_ids)
        date_ranges = materialize(date_ranges)
        unsalted = _build_unsalted_calendar(
            null_safe_anti_join(date_ranges, hot_ids, video_key),
            null_safe_anti_join(prepared, hot_ids, video_key),
        )
        calendar = unsalted.unionByName(
            _build_salted_calendar(
                null_safe_semi_join(date_ranges, hot_ids, video_key),
                null_safe_semi_join(prepared, hot_ids, video_key),
            )
        )
    return _reset_pre_publication_baselines(calendar).select(
        *publications.columns,
        "metric_date",
        *LIFETIME_COLUMNS.values(),
        *(
            counter_gain(LIFETIME_COLUMNS[m], f"{LIFETIME_COLUMNS[m]}_previous").alias(
                GAIN_COLUMNS[m]
            )
            for m in METRICS
        ),
        _baseline_type().alias("baseline_kind"),
        _completeness_status().alias("completeness_status"),
        "has_snapshot",
        "stats_source",
        "effective_at",
    )


def _build_unsalted_calendar(date_ranges: DataFrame, snapshots: DataFrame) -> DataFrame:
    # Clustering snapshots by video greatly improves shuffle compression.
    clustered = snapshots.sortWithinPartitions(F.xxhash64("platform_video_id"))
    daily_snapshots = deduplicate_by_day(
        clustered, _SERIES_KEY, "metric_date", descending_nulls_last(*_RECENCY_COLUMNS)
    )
    return _build_calendar_days(date_ranges, daily_snapshots, _SERIES_KEY)


def _build_salted_calendar(date_ranges: DataFrame, snapshots: DataFrame) -> DataFrame:
    salted_inputs = salt_hot_keys(
        date_ranges,
        _get_latest_per_day(snapshots),
        _SERIES_KEY,
        spread_by=["generated_video_id"],
    )
    return _build_calendar_days(*salted_inputs, (*_SERIES_KEY, SALT)).drop(SALT)


def _build_calendar_days(
    date_ranges: DataFrame, daily_snapshots: DataFrame, series_key: Sequence[str]
) -> DataFrame:
    """Expand each date range to one row per day, with that day's snapshot, if any, and the previous values."""
    return fill_calendar(
        date_ranges,
        with_previous_observation(
            daily_snapshots, series_key, "metric_date", list(LIFETIME_COLUMNS.values())
        ),
        series_key,
        date="metric_date",
        start="platform_publish_date",
        end="collection_end_date",
        observed="has_snapshot",
    )


def _reset_pre_publication_baselines(calendar: DataFrame) -> DataFrame:
    """Null out baselines observed before the publish date, so counters start from 0 at publication."""
    baselines = {}
    for counter in LIFETIME_COLUMNS.values():
        is_valid_baseline = F.col(f"{counter}_previous_on") >= F.col(
            "platform_publish_date"
        )
        baselines |= {
            name: F.when(is_valid_baseline, F.col(name))
            for name in (f"{counter}_previous", f"{counter}_previous_on")
        }
    return calendar.withColumns(baselines)


def _baseline_type() -> Column:
    """Classify the baseline for the day's gains, using the first counter with a previous or current value."""
    counter_baselines = [
        F.when(F.isnotnull(column), baseline_type)
        for counter in LIFETIME_COLUMNS.values()
        for column, baseline_type in [
            (f"{counter}_previous", "previous_snapshot"),
            (counter, "zero_at_publication"),
        ]
    ]
    return F.when(
        F.col("has_snapshot"), F.coalesce(*counter_baselines, F.lit("missing"))
    )


def _completeness_status() -> Column:
    """Return 'pending' if any counter is null, 'partial' if a gain spans multiple days, else 'complete'."""
    baseline_dates = [
        F.coalesce(f"{counter}_previous_on", "platform_publish_date")
        for counter in LIFETIME_COLUMNS.values()
    ]
    max_gap_days = F.datediff("metric_date", F.least(*baseline_dates))
    has_all_counters = all_not_null(list(LIFETIME_COLUMNS.values()))
    return (
        F.when(~has_all_counters, "pending")
        .when(max_gap_days > 1, "partial")
        .otherwise("complete")
    )


def daily_gains(
    dimension: DataFrame, snapshots: DataFrame, queue: DataFrame
) -> DataFrame:
    """Compute non-negative daily gains per publication on a gap-free calendar, including the clip's links."""
    publications = lookup_join(
        platform_publications(dimension),
        instagram_permalinks(queue),
        ["instagram_media_id", "brand_id"],
    )
    return publication_gains(publications, snapshots).select(
        "metric_date",
        "brand_id",
        "generated_video_id",
        "source_video_id",
        "generated_title",
        "platform",
        "platform_video_id",
        "youtube_video_id",
        "instagram_media_id",
        "facebook_video_id",
        "instagram_permalink",
        "canonical_publish_date",
        "platform_publish_date",
        *LIFETIME_COLUMNS.values(),
        *GAIN_COLUMNS.values(),
        "baseline_kind",
        "completeness_status",
        "has_snapshot",
        "stats_source",
        "effective_at",
    )
