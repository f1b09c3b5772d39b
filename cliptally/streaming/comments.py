"""Streaming jobs over the comment cache."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.functions.times import hour_start, parse_wall_time, week_start
from cliptally.marts.catalog import Catalog
from cliptally.marts.comments import (
    COMMENT_KEY,
    format_comment_feed,
    build_comment_versions,
    match_comments,
    get_latest_versions,
)
from cliptally.operators.calendars import aggregate_event_slots, merge_intervals
from cliptally.operators.dedupe import (
    max_per_key,
    descending_nulls_last,
    latest_per_key,
)
from cliptally.operators.joins import (
    all_not_null,
    lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from cliptally.operators.reshape import union_all
from cliptally.sources.files import stream_source
from cliptally.sources.warehouse import Table, Warehouse, cached, distinct_dates
from cliptally.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

# Maximum gap between consecutive comments in a burst, and the minimum size of a reported burst.
BURST_GAP = datetime.timedelta(minutes=30)
MIN_BURST_COMMENTS = 3

_LIVE_FEED_COLUMNS = (
    "platform",
    "comment_id",
    "comment_sk",
    "is_reply",
    "commenter_name",
    "comment_text",
    "comment_status",
    "moderation_flagged",
    "like_count",
    "comment_published_at",
    "comment_updated_at",
    "generated_video_id",
    "brand_id",
    "generated_title",
)
_VIDEO_KEY = ("video_id", "platform")

# Comment timestamps are parsed from dirty strings. Clamping to these Mondays bounds the number of weekly partitions.
_PARTITION_WEEK_BOUNDS = (datetime.date(2005, 1, 3), datetime.date(2050, 1, 3))


def stream_comment_feed(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Incrementally update the matched comment feed as comments, edits and moderation results arrive.

    The table retains every comment cache column, so late-arriving versions are ranked as in a batch run.
    A narrow index table maps each comment to its weekly partition, so a batch reads only the affected weeks.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feed_table = warehouse.table("live_comment_feed", partition_by="cohort_week")
    index_table = warehouse.table("live_comment_feed_weeks", partition_by="cohort_week")
    video_dim = Catalog(spark, source_dir)["video_dimension"]
    raw_comments = stream_source(
        spark, source_dir, "comment_cache", pace.files_per_batch
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(
            _with_cohort(
                match_comments(get_latest_versions(batch), video_dim), index_table
            )
        ) as updates:
            # Write the index first so that a batch replayed after a restart resolves to the same partitions.
            index_table.upsert(updates.select(*COMMENT_KEY, "cohort_week"), COMMENT_KEY)
            feed_table.merge(
                updates,
                lambda existing, incoming: get_latest_versions(
                    existing.unionByName(incoming)
                ),
            )

    run_stream(
        build_comment_versions(raw_comments), process_batch, warehouse, feed_table, pace
    )
    return format_comment_feed(feed_table.read()).select(*_LIVE_FEED_COLUMNS)


def _partition_week(time: Column | str) -> Column:
    """Return the partition week for `time`, clamped to `_PARTITION_WEEK_BOUNDS`. The timestamp is unchanged."""
    week, (min_week, max_week) = week_start(time), _PARTITION_WEEK_BOUNDS
    return (
        F.when(week < min_week, min_week)
        .when(week > max_week, max_week)
        .otherwise(week)
    )


def _with_cohort(comments: DataFrame, index_table: Table) -> DataFrame:
    """Add `cohort_week`, the week a comment was posted. It is assigned when first seen and never changes.

    Comments are mostly re-fetched soon after posting, so a batch rewrites few partitions. Partitioning by
    a hash of the key would make every batch rewrite the whole table.
    """
    default_week = _partition_week(
        F.coalesce("comment_published_at", "comment_updated_at")
    )
    if not index_table.exists():
        return comments.withColumn("cohort_week", default_week)
    cohorts = index_table.read().select(
        *COMMENT_KEY, F.struct("cohort_week").alias("placed")
    )
    matched = null_safe_semi_join(cohorts, comments, COMMENT_KEY)
    cohort = F.when(F.col("placed").isNull(), default_week).otherwise(
        F.col("placed.cohort_week")
    )
    return (
        lookup_join(comments, matched, COMMENT_KEY, match_nulls=True)
        .withColumn("cohort_week", cohort)
        .drop("placed")
    )


def _read_timestamped_comments(
    spark: SparkSession, source_dir: str, pace: TriggerConfig
) -> DataFrame:
    """Stream the comments that have an ID and a parseable timestamp, adding `posted_at` and its partition `week`."""
    raw_comments = stream_source(
        spark, source_dir, "comment_cache", pace.files_per_batch
    )
    parsed = raw_comments.withColumn("posted_at", parse_wall_time("published_at"))
    return parsed.filter(all_not_null(["comment_id", "posted_at"])).withColumn(
        "week", _partition_week("posted_at")
    )


def stream_comment_activity(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Count distinct and flagged comments per owner, platform and hour.

    A deduplication table tracks the comments seen in each hour, so later versions are not double-counted.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    seen_table = warehouse.table("live_comment_activity_seen", partition_by="week")
    counts_table = warehouse.table("live_comment_activity", partition_by="week")
    group_keys = ["owner_user_id", "platform", "hour_start", "week"]
    comments = _read_timestamped_comments(spark, source_dir, pace).withColumn(
        "hour_start", hour_start("posted_at")
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        weeks = seen_table.fold(
            batch,
            lambda df: max_per_key(
                df, ["comment_id", *group_keys], ["moderation_flagged"]
            ),
        )
        aggregations = F.count("*").alias("comment_count"), F.count_if(
            "moderation_flagged"
        ).alias("flagged_count")
        hourly_counts = seen_table.read(weeks).groupBy(*group_keys).agg(*aggregations)
        counts_table.merge(hourly_counts, lambda _, recomputed: recomputed)

    run_stream(
        comments.select("comment_id", *group_keys, "moderation_flagged"),
        process_batch,
        warehouse,
        counts_table,
        pace,
    )
    return counts_table.read().drop("week")


def stream_comment_bursts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Sessionize each video's comments into bursts. A late-arriving comment may merge two bursts.

    Bursts of any size are stored because they may still grow. A deduplication table tracks the comments counted.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    seen_table = warehouse.table("live_comment_bursts_seen", partition_by="week")
    bursts_table = warehouse.table("live_comment_bursts", partition_by="week")
    events = _read_timestamped_comments(spark, source_dir, pace).filter(
        all_not_null(_VIDEO_KEY)
    )
    event_key = ["comment_id", *_VIDEO_KEY, "posted_at", "week"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.distinct()
        # Commit the bursts first, with the batch ID, so a restart between the two writes replays only the second.
        if not bursts_table.has_reached(batch_id):
            bursts_table.upsert(
                _changed_bursts(incoming, seen_table, bursts_table),
                [*_VIDEO_KEY, "last_at"],
                progress=batch_id,
            )
        seen_table.upsert(incoming, event_key)

    run_stream(events.select(*event_key), process_batch, warehouse, bursts_table, pace)
    reported_bursts = bursts_table.read().filter(
        F.col("comment_count") >= MIN_BURST_COMMENTS
    )
    return reported_bursts.select(
        "platform", "video_id", "first_at", "last_at", "comment_count"
    )


def _changed_bursts(
    incoming: DataFrame, seen_table: Table, bursts_table: Table
) -> DataFrame:
    """Recompute the bursts that the incoming events may affect, assigning each to the week it ends in.

    When an existing burst's end time advances, a tombstone with a count of 0 is left under its old key.
    """
    gap_micros = BURST_GAP // datetime.timedelta(microseconds=1)
    candidates = []
    if bursts_table.exists():
        weeks = distinct_dates(incoming, "week")
        incoming = null_safe_anti_join(
            incoming, seen_table.read(weeks), incoming.columns
        )
        min_week = min(weeks, default=datetime.date.max)
        recent_bursts = bursts_table.read(
            [week for week in bursts_table.partitions() if (min_week - week).days <= 7]
        )
        candidates.append(
            null_safe_semi_join(
                recent_bursts.filter(F.col("comment_count") > 0), incoming, _VIDEO_KEY
            )
        )

    slots = aggregate_event_slots(
        incoming, _VIDEO_KEY, "posted_at", gap_micros, "comment_count"
    )
    merged = merge_intervals(
        union_all([slots, *candidates]), _VIDEO_KEY, gap_micros, "comment_count"
    )
    tombstones = [
        existing.withColumn("comment_count", F.lit(0)) for existing in candidates
    ]
    changed = latest_per_key(
        union_all([merged, *tombstones]),
        [*_VIDEO_KEY, "last_at"],
        descending_nulls_last("comment_count"),
    )
    return changed.withColumn("week", _partition_week("last_at"))
