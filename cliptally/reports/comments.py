"""Reports on the comment feed and its moderation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.functions.aggregates import last_non_null
from cliptally.functions.times import MICROS_PER_HOUR, local_date, micros_between
from cliptally.marts.comments import COMMENT_KEY, match_comments
from cliptally.marts.gains import PUBLICATION_KEY
from cliptally.operators.graphs import find_roots
from cliptally.operators.joins import all_not_null, lookup_join, as_of_join


def comment_match_quality(comments: DataFrame, video_dim: DataFrame) -> DataFrame:
    """Count total and ambiguously matched comments per platform and match kind (direct, source video or unmatched)."""
    counts_by_target = comments.groupBy(
        "platform", "comment_video_id", "comment_instagram_media_id"
    ).count()
    matched = match_comments(counts_by_target, video_dim).fillna(
        {"match_kind": "unmatched", "candidate_count": 0}
    )
    return matched.groupBy("platform", "match_kind").agg(
        F.sum("count").alias("comment_count"),
        F.sum(F.when(F.col("candidate_count") > 1, F.col("count")).otherwise(0)).alias(
            "ambiguous_count"
        ),
        F.max("candidate_count").alias("max_candidates"),
    )


def comment_moderation_daily(comments: DataFrame) -> DataFrame:
    """Aggregate comment volume, flags, unchecked backlog and moderation latency per brand, platform and day."""
    is_flagged = F.col("moderation_flagged")
    latency_micros = micros_between("comment_published_at", "moderation_checked_at")
    return comments.groupBy(
        "brand_id", "platform", local_date("comment_published_at").alias("metric_date")
    ).agg(
        F.count("*").alias("comment_count"),
        F.count_if("is_reply").alias("reply_count"),
        F.count_if(is_flagged).alias("flagged_count"),
        F.count_if(is_flagged.isNull()).alias("unchecked_count"),
        F.avg(is_flagged.cast("int")).alias("flagged_rate"),
        (F.avg(F.when(latency_micros >= 0, latency_micros)) / MICROS_PER_HOUR).alias(
            "mean_hours_to_check"
        ),
    )


def comment_cache_coverage(gains: DataFrame, comments: DataFrame) -> DataFrame:
    """Compare each publication's cached comment count with the count reported by the platform."""
    reported_counts = gains.groupBy(*PUBLICATION_KEY, "brand_id").agg(
        last_non_null("lifetime_comments", "metric_date").alias("reported_comments")
    )
    cached_counts = comments.groupBy(*PUBLICATION_KEY).agg(
        F.count("*").alias("cached_comments")
    )
    joined = reported_counts.join(cached_counts, list(PUBLICATION_KEY), "left").fillna(
        {"cached_comments": 0}
    )
    return joined.withColumn(
        "coverage", F.try_divide("cached_comments", "reported_comments")
    )


def comments_video_as_of(comments: DataFrame, history: DataFrame) -> DataFrame:
    """Join each comment to its clip's title and status as of the time the comment was posted."""
    versions = history.select(
        F.col("id").alias("generated_video_id"),
        "valid_from",
        "valid_to",
        F.col("publish_status").alias("status_at_comment"),
        F.col("generated_title").alias("title_at_comment"),
    )
    comment_events = comments.select(
        "platform", "comment_id", "comment_published_at", "generated_video_id"
    )
    return as_of_join(
        comment_events, versions, ["generated_video_id"], "comment_published_at"
    ).drop("valid_to")


def comment_reply_trees(comments: DataFrame) -> DataFrame:
    """Resolve each comment's root, depth and thread size, flagging missing parents and cycles."""
    valid_comments = comments.filter(all_not_null(COMMENT_KEY))
    with_roots = find_roots(
        valid_comments, "comment_id", "parent_id", scope=["platform"]
    )
    # Aggregate and join back, because a window count would put a whole thread in one task.
    thread_key = ["top", "platform"]
    return lookup_join(
        with_roots,
        with_roots.groupBy(*thread_key).agg(F.count("*").alias("thread_size")),
        thread_key,
    ).select(
        "platform",
        "comment_id",
        F.col("top").alias("root_comment_id"),
        F.col("depth").cast("int"),
        "chain_end",
        "thread_size",
    )
