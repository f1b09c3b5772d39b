"""Cross-platform comment feed: the latest version of each comment, matched to its clip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.functions.times import is_blank, parse_wall_time
from cliptally.marts.videos import video_dimension
from cliptally.operators.dedupe import descending_nulls_last, latest_per_key
from cliptally.operators.joins import lookup_join, match_by_priority
from cliptally.sources.schemas import SCHEMAS

COMMENT_KEY = ("comment_id", "platform")

# Match types in priority order. Each maps a platform to its (comment column, clip column) join keys.
MATCH_RULES = {
    "direct": {
        "youtube": ("comment_video_id", "youtube_video_id"),
        "instagram": ("comment_instagram_media_id", "instagram_media_id"),
        "facebook": ("comment_video_id", "facebook_video_id"),
    },
    "fallback": {
        "instagram": ("comment_video_id", "source_video_id"),
        "facebook": ("comment_video_id", "source_video_id"),
    },
}

_FEED_COLUMN_RENAMES = {
    "video_id": "comment_video_id",
    "instagram_media_id": "comment_instagram_media_id",
    "video_title": "source_video_title",
    "author": "commenter_name",
    "text": "comment_text",
    "status": "comment_status",
    "updated_at": "comment_updated_at",
}
_CACHE_COLUMNS = [
    _FEED_COLUMN_RENAMES.get(name, name) for name in SCHEMAS["comment_cache"]
]
_TARGET_KEY = ("comment_video_id", "comment_instagram_media_id", "platform")
_RECENCY_COLUMNS = ("comment_updated_at", "comment_published_at")

_THREAD_COLUMNS = ("platform", "comment_id", "parent_id", "thread_id")
_BODY_COLUMNS = (
    "owner_user_id",
    "commenter_name",
    "comment_text",
    "comment_status",
    "moderation_flagged",
    "moderation_reason",
    "like_count",
    "comment_url",
    "comment_published_at",
    "comment_updated_at",
    "moderation_checked_at",
    "comment_video_id",
    "comment_instagram_media_id",
    "queue_id",
    "source_video_title",
)
_CLIP_COLUMNS = (
    "generated_video_id",
    "brand_id",
    "source_video_id",
    "youtube_video_id",
    "instagram_media_id",
    "facebook_video_id",
    "publish_status",
    "planned_publish_at",
    "video_published_at",
    "generated_title",
)


def normalize_comment_times(cache: DataFrame, strict: bool = False) -> DataFrame:
    """Return each row's raw timestamp and parsed wall-clock time. With `strict`, fail on invalid values."""
    parsed = cache.select(
        "platform",
        "comment_id",
        "published_at",
        parse_wall_time("published_at", strict).alias("comment_published_at"),
    )
    status = F.when(F.isnotnull("comment_published_at"), "parsed").when(
        is_blank("published_at"), "missing"
    )
    return parsed.withColumn("parse_status", status.otherwise("invalid"))


def build_comment_versions(cache: DataFrame) -> DataFrame:
    """Parse each cached row's publish time and rename its columns to match the feed schema."""
    published_at = parse_wall_time("published_at").alias("comment_published_at")
    return cache.select(*SCHEMAS["comment_cache"], published_at).withColumnsRenamed(
        _FEED_COLUMN_RENAMES
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each comment's latest version. Cache columns break ties, so input order never matters."""
    remaining_columns = set(versions.columns) - {*COMMENT_KEY, *_RECENCY_COLUMNS}
    tie_breakers = [name for name in _CACHE_COLUMNS if name in remaining_columns]
    return latest_per_key(
        versions, COMMENT_KEY, descending_nulls_last(*_RECENCY_COLUMNS, *tie_breakers)
    )


def latest_comments(cache: DataFrame) -> DataFrame:
    """Deduplicate the cache to the latest row per platform and comment ID."""
    return get_latest_versions(build_comment_versions(cache)).select(
        *_THREAD_COLUMNS, *_BODY_COLUMNS
    )


def comment_headers(cache: DataFrame) -> DataFrame:
    """Return the IDs, author and timestamps of `latest_comments` without reading the comment text.

    These columns precede the text in the sort order, so any versions still tied have the same values for them.
    """
    columns_before_text = _CACHE_COLUMNS[: _CACHE_COLUMNS.index("comment_text")]
    return get_latest_versions(
        build_comment_versions(cache).select(*columns_before_text, *_RECENCY_COLUMNS)
    )


def match_comments(comments: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add each comment's matching clip and match type. Ties go to the most recently updated clip."""
    clips = dimension.withColumnRenamed("published_at", "video_published_at")
    tie_breakers = ["updated_at", "generated_video_id"]
    return match_by_priority(
        comments, clips, "platform", MATCH_RULES, tie_breakers, _CLIP_COLUMNS
    )


def format_comment_feed(matched: DataFrame) -> DataFrame:
    """Project matched comments to the feed schema, adding a surrogate key and a reply flag."""
    key_parts = [F.coalesce(column, F.lit("")) for column in ("platform", "comment_id")]
    return matched.select(
        F.md5(F.concat_ws("|", *key_parts)).alias("comment_sk"),
        *_THREAD_COLUMNS,
        F.col("parent_id").isNotNull().alias("is_reply"),
        *_BODY_COLUMNS,
        *_CLIP_COLUMNS,
    )


def social_comments(cache: DataFrame, videos: DataFrame) -> DataFrame:
    """Build the comment feed from raw records, so a failed dimension build does not block it.

    Clips are matched once per distinct target key, so the comment text goes through only one join.
    """
    targets = build_comment_versions(cache).select(*_TARGET_KEY).distinct()
    clips = match_comments(targets, video_dimension(videos))
    return format_comment_feed(
        lookup_join(latest_comments(cache), clips, _TARGET_KEY, match_nulls=True)
    )
