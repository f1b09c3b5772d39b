"""Declared schemas of the raw tables.

`timestamp_ntz` columns hold UTC wall-clock time; `timestamp` columns are instants. All columns are nullable.
"""

_SNAPSHOT_COLUMNS = {
    "snapshot_date": "date",
    "effective_at": "timestamp_ntz",
    "channel_type": "string",
    "video_id": "string",
    "channel_id": "string",
    "channel_name": "string",
    "video_title": "string",
    "impressions": "bigint",
    "views": "bigint",
    "comments": "bigint",
    "likes": "bigint",
    "shares": "bigint",
    "reach": "bigint",
    "saved": "bigint",
    "stats_source": "string",
    "brand_id": "string",
}

SCHEMAS: dict[str, dict[str, str]] = {
    # The publishing record of each clip. May include older versions of the same `id`.
    "generated_videos": {
        "id": "bigint",
        "brand_id": "string",
        "source_video_id": "string",
        "source_channel_type": "string",
        "clip_filename": "string",
        "output_filename": "string",
        "storage_file_key": "string",
        "generation_status": "string",
        "publish_status": "string",
        "youtube_video_id": "string",
        "instagram_media_id": "string",
        "facebook_video_id": "string",
        "tiktok_video_id": "string",
        "planned_publish_at": "timestamp_ntz",
        "published_at": "timestamp_ntz",
        "plan_run_id": "string",
        "raw_plan_entry_json": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "generated_title": "string",
        "generated_description": "string",
        "generated_excerpt": "string",
        "generated_transcript_full": "string",
        "youtube_published_at": "timestamp_ntz",
        "instagram_published_at": "timestamp_ntz",
        "facebook_published_at": "timestamp_ntz",
        "tiktok_published_at": "timestamp_ntz",
        "primary_publish_platform": "string",
    },
    # A snapshot of the lifetime counters per day, platform and published video. Null means "not observed".
    # Rows that share this key are exact duplicates.
    "video_snapshots": _SNAPSHOT_COLUMNS,
    # A snapshot of the subscriber count per day, platform and channel.
    "channel_subscribers": {
        "snapshot_date": "date",
        "effective_at": "timestamp_ntz",
        "channel_type": "string",
        "channel_id": "string",
        "channel_name": "string",
        "subscriber_count": "bigint",
        "stats_source": "string",
        "subscriber_count_exact": "bigint",
        "subscribers_gained": "bigint",
        "subscribers_lost": "bigint",
        "subscribers_net": "bigint",
        "subscriber_count_api_rounded": "bigint",
        "brand_id": "string",
    },
    # Daily views per YouTube video and traffic source type. Values are additive.
    "traffic_sources": {
        "snapshot_date": "date",
        "video_id": "string",
        "traffic_source_type": "string",
        "views": "int",
        "fetched_at": "timestamp",
        "generated_video_id": "bigint",
        "owner_user_id": "string",
        "brand_id": "string",
    },
    # Daily retention metrics per YouTube video. The percentage exceeds 100 when viewers loop the video.
    "video_retention": {
        "snapshot_date": "date",
        "video_id": "string",
        "views": "int",
        "average_view_duration_seconds": "decimal(18,6)",
        "average_view_percentage": "decimal(18,6)",
        "subscribers_gained": "int",
        "fetched_at": "timestamp",
        "generated_video_id": "bigint",
        "owner_user_id": "string",
        "brand_id": "string",
    },
    # Channel-level YouTube views per reporting day and content type.
    "channel_content_types": {
        "brand_id": "string",
        "owner_user_id": "string",
        "channel_id": "string",
        "metric_date": "date",
        "creator_content_type": "string",
        "views": "bigint",
        "fetched_at": "timestamp",
    },
    # One row per fetch of a comment. `published_at` is a raw string in the platform's own format.
    "comment_cache": {
        "platform": "string",
        "comment_id": "string",
        "parent_id": "string",
        "thread_id": "string",
        "video_id": "string",
        "instagram_media_id": "string",
        "queue_id": "bigint",
        "owner_user_id": "string",
        "video_title": "string",
        "author": "string",
        "text": "string",
        "status": "string",
        "comment_url": "string",
        "published_at": "string",
        "like_count": "bigint",
        "moderation_flagged": "boolean",
        "moderation_reason": "string",
        "moderation_checked_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    # One row per attempt to post a clip on Instagram.
    "instagram_queue": {
        "id": "bigint",
        "brand_id": "string",
        "instagram_media_id": "string",
        "permalink": "string",
        "updated_at": "timestamp_ntz",
    },
    # One row per brand. Closed brands are deleted from this table but remain in the feeds.
    "brands": {
        "id": "string",
        "owner_user_id": "string",
        "name": "string",
        "slug": "string",
        "is_default": "boolean",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    # Incremental loads of new, late-arriving and revised counter snapshots.
    "snapshot_updates": {**_SNAPSHOT_COLUMNS, "loaded_at": "timestamp_ntz"},
    # The publishing records as captured by each run of the history job.
    "video_captures": {
        "id": "bigint",
        "captured_at": "timestamp_ntz",
        "brand_id": "string",
        "source_video_id": "string",
        "source_channel_type": "string",
        "generation_status": "string",
        "publish_status": "string",
        "planned_publish_at": "timestamp_ntz",
        "published_at": "timestamp_ntz",
        "youtube_published_at": "timestamp_ntz",
        "instagram_published_at": "timestamp_ntz",
        "facebook_published_at": "timestamp_ntz",
        "tiktok_published_at": "timestamp_ntz",
        "primary_publish_platform": "string",
        "generated_title": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
}

# Source tables for the marts.
MART_SOURCES = (
    "generated_videos",
    "video_snapshots",
    "channel_subscribers",
    "traffic_sources",
    "video_retention",
    "channel_content_types",
    "comment_cache",
    "instagram_queue",
)
