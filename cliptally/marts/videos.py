"""Clip-level models: the latest publishing record and per-platform publications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.functions.times import local_date
from cliptally.marts.platforms import (
    PUBLISHED_AT_COLUMNS,
    PUBLISHED_ID_COLUMNS,
    TRACKED_PLATFORMS,
)
from cliptally.operators.dedupe import descending_nulls_last, latest_per_key
from cliptally.operators.joins import all_not_null
from cliptally.operators.reshape import unpivot_column_groups

# Defined as a Spark SQL template over `{source}`, because a catalog stores views as SQL text.
CONTENT_VIEW_SQL = """
    select id as generated_video_id, generated_title, generated_description, generated_excerpt,
        generated_transcript_full, created_at, updated_at
    from (
        select *, row_number() over (
            partition by id order by updated_at desc nulls last, created_at desc nulls last
        ) as _place
        from {source}
    )
    where _place = 1
"""


def is_published() -> Column:
    return F.col("publish_status") == "published"


def get_latest_records(videos: DataFrame) -> DataFrame:
    """Return the latest publishing record for each clip, with all its columns."""
    return latest_per_key(
        videos, ["id"], descending_nulls_last("updated_at", "created_at")
    )


def video_dimension(videos: DataFrame) -> DataFrame:
    """Return one row per clip with its publish status and per-platform IDs and publish times."""
    return get_latest_records(videos).select(
        F.col("id").alias("generated_video_id"),
        "brand_id",
        "source_video_id",
        "publish_status",
        "primary_publish_platform",
        *PUBLISHED_ID_COLUMNS.values(),
        "planned_publish_at",
        "published_at",
        *PUBLISHED_AT_COLUMNS.values(),
        "generated_title",
        "created_at",
        "updated_at",
    )


def video_content(videos: DataFrame) -> DataFrame:
    """Return one row per clip with the long text columns excluded from the dimension."""
    return videos.sparkSession.sql(CONTENT_VIEW_SQL, source=videos)


def platform_publications(dimension: DataFrame) -> DataFrame:
    """Return one row per published clip and tracked platform that has both an ID and a publish time.

    The canonical date comes from the clip's earliest publish time on any tracked platform, even one with no ID.
    """
    first_published_at = F.least(
        *(PUBLISHED_AT_COLUMNS[platform] for platform in TRACKED_PLATFORMS)
    )
    clip_columns = [
        "brand_id",
        "source_video_id",
        "generated_title",
        *(PUBLISHED_ID_COLUMNS[p] for p in TRACKED_PLATFORMS),
    ]
    unpivoted = unpivot_column_groups(
        dimension.filter(is_published() & F.col("brand_id").isNotNull()),
        [
            "generated_video_id",
            *clip_columns,
            first_published_at.alias("first_published_at"),
        ],
        "platform",
        {
            p: {
                "platform_video_id": PUBLISHED_ID_COLUMNS[p],
                "published_at": PUBLISHED_AT_COLUMNS[p],
            }
            for p in TRACKED_PLATFORMS
        },
    )
    return unpivoted.filter(all_not_null(["platform_video_id", "published_at"])).select(
        "generated_video_id",
        "platform",
        "platform_video_id",
        *clip_columns,
        local_date("published_at").alias("platform_publish_date"),
        local_date("first_published_at").alias("canonical_publish_date"),
    )


def instagram_permalinks(queue: DataFrame) -> DataFrame:
    """Return the permalink from the latest queue entry per brand and Instagram post, even if it is null."""
    newest_first = [
        F.desc_nulls_last("updated_at"),
        F.desc_nulls_first("id"),
        F.desc_nulls_last("permalink"),
    ]
    posted_entries = queue.filter(F.col("instagram_media_id").isNotNull())
    return latest_per_key(
        posted_entries, ["instagram_media_id", "brand_id"], newest_first
    ).select(
        "brand_id",
        "instagram_media_id",
        F.col("permalink").alias("instagram_permalink"),
    )
