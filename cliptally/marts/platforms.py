"""Publishing platforms and their platform-specific columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The columns of a publishing record that hold each platform's ID and publish time.
PUBLISHED_ID_COLUMNS = {
    "youtube": "youtube_video_id",
    "instagram": "instagram_media_id",
    "facebook": "facebook_video_id",
    "tiktok": "tiktok_video_id",
}
PUBLISHED_AT_COLUMNS = {
    platform: f"{platform}_published_at" for platform in PUBLISHED_ID_COLUMNS
}

# The platforms whose counters and comments are collected.
TRACKED_PLATFORMS = ("youtube", "instagram", "facebook")


def platform_views() -> Column:
    """Return a snapshot's lifetime views. Older Instagram snapshots report them as impressions."""
    return F.coalesce(
        "views", F.when(F.col("channel_type") == "instagram", F.col("impressions"))
    )
