"""Lightweight staging views over the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.operators.reshape import union_all

# YouTube traffic source types by category. Any other type, including null, maps to 'other'.
SOURCE_CATEGORIES = {
    "feed_algorithm": ("SHORTS", "NOTIFICATION", "YT_OTHER_PAGE", "RELATED_VIDEO"),
    "organic_search": ("YT_SEARCH",),
    "organic_external": ("EXT_URL",),
    "organic_channel": ("YT_CHANNEL",),
    "subscriber": ("SUBSCRIBER",),
}

_FEED_ID_COLUMNS = (
    "snapshot_date, video_id, generated_video_id, owner_user_id, brand_id"
)
_CATEGORY_CASES = " ".join(
    f"when '{source_type}' then '{category}'"
    for category, source_types in SOURCE_CATEGORIES.items()
    for source_type in source_types
)

# Defined as Spark SQL templates over `{source}`, because a catalog stores views as SQL text.
TRAFFIC_VIEW_SQL = f"""
    select {_FEED_ID_COLUMNS}, traffic_source_type, views, fetched_at,
        case traffic_source_type {_CATEGORY_CASES} else 'other' end as source_category
    from {{source}}
"""
RETENTION_VIEW_SQL = f"""
    select {_FEED_ID_COLUMNS}, views, average_view_duration_seconds, average_view_percentage, subscribers_gained, fetched_at,
        average_view_percentage > 100 as is_loop_video
    from {{source}}
"""


def stage_traffic(traffic: DataFrame) -> DataFrame:
    """Return traffic rows with their source category."""
    return traffic.sparkSession.sql(TRAFFIC_VIEW_SQL, source=traffic)


def stage_retention(retention: DataFrame) -> DataFrame:
    """Return retention rows, flagged as looped where the average view percentage exceeds 100."""
    return retention.sparkSession.sql(RETENTION_VIEW_SQL, source=retention)


def build_load_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row counts and per-column null counts in a single pass over each table."""
    return union_all(_profile_columns(name, table) for name, table in tables.items())


def _profile_columns(source_name: str, df: DataFrame) -> DataFrame:
    # Columns outside the declared schema can have arbitrary names, so count them by position.
    positional_df = df.toDF(
        *(f"column_{position}" for position in range(len(df.columns)))
    )
    non_null_counts = F.map_from_arrays(
        F.lit(df.columns), F.array(*map(F.count, positional_df.columns))
    )
    counts = positional_df.agg(
        F.count("*").alias("row_count"), non_null_counts.alias("filled")
    )
    return counts.select(
        "row_count", F.explode("filled").alias("column_name", "filled")
    ).select(
        F.lit(source_name).alias("source_name"),
        "column_name",
        "row_count",
        (F.col("row_count") - F.col("filled")).alias("null_count"),
    )
