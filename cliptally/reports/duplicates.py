"""Detect duplicate publishing records for the same upload, whose views the marts count more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.marts.platforms import PUBLISHED_ID_COLUMNS
from cliptally.operators.graphs import connected_components
from cliptally.operators.joins import lookup_join
from cliptally.operators.reshape import unpivot_column_groups


def duplicate_video_groups(video_dim: DataFrame) -> DataFrame:
    """Group clips into connected components by shared published IDs, using the smallest clip ID as the group ID.

    For each published ID, a clip has an edge only to the smallest clip ID sharing it, which avoids all-pairs edges.
    """
    clip_id_col = "generated_video_id"
    upload_key = ["published_id", "platform"]
    column_groups = {
        platform: {"published_id": column}
        for platform, column in PUBLISHED_ID_COLUMNS.items()
    }
    clip_uploads = unpivot_column_groups(
        video_dim, [clip_id_col], "platform", column_groups
    ).filter(F.col("published_id").isNotNull())
    upload_stats = clip_uploads.groupBy(*upload_key).agg(
        F.min(clip_id_col).alias("first_holder"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        clip_uploads, upload_stats.filter(F.col("holders") > 1), upload_key, "inner"
    )

    non_root_clips = connected_components(edges, clip_id_col, "first_holder").toDF(
        clip_id_col, "group_id"
    )
    group_sizes = non_root_clips.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    clip_groups = (
        video_dim.select(clip_id_col)
        .join(non_root_clips, clip_id_col, "left")
        .withColumn("group_id", F.coalesce("group_id", clip_id_col))
    )
    return lookup_join(clip_groups, group_sizes, ["group_id"]).fillna({"group_size": 1})
