"""Reports for which approximate results are acceptable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.functions.times import month_start
from cliptally.marts.gains import age_in_days
from cliptally.operators.joins import all_not_null
from cliptally.reports.publications import is_complete

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_PRECISION = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = {"p50_views": 0.5, "p90_views": 0.9, "p99_views": 0.99}


def distinct_commenters(comments: DataFrame) -> DataFrame:
    """Estimate distinct commenters per brand, platform and month; a null month marks the all-time total."""
    valid_comments = comments.filter(
        all_not_null(["brand_id", "commenter_name", "comment_published_at"])
    )
    with_month = valid_comments.withColumn(
        "month_start", month_start("comment_published_at")
    )
    group_cols = ["brand_id", "platform"]
    # Hash the names first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("commenter_name"), SKETCH_PRECISION)
    return with_month.groupingSets(
        [[*group_cols, "month_start"], group_cols], *group_cols, "month_start"
    ).agg(
        F.count("*").alias("comment_count"),
        F.hll_sketch_estimate(sketch).alias("commenters"),
    )


def gain_percentiles(gains: DataFrame) -> DataFrame:
    """Estimate percentiles of daily view gains by platform and age in weeks, using complete days only."""
    percentiles = F.percentile_approx(
        "views_gain", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    weekly_stats = (
        gains.filter(is_complete())
        .groupBy("platform", F.floor(age_in_days() / 7).cast("int").alias("age_week"))
        .agg(F.count("*").alias("row_count"), percentiles.alias("percentiles"))
    )
    return weekly_stats.withColumns(
        {name: F.get("percentiles", i) for i, name in enumerate(PERCENTILES)}
    ).drop("percentiles")


def most_commented_videos(comment_cache: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the `top_n` videos with the most rows in the comment cache.

    The counts are exact despite the column name: they are partially aggregated before the shuffle,
    and each task then emits only its local top N.
    """
    video_key = ["platform", "video_id"]
    counts = (
        comment_cache.filter(all_not_null(video_key))
        .groupBy(*video_key)
        .agg(F.count("*").alias("estimated_rows"))
    )
    entries = counts.select(F.struct("estimated_rows", *video_key).alias("entry"))
    top_entries = (
        entries.orderBy(F.desc("entry"))
        .limit(top_n)
        .agg(F.collect_list("entry").alias("entries"))
    )
    return top_entries.select(
        F.posexplode(F.sort_array("entries", asc=False)).alias("index", "entry")
    ).select(
        (F.col("index") + 1).alias("place"),
        "entry.platform",
        "entry.video_id",
        "entry.estimated_rows",
    )
