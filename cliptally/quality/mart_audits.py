"""Audits of built marts. Each checks its input DataFrames without rebuilding them."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.functions.aggregates import sum_where
from cliptally.functions.numbers import sum_nulls_as_zero
from cliptally.marts.channels import CONTENT_BUCKETS
from cliptally.marts.gains import (
    GAIN_COLUMNS,
    LIFETIME_COLUMNS,
    METRICS,
    PUBLICATION_KEY,
)
from cliptally.marts.insights import DAILY_BUCKETS
from cliptally.marts.scorecard import (
    LIFETIME_BUCKETS,
    NOISE_VIEWS_THRESHOLD,
    PERCENTAGE_COLUMNS,
)
from cliptally.operators.joins import lookup_join
from cliptally.operators.reshape import unpivot_column_groups, union_all
from cliptally.operators.timeseries import running_corrections, running_total
from cliptally.quality.checks import check_grain, check_range

GAINS_GRAIN = ("generated_video_id", "brand_id", "platform", "metric_date")
INSIGHTS_GRAIN = ("generated_video_id", "metric_date")
DELTAS_GRAIN = ("video_id", "brand_id", "channel_type", "snapshot_date")

# Scorecard rounding tolerances: the allowed difference between bucket and total views, and the maximum percentage.
BUCKET_TOLERANCE = 1
MAX_PERCENTAGE = 100.5


def find_duplicate_keys(
    gains: DataFrame, insights: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Return keys with more than one row in any of the three daily marts."""
    column_renames = {"snapshot_date": "metric_date", "channel_type": "platform"}
    duplicates = {
        "daily_gains": check_grain(gains, GAINS_GRAIN),
        "daily_insights": check_grain(insights, INSIGHTS_GRAIN),
        "daily_deltas": check_grain(deltas, DELTAS_GRAIN).withColumnsRenamed(
            column_renames
        ),
    }
    return union_all(
        keys.withColumn("model_name", F.lit(name)) for name, keys in duplicates.items()
    ).select(
        "model_name",
        "metric_date",
        "brand_id",
        "platform",
        "video_id",
        "generated_video_id",
        "row_count",
    )


def implausible_engagement(metrics: DataFrame) -> DataFrame:
    """Return readings with an engagement rate outside [0, 1]."""
    rates = metrics.select(
        "snapshot_date", "brand_id", "channel_type", "video_id", "engagement_rate"
    )
    return check_range(rates, "engagement_rate", 0, 1)


def invalid_content_days(content: DataFrame) -> DataFrame:
    """Return brand-days in the content type mart with duplicate rows or a negative bucket."""
    daily_stats = content.groupBy("brand_id", "metric_date").agg(
        F.count("*").alias("row_count"),
        F.min(F.least(*CONTENT_BUCKETS)).alias("lowest_views"),
    )
    return daily_stats.filter((F.col("row_count") > 1) | (F.col("lowest_views") < 0))


def reconcile_gains(gains: DataFrame) -> DataFrame:
    """Reconcile cumulative gains with the lifetime counter for each publication and metric.

    Gains are floored at 0, so they are only checked until the platform first corrects the counter downward.
    """
    totals = running_total(
        gains, PUBLICATION_KEY, "metric_date", list(GAIN_COLUMNS.values())
    )
    with_corrections = running_corrections(
        totals, PUBLICATION_KEY, "metric_date", list(LIFETIME_COLUMNS.values())
    )
    stats = with_corrections.groupBy(*PUBLICATION_KEY).agg(
        *(_gain_reconciliation_stats(metric).alias(metric) for metric in METRICS)
    )
    unpivoted = unpivot_column_groups(
        stats,
        PUBLICATION_KEY,
        "metric",
        {metric: {"found": metric} for metric in METRICS},
    )
    return unpivoted.select(*PUBLICATION_KEY, "metric", "found.*").filter(
        F.col("readings_checked") > 0
    )


def _gain_reconciliation_stats(metric: str) -> Column:
    counter = F.col(LIFETIME_COLUMNS[metric])
    metric_date = F.col("metric_date")
    has_decreased = F.col(f"{LIFETIME_COLUMNS[metric]}_corrections") > 0
    is_checked = counter.isNotNull() & ~has_decreased
    return F.struct(
        F.count_if(is_checked).alias("readings_checked"),
        F.min(F.when(has_decreased, metric_date)).alias("first_fall_date"),
        F.max_by(counter, F.when(is_checked, metric_date)).alias("checked_value"),
        sum_where(GAIN_COLUMNS[metric], is_checked).alias("checked_gain"),
        F.count_if(
            is_checked & ~counter.eqNullSafe(F.col(f"{GAIN_COLUMNS[metric]}_total"))
        ).alias("mismatches"),
    )


def reconcile_retention(summary: DataFrame, retention: DataFrame) -> DataFrame:
    """Compare the scorecard's weighted averages with values recomputed from the raw feed."""
    expected = retention.groupBy(F.col("video_id").alias("youtube_video_id")).agg(
        _recomputed_mean("average_view_percentage").alias("expected_retention_pct"),
        _recomputed_mean("average_view_duration_seconds").alias(
            "expected_duration_sec"
        ),
    )
    actual = summary.select("youtube_video_id", "avg_retention_pct", "avg_duration_sec")
    percentage_matches = F.equal_null("avg_retention_pct", "expected_retention_pct")
    duration_matches = F.equal_null("avg_duration_sec", "expected_duration_sec")
    joined = lookup_join(actual, expected, ["youtube_video_id"], "inner")
    return joined.withColumn("passed", percentage_matches & duration_matches)


def _recomputed_mean(column: str) -> Column:
    """Compute the view-weighted mean independently of the mart's arithmetic, so a bug there is not reproduced here."""
    views, value = F.col("views"), F.col(column)
    weighted_sum = F.sum(F.when(views > NOISE_VIEWS_THRESHOLD, views * value))
    total_weight = sum_where(
        "views", (views > NOISE_VIEWS_THRESHOLD) & value.isNotNull()
    )
    rounding_offset = F.when(weighted_sum < 0, -total_weight).otherwise(total_weight)
    tenths = F.call_function(
        "div", 20 * weighted_sum + rounding_offset, 2 * total_weight
    )
    return (tenths * Decimal("0.1")).cast("decimal(18,1)")


def reconcile_traffic_mix(summary: DataFrame, traffic: DataFrame) -> DataFrame:
    """Reconcile the scorecard's traffic buckets with the raw total, and check that its percentages are in range."""
    totals = traffic.groupBy("video_id").agg(
        F.sum("views").alias("traffic_total_views")
    )
    actual = summary.select(
        F.col("youtube_video_id").alias("video_id"),
        *LIFETIME_BUCKETS,
        *PERCENTAGE_COLUMNS,
    )
    joined = lookup_join(actual, totals, ["video_id"], "inner")
    total = F.col("traffic_total_views")
    bucket_views = sum_nulls_as_zero(LIFETIME_BUCKETS)
    is_invalid = (
        (F.abs(total - bucket_views) > BUCKET_TOLERANCE)
        | ((total == 0) & (bucket_views > 0))
        | (F.least(*PERCENTAGE_COLUMNS) < 0)
        | (F.greatest(*PERCENTAGE_COLUMNS) > MAX_PERCENTAGE)
    )
    passed = F.coalesce(~is_invalid, F.lit(True))
    return joined.select(
        "video_id", total, bucket_views.alias("bucket_views"), passed.alias("passed")
    )


def unbalanced_traffic_buckets(insights: DataFrame) -> DataFrame:
    """Return video-days whose seven traffic buckets do not sum to the attributed total."""
    daily_totals = insights.select(
        "metric_date",
        "youtube_video_id",
        "generated_video_id",
        "source_attributed_views",
        sum_nulls_as_zero(DAILY_BUCKETS).alias("bucket_views"),
    )
    return daily_totals.filter(
        F.col("source_attributed_views") != F.col("bucket_views")
    )
