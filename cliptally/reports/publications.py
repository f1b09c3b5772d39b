"""Publication-level reports built on the daily gains mart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cliptally.functions.aggregates import last_non_null, sum_where
from cliptally.marts.gains import (
    GAIN_COLUMNS,
    LIFETIME_COLUMNS,
    METRICS,
    PUBLICATION_KEY,
    age_in_days,
)
from cliptally.marts.platforms import TRACKED_PLATFORMS
from cliptally.operators.reshape import unpivot_column_groups
from cliptally.operators.timeseries import (
    forward_fill,
    running_corrections,
    series_window,
    cumulative_window,
    trailing_totals,
)

TRAILING_WINDOW_DAYS = (7, 28)
LAUNCH_WINDOWS = (3, 7, 28)
MILESTONE_VIEWS = 1000


def is_complete() -> Column:
    """Return a predicate for complete days, whose gains cover that day only."""
    return F.col("completeness_status") == "complete"


def counters_forward_filled(gains: DataFrame) -> DataFrame:
    """Forward-fill each lifetime counter and include the date its value was observed."""
    return forward_fill(
        gains, PUBLICATION_KEY, "metric_date", list(LIFETIME_COLUMNS.values())
    ).select(
        *PUBLICATION_KEY,
        "metric_date",
        *(
            F.col(f"{counter}_filled").alias(f"filled_{metric}")
            for metric, counter in LIFETIME_COLUMNS.items()
        ),
        *(
            F.col(f"{counter}_filled_on").alias(f"{metric}_read_on")
            for metric, counter in LIFETIME_COLUMNS.items()
        ),
    )


def running_gains(gains: DataFrame) -> DataFrame:
    """Return gains in long format with running totals, trailing sums and cumulative counter corrections.

    Window functions run before the unpivot, so they process a third as many rows as the output has.
    """
    with_totals = trailing_totals(
        gains,
        PUBLICATION_KEY,
        "metric_date",
        list(GAIN_COLUMNS.values()),
        TRAILING_WINDOW_DAYS,
    )
    with_corrections = running_corrections(
        with_totals, PUBLICATION_KEY, "metric_date", list(LIFETIME_COLUMNS.values())
    )
    column_groups = {
        metric: {
            "metric_date": "metric_date",
            "gain": GAIN_COLUMNS[metric],
            "cumulative_gain": f"{GAIN_COLUMNS[metric]}_total",
            **{
                f"gain_{days}d": f"{GAIN_COLUMNS[metric]}_{days}d"
                for days in TRAILING_WINDOW_DAYS
            },
            "corrections": f"{LIFETIME_COLUMNS[metric]}_corrections",
        }
        for metric in METRICS
    }
    return unpivot_column_groups(
        with_corrections, PUBLICATION_KEY, "metric", column_groups
    )


def collection_gaps(gains: DataFrame) -> DataFrame:
    """Find runs of consecutive days without a snapshot and classify them by position in the publication's date range."""
    metric_date = F.col("metric_date")
    with_boundaries = gains.withColumns(
        {
            "last_read_on": F.max(F.when(F.col("has_snapshot"), metric_date)).over(
                cumulative_window(PUBLICATION_KEY, "metric_date")
            ),
            "is_last_day": F.lead(metric_date)
            .over(series_window(PUBLICATION_KEY, "metric_date"))
            .isNull(),
        }
    )
    is_leading = F.col("last_read_on").isNull()
    is_trailing = F.bool_or("is_last_day")
    gap_kind = (
        F.when(is_leading & is_trailing, "never_read")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    gaps = (
        with_boundaries.filter(~F.col("has_snapshot"))
        .groupBy(*PUBLICATION_KEY, "brand_id", "last_read_on")
        .agg(
            F.min(metric_date).alias("gap_start"),
            F.max(metric_date).alias("gap_end"),
            F.count("*").alias("gap_days"),
            gap_kind.alias("gap_kind"),
        )
    )
    return gaps.select(
        *PUBLICATION_KEY, "gap_start", "gap_end", "gap_days", "gap_kind", "brand_id"
    )


def view_spikes(
    gains: DataFrame,
    lookback_days: int = 7,
    min_baseline_days: int = 4,
    min_views: int = 50,
    factor: int = 3,
) -> DataFrame:
    """Return days on which a publication's view gain exceeds `factor` times its trailing mean.

    Only complete days are used, so gains accumulated over a collection gap are not reported as spikes.
    """
    lookback_window = (
        Window.partitionBy(*PUBLICATION_KEY)
        .orderBy(F.unix_date("metric_date"))
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = gains.filter(is_complete()).withColumns(
        {
            "baseline_days": F.count("*").over(lookback_window),
            "baseline_views": F.sum("views_gain").over(lookback_window),
        }
    )
    views_gain = F.col("views_gain")
    baseline_days = F.col("baseline_days")
    baseline_views = F.col("baseline_views")
    is_spike = (views_gain >= min_views) & (
        views_gain * baseline_days > factor * baseline_views
    )
    return with_baseline.filter((baseline_days >= min_baseline_days) & is_spike).select(
        *PUBLICATION_KEY,
        "metric_date",
        "brand_id",
        views_gain,
        baseline_days,
        F.try_divide(baseline_views, baseline_days).alias("baseline_mean"),
    )


def launch_views(days: int) -> Column:
    """Return an aggregate summing views in a publication's first `days` days; null until its date range covers them."""
    age = age_in_days()
    return F.when(F.max(age) >= days - 1, sum_where("views_gain", age < days)).alias(
        f"views_{days}d"
    )


def launch_window_views(gains: DataFrame) -> DataFrame:
    """Compute each publication's views in its first 3, 7 and 28 days, and the days taken to reach 1,000 views."""
    age_at_milestone = F.min(
        F.when(F.col("lifetime_views") >= MILESTONE_VIEWS, age_in_days())
    )
    return gains.groupBy(*PUBLICATION_KEY, "brand_id", "platform_publish_date").agg(
        *map(launch_views, LAUNCH_WINDOWS),
        age_at_milestone.alias(f"days_to_{MILESTONE_VIEWS}"),
    )


def cross_platform_totals(gains: DataFrame) -> DataFrame:
    """Return each clip's latest lifetime views per platform, their total and the platform with the most views."""
    clip_cols = ["generated_video_id", "brand_id", "canonical_publish_date"]
    view_cols = {platform: f"{platform}_views" for platform in TRACKED_PLATFORMS}
    latest_views = gains.groupBy(*clip_cols, "platform").agg(
        last_non_null("lifetime_views", "metric_date").alias("views")
    )
    clip_totals = latest_views.groupBy(*clip_cols).agg(
        *(
            sum_where("views", F.col("platform") == platform).alias(column)
            for platform, column in view_cols.items()
        ),
        F.sum("views").alias("total_views"),
    )
    max_views = F.greatest(*view_cols.values())
    top_platforms = [
        F.when(F.col(column) == max_views, platform)
        for platform, column in view_cols.items()
    ]
    return clip_totals.withColumn("best_platform", F.coalesce(*top_platforms))
