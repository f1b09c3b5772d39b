"""Fit a least-squares trend line per series using Spark's regression aggregates."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cliptally.marts.channels import CHANNEL_KEY, best_subscriber_count
from cliptally.marts.gains import PUBLICATION_KEY, age_in_days
from cliptally.reports.publications import is_complete

MIN_POINTS = 7


def view_decay_fit(gains: DataFrame) -> DataFrame:
    """Fit a power law to each publication's daily views. A slope closer to 0 means slower decay."""
    log_views = F.log1p("views_gain")
    log_age = F.log1p(age_in_days())
    fits = (
        gains.filter(is_complete())
        .groupBy(*PUBLICATION_KEY)
        .agg(
            F.count("*").alias("points"),
            F.regr_slope(log_views, log_age).alias("slope"),
            F.regr_intercept(log_views, log_age).alias("intercept"),
        )
    )
    day_30_views = F.expm1(F.col("intercept") + F.col("slope") * math.log1p(30))
    return fits.filter(F.col("points") >= MIN_POINTS).withColumn(
        "fitted_views_day_30", day_30_views
    )


def subscriber_trend_forecast(
    subscribers: DataFrame, lookback_days: int = 28, horizon_days: int = 30
) -> DataFrame:
    """Extrapolate each channel's recent subscriber trend to `horizon_days` days after its latest snapshot."""
    counts = subscribers.select(
        *CHANNEL_KEY, "snapshot_date", best_subscriber_count().alias("level")
    )
    snapshots = (
        counts.filter(F.col("level").isNotNull())
        .distinct()
        .withColumn(
            "last_date", F.max("snapshot_date").over(Window.partitionBy(*CHANNEL_KEY))
        )
    )
    day_offset = F.datediff("snapshot_date", "last_date")
    slope = F.regr_slope("level", day_offset)
    forecast = F.greatest(
        F.regr_intercept("level", day_offset) + horizon_days * slope, F.lit(0.0)
    )
    fits = (
        snapshots.filter(day_offset > -lookback_days)
        .groupBy("channel_type", "channel_id", "last_date")
        .agg(
            F.count("*").alias("points"),
            slope.alias("daily_trend"),
            forecast.alias("forecast_count"),
        )
    )
    return fits.filter(F.col("points") >= MIN_POINTS)
