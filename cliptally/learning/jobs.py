"""Entry points for the machine learning jobs.

Jobs read stored marts from `warehouse_dir` if it is given, and otherwise compute from the raw tables.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from cliptally.learning import comment_flags, launch_forecast, traffic_clusters, trends
from cliptally.marts.catalog import Catalog
from cliptally.marts.scorecard import compute_lifetime_traffic_mix

# Default training cutoff dates (exclusive).
LAUNCH_TRAINING_END = datetime.date(2025, 1, 20)
COMMENT_TRAINING_END = datetime.date(2025, 2, 15)


def view_decay_fit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit a decay curve to each publication's daily views to distinguish evergreen clips from short-lived ones."""
    return trends.view_decay_fit(
        Catalog(spark, source_dir, warehouse_dir)["publication_gains"]
    )


def subscriber_trend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast each channel's subscriber count 30 days ahead from its last four weeks."""
    return trends.subscriber_trend_forecast(
        Catalog(spark, source_dir)["channel_subscribers"]
    )


def day28_views_forecast(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    train_before: datetime.date = LAUNCH_TRAINING_END,
) -> DataFrame:
    """Predict each newer publication's 28-day views from its first three days."""
    gains = Catalog(spark, source_dir, warehouse_dir)["publication_gains"]
    return launch_forecast.day28_views_forecast(gains, train_before)


def comment_flag_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    train_before: datetime.date = COMMENT_TRAINING_END,
) -> DataFrame:
    """Score newer and unmoderated comments using past moderation results to prioritise the moderation queue."""
    comments = Catalog(spark, source_dir, warehouse_dir)["latest_comments"]
    return comment_flags.comment_flag_scores(comments, train_before)


def traffic_profile_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster videos by traffic mix to complement the rule-based discovery labels."""
    return traffic_clusters.traffic_profile_clusters(
        compute_lifetime_traffic_mix(Catalog(spark, source_dir)["stage_traffic"])
    )
