"""Forecast a publication's 28-day views from its first three days."""

import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.functions.aggregates import sum_where
from cliptally.marts.gains import PUBLICATION_KEY, age_in_days
from cliptally.marts.platforms import TRACKED_PLATFORMS
from cliptally.reports.publications import launch_views
from cliptally.storage import materialize

EARLY_DAYS = 3

# L2 regularisation keeps the fit stable when there are few publications or a feature is constant.
RIDGE_PENALTY = 0.01


def day28_views_forecast(gains: DataFrame, train_before: datetime.date) -> DataFrame:
    """Train on publications dated before `train_before` and predict 28-day views for those on or after it.

    A linear model predicts log growth from day 3 to day 28. If the training set is empty, the forecast
    assumes no growth.
    """
    launches, feature_cols = _build_launch_features(gains)
    launches = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        materialize(launches)
    )
    is_before_cutoff = F.col("platform_publish_date") < train_before
    training_set = launches.filter(is_before_cutoff & F.col("views_28d").isNotNull())
    scoring_set = launches.filter(~is_before_cutoff)

    if training_set.isEmpty():
        predictions = scoring_set.withColumn("prediction", F.lit(0.0))
    else:
        examples = training_set.withColumn(
            "label", F.log1p("views_28d") - F.log1p("views_3d")
        )
        predictions = (
            LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
            .fit(examples)
            .transform(scoring_set)
        )

    predicted_views = (F.col("views_3d") + 1) * F.exp(
        F.greatest("prediction", F.lit(0.0))
    ) - 1
    return predictions.select(
        *PUBLICATION_KEY,
        "views_3d",
        "views_28d",
        predicted_views.alias("predicted_views"),
    )


def _build_launch_features(gains: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return one row of launch features per publication with early views, along with the feature column names."""
    age = age_in_days()
    launches = gains.groupBy(*PUBLICATION_KEY, "platform_publish_date").agg(
        launch_views(EARLY_DAYS),
        launch_views(28),
        *(
            sum_where("views_gain", age == day).alias(f"day_{day}")
            for day in range(EARLY_DAYS)
        ),
    )
    features = {"size": F.log1p("views_3d")}
    for day in range(EARLY_DAYS):
        features[f"share_{day}"] = F.coalesce(f"day_{day}", F.lit(0)) / (
            F.col("views_3d") + 1
        )
        features[f"unread_{day}"] = F.isnull(f"day_{day}")
    for platform in TRACKED_PLATFORMS:
        features[f"on_{platform}"] = F.col("platform") == platform
    return launches.filter(F.col("views_3d").isNotNull()).withColumns(features), list(
        features
    )
