"""Tests for the ML models: holdout accuracy, data leakage and degenerate input."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from cliptally.learning import jobs
from cliptally.learning.comment_flags import comment_flag_scores
from cliptally.learning.launch_forecast import day28_views_forecast
from cliptally.learning.traffic_clusters import traffic_profile_clusters
from cliptally.marts.catalog import Catalog
from cliptally.marts.comments import latest_comments
from cliptally.marts.gains import age_in_days
from cliptally.marts.scorecard import LIFETIME_BUCKETS, compute_lifetime_traffic_mix
from cliptally.marts.staging import stage_traffic
from cliptally.storage import materialize
from tests.builders import day, make_raw_df, values


@pytest.fixture(scope="module")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def gains(spark, sample_dir):
    return materialize(Catalog(spark, sample_dir)["publication_gains"])


def test_forecast_outperforms_no_growth_baseline(gains):
    forecast_pdf = day28_views_forecast(gains, jobs.LAUNCH_TRAINING_END).toPandas()
    assert (
        np.isfinite(forecast_pdf.predicted_views).all()
        and (forecast_pdf.predicted_views >= forecast_pdf.views_3d).all()
    )
    log_views_pdf = np.log1p(
        forecast_pdf[["views_3d", "views_28d", "predicted_views"]].dropna()
    )
    assert len(log_views_pdf) >= 50
    log_mae = log_views_pdf.sub(log_views_pdf.views_28d, axis=0).abs().mean()
    assert log_mae.predicted_views <= 0.6 * log_mae.views_3d


def test_forecast_does_not_leak_data_after_day_three(gains):
    is_future = (F.col("platform_publish_date") >= jobs.LAUNCH_TRAINING_END) & (
        age_in_days() > 2
    )
    predictions_without_future, predictions_with_future = (
        values(
            day28_views_forecast(input_df, jobs.LAUNCH_TRAINING_END),
            "predicted_views",
            by="generated_video_id",
        )
        for input_df in (gains.where(~is_future), gains)
    )
    assert predictions_without_future == pytest.approx(predictions_with_future)


def test_forecast_without_training_rows_predicts_no_growth(gains):
    forecast_rows = day28_views_forecast(gains, datetime.date(2000, 1, 1)).collect()
    assert forecast_rows and all(
        row.predicted_views == row.views_3d for row in forecast_rows
    )


@pytest.mark.parametrize("later_gain", [0, 10])
def test_forecast_from_a_single_training_row(spark, later_gain):
    gains_df = spark.range(56).select(
        (F.col("id") >= 28).cast("bigint").alias("generated_video_id"),
        F.lit("youtube").alias("platform"),
        F.when(F.col("id") < 28, day(1))
        .otherwise(day(29))
        .alias("platform_publish_date"),
        F.date_add(F.lit(day(1)), F.col("id").cast("int")).alias("metric_date"),
        F.when(F.col("id") % 28 < 3, 10).otherwise(later_gain).alias("views_gain"),
    )
    assert values(day28_views_forecast(gains_df, day(29)), "predicted_views") == [
        pytest.approx(30 + 25 * later_gain)
    ]


@pytest.mark.parametrize(("scale", "at_least"), [("sf0.01", 0.75), ("sf0.1", 0.85)])
def test_comment_flag_model_meets_minimum_auc(spark, data_dir, scale, at_least):
    scored_rows = jobs.comment_flag_model(spark, str(data_dir / scale)).collect()
    assert all(0 <= row.flag_score <= 1 for row in scored_rows)
    flagged_scores, unflagged_scores = (
        [row.flag_score for row in scored_rows if row.moderation_flagged is label]
        for label in (True, False)
    )
    assert (
        np.sign(np.subtract.outer(flagged_scores, unflagged_scores)).mean() + 1
    ) / 2 >= at_least


def flag_scores(spark, training, holdout):
    dated_comments = [(*comment, day(1)) for comment in training] + [
        (*comment, day(9)) for comment in holdout
    ]
    rows = [
        {
            "comment_id": f"c{index}",
            "text": text,
            "moderation_flagged": label,
            "published_at": date,
        }
        for index, (text, label, date) in enumerate(dated_comments)
    ]
    scores_df = comment_flag_scores(
        latest_comments(make_raw_df(spark, "comment_cache", rows)), train_before=day(9)
    )
    return values(scores_df, "flag_score", by="comment_id")


def test_flag_scores_depend_only_on_text_and_training_labels(spark):
    # These comments are synthetic test data.
    training = [("win a prize", True), ("lovely clip", False)]
    holdout = [
        ("PRIZE!", False),
        ("PRIZE!", None),
        ("lovely", True),
        ("", None),
        (None, True),
    ]
    (
        spam_score,
        unlabeled_spam_score,
        benign_score,
        empty_text_score,
        null_text_score,
    ) = flag_scores(spark, training, holdout)
    assert (
        spam_score == unlabeled_spam_score > benign_score
        and empty_text_score == null_text_score
    )


@pytest.mark.parametrize("training", [[], [("a", True), ("a b", True)], [("a", False)]])
def test_flag_scores_are_constant_with_fewer_than_two_training_classes(spark, training):
    assert (
        len(set(flag_scores(spark, training, [("a", None), ("b", True), ("c", False)])))
        == 1
    )


def test_clusters_have_low_inertia_and_assign_videos_to_nearest_centroid(
    spark, sample_dir
):
    mix_pdf = compute_lifetime_traffic_mix(
        Catalog(spark, sample_dir)["stage_traffic"]
    ).toPandas()
    eligible_pdf = mix_pdf[
        (mix_pdf.traffic_total_views >= 100)
        & (mix_pdf[list(LIFETIME_BUCKETS)] >= 0).all(axis=1)
    ]
    clustered_pdf = jobs.traffic_profile_clusters(spark, sample_dir).toPandas()
    assert sorted(clustered_pdf.video_id) == sorted(eligible_pdf.video_id) and set(
        clustered_pdf.cluster_id
    ) == {0, 1, 2, 3}

    videos_pdf = clustered_pdf.merge(eligible_pdf)
    profiles_pdf = videos_pdf[list(LIFETIME_BUCKETS)].div(
        videos_pdf.traffic_total_views, axis=0
    )
    centroids_pdf = profiles_pdf.groupby(videos_pdf.cluster_id).mean()
    squared_distances = (
        (profiles_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy()) ** 2
    ).sum(axis=2)
    assert videos_pdf.squared_distance.to_numpy() == pytest.approx(
        squared_distances[videos_pdf.index, videos_pdf.cluster_id]
    )
    assert (squared_distances.argmin(axis=1) == videos_pdf.cluster_id).mean() >= 0.98
    assert (
        videos_pdf.squared_distance.sum()
        <= 0.4 * ((profiles_pdf - profiles_pdf.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "search_views", [[], [1], [1, 1, 1], [1, 1, 900], [1, 300, 900]]
)
def test_clustering_fewer_profiles_than_clusters(spark, search_views):
    non_search_views = dict.fromkeys(
        ["SHORTS", "EXT_URL", "YT_CHANNEL", "SUBSCRIBER", None], 50
    )
    rows = [
        {"video_id": f"v{index}", "traffic_source_type": source, "views": views}
        for index, search_view_count in enumerate(search_views)
        for source, views in (
            non_search_views | {"YT_SEARCH": search_view_count}
        ).items()
    ]
    clustered_df = traffic_profile_clusters(
        compute_lifetime_traffic_mix(
            stage_traffic(make_raw_df(spark, "traffic_sources", rows))
        )
    )
    assert values(clustered_df, "squared_distance") == pytest.approx(
        [0] * len(search_views)
    )
    assert len(set(values(clustered_df, "cluster_id"))) == len(set(search_views))
