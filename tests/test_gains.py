"""Tests for the daily gains mart's business rules, with hand-computed expected values."""

import pytest

from cliptally.marts.gains import daily_gains
from cliptally.marts.videos import video_dimension
from tests.builders import timestamp_at, day, make_raw_df, values

CLIP = {
    "id": 1,
    "brand_id": "b1",
    "publish_status": "published",
    "youtube_video_id": "yt1",
    "youtube_published_at": timestamp_at(2, "18:00"),
}


def make_reading(effective_at, views, likes, comments, video="yt1"):
    counters = {"views": views, "likes": likes, "comments": comments}
    return {
        "snapshot_date": effective_at.date(),
        "effective_at": effective_at,
        "video_id": video,
        **counters,
    }


EDGE_CASE_READINGS = [
    make_reading(timestamp_at(1, "20:00"), 40, 4, 0),
    make_reading(timestamp_at(2, "20:00"), 90, 9, 1),
    make_reading(timestamp_at(3, "07:59"), 100, 10, 1),
    make_reading(timestamp_at(4, "01:00"), 150, 12, 1),
    make_reading(timestamp_at(5, "20:00"), 140, 15, 2),
    make_reading(timestamp_at(6, "20:00"), None, 16, 2),
    make_reading(timestamp_at(7, "20:00"), 160, 16, 3),
    make_reading(timestamp_at(8, "20:00"), 170, 18, 3),
    make_reading(timestamp_at(9, "20:00"), 1, 0, 0, video="unknown"),
]


def compute_gains(spark, readings, clips=(CLIP,), queue_rows=()):
    return daily_gains(
        video_dimension(make_raw_df(spark, "generated_videos", clips)),
        make_raw_df(
            spark, "video_snapshots", readings, brand_id="b1", channel_type="youtube"
        ),
        make_raw_df(spark, "instagram_queue", queue_rows),
    )


def test_gains_handle_pre_publication_readings_gaps_decreases_and_nulls(spark):
    columns = [
        "views_gain",
        "likes_gain",
        "comments_gain",
        "baseline_kind",
        "completeness_status",
        "has_snapshot",
    ]
    assert values(
        compute_gains(spark, EDGE_CASE_READINGS), "metric_date", *columns
    ) == [
        (day(2), 100, 10, 1, "zero_at_publication", "complete", True),
        (day(3), 50, 2, 0, "previous_snapshot", "complete", True),
        (day(4), None, None, None, None, "pending", False),
        (day(5), 0, 3, 1, "previous_snapshot", "partial", True),
        (day(6), None, 1, 0, "previous_snapshot", "pending", True),
        (day(7), 20, 0, 1, "previous_snapshot", "partial", True),
        (day(8), 10, 2, 0, "previous_snapshot", "complete", True),
        (day(9), None, None, None, None, "pending", False),
    ]


@pytest.mark.parametrize(
    ("first_reading", "expected"),
    [
        (
            make_reading(timestamp_at(3, "20:00"), 5, 1, 0),
            ("zero_at_publication", "complete"),
        ),
        (
            make_reading(timestamp_at(4, "20:00"), 5, 1, 0),
            ("zero_at_publication", "partial"),
        ),
        (
            make_reading(timestamp_at(2, "20:00"), None, None, 0),
            ("zero_at_publication", "pending"),
        ),
        (
            make_reading(timestamp_at(2, "20:00"), None, None, None),
            ("missing", "pending"),
        ),
    ],
)
def test_first_reading_baseline_and_completeness(spark, first_reading, expected):
    snapshot_days_df = compute_gains(spark, [first_reading]).filter("has_snapshot")
    assert values(snapshot_days_df, "baseline_kind", "completeness_status") == [
        expected
    ]


def test_clips_sharing_a_video_id_start_from_zero_on_their_own_publish_date(spark):
    repost = CLIP | {"id": 2, "youtube_published_at": timestamp_at(7, "18:00")}
    future_clip = CLIP | {"id": 3, "youtube_published_at": timestamp_at(10, "18:00")}
    gains_df = compute_gains(
        spark, EDGE_CASE_READINGS, [CLIP, repost, future_clip]
    ).filter("generated_video_id > 1")
    assert values(gains_df, "generated_video_id", "views_gain", by="metric_date") == [
        (2, 160),
        (2, 10),
        (2, None),
    ]


def test_youtube_rows_include_instagram_permalink_and_canonical_publish_date(spark):
    clip = CLIP | {
        "instagram_media_id": "ig1",
        "facebook_published_at": timestamp_at(2, "07:00"),
        "tiktok_published_at": timestamp_at(-5),
    }
    entry = {"brand_id": "b1", "instagram_media_id": "ig1"}
    queue_rows = [
        entry | {"id": 2, "permalink": "old"},
        entry | {"id": 1, "permalink": "new", "updated_at": timestamp_at(3)},
    ]
    gains_df = compute_gains(spark, EDGE_CASE_READINGS[:2], [clip], queue_rows)
    assert values(
        gains_df, "platform", "instagram_permalink", "canonical_publish_date"
    ) == [("youtube", "new", day(1))]
