"""Tests for the business rules of marts other than daily gains, with hand-computed expected values."""

import hashlib
from decimal import Decimal

import pytest

from cliptally.marts import jobs
from cliptally.marts.channels import channel_growth, content_type_daily
from cliptally.marts.comments import social_comments
from cliptally.marts.insights import daily_insights
from cliptally.marts.metrics import daily_deltas, daily_metrics, video_lifecycle
from cliptally.marts.scorecard import (
    compute_lifetime_traffic_mix,
    performance_summary,
    weighted_retention,
)
from cliptally.marts.staging import stage_retention, stage_traffic
from cliptally.marts.videos import video_dimension
from tests.builders import timestamp_at, day, make_raw_df, values, write_sources

PUBLISHED_CLIP = {"id": 1, "publish_status": "published", "youtube_video_id": "yt1"}


def build_youtube_metrics(spark, views):
    rows = [
        {"snapshot_date": day(n), "views": count}
        for n, count in enumerate(views, start=1)
    ]
    return daily_metrics(
        make_raw_df(
            spark, "video_snapshots", rows, channel_type="youtube", video_id="yt1"
        )
    )


def test_dimension_takes_all_columns_from_latest_record(spark):
    records = [
        {"generated_title": "undated", "created_at": timestamp_at(9)},
        {"updated_at": timestamp_at(1), "brand_id": "b1"},
    ]
    dimension_df = video_dimension(
        make_raw_df(spark, "generated_videos", records, id=1)
    )
    assert values(dimension_df, "brand_id", "generated_title") == [("b1", None)]


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        ({}, (200, 20, 0.1)),
        ({"saved": None}, (200, None, None)),
        ({"views": 0}, (0, 20, None)),
        ({"channel_type": "facebook"}, (None, 20, None)),
    ],
)
def test_exposure_and_engagement(spark, change, expected):
    counters = {
        "impressions": 200,
        "reach": 50,
        "likes": 10,
        "comments": 5,
        "shares": 3,
        "saved": 2,
    }
    metrics_df = daily_metrics(
        make_raw_df(
            spark, "video_snapshots", [change], channel_type="instagram", **counters
        )
    )
    assert values(
        metrics_df, "primary_exposure", "engagement_count", "engagement_rate"
    ) == [expected]


def test_deltas_are_signed_and_null_propagates_to_current_and_next_delta(spark):
    deltas_df = daily_deltas(
        build_youtube_metrics(spark, [100, 150, 140, None, 160, 170])
    )
    assert values(deltas_df, "views", by="snapshot_date") == [
        100,
        50,
        -10,
        None,
        None,
        10,
    ]


def test_lifecycle_uses_pre_publication_baselines_and_fans_out_on_duplicate_videos(
    spark,
):
    videos_df = make_raw_df(
        spark,
        "generated_videos",
        [PUBLISHED_CLIP] * 2,
        planned_publish_at=timestamp_at(2, "03:00"),
    )
    lifecycle_df = video_lifecycle(
        daily_deltas(build_youtube_metrics(spark, [100, 150, 140])), videos_df
    )
    assert values(lifecycle_df, "days_since_publish", "daily_views") == [
        (0, 50),
        (0, 50),
        (1, -10),
        (1, -10),
    ]


def test_growth_prefers_exact_counts_and_reported_deltas(spark):
    rows = [
        {
            "snapshot_date": day(1),
            "subscriber_count_exact": 100,
            "subscriber_count": 99,
        },
        {
            "snapshot_date": day(2),
            "subscriber_count": 104,
            "subscriber_count_api_rounded": 100,
        },
        {
            "snapshot_date": day(3),
            "subscriber_count_api_rounded": 110,
            "subscribers_net": 0,
        },
    ]
    growth_df = channel_growth(
        make_raw_df(
            spark, "channel_subscribers", rows, channel_type="youtube", channel_id="c1"
        )
    )
    assert values(growth_df, "subscriber_count", "daily_subscriber_delta") == [
        (100, None),
        (104, 4),
        (110, 0),
    ]


def test_growth_is_sorted_by_date_descending_with_null_channel_names_last(
    spark, tmp_path
):
    expected = [(day(2), "youtube", "a"), (day(1), "facebook", None)]
    expected += [(day(1), "youtube", name) for name in ("Z", "a", None)]
    rows = [
        {
            "snapshot_date": date,
            "channel_type": platform,
            "channel_name": name,
            "channel_id": f"c{index}",
        }
        for index, (date, platform, name) in enumerate(reversed(expected))
    ]
    growth_df = jobs.channel_growth(
        spark, write_sources(tmp_path, channel_subscribers=rows)
    )
    assert [
        (row.snapshot_date, row.channel_type, row.channel_name)
        for row in growth_df.collect()
    ] == expected


@pytest.mark.parametrize(
    ("first_fetch", "expected"),
    [(timestamp_at(1, "08:00"), ("B", 7, 0)), (None, ("A", 10, 0))],
)
def test_content_type_daily_deduplicates_across_channels_of_a_brand(
    spark, first_fetch, expected
):
    rows = [
        {
            "channel_id": "A",
            "creator_content_type": "shorts",
            "views": 10,
            "fetched_at": first_fetch,
        },
        {
            "channel_id": "B",
            "creator_content_type": "SHORTS",
            "views": 7,
            "fetched_at": timestamp_at(1, "09:00"),
        },
    ]
    content_df = content_type_daily(
        make_raw_df(
            spark, "channel_content_types", rows, brand_id="b1", metric_date=day(1)
        )
    )
    assert values(content_df, "channel_id", "shorts_views", "live_views") == [expected]


def test_insights_completeness_status_identifies_missing_source(spark):
    ids = {
        "video_id": "yt1",
        "generated_video_id": 1,
        "owner_user_id": "o1",
        "brand_id": "b1",
    }
    retention_rows = [
        {"snapshot_date": day(1)},
        {"snapshot_date": day(2)},
        {"snapshot_date": day(4), "owner_user_id": None},
    ]
    traffic_rows = [
        {
            "snapshot_date": day(1),
            "traffic_source_type": "SHORTS",
            "views": 60,
            "brand_id": "b2",
        },
        {"snapshot_date": day(1), "traffic_source_type": "PLAYLIST", "views": 30},
        {"snapshot_date": day(3), "views": 5, "brand_id": "b2"},
    ]
    insights_df = daily_insights(
        make_raw_df(spark, "video_retention", retention_rows, views=100, **ids),
        make_raw_df(spark, "traffic_sources", traffic_rows, **ids),
        video_dimension(
            make_raw_df(
                spark,
                "generated_videos",
                [PUBLISHED_CLIP],
                brand_id="b1",
                generated_title="t",
            )
        ),
    )
    columns = [
        "generated_title",
        "shorts_feed_views",
        "other_views",
        "source_attributed_views",
        "completeness_status",
    ]
    assert values(insights_df, *columns, by="metric_date") == [
        ("t", 60, 30, 90, "complete"),
        ("t", None, None, None, "partial"),
        (None, None, None, 5, "pending"),
    ]


def test_discovery_labels_at_their_thresholds(spark):
    splits = {
        "a": (71, 29),
        "b": (70, 30),
        "c": (69, 31),
        "d": (5, -5),
        "e": (70_001, 29_999),
    }
    rows = [
        {"video_id": video_id, "traffic_source_type": source, "views": views}
        for video_id, split in splits.items()
        for source, views in zip(["SHORTS", "YT_SEARCH"], split, strict=True)
    ]
    mix_df = compute_lifetime_traffic_mix(
        stage_traffic(make_raw_df(spark, "traffic_sources", rows))
    )
    assert values(mix_df, "algorithm_pct", "discovery_label", by="video_id") == [
        (71, "algorithm_driven"),
        (70, "mixed"),
        (69, "demand_driven"),
        (None, "mixed"),
        (70, "algorithm_driven"),
    ]


def test_retention_is_weighted_and_rounded_once(spark):
    readings_by_video = {
        "a": [(10, 60), (30, 80), (5, 120), (50, None)],
        "b": [(99_999, 75.05), (6, 75.049)],
        "c": [(6, 75.05)],
        "d": [(5, 90)],
    }
    rows = [
        {"video_id": v, "views": n, "average_view_percentage": p}
        for v, readings in readings_by_video.items()
        for n, p in readings
    ]
    retention_df = weighted_retention(
        stage_retention(make_raw_df(spark, "video_retention", rows))
    )
    assert values(
        retention_df,
        "avg_retention_pct",
        "retention_tier",
        "ever_looped",
        by="video_id",
    ) == [
        (Decimal("75.0"), "mid", True),
        (Decimal("75.0"), "mid", False),
        (Decimal("75.1"), "high", False),
        (None, None, False),
    ]


def test_scorecard_uses_defaults_for_video_without_analytics_data(spark):
    summary_df = performance_summary(
        make_raw_df(
            spark,
            "generated_videos",
            [PUBLISHED_CLIP],
            raw_plan_entry_json='{"start": 12.5, "end": 42.55}',
        ),
        build_youtube_metrics(spark, []),
        stage_traffic(make_raw_df(spark, "traffic_sources")),
        stage_retention(make_raw_df(spark, "video_retention")),
    )
    columns = [
        "video_duration_sec",
        "total_views",
        "other_views",
        "search_pct",
        "discovery_label",
        "ever_looped",
    ]
    assert values(summary_df, *columns) == [
        (Decimal("30.1"), 0, 0, None, "mixed", False)
    ]


def test_comments_join_on_platform_id_before_falling_back_to_source_video_id(spark):
    published_ids = {
        "youtube_video_id": "yt1",
        "instagram_media_id": "ig1",
        "facebook_video_id": "fb1",
    }
    clips = [
        {"id": 1, "updated_at": timestamp_at(1), **published_ids},
        {"id": 2, "updated_at": timestamp_at(2)},
        {"id": 3},
    ]
    expected = {
        ("youtube", "yt1", None): 1,
        ("youtube", "s1", None): None,
        ("instagram", "s1", "ig1"): 1,
        ("instagram", "s1", None): 2,
        ("instagram", "ig1", None): None,
        ("facebook", "fb1", None): 1,
        ("facebook", "s1", None): 2,
        (None, "yt1", None): None,
    }
    comment_rows = [
        {
            "comment_id": f"c{index}",
            "platform": platform,
            "video_id": video_id,
            "instagram_media_id": media_id,
        }
        for index, (platform, video_id, media_id) in enumerate(expected)
    ]
    videos_df = make_raw_df(spark, "generated_videos", clips, source_video_id="s1")
    comments_df = social_comments(
        make_raw_df(spark, "comment_cache", comment_rows), videos_df
    )
    rows = comments_df.orderBy("comment_id").collect()
    assert [row.generated_video_id for row in rows] == list(expected.values())
    assert rows[-1].comment_sk == hashlib.md5(b"|c7").hexdigest()
