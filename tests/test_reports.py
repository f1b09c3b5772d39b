"""Test reports against hand-computed results, covering ties and threshold boundaries."""

from cliptally.quality.jobs import audit_views_across_feeds
from cliptally.reports import jobs as reports
from tests.builders import timestamp_at, day, values, write_sources

PUBLISHED_CLIP = {"brand_id": "b1", "publish_status": "published"}


def sources_of(
    directory, series: dict[tuple, dict], brands: dict | None = None, **tables
) -> str:
    """Write sources from daily lifetime views per (clip, platform). Clips are published on day 1; brand defaults to b1."""
    clips, snapshots = {}, []
    for (clip_id, platform), views_by_day in series.items():
        record = clips.setdefault(
            clip_id,
            PUBLISHED_CLIP
            | {"id": clip_id, "brand_id": (brands or {}).get(clip_id, "b1")},
        )
        record |= {
            f"{platform}_video_id": f"v{clip_id}",
            f"{platform}_published_at": timestamp_at(1, "20:00"),
        }
        video = {
            "channel_type": platform,
            "video_id": f"v{clip_id}",
            "brand_id": record["brand_id"],
        }
        snapshots += [
            video | {"snapshot_date": day(n), "views": views}
            for n, views in views_by_day.items()
        ]
    snapshots = [snapshot | {"likes": 0, "comments": 0} for snapshot in snapshots]
    return write_sources(
        directory,
        generated_videos=list(clips.values()),
        video_snapshots=snapshots,
        **tables,
    )


def cumulative_views_by_day(*gains: int) -> dict[int, int]:
    return {n: sum(gains[:n]) for n in range(1, len(gains) + 1)}


def test_top_videos_weekly_sums_platforms_breaks_ties_by_id_and_tracks_previous_rank_outside_top_ten(
    spark, tmp_path
):
    series = {(clip_id, "youtube"): {7: 10} for clip_id in range(1, 12)}
    series |= {
        (12, "youtube"): {7: 6, 8: 9},
        (12, "facebook"): {7: 4},
        (3, "facebook"): {7: 1, 15: 2},
    }
    ranking_df = reports.top_videos_weekly(spark, sources_of(tmp_path, series))
    assert values(
        ranking_df,
        "week_start",
        "place",
        "generated_video_id",
        "views_gain",
        "previous_place",
    ) == [
        (day(1), 1, 3, 11, None),
        *(
            (day(1), rank, clip_id, 10, None)
            for rank, clip_id in enumerate([1, 2, 4, 5, 6, 7, 8, 9, 10], 2)
        ),
        (day(8), 1, 12, 3, 12),
        (day(15), 1, 3, 1, None),
    ]


def test_rollup_counts_distinct_clips_and_groups_unknown_owner_separately(
    spark, tmp_path
):
    series = {
        (1, "youtube"): {31: 5},
        (1, "facebook"): {31: 2},
        (2, "youtube"): {31: 0, 32: 4},
    }
    source_dir = sources_of(tmp_path, series, {2: "closed"})
    write_sources(tmp_path, brands=[{"id": "b1", "owner_user_id": "u1"}])
    rollup_df = reports.gains_rollup(spark, source_dir)
    assert values(rollup_df, *rollup_df.columns[:6], "active_videos") == [
        (day(1), "all", None, None, None, 7, 1),
        (day(1), "brand", None, "closed", None, 0, 0),
        (day(1), "brand", "u1", "b1", None, 7, 1),
        (day(1), "owner", None, None, None, 0, 0),
        (day(1), "owner", "u1", None, None, 7, 1),
        (day(1), "platform", None, "closed", "youtube", 0, 0),
        (day(1), "platform", "u1", "b1", "facebook", 2, 1),
        (day(1), "platform", "u1", "b1", "youtube", 5, 1),
        (day(32), "all", None, None, None, 4, 1),
        (day(32), "brand", None, "closed", None, 4, 1),
        (day(32), "owner", None, None, None, 4, 1),
        (day(32), "platform", None, "closed", "youtube", 4, 1),
    ]


def test_running_gains_exclude_days_outside_window_and_count_corrections_across_gaps(
    spark, tmp_path
):
    source_dir = sources_of(
        tmp_path, {(1, "youtube"): {2: 100, 3: 150, 5: 140, 6: 160, 31: 161}}
    )
    running_df = reports.running_gains(spark, source_dir).filter("metric = 'views'")
    rows = values(
        running_df,
        "gain",
        "cumulative_gain",
        "gain_7d",
        "gain_28d",
        "corrections",
        by="metric_date",
    )
    assert {n: rows[n - 1] for n in (1, 2, 5, 8, 9, 12, 13, 29, 30, 31)} == {
        1: (None, None, None, None, 0),
        2: (100, 100, 100, 100, 0),
        5: (0, 150, 150, 150, 1),
        8: (None, 170, 170, 170, 1),
        9: (None, 170, 70, 170, 1),
        12: (None, 170, 20, 170, 1),
        13: (None, 170, None, 170, 1),
        29: (None, 170, None, 170, 1),
        30: (None, 170, None, 70, 1),
        31: (1, 171, 1, 21, 1),
    }


def test_spike_requires_four_baseline_days_fifty_views_and_more_than_triple_the_mean(
    spark, tmp_path
):
    cases = [
        cumulative_views_by_day(10, 10, 10, 10, 50),
        cumulative_views_by_day(10, 10, 10, 10, 49),
        cumulative_views_by_day(10, 10, 10, 500),
        cumulative_views_by_day(20, 20, 20, 20, 60),
        cumulative_views_by_day(20, 20, 20, 20, 61, 84),
        cumulative_views_by_day(900, 1, 1, 1, 1, 1, 1, 50, 50),
        cumulative_views_by_day(10, 10, 10, 10) | {6: 1000},
    ]
    spikes_df = reports.view_spikes(
        spark,
        sources_of(tmp_path, {(n, "youtube"): case for n, case in enumerate(cases)}),
    )
    assert values(
        spikes_df,
        "generated_video_id",
        "metric_date",
        "views_gain",
        "baseline_days",
        "baseline_mean",
    ) == [
        (0, day(5), 50, 4, 10.0),
        (4, day(5), 61, 4, 20.0),
        (5, day(9), 50, 7, 8.0),
    ]


def test_collection_gaps_are_classified_by_position_and_end_at_any_snapshot(
    spark, tmp_path
):
    series = {
        (1, "youtube"): {3: 5, 5: None, 8: 9},
        (2, "youtube"): {},
        (3, "youtube"): cumulative_views_by_day(*[1] * 9),
    }
    gaps_df = reports.collection_gaps(spark, sources_of(tmp_path, series))
    assert values(
        gaps_df, "generated_video_id", "gap_start", "gap_end", "gap_days", "gap_kind"
    ) == [
        (1, day(1), day(2), 2, "leading"),
        (1, day(4), day(4), 1, "inner"),
        (1, day(6), day(7), 2, "inner"),
        (1, day(9), day(9), 1, "trailing"),
        (2, day(1), day(9), 9, "never_read"),
    ]


def test_backlog_counts_version_valid_at_midnight(spark, tmp_path):
    states = [
        (1, timestamp_at(2), "draft", timestamp_at(1)),
        (1, timestamp_at(5), "published", timestamp_at(3)),
        (2, timestamp_at(2), "draft", timestamp_at(1, "00:00:01")),
        (3, timestamp_at(2), "draft", None),
        (4, timestamp_at(5), None, timestamp_at(4)),
    ]
    captures = [
        dict(zip(("id", "captured_at", "publish_status", "updated_at"), state))
        for state in states
    ]
    source_dir = write_sources(tmp_path, video_captures=captures)
    backlog_df = reports.publishing_backlog_daily(
        spark, source_dir, first_day=day(1), last_day=day(4)
    )
    assert values(backlog_df, "as_of_date", "publish_status", "videos") == [
        (day(1), "draft", 1),
        (day(2), "draft", 2),
        (day(3), "draft", 1),
        (day(3), "published", 1),
        (day(4), None, 1),
        (day(4), "draft", 1),
        (day(4), "published", 1),
    ]


def test_feed_mismatch_requires_difference_above_five_views_and_ten_percent(
    spark, tmp_path
):
    def make_feed_rows(*views_by_day, **fields):
        return [
            {"video_id": "v", "snapshot_date": day(n), "views": views, **fields}
            for n, views in views_by_day
        ]

    source_dir = write_sources(
        tmp_path,
        traffic_sources=make_feed_rows(
            (1, 50), (1, 50), (2, 100), (3, 6), (4, 7), (5, 9), (6, None)
        ),
        video_retention=make_feed_rows(
            (1, 90), (1, 3), (2, 89), (3, 1), (4, 1), (6, 30)
        ),
        video_snapshots=make_feed_rows(
            (1, 95), (6, 125), (7, 200), channel_type="youtube"
        ),
    )
    audit_df = audit_views_across_feeds(spark, source_dir)
    assert values(audit_df, *audit_df.columns[2:], by="snapshot_date") == [
        (100, 90, 95, 10, "ok"),
        (100, 89, None, 11, "mismatch"),
        (6, 1, None, 5, "ok"),
        (7, 1, None, 6, "mismatch"),
        (9, None, None, None, "incomplete"),
        (None, 30, 30, 0, "ok"),
    ]
