"""Tests for incremental tables: which rows each run ingests and recovery from interrupted runs."""

import re

import pytest

from cliptally.definitions import get_job_sql
from cliptally.marts.catalog import Catalog
from cliptally.marts.history import HistoryStore
from cliptally.plans import incremental
from cliptally.plans.build import marts_full_refresh
from cliptally.plans.late_data import (
    incremental_drift,
    live_mart_rebuild,
    load_lateness,
    marts_drift_repair,
)
from cliptally.sources.warehouse import Warehouse
from tests.builders import (
    timestamp_at,
    day,
    append_source_file,
    make_raw_df,
    values,
    write_sources,
)
from tests.comparison import assert_matches_sql
from tests.stops import recorded_writes, stopped_during_merge

CLIP = {
    "id": 1,
    "publish_status": "published",
    "youtube_video_id": "yt1",
    "planned_publish_at": timestamp_at(1),
}


def make_reading(day_number, views, **overrides):
    video_keys = {"channel_type": "youtube", "video_id": "yt1", "brand_id": "b1"}
    return {**video_keys, "snapshot_date": day(day_number), "views": views, **overrides}


def test_metrics_ingest_only_rows_at_or_after_the_watermark(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "raw", video_snapshots=[make_reading(9, 90), make_reading(10, 100)]
    )
    warehouse_dir = str(tmp_path / "warehouse")
    incremental.daily_metrics_incremental(spark, source_dir, warehouse_dir)
    batch = [
        make_reading(8, 80),
        make_reading(9, 91),
        make_reading(10, 101, brand_id="b2"),
        make_reading(11, 110),
    ]
    append_source_file(
        source_dir,
        "snapshot_updates",
        [row | {"loaded_at": timestamp_at(11)} for row in batch],
    )

    metrics_df = incremental.daily_metrics_incremental(spark, source_dir, warehouse_dir)
    assert values(metrics_df, "views", "brand_id") == [
        (90, "b1"),
        (100, "b1"),
        (101, "b2"),
        (110, "b1"),
    ]
    drift_df = incremental_drift(spark, source_dir, warehouse_dir)
    assert values(drift_df, *drift_df.columns) == [
        (day(8), 1, 0, 0),
        (day(9), 0, 1, 0),
        (day(10), 0, 0, 1),
    ]


def test_negative_zero_rate_is_not_reported_as_drift(spark, tmp_path):
    zero_engagement_reading = make_reading(
        1, -5, likes=0, comments=0, shares=0, saved=0
    )
    assert incremental_drift(
        spark, write_sources(tmp_path, video_snapshots=[zero_engagement_reading])
    ).isEmpty()


def test_lifecycle_uses_revised_baseline_outside_three_day_lookback(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        generated_videos=[CLIP],
        video_snapshots=[
            make_reading(1, 10),
            make_reading(4, 40),
            make_reading(7, 70),
            make_reading(10, 100),
        ],
        snapshot_updates=[make_reading(4, 45, loaded_at=timestamp_at(11))],
    )
    lifecycle_df = incremental.video_lifecycle_incremental(spark, source_dir)
    assert values(lifecycle_df, "daily_views", by="snapshot_date") == [10, 30, 25, 30]


def test_history_adds_a_version_only_when_updated_at_increases(spark, tmp_path):
    history = HistoryStore(Warehouse(spark, tmp_path), "history")
    batches = [
        [
            (1, "draft", timestamp_at(1)),
            (2, "draft", None),
            (3, "draft", timestamp_at(1)),
        ],
        [
            (1, "published", timestamp_at(3)),
            (2, "published", timestamp_at(3)),
            (3, "failed", timestamp_at(1)),
        ],
        [(1, "published", timestamp_at(4)), (3, "failed", None)],
    ]
    for hour, batch in enumerate([*batches, batches[-1]]):
        rows = [
            {"id": clip_id, "publish_status": status, "updated_at": updated_at}
            for clip_id, status, updated_at in batch
        ]
        history.advance(
            make_raw_df(
                spark,
                "video_captures",
                rows,
                captured_at=timestamp_at(5, f"0{hour}:00"),
            )
        )
    assert values(history.read(), "id", "valid_from", "valid_to", "publish_status") == [
        (1, timestamp_at(1), timestamp_at(3), "draft"),
        (1, timestamp_at(3), timestamp_at(4), "published"),
        (1, timestamp_at(4), None, "published"),
        (2, None, None, "draft"),
        (3, timestamp_at(1), None, "draft"),
    ]


@pytest.mark.parametrize("name", ["video_history", "snapshot_source_merge"])
def test_each_batch_is_committed_separately(spark, tmp_path, name):
    source_dir = write_sources(
        tmp_path,
        video_captures=[
            {
                "id": 1,
                "captured_at": timestamp_at(n),
                "updated_at": timestamp_at(n // 2),
            }
            for n in range(13)
        ],
        snapshot_updates=[
            make_reading(n // 2, n, loaded_at=timestamp_at(n)) for n in range(12)
        ],
    )
    with recorded_writes() as writes:
        assert_matches_sql(
            getattr(incremental, name)(spark, source_dir), get_job_sql(name), source_dir
        )
    assert len(writes) == 1 + 12


def test_stored_baselines_reflect_late_readings_and_brand_changes(spark, tmp_path):
    updates = [
        make_reading(10, 100, loaded_at=timestamp_at(11)),
        make_reading(5, 50, loaded_at=timestamp_at(12)),
        *(
            make_reading(n, 1, brand_id="b2", loaded_at=timestamp_at(13))
            for n in (4, 5)
        ),
    ]
    readings = [
        make_reading(-30, 5),
        make_reading(-20, 10),
        make_reading(4, 40),
        make_reading(10, 100),
    ]
    source_dir = write_sources(
        tmp_path, generated_videos=[CLIP], video_snapshots=readings
    )
    last_day_views = []
    for batch in (updates[:2], updates[2:]):
        append_source_file(source_dir, "snapshot_updates", batch)
        lifecycle_df = incremental.video_lifecycle_incremental(
            spark, source_dir, str(tmp_path / "warehouse")
        )
        last_day_views.append(
            values(lifecycle_df, "daily_views", by="snapshot_date")[-1]
        )
    assert last_day_views == [50, 90]


def test_repair_clears_drift_and_incremental_runs_resume(spark, tmp_path):
    late_readings = [
        make_reading(1, 15, loaded_at=timestamp_at(11)),
        make_reading(9, 90, brand_id="b2", loaded_at=timestamp_at(11)),
    ]
    readings = [
        make_reading(1, 10),
        make_reading(2, 20),
        make_reading(2, 20),
        make_reading(9, 90),
    ]
    source_dir = write_sources(
        tmp_path,
        generated_videos=[CLIP],
        video_snapshots=readings,
        snapshot_updates=late_readings,
    )
    job_args = (spark, source_dir, str(tmp_path / "warehouse"))
    incremental.daily_metrics_incremental(*job_args)
    assert incremental_drift(*job_args).count() == 2

    with stopped_during_merge("daily_metrics"):
        marts_drift_repair(*job_args)
    marts_drift_repair(*job_args)
    assert incremental_drift(*job_args).isEmpty()

    append_source_file(
        source_dir,
        "snapshot_updates",
        [make_reading(10, 100, loaded_at=timestamp_at(12))],
    )
    assert values(incremental.daily_metrics_incremental(*job_args), "views") == [
        15,
        20,
        90,
        100,
    ]
    lifecycle_df = incremental.video_lifecycle_incremental(*job_args)
    assert values(lifecycle_df, "daily_views", by="snapshot_date") == [15, 5, 90, 80]


def test_incremental_run_deduplicates_metrics_after_full_refresh(spark, tmp_path):
    readings = [make_reading(1, 10), make_reading(1, 10), make_reading(2, 20)]
    batch = [make_reading(3, 30, loaded_at=timestamp_at(3))]
    source_dir = write_sources(
        tmp_path, video_snapshots=readings, snapshot_updates=batch
    )
    job_args = (spark, source_dir, str(tmp_path / "warehouse"))
    marts_full_refresh(*job_args, marts=["daily_metrics"])
    assert values(incremental.daily_metrics_incremental(*job_args), "views") == [
        10,
        20,
        30,
    ]


def test_interrupted_rebuild_leaves_previous_gains_readable(spark, messy_dir, tmp_path):
    with stopped_during_merge("daily_gains"):
        live_mart_rebuild(spark, messy_dir, str(tmp_path))
    assert_matches_sql(
        Catalog(spark, messy_dir, str(tmp_path))["daily_gains"],
        get_job_sql("daily_gains"),
        messy_dir,
    )
    assert_matches_sql(
        live_mart_rebuild(spark, messy_dir, str(tmp_path)),
        get_job_sql("live_mart_rebuild"),
        messy_dir,
    )


def test_zero_lookback_coverage_matches_fraction_ingested_by_metrics(spark, tmp_path):
    first_batch = [make_reading(n, 1, loaded_at=timestamp_at(20)) for n in (7, 10, 12)]
    second_batch = [make_reading(n, 2, loaded_at=timestamp_at(21)) for n in (11, 13)]
    source_dir = write_sources(
        tmp_path,
        video_snapshots=[make_reading(10, 0)],
        snapshot_updates=first_batch + second_batch,
    )
    lateness_df = load_lateness(spark, source_dir)
    assert values(
        lateness_df, "days_late", "new_readings", "revised_readings", "share_caught"
    ) == [
        (0, 2, 1, 0.6),
        (1, 1, 0, 0.8),
        (3, 1, 0, 1.0),
    ]
    assert incremental.daily_metrics_incremental(spark, source_dir).filter(
        "views > 0"
    ).count() == 0.6 * len(first_batch + second_batch)
