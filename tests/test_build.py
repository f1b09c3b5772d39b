"""Tests for the scheduled build: data quality gates, incremental runs and error handling."""

from dataclasses import replace

import pytest

from cliptally.marts.catalog import MARTS, MODELS, Catalog, get_mart_table
from cliptally.plans.build import hourly_build, marts_full_refresh, sql
from cliptally.quality.jobs import assertion_report, column_test_failures
from cliptally.sources.warehouse import Warehouse
from tests.builders import (
    timestamp_at,
    row_multiset,
    day,
    append_source_file,
    values,
    write_sources,
)

CLIP = {
    "id": 1,
    "brand_id": "b1",
    "publish_status": "published",
    "youtube_video_id": "yt1",
    "planned_publish_at": timestamp_at(1, "12:00"),
    "youtube_published_at": timestamp_at(1, "12:00"),
    "updated_at": timestamp_at(1),
}


def make_reading(day_number, **overrides):
    video = {"channel_type": "youtube", "video_id": "yt1", "brand_id": "b1"}
    return {
        **video,
        "snapshot_date": day(day_number),
        "views": 100 * day_number,
        "likes": 1,
        "comments": 0,
        **overrides,
    }


def stored_marts(spark, warehouse_dir):
    return {
        name
        for name in MARTS
        if get_mart_table(Warehouse(spark, warehouse_dir), name).exists()
    }


def test_marts_are_listed_in_dependency_order():
    order = list(MARTS)
    assert all(
        upstream not in order[index:]
        for index, name in enumerate(order)
        for upstream in MARTS[name].inputs
    )


def test_subsequent_builds_are_incremental_until_full_refresh(spark, tmp_path):
    sources = write_sources(
        tmp_path / "raw",
        generated_videos=[CLIP],
        video_snapshots=[make_reading(1), make_reading(3)],
    )
    warehouse = str(tmp_path / "warehouse")
    assert values(hourly_build(spark, sources, warehouse), "status") == ["passed"] * 11

    append_source_file(
        sources,
        "generated_videos",
        [CLIP | {"updated_at": timestamp_at(4), "publish_status": "failed"}],
    )
    append_source_file(sources, "video_snapshots", [make_reading(2), make_reading(4)])
    second_report = hourly_build(spark, sources, warehouse)
    row_counts = dict(values(second_report, "model_name", "row_count"))
    assert (
        row_counts["video_history"],
        row_counts["daily_metrics"],
        row_counts["video_lifecycle"],
    ) == (2, 3, 3)
    assert row_multiset(hourly_build(spark, sources, warehouse)) == row_multiset(
        second_report
    )

    marts_full_refresh(spark, sources, warehouse)
    catalog = Catalog(spark, sources, warehouse)
    assert values(catalog["video_lifecycle"], "daily_views") == [100] * 4
    assert catalog["video_history"].count() == 2


def test_failed_mart_is_retained_and_downstream_marts_are_skipped(spark, tmp_path):
    snapshots = [make_reading(1), make_reading(1, channel_type="tiktok")]
    sources = write_sources(
        tmp_path / "raw", generated_videos=[CLIP], video_snapshots=snapshots
    )
    warehouse = str(tmp_path / "warehouse")
    report = hourly_build(spark, sources, warehouse)
    assert values(report.filter("status <> 'passed'"), *report.columns) == [
        ("daily_deltas", "skipped", None, None),
        ("daily_metrics", "failed", 2, 1),
        ("performance_summary", "skipped", None, None),
        ("video_lifecycle", "skipped", None, None),
    ]
    assert set(MARTS) - stored_marts(spark, warehouse) == {
        "daily_deltas",
        "performance_summary",
        "video_lifecycle",
    }
    skipped_assertions = values(
        assertion_report(spark, sources, warehouse).filter("not passed"),
        "assertion_name",
        "failures",
    )
    assert skipped_assertions == [
        ("deltas_unique", None),
        ("traffic_mix", None),
        ("weighted_retention", None),
    ]
    unbuilt_models = values(
        column_test_failures(spark, sources, warehouse).filter("kind = 'not_built'"),
        "model_name",
    )
    assert unbuilt_models == ["daily_deltas", "performance_summary", "video_lifecycle"]


def test_error_is_raised_after_independent_marts_are_built(
    spark, messy_dir, tmp_path, monkeypatch
):
    def failing_build(_):
        raise RuntimeError("made to fail")

    monkeypatch.setitem(
        MODELS,
        "video_dimension",
        replace(MODELS["video_dimension"], build=failing_build),
    )
    with pytest.raises(RuntimeError, match="made to fail"):
        marts_full_refresh(spark, messy_dir, str(tmp_path))
    assert set(MARTS) - stored_marts(spark, tmp_path) == {
        "video_dimension",
        "daily_gains",
        "daily_insights",
    }


def test_only_selected_marts_are_built_and_can_be_queried_with_sql(
    spark, messy_dir, tmp_path
):
    report = marts_full_refresh(
        spark, messy_dir, str(tmp_path), marts=["video_dimension"]
    )
    assert stored_marts(spark, tmp_path) == {"video_dimension"}
    count_df = sql(
        spark,
        messy_dir,
        str(tmp_path),
        statement="select count(*) as row_count from video_dimension",
    )
    assert values(count_df, "row_count") == values(
        report.filter("kind = 'table'"), "row_count"
    )
    with pytest.raises(ValueError, match="Not a mart: gains"):
        marts_full_refresh(spark, messy_dir, str(tmp_path), marts=["gains"])
