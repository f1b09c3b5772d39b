"""Test quarantining of invalid source rows."""

import pytest

from cliptally.plans.build import hourly_build
from cliptally.quality.quarantine import (
    ACCEPTED,
    get_rejected_rows,
    validate_rows,
    source_quarantine,
)
from cliptally.sources.files import read_source
from cliptally.sources.schemas import MART_SOURCES
from cliptally.sources.warehouse import Warehouse
from tests.builders import timestamp_at, row_multiset, make_raw_df, values


def test_quarantine_loses_no_rows_and_accepted_rows_build_all_marts(
    spark, messy_dir, tmp_path
):
    accepted_dir = str(tmp_path / "accepted")
    quarantine_dir = str(tmp_path / "quarantine")
    source_quarantine(spark, messy_dir, accepted_dir, quarantine_dir)
    for name in MART_SOURCES:
        accepted_df = read_source(spark, accepted_dir, name)
        rejected_df = Warehouse(spark, quarantine_dir).table(name).read()
        assert row_multiset(
            accepted_df.union(rejected_df.select("row.*"))
        ) == row_multiset(read_source(spark, messy_dir, name))
        assert get_rejected_rows(validate_rows(accepted_df, name)).isEmpty()
    assert "skipped" not in values(hourly_build(spark, accepted_dir), "status")


def test_first_failed_check_determines_outcome(spark):
    rows = [
        {"video_id": "at the limit", "likes": 10},
        {"video_id": "no brand", "brand_id": None, "channel_type": "tiktok"},
        {"video_id": "no brand", "brand_id": None, "channel_type": "tiktok"},
        {"video_id": "other case", "channel_type": "YouTube", "likes": 11},
        {"video_id": "over the limit", "likes": 11},
    ]
    defaults = {
        "brand_id": "",
        "channel_type": "youtube",
        "views": 10,
        "comments": 0,
        "shares": 0,
        "saved": 0,
    }
    snapshots_df = make_raw_df(spark, "video_snapshots", rows, **defaults).selectExpr(
        "*", "'theirs' as outcome"
    )
    assert values(
        get_rejected_rows(validate_rows(snapshots_df, "video_snapshots")),
        "row.video_id",
        "outcome",
    ) == [
        ("no brand", "missing_value"),
        ("no brand", "repeat"),
        ("other case", "unknown_platform"),
        ("over the limit", "out_of_range"),
    ]


def test_invalid_latest_record_does_not_fall_back_to_older_version(spark):
    records = [
        {"id": 1, "updated_at": timestamp_at(1)},
        {"id": 1, "updated_at": timestamp_at(2), "brand_id": None},
        {"id": 2},
    ]
    validated_df = validate_rows(
        make_raw_df(spark, "generated_videos", records, brand_id="b1"),
        "generated_videos",
    )
    assert values(validated_df, "row.id", "outcome") == [
        (1, "missing_value"),
        (1, "repeat"),
        (2, ACCEPTED),
    ]


def test_accepted_dir_must_differ_from_raw_dir(spark, messy_dir):
    with pytest.raises(ValueError, match="place of the raw"):
        source_quarantine(spark, messy_dir, f"{messy_dir}/")
