"""Tests for shuffle volume and storage layout of the large jobs."""

from collections import Counter

import pytest

from cliptally.definitions import get_job_sql
from cliptally.marts import jobs
from cliptally.marts.catalog import Catalog
from cliptally.operators import sieves
from cliptally.operators.changes import upsert, upsert_small_batch
from cliptally.operators.dedupe import drop_exact_duplicates
from cliptally.plans.incremental import snapshot_source_merge
from cliptally.plans.late_data import incremental_drift, live_mart_rebuild
from cliptally.quality.quarantine import validate_rows
from cliptally.quality.suite import ASSERTIONS
from cliptally.sources.warehouse import MonthlyTable, Warehouse
from tests.builders import timestamp_at, row_multiset, day, make_df, write_sources
from tests.comparison import assert_matches_sql
from tests.shuffles import (
    CLIPS,
    DAYS,
    READING_COUNT,
    count_shuffled_rows,
    make_daily_reading_tables,
)
from tests.stops import recorded_writes


@pytest.fixture(scope="module")
def steady_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("steady"), **make_daily_reading_tables()
    )


def test_source_merge_shuffles_only_updated_and_duplicate_readings(spark, steady_dir):
    with recorded_writes() as writes:
        assert_matches_sql(
            snapshot_source_merge(spark, steady_dir),
            get_job_sql("snapshot_source_merge"),
            steady_dir,
        )
    assert [0 < count_shuffled_rows(df, "video_title") < CLIPS for _, df in writes] == [
        True,
        True,
    ]


@pytest.mark.parametrize(
    ("words", "key_type"), [(1, "int"), (2**19, "int"), (2**19, "bigint")]
)
def test_small_batch_upsert_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words, key_type
):
    monkeypatch.setattr(sieves, "_WORDS", words)
    existing_df = make_df(
        spark,
        [(key, 0) for key in [*range(300), 7, 8, None, None]],
        key="int",
        value="int",
    )
    batch_df = make_df(
        spark,
        [(key, 1) for key in [*range(0, 400, 8), 8, None]],
        key=key_type,
        value="int",
    )
    assert row_multiset(
        upsert_small_batch(existing_df, batch_df, ["key"])
    ) == row_multiset(upsert(existing_df, batch_df, ["key"]))


def test_upsert_migrates_daily_partitions_to_monthly(spark, tmp_path):
    unchanged_rows = [(day(1), 1), (day(40), 1), (None, 1)]
    schema = {"date": "date", "value": "int"}
    daily_table = Warehouse(spark, tmp_path).table("figures", partition_by="date")
    daily_table.replace(make_df(spark, [*unchanged_rows, (day(2), 1)], **schema))
    monthly_table = MonthlyTable(daily_table.location, partition_by="date")
    assert monthly_table.upsert(make_df(spark, [(day(2), 2)], **schema), ["date"]) == {
        day(1)
    }
    assert row_multiset(monthly_table.read()) == Counter([*unchanged_rows, (day(2), 2)])
    assert row_multiset(monthly_table.read_since(day(2))) == Counter(
        [(day(2), 2), (day(40), 1)]
    )
    assert set(monthly_table.partitions()) == {day(1), day(32), None}


def test_daily_gains_of_each_publication_are_stored_in_one_file(spark, steady_dir):
    gains_df = jobs.daily_gains(spark, steady_dir)
    assert (
        gains_df.select("generated_video_id", "_metadata.file_path").distinct().count()
        == CLIPS
    )


def test_live_rebuild_joins_only_changed_weeks(spark, steady_dir):
    changes_df = live_mart_rebuild(spark, steady_dir)
    assert_matches_sql(changes_df, get_job_sql("live_mart_rebuild"), steady_dir)
    assert 0 < count_shuffled_rows(changes_df, "old") <= 7


def test_block_comparison_detects_null_position_column_boundaries_and_duplicates(spark):
    left = [
        (1, "a", None),
        (2, "ab", ""),
        (3, "a", "b"),
        (3, "a", "b"),
        (None, "", None),
    ]
    right = [(1, None, "a"), (2, "a", "b"), (None, None, None)]
    input_dfs = [
        make_df(spark, [*rows, (9, "a", "b")], block="int", x="string", y="string")
        for rows in (left, right)
    ]
    assert [
        row_multiset(df) for df in sieves.drop_equal_blocks(*input_dfs, ["block"])
    ] == [Counter(left), Counter(right)]


def test_daily_insights_of_a_video_are_stored_in_one_file(spark, steady_dir):
    insights_df = jobs.daily_insights(spark, steady_dir)
    assert (insights_df.count(), len(insights_df.inputFiles())) == (DAYS, 1)


def test_lifecycle_is_not_repartitioned_without_skew(spark, steady_dir):
    assert (
        count_shuffled_rows(
            Catalog(spark, steady_dir)["video_lifecycle"], "publish_date"
        )
        == CLIPS
    )


@pytest.mark.parametrize("partition_by", [None, "date"])
def test_stored_tables_are_compressed_with_zstd(spark, tmp_path, partition_by):
    table = Warehouse(spark, tmp_path).table("figures", partition_by)
    table.replace(make_df(spark, [(day(1), 1)], date="date", value="int"))
    assert {path.split(".")[-2] for path in table.read().inputFiles()} == {"zstd"}


def test_uniqueness_assertion_shuffles_only_duplicate_keys(spark, steady_dir):
    duplicates_df = ASSERTIONS["deltas_unique"].audit(
        jobs.daily_deltas(spark, steady_dir)
    )
    assert row_multiset(duplicates_df) == Counter(
        [(f"yt{CLIPS - 1}", "b1", "youtube", day(DAYS), 2)]
    )
    assert count_shuffled_rows(duplicates_df, "video_id") == 1


def test_validation_shuffles_only_duplicate_rows(spark, steady_dir):
    validated_df = validate_rows(
        Catalog(spark, steady_dir)["video_snapshots"], "video_snapshots"
    )
    assert row_multiset(validated_df.select("copies")) == Counter(
        {(1,): READING_COUNT - 1, (2,): 1}
    )
    assert count_shuffled_rows(validated_df, "row") == 1


def test_deduplication_shuffles_only_duplicate_rows(spark, steady_dir):
    readings_df = Catalog(spark, steady_dir)["video_snapshots"]
    assert row_multiset(drop_exact_duplicates(readings_df)) == row_multiset(
        readings_df.distinct()
    )
    assert count_shuffled_rows(drop_exact_duplicates(readings_df), "video_id") == 1


def test_drift_shuffles_only_keys_that_may_differ(spark, steady_dir):
    drift_df = incremental_drift(spark, steady_dir)
    assert row_multiset(drift_df) == Counter([(day(2), 0, 1, 0)])
    assert 0 < count_shuffled_rows(drift_df, "video_id") < CLIPS
