"""Test that streams produce the same tables regardless of input order, batching or interruptions."""

import random

import pytest

from cliptally.definitions import get_job_sql
from cliptally.registry import JOBS
from cliptally.sources.warehouse import Warehouse
from cliptally.streaming.comments import stream_comment_bursts, stream_comment_feed
from cliptally.streaming.counters import stream_counter_gains
from cliptally.streaming.runner import TriggerConfig
from tests.builders import timestamp_at, day, append_source_file, values
from tests.comparison import assert_matches_sql
from tests.messy import generate_messy_tables
from tests.stops import opened_partitions

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory):
    """Write each table as three files with rows in random order, except captures, which stay in time order."""
    source_dir = tmp_path_factory.mktemp("scattered")
    for name, rows in generate_messy_tables(seed=2).items():
        if name != "video_captures":
            random.Random(0).shuffle(rows)
        for part in range(3):
            append_source_file(
                source_dir,
                name,
                rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3],
            )
    return str(source_dir)


def test_late_snapshot_corrects_next_gain_and_on_time_snapshot_reads_no_partitions(
    spark, tmp_path
):
    def ingest_and_get_gains(views_by_day):
        video = {"channel_type": "youtube", "video_id": "yt1"}
        snapshots = [
            video | {"snapshot_date": day(n), "views": views}
            for n, views in views_by_day.items()
        ]
        append_source_file(tmp_path, "video_snapshots", snapshots)
        gains_df = stream_counter_gains(
            spark, str(tmp_path), str(tmp_path / "warehouse")
        )
        return values(gains_df, "views_gain", by="snapshot_date")

    assert ingest_and_get_gains({1: 100, 3: 140, 4: 160}) == [100, 40, 20]
    assert ingest_and_get_gains({5: None}) == [100, 40, 20]
    assert ingest_and_get_gains({2: 150}) == [100, 50, 0, 20]
    with opened_partitions("live_counter_gains") as partitions_read:
        assert ingest_and_get_gains({6: 200}) == [100, 50, 0, 20, 40]
    assert not partitions_read
    with opened_partitions("live_counter_gains") as partitions_read:
        assert ingest_and_get_gains({5: 170}) == [100, 50, 0, 20, 10, 30]
    assert partitions_read == {day(4), day(6)}


def test_comment_feed_reads_only_affected_weeks_and_outlier_dates_share_one_partition(
    spark, tmp_path
):
    def ingest_and_get_weeks_read(**timestamps_by_id):
        versions = [
            {"comment_id": comment_id, "published_at": ts}
            for comment_id, ts in timestamps_by_id.items()
        ]
        append_source_file(tmp_path, "comment_cache", versions)
        with opened_partitions("live_comment_feed") as partitions_read:
            stream_comment_feed(spark, str(tmp_path), str(tmp_path / "warehouse"))
        return partitions_read

    append_source_file(tmp_path, "generated_videos", [])
    ingest_and_get_weeks_read(
        old=timestamp_at(2),
        older=timestamp_at(-10),
        stray="1970-01-01",
        strayer="0001-01-01",
    )
    assert ingest_and_get_weeks_read(new=timestamp_at(30)) == set()
    assert ingest_and_get_weeks_read(old=timestamp_at(31)) == {day(1)}
    feed_table = Warehouse(spark, tmp_path / "warehouse").table("live_comment_feed")
    assert (len(feed_table.partitions()), feed_table.read().count()) == (4, 5)


def test_late_comment_merges_bursts_across_week_boundary(spark, tmp_path):
    def ingest_and_get_bursts(*timestamps):
        video = {"platform": "youtube", "video_id": "yt1"}
        append_source_file(
            tmp_path,
            "comment_cache",
            [video | {"comment_id": ts, "published_at": ts} for ts in timestamps],
        )
        bursts_df = stream_comment_bursts(
            spark, str(tmp_path), str(tmp_path / "warehouse")
        )
        return values(bursts_df, "first_at", "last_at", "comment_count")

    sunday = [
        timestamp_at(7, "22:40"),
        timestamp_at(7, "23:10"),
        timestamp_at(7, "23:40"),
    ]
    monday = [timestamp_at(8, "00:40"), timestamp_at(8, "00:41")]
    assert ingest_and_get_bursts(*sunday, *monday) == [(sunday[0], sunday[-1], 3)]
    assert ingest_and_get_bursts() == [(sunday[0], sunday[-1], 3)]
    assert ingest_and_get_bursts(timestamp_at(8, "00:10"), monday[0], "0001-01-01") == [
        (sunday[0], monday[-1], 6)
    ]


def test_stream_reads_single_file_source(spark, data_dir):
    sample_dir = str(data_dir / "sf0.001")
    assert_matches_sql(
        JOBS["stream_video_history"](spark, sample_dir),
        get_job_sql("video_history"),
        sample_dir,
    )


def test_stream_with_no_input_returns_empty_table(spark, tmp_path):
    (tmp_path / "video_snapshots.parquet").mkdir()
    assert stream_counter_gains(spark, str(tmp_path)).isEmpty()
