"""Test job scalability by checking physical plans and behaviour under data skew."""

import re

import pytest
from pyspark.sql import functions as F

from cliptally.definitions import get_job_sql
from cliptally.marts.catalog import MODELS, Catalog
from cliptally.operators.joins import lookup_join
from cliptally.operators.skew import HOT_KEY_ROWS, hot_keys
from cliptally.reports.jobs import lifecycle_enriched
from tests.builders import configured, write_sources
from tests.comparison import assert_matches_sql
from tests.messy import generate_messy_tables

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write messy tables skewed by duplicate video and subscriber snapshots and by video IDs shared by many clips."""
    tables = generate_messy_tables(seed=3)
    facebook_snapshots = [
        row
        for row in tables["video_snapshots"][200:]
        if row["channel_type"] == "facebook"
    ]
    snapshot = next(row for row in facebook_snapshots if row["brand_id"] == "b1")
    tables["video_snapshots"] += [snapshot] * 2 * HOT_KEY_ROWS
    tables["channel_subscribers"] += (
        [tables["channel_subscribers"][9]] * 2 * HOT_KEY_ROWS
    )
    repost = {
        "brand_id": "b1",
        "publish_status": "published",
        "facebook_published_at": "2025-03-05 12:00",
    }
    repost["facebook_video_id"] = snapshot["video_id"]
    tables["generated_videos"] += [repost | {"id": n} for n in range(100, 4200)]
    upload = {
        "publish_status": "published",
        "youtube_video_id": "v2",
        "planned_publish_at": "2025-03-12 12:00",
    }
    tables["generated_videos"] += [
        upload | {"id": n, "generated_title": f"take {n}"} for n in range(5000, 7500)
    ]
    tables["generated_videos"] += [upload | {"id": 9000}] * 500
    return write_sources(tmp_path_factory.mktemp("skewed"), **tables)


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition. Hashing all columns prevents column pruning."""
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", MODELS)
def test_models_avoid_python_udfs_cartesian_or_nested_loop_joins_and_single_partitions(
    spark, messy_dir, plan_of, name
):
    with configured(spark, NO_BROADCAST_OR_COALESCE_CONF):
        plan = plan_of(Catalog(spark, messy_dir)[name])
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_daily_gains_shuffles_snapshots_once_with_filter_pushdown_and_column_pruning(
    spark, messy_dir, plan_of
):
    with configured(spark, NO_BROADCAST_OR_COALESCE_CONF):
        plan = plan_of(Catalog(spark, messy_dir)["daily_gains"])
    assert len(re.findall(r"\) Exchange\nInput .*lifetime_views", plan)) == 1
    assert re.search(r"PushedFilters: .*In\(channel_type", plan)
    assert not re.search("ReadSchema: .*(transcript|video_title)", plan)


def test_lifecycle_uses_one_snapshot_scan_and_one_window(spark, messy_dir, plan_of):
    plan = plan_of(Catalog(spark, messy_dir)["video_lifecycle"])
    assert (plan.count("video_snapshots.parquet"), plan.count(") Window\n")) == (1, 1)


def test_comment_text_is_shuffled_twice(spark, messy_dir, plan_of):
    with configured(spark, NO_BROADCAST_OR_COALESCE_CONF):
        plan = plan_of(Catalog(spark, messy_dir)["social_comments"])
    assert len(re.findall(r"\) Exchange\nInput .*comment_text", plan)) == 2


def test_daily_gains_applies_skew_handling_only_to_hot_keys(spark, skewed_dir, plan_of):
    plan = plan_of(Catalog(spark, skewed_dir)["daily_gains"])
    assert "BroadcastHashJoin LeftAnti" in plan and "BroadcastHashJoin LeftSemi" in plan


def test_comment_headers_prune_text_column(spark, messy_dir, plan_of):
    assert not re.search(
        "ReadSchema: .*text:",
        plan_of(Catalog(spark, messy_dir)["matched_comment_headers"]),
    )


@pytest.mark.parametrize(
    "name", ["video_dimension", "latest_comments", "content_type_daily"]
)
def test_latest_rows_are_selected_before_shuffle(spark, messy_dir, plan_of, name):
    assert "row_number(), 1, Partial" in plan_of(Catalog(spark, messy_dir)[name])


def test_lookup_join_on_aggregated_table_splits_hot_key(spark):
    df = spark.range(0, 90_000, 1, 16).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 997).alias("key")
    )
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "64",
    }
    with configured(spark, NO_BROADCAST_OR_COALESCE_CONF | skew_conf):
        assert (
            max_partition_fraction(
                lookup_join(
                    df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
                )
            )
            < 0.1
        )


def test_hot_keys_detects_only_skewed_series(spark, skewed_dir):
    hot_keys_df = hot_keys(
        Catalog(spark, skewed_dir)["video_snapshots"], ["video_id", "channel_type"]
    )
    assert [key.channel_type for key in hot_keys_df.collect()] == ["facebook"]


@pytest.mark.parametrize(
    "name", ["daily_deltas", "channel_growth", "daily_gains", "video_lifecycle"]
)
def test_skew_does_not_change_results(spark, skewed_dir, name):
    assert_matches_sql(Catalog(spark, skewed_dir)[name], get_job_sql(name), skewed_dir)


def test_lifecycle_enriched_is_correct_and_balanced_with_skewed_video_id(
    spark, skewed_dir
):
    enriched_df = lifecycle_enriched(spark, skewed_dir)
    assert_matches_sql(enriched_df, get_job_sql("lifecycle_enriched"), skewed_dir)
    assert max_partition_fraction(enriched_df) < 0.25


@pytest.mark.parametrize("name", ["daily_deltas", "channel_growth", "video_lifecycle"])
def test_restored_duplicates_are_spread_across_partitions(spark, skewed_dir, name):
    assert max_partition_fraction(Catalog(spark, skewed_dir)[name]) < 0.25
