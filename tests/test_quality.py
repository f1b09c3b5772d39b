"""Test that each data quality check detects an injected error and accepts the closest valid value."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cliptally.marts.scorecard import compute_lifetime_traffic_mix
from cliptally.marts.staging import stage_traffic
from cliptally.quality import checks, feed_audits, mart_audits, suite
from cliptally.storage import materialize
from tests.builders import timestamp_at, day, make_df, make_raw_df, values
from tests.test_gains import EDGE_CASE_READINGS, compute_gains


def test_suite_has_53_column_tests_and_10_assertions():
    assert (
        sum(
            len(t.not_null) + len(t.unique) + len(t.accepted_values)
            for t in suite.COLUMN_TESTS.values()
        )
        == 53
    )
    assert len(suite.ASSERTIONS) == 10


def test_column_tests_report_failure_counts_and_offending_values(spark):
    df = make_df(spark, [("a",), ("a",), ("a",), ("",), (None,), (None,)], x="string")
    tests = checks.ColumnTests(
        not_null=["x"], unique=["x"], accepted_values={"x": ["a"]}
    )
    counts = values(tests.count_failures(df), "kind", "failures")
    assert counts == [("accepted_values", 1), ("not_null", 2), ("unique", 1)]
    violations = values(tests.offending_values(df), "kind", "value", "row_count")
    assert violations == [
        ("accepted_values", "", 1),
        ("not_null", None, 2),
        ("unique", "a", 3),
    ]
    assert values(tests.count_failures(df.limit(0)), "failures") == [0, 0, 0]


def test_bounds_and_nulls_pass_range_checks(spark):
    df = make_df(
        spark, [(-1, None), (0, 0), (1, -1), (2, 0), (None, None)], x="int", y="int"
    )
    assert values(checks.check_range(df, "x", 0, 1), "x") == [-1, 2]
    assert values(checks.check_non_negative(df, ["x", "y"]), "x") == [-1, 1]


def test_invalid_content_days_flags_duplicates_and_negative_views(spark):
    rows = [
        ("b", day(1), 0, 0, 0),
        (None, day(2), 1, 1, 1),
        (None, day(2), 1, 1, 1),
        ("b", day(3), 4, -1, 0),
    ]
    views_schema = dict.fromkeys(["shorts_views", "vod_views", "live_views"], "bigint")
    content_df = make_df(
        spark, rows, brand_id="string", metric_date="date", **views_schema
    )
    assert values(
        mart_audits.invalid_content_days(content_df), "row_count", "lowest_views"
    ) == [(1, -1), (2, 1)]


@pytest.fixture(scope="module")
def gains(spark):
    return materialize(compute_gains(spark, EDGE_CASE_READINGS))


@pytest.mark.parametrize(
    ("date", "gain", "mismatches"), [(3, 50, 0), (3, 49, 1), (2, None, 2), (7, 19, 0)]
)
def test_gains_are_reconciled_until_first_counter_decrease(
    gains, date, gain, mismatches
):
    injected_gain = F.when(F.col("metric_date") == day(date), F.lit(gain)).otherwise(
        F.col("views_gain")
    )
    audit_df = mart_audits.reconcile_gains(
        gains.withColumn("views_gain", injected_gain)
    ).filter("metric = 'views'")
    columns = ["readings_checked", "first_fall_date", "checked_value", "mismatches"]
    assert values(audit_df, *columns) == [(2, day(5), 150, mismatches)]


def test_retention_audit_flags_one_tenth_difference_and_null_mismatch(spark):
    retention_df = make_raw_df(
        spark,
        "video_retention",
        [{"video_id": "v", "views": 10, "average_view_percentage": 60.05}],
    )
    rows = [
        ("v", None, None),
        *(("v", Decimal(pct), None) for pct in ("60.0", "60.1")),
        ("unread", None, None),
    ]
    dtype = "decimal(18,6)"
    summary_df = make_df(
        spark,
        rows,
        youtube_video_id="string",
        avg_retention_pct=dtype,
        avg_duration_sec=dtype,
    )
    audit_df = mart_audits.reconcile_retention(summary_df, retention_df)
    assert values(audit_df, "passed", by="avg_retention_pct") == [False, False, True]


@pytest.mark.parametrize(
    ("total", "column", "value", "passed"),
    [
        (10, "other_views", 1, True),
        (10, "other_views", 2, False),
        (0, "other_views", 1, False),
        (None, "other_views", 9, True),
        (10, "search_pct", 100.5, True),
        (10, "search_pct", 100.6, False),
        (10, "search_pct", -0.1, False),
    ],
)
def test_traffic_mix_audit(spark, total, column, value, passed):
    traffic_df = make_raw_df(
        spark,
        "traffic_sources",
        [{"video_id": "v", "traffic_source_type": "SHORTS", "views": total}],
    )
    summary_df = compute_lifetime_traffic_mix(
        stage_traffic(traffic_df)
    ).withColumnRenamed("video_id", "youtube_video_id")
    audit_df = mart_audits.reconcile_traffic_mix(
        summary_df.withColumn(column, F.lit(value)), traffic_df
    )
    assert values(audit_df, "passed") == [passed]


def test_freshness_thresholds(spark):
    load_times = [
        timestamp_at(2, "11:00"),
        timestamp_at(2, "10:59:59"),
        timestamp_at(1, "12:00"),
        timestamp_at(1, "11:59:59"),
        None,
    ]
    feeds = {
        name: make_raw_df(spark, name, [{column: load_time}])
        for (name, column), load_time in zip(
            feed_audits.LOAD_TIME_COLUMNS.items(), load_times, strict=True
        )
    }
    noon_utc = timestamp_at(3, "15:00").replace(
        tzinfo=datetime.timezone(datetime.timedelta(hours=3))
    )
    statuses = dict(
        values(feed_audits.check_freshness(feeds, noon_utc), "source_name", "status")
    )
    assert [statuses[name] for name in feeds] == [
        "pass",
        "warn",
        "warn",
        "error",
        "error",
    ]
