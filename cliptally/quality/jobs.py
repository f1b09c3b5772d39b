"""Entry points for data quality tests and audits.

Jobs check the marts stored in `warehouse_dir` if it is given; otherwise they derive the marts from the raw tables.
"""

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cliptally.marts.catalog import Catalog
from cliptally.marts.refresh import rebuild_marts
from cliptally.quality import feed_audits, mart_audits, suite

# Default reference time for freshness checks, fixed so that reports are reproducible.
DEFAULT_AS_OF = datetime.datetime(2025, 3, 19, 20)


def _get_or_build_catalog(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    marts: Iterable[str],
) -> Catalog:
    """Return a catalog over the given warehouse, or build `marts` in a scratch warehouse if none is given."""
    catalog = Catalog.stored(spark, source_dir, warehouse_dir)
    if not warehouse_dir:
        rebuild_marts(catalog, marts)
    return catalog


def column_test_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the not-null, unique and accepted-value tests on the built marts."""
    return suite.column_test_report(
        _get_or_build_catalog(spark, source_dir, warehouse_dir, suite.COLUMN_TESTS)
    )


def column_test_failures(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the values that fail the column tests, and any missing marts."""
    return suite.column_test_failures(
        _get_or_build_catalog(spark, source_dir, warehouse_dir, suite.COLUMN_TESTS)
    )


def assertion_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the grain, range and reconciliation assertions on the built marts."""
    tested_models = {assertion.model for assertion in suite.ASSERTIONS.values()}
    return suite.assertion_report(
        _get_or_build_catalog(spark, source_dir, warehouse_dir, tested_models)
    )


def source_freshness(
    spark: SparkSession, source_dir: str, *, as_of: datetime.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report the freshness of each timestamped feed at `as_of`: a warning after 25 hours, an error after 48."""
    catalog = Catalog(spark, source_dir)
    return feed_audits.check_freshness(
        {name: catalog[name] for name in feed_audits.LOAD_TIME_COLUMNS}, as_of
    )


def audit_repeated_keys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find duplicate keys in the gains, insights and deltas marts."""
    catalog = Catalog(spark, source_dir, warehouse_dir)
    return mart_audits.find_duplicate_keys(
        catalog["publication_gains"], catalog["daily_insights"], catalog["daily_deltas"]
    )


def audit_engagement_rate(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List readings with an engagement rate outside [0, 1]."""
    return mart_audits.implausible_engagement(
        Catalog(spark, source_dir, warehouse_dir)["daily_metrics"]
    )


def audit_content_types(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List brand-days in the content type mart with duplicate rows or negative views."""
    return mart_audits.invalid_content_days(
        Catalog(spark, source_dir, warehouse_dir)["content_type_daily"]
    )


def audit_gains_reconcile(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check that cumulative gains match each lifetime counter until it first decreases."""
    return mart_audits.reconcile_gains(
        Catalog(spark, source_dir, warehouse_dir)["publication_gains"]
    )


def audit_weighted_retention(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the scorecard's retention averages against the raw feed."""
    catalog = Catalog(spark, source_dir, warehouse_dir)
    return mart_audits.reconcile_retention(
        catalog["performance_summary"], catalog["video_retention"]
    )


def audit_traffic_mix(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the scorecard's traffic buckets and percentages against the raw feed."""
    catalog = Catalog(spark, source_dir, warehouse_dir)
    return mart_audits.reconcile_traffic_mix(
        catalog["performance_summary"], catalog["traffic_sources"]
    )


def audit_traffic_buckets(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List video-days whose traffic buckets do not sum to the attributed total."""
    return mart_audits.unbalanced_traffic_buckets(
        Catalog(spark, source_dir, warehouse_dir)["daily_insights"]
    )


def audit_views_across_feeds(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each YouTube video's daily views across traffic, retention and the counter deltas."""
    catalog = Catalog(spark, source_dir, warehouse_dir)
    return feed_audits.compare_views_across_feeds(
        catalog["traffic_sources"], catalog["video_retention"], catalog["daily_deltas"]
    )


def audit_retention_duration(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List retention rows whose watch time and percentage watched are inconsistent with the video duration."""
    catalog = Catalog(spark, source_dir, warehouse_dir)
    return feed_audits.find_inconsistent_retention(
        catalog["video_retention"], catalog["performance_summary"]
    )


def audit_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find brand and video IDs in the feeds that have no matching parent record."""
    catalog = Catalog(spark, source_dir)
    return feed_audits.find_orphan_keys(
        catalog["brands"],
        catalog["generated_videos"],
        catalog["video_snapshots"],
        catalog["channel_subscribers"],
        catalog["traffic_sources"],
        catalog["video_retention"],
    )


def audit_subscriber_net(spark: SparkSession, source_dir: str) -> DataFrame:
    """List channel-days whose net subscriber change does not equal gained minus lost."""
    return feed_audits.find_inconsistent_subscriber_net(
        Catalog(spark, source_dir)["channel_subscribers"]
    )
