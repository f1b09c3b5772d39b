"""Data quality suite run on every build: 53 column tests and ten assertions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.marts.catalog import Catalog, get_mart_table
from cliptally.marts.channels import CONTENT_BUCKETS
from cliptally.marts.gains import COMPLETENESS_STATUSES, GAIN_COLUMNS
from cliptally.marts.platforms import TRACKED_PLATFORMS
from cliptally.operators.reshape import union_all
from cliptally.operators.sieves import bloom_split_duplicates
from cliptally.plans.run_report import run_report
from cliptally.quality import mart_audits as audits
from cliptally.quality.checks import ColumnTests, check_grain, check_non_negative
from cliptally.sources.warehouse import MissingTableError

# Not-null, uniqueness and accepted-values tests for each mart.
COLUMN_TESTS = {
    "video_dimension": ColumnTests(
        not_null=["generated_video_id", "brand_id"], unique=["generated_video_id"]
    ),
    "daily_metrics": ColumnTests(
        not_null=["snapshot_date", "brand_id", "channel_type", "video_id"],
        accepted_values={"channel_type": TRACKED_PLATFORMS},
    ),
    "daily_deltas": ColumnTests(
        not_null=["snapshot_date", "brand_id", "channel_type", "video_id"]
    ),
    "video_lifecycle": ColumnTests(
        not_null=["video_id", "snapshot_date", "days_since_publish", "brand_id"]
    ),
    "channel_growth": ColumnTests(
        not_null=["snapshot_date", "brand_id", "channel_type"]
    ),
    "daily_gains": ColumnTests(
        not_null=[
            *audits.GAINS_GRAIN,
            "platform_video_id",
            "canonical_publish_date",
            "completeness_status",
        ],
        accepted_values={
            "platform": TRACKED_PLATFORMS,
            "completeness_status": COMPLETENESS_STATUSES,
        },
    ),
    "daily_insights": ColumnTests(
        not_null=[
            *audits.INSIGHTS_GRAIN,
            "owner_user_id",
            "brand_id",
            "youtube_video_id",
            "completeness_status",
        ],
        accepted_values={"completeness_status": COMPLETENESS_STATUSES},
    ),
    "performance_summary": ColumnTests(
        not_null=["youtube_video_id", "effective_publish_at", "brand_id"],
        unique=["youtube_video_id"],
        accepted_values={
            "discovery_label": ("algorithm_driven", "demand_driven", "mixed"),
            "retention_tier": ("high", "mid", "low"),
        },
    ),
    "content_type_daily": ColumnTests(
        not_null=[
            "brand_id",
            "owner_user_id",
            "channel_id",
            "metric_date",
            *CONTENT_BUCKETS,
        ]
    ),
    "social_comments": ColumnTests(
        not_null=["comment_sk", "platform", "comment_id"],
        unique=["comment_sk"],
        accepted_values={"platform": TRACKED_PLATFORMS},
    ),
}


@dataclass(frozen=True)
class Assertion:
    """An audit of the mart `model`. If `against` is set, the audit also receives that raw table.

    `failures` is the SQL aggregate that counts failures in the audit's result.
    """

    model: str
    audit: Callable[..., DataFrame]
    against: str | None = None
    failures: str = "count(*)"

    def count_failures(self, mart: DataFrame, catalog: Catalog) -> DataFrame:
        audit_results = (
            self.audit(mart, catalog[self.against])
            if self.against
            else self.audit(mart)
        )
        return audit_results.agg(F.expr(self.failures).alias("failures"))


def _grain_audit(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Build a grain check that shuffles only candidate duplicates, since a stored mart is cheap to scan twice."""
    return lambda mart: check_grain(bloom_split_duplicates(mart, keys).caught, keys)


ASSERTIONS = {
    "gains_unique": Assertion("daily_gains", _grain_audit(audits.GAINS_GRAIN)),
    "gains_non_negative": Assertion(
        "daily_gains",
        lambda gains: check_non_negative(gains, list(GAIN_COLUMNS.values())),
    ),
    "gains_reconcile": Assertion(
        "daily_gains", audits.reconcile_gains, failures="coalesce(sum(mismatches), 0)"
    ),
    "insights_unique": Assertion("daily_insights", _grain_audit(audits.INSIGHTS_GRAIN)),
    "traffic_buckets": Assertion("daily_insights", audits.unbalanced_traffic_buckets),
    "deltas_unique": Assertion("daily_deltas", _grain_audit(audits.DELTAS_GRAIN)),
    "engagement_rate": Assertion("daily_metrics", audits.implausible_engagement),
    "content_types": Assertion("content_type_daily", audits.invalid_content_days),
    "weighted_retention": Assertion(
        "performance_summary",
        audits.reconcile_retention,
        against="video_retention",
        failures="count_if(not passed)",
    ),
    "traffic_mix": Assertion(
        "performance_summary",
        audits.reconcile_traffic_mix,
        against="traffic_sources",
        failures="count_if(not passed)",
    ),
}


def column_test_report(catalog: Catalog) -> DataFrame:
    """Return one row per column test with its failure count."""
    return union_all(
        _build_test_results(catalog, model, tests.count_failures)
        for model, tests in COLUMN_TESTS.items()
    )


def assertion_report(catalog: Catalog) -> DataFrame:
    """Return one row per assertion with its failure count."""
    results = {
        name: _build_test_results(
            catalog, assertion.model, partial(assertion.count_failures, catalog=catalog)
        )
        for name, assertion in ASSERTIONS.items()
    }
    return union_all(
        result.select(F.lit(name).alias("assertion_name"), "*")
        for name, result in results.items()
    )


def _build_test_results(
    catalog: Catalog, model: str, count_failures: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build a mart's test results. Tests of an unbuilt mart fail with a null count without blocking the others."""
    try:
        failure_counts = count_failures(catalog[model])
    except MissingTableError:
        empty_mart = Catalog(catalog.spark, catalog.source_dir)[model].limit(0)
        failure_counts = count_failures(empty_mart).withColumn(
            "failures", F.lit(None).cast("bigint")
        )
    return failure_counts.select(
        F.lit(model).alias("model_name"),
        "*",
        F.col("failures").eqNullSafe(0).alias("passed"),
    )


def column_test_failures(catalog: Catalog) -> DataFrame:
    """Return the values that fail the column tests, with a row count for each.

    A mart that was never built cannot be tested, and is listed with the kind 'not_built'.
    """

    def get_failing_values(model: str) -> DataFrame:
        if get_mart_table(catalog.warehouse, model).exists():
            return COLUMN_TESTS[model].offending_values(catalog[model])
        schema = {
            "column_name": "string",
            "kind": "string",
            "value": "string",
            "row_count": "bigint",
        }
        return run_report(catalog.spark, [(None, "not_built", None, None)], **schema)

    return union_all(
        get_failing_values(model).select(F.lit(model).alias("model_name"), "*")
        for model in COLUMN_TESTS
    )


def get_failed_checks(catalog: Catalog, model: str) -> dict[str, int]:
    """Return the failure count for each of a mart's failed column tests and assertions."""
    mart = catalog[model]
    test_results = (
        COLUMN_TESTS[model]
        .count_failures(mart)
        .withColumn("check", F.concat_ws(" ", "kind", "column_name"))
    )
    assertion_results = [
        assertion.count_failures(mart, catalog).withColumn("check", F.lit(name))
        for name, assertion in ASSERTIONS.items()
        if assertion.model == model
    ]
    return {
        row.check: row.failures
        for row in union_all([test_results, *assertion_results]).collect()
        if row.failures
    }
