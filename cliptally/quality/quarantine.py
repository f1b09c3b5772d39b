"""Validate the raw tables and quarantine invalid rows so that they do not block the build."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.marts.metrics import engagement_rate
from cliptally.marts.platforms import TRACKED_PLATFORMS
from cliptally.marts.videos import get_latest_records
from cliptally.operators.joins import all_not_null, lookup_join
from cliptally.operators.reshape import union_all
from cliptally.operators.sieves import bloom_split_duplicates
from cliptally.operators.skew import (
    COPIES,
    IS_FIRST_COPY,
    collapse_duplicates,
    restore_duplicates,
)
from cliptally.sources.files import read_source, source_location
from cliptally.sources.schemas import MART_SOURCES, SCHEMAS
from cliptally.sources.warehouse import Table, Warehouse
from cliptally.storage import Steps, create_scratch_dir

ACCEPTED, REPEAT = "accepted", "repeat"

# Per-table columns that must be non-null, contain a tracked platform, or be non-negative.
_REQUIRED_COLUMNS = {
    "generated_videos": ["brand_id"],
    "video_snapshots": ["brand_id"],
    "channel_subscribers": ["brand_id"],
    "channel_content_types": ["brand_id", "owner_user_id", "channel_id", "metric_date"],
    "traffic_sources": ["traffic_source_type"],
    "comment_cache": ["platform", "comment_id"],
}
_PLATFORM_COLUMNS = {"video_snapshots": "channel_type", "comment_cache": "platform"}
_NON_NEGATIVE_COLUMNS = {"traffic_sources": "views", "channel_content_types": "views"}

_RECORD_VERSION_KEY = ["id", "updated_at", "created_at"]


def source_quarantine(
    spark: SparkSession,
    source_dir: str,
    accepted_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Split the eight raw tables into accepted and quarantined rows, and return row counts per source and outcome.

    `accepted_dir` can be used as a build's source directory. Quarantine tables store each full rejected `row`
    with its `outcome`. Both outputs are overwritten on every run, and default to new scratch directories.
    """
    accepted_dir = accepted_dir or create_scratch_dir(spark, "accepted")
    if (
        len(
            {
                Warehouse(spark, directory).location.absolute_uri()
                for directory in (source_dir, accepted_dir)
            }
        )
        == 1
    ):
        raise ValueError("The accepted tables cannot take the place of the raw ones.")
    quarantine = Warehouse(spark, quarantine_dir)
    raw_tables = {name: read_source(spark, source_dir, name) for name in MART_SOURCES}

    outcomes = []
    for name, df in raw_tables.items():
        accepted = Table(source_location(spark, accepted_dir, name))
        rejected = quarantine.table(name)
        with Steps(spark) as steps:
            validated = steps.keep(validate_rows(df, name))
            rejected.replace(get_rejected_rows(validated))
            accepted.replace(
                validated.filter(F.col("outcome") == ACCEPTED).select("row.*")
            )
        stored_outcomes = (
            accepted.read()
            .select(F.lit(ACCEPTED).alias("outcome"))
            .union(rejected.read().select("outcome"))
        )
        outcomes.append(stored_outcomes.withColumn("source_name", F.lit(name)))
    return (
        union_all(outcomes)
        .groupBy("source_name", "outcome")
        .agg(F.count("*").alias("row_count"))
    )


def validate_rows(df: DataFrame, name: str) -> DataFrame:
    """Return each distinct `row` of a raw table with its `copies` count and the `outcome` of its first occurrence."""
    result_columns = [
        F.struct("*").alias("row"),
        _validation_outcome(name).alias("outcome"),
    ]
    candidate_duplicates, unique_rows = bloom_split_duplicates(
        df.select(*result_columns), [f"row.{column}" for column in SCHEMAS[name]]
    )
    deduplicated = collapse_duplicates(candidate_duplicates).unionByName(
        unique_rows.withColumn(COPIES, F.lit(1))
    )
    if name != "generated_videos":
        return deduplicated
    latest_versions = get_latest_records(df.select(*_RECORD_VERSION_KEY)).withColumn(
        "is_newest", F.lit(True)
    )
    records = lookup_join(
        deduplicated.select("*", *(f"row.{column}" for column in _RECORD_VERSION_KEY)),
        latest_versions,
        _RECORD_VERSION_KEY,
        match_nulls=True,
    )
    outcome = F.when(F.col("is_newest"), F.col("outcome")).otherwise(REPEAT)
    return records.select("row", outcome.alias("outcome"), COPIES)


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return every rejected row with its outcome, including duplicates of accepted rows."""
    expanded = restore_duplicates(
        validated.filter((F.col("outcome") != ACCEPTED) | (F.col(COPIES) > 1))
    )
    outcome = F.when(F.col(IS_FIRST_COPY), F.col("outcome")).otherwise(REPEAT)
    return expanded.select("row", outcome.alias("outcome")).filter(
        F.col("outcome") != ACCEPTED
    )


def _validation_outcome(name: str) -> Column:
    """Return a row's first rejection reason, or `ACCEPTED` if it has none. Duplicates are handled separately."""
    rejection_reasons = []
    if name in _REQUIRED_COLUMNS:
        rejection_reasons.append(
            F.when(~all_not_null(_REQUIRED_COLUMNS[name]), "missing_value")
        )
    if name in _PLATFORM_COLUMNS:
        rejection_reasons.append(
            F.when(
                ~F.col(_PLATFORM_COLUMNS[name])
                .isin(*TRACKED_PLATFORMS)
                .eqNullSafe(True),
                "unknown_platform",
            )
        )
    if name in _NON_NEGATIVE_COLUMNS:
        rejection_reasons.append(
            F.when(F.col(_NON_NEGATIVE_COLUMNS[name]) < 0, "out_of_range")
        )
    if name == "video_snapshots":
        rejection_reasons.append(
            F.when(~engagement_rate().between(0, 1), "out_of_range")
        )
    return F.coalesce(*rejection_reasons, F.lit(ACCEPTED))
