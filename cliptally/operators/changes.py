"""Apply a batch of changes to existing rows: upserts, schema evolution and SCD Type 2 history."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cliptally.operators.joins import null_safe_anti_join
from cliptally.operators.sieves import bloom_split_by_keys
from cliptally.operators.timeseries import (
    series_window,
    preceding_window,
    cumulative_window,
)


def upsert(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove existing rows whose key is in the batch (null-safe), then append every batch row."""
    return null_safe_anti_join(existing, batch, keys).unionByName(batch)


def upsert_small_batch(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert a batch that replaces few rows. A Bloom filter keeps nearly all unaffected rows out of the shuffle."""
    candidates, unaffected = bloom_split_by_keys(existing, batch, keys)
    return unaffected.unionByName(upsert(candidates, batch, keys).hint("rebalance"))


def filter_since(df: DataFrame, date: str, since: datetime.date | None) -> DataFrame:
    """Return the rows dated on or after `since`, or all rows if `since` is None."""
    return df if since is None else df.filter(F.col(date) >= since)


@dataclass(frozen=True)
class ColumnChanges:
    """Differences between a stored schema and a target schema. Falsy if there are none."""

    added: list[str]
    dropped: list[str]
    retyped: list[str]

    @classmethod
    def between(cls, stored: StructType, target: StructType) -> "ColumnChanges":
        return cls(
            added=[name for name in target.names if name not in stored.names],
            dropped=[name for name in stored.names if name not in target.names],
            retyped=[
                f.name
                for f in target
                if f.name in stored.names and stored[f.name].dataType != f.dataType
            ],
        )

    def __bool__(self) -> bool:
        return bool(self.added or self.dropped or self.retyped)


def align_schema(existing: DataFrame, target: StructType) -> DataFrame:
    """Cast to the target schema, filling missing columns with null and dropping extra columns."""
    if existing.schema.simpleString() == target.simpleString():
        return existing
    existing_columns = set(existing.columns)
    return existing.select(
        *(
            (F.col(f.name) if f.name in existing_columns else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in target
        )
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return align_schema(spark.range(1).select(), schema).limit(0)


def apply_scd2_changes(
    open_versions: DataFrame | None,
    snapshots: DataFrame,
    key: str,
    updated_at: str,
    captured_at: str,
) -> DataFrame:
    """Apply a batch of snapshots to the open versions of an SCD Type 2 history.

    A key's first snapshot opens a version. A later one closes it and opens another only if its
    `updated_at` is strictly later; a null on either side changes nothing. The batch may contain any number
    of runs, and rows with the same key and `captured_at` must be exact duplicates.

    The result has the tracked columns, `version_id`, `valid_from`, `valid_to`, and `closed_on`, the date
    of the snapshot that closed the version. If `open_versions` is None, the result is the full history.
    """
    tracked_columns = [name for name in snapshots.columns if name != captured_at]
    records = snapshots.distinct()
    if open_versions is not None:
        # Stored versions have a null `captured_at`, so they sort before every row in the batch.
        records = records.unionByName(
            open_versions.select(*tracked_columns), allowMissingColumns=True
        )

    window = series_window([key], captured_at)
    can_close = (
        F.first(updated_at).over(cumulative_window([key], captured_at)).isNotNull()
    )
    is_newer = F.col(updated_at) > F.max(updated_at).over(
        preceding_window([key], captured_at)
    )
    versions = records.withColumn(
        "_opens", (F.row_number().over(window) == 1) | (can_close & is_newer)
    ).filter("_opens")

    return versions.select(
        *tracked_columns,
        F.md5(F.concat_ws("|", key, updated_at)).alias("version_id"),
        F.col(updated_at).alias("valid_from"),
        F.lead(updated_at).over(window).alias("valid_to"),
        F.lead(captured_at).over(window).cast("date").alias("closed_on"),
    )
