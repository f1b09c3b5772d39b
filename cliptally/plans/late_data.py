"""Late-arriving readings: lateness profiling, and drift detection and repair for the incremental marts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cliptally.marts.catalog import MARTS, Catalog, get_mart_table
from cliptally.marts.gains import PUBLICATION_KEY
from cliptally.marts.metrics import SNAPSHOT_KEY, daily_metrics
from cliptally.marts.refresh import for_each_mart, replace_mart
from cliptally.operators.joins import lookup_join
from cliptally.operators.reshape import union_all
from cliptally.operators.sieves import drop_equal_blocks
from cliptally.operators.timeseries import (
    series_window,
    preceding_window,
    cumulative_window,
)
from cliptally.plans.incremental import daily_metrics_incremental, merge_loads
from cliptally.plans.loads import Readings
from cliptally.sources.warehouse import Warehouse

# Marts derived from counter readings, mapped to their view count column.
_READING_MARTS = {
    "daily_metrics": "views",
    "daily_deltas": "views",
    "video_lifecycle": "daily_views",
    "daily_gains": "views_gain",
    "performance_summary": "total_views",
}


def incremental_drift(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the dates on which the incremental daily metrics differ from a full rebuild.

    Without a `warehouse_dir`, the mart is first built incrementally in a scratch warehouse.
    """
    catalog = Catalog(spark, source_dir, warehouse_dir)
    stored = (
        catalog["daily_metrics"]
        if warehouse_dir
        else daily_metrics_incremental(spark, source_dir)
    )
    return drift_by_date(stored, daily_metrics(Readings.of(catalog).after()))


def drift_by_date(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Count the missing, outdated and leftover keys in the stored metrics per date.

    Rows are compared by hash, so only the keys and hashes of rows that may differ are shuffled.
    """
    keys = MARTS["daily_metrics"].incremental.keys
    # Exclude the rate: it is derived from the other columns, and 0.0 and -0.0 would serialize differently.
    row_hash = F.xxhash64(F.to_json(F.struct(*rebuilt.drop("engagement_rate").columns)))
    stored, rebuilt = drop_equal_blocks(stored, rebuilt.drop("engagement_rate"), keys)
    hashed_dfs = [
        stored.select(*keys, row_hash.alias("stored")),
        rebuilt.select(*keys, row_hash.alias("rebuilt")),
    ]
    compared = (
        union_all(hashed_dfs)
        .groupBy(*keys)
        .agg(F.max("stored").alias("stored"), F.max("rebuilt").alias("rebuilt"))
    )
    return (
        compared.filter(~F.equal_null("stored", "rebuilt"))
        .groupBy("snapshot_date")
        .agg(
            F.count_if(F.isnull("stored")).alias("missing_rows"),
            F.count_if(F.col("stored") != F.col("rebuilt")).alias("outdated_rows"),
            F.count_if(F.isnull("rebuilt")).alias("leftover_rows"),
        )
    )


def marts_drift_repair(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair drift by rebuilding the five marts derived from counter readings, using all loads.

    Each mart checkpoints the last load, so the incremental jobs resume from it. Other marts are neither read nor
    written. Returns the row count and total views per rebuilt mart and date.
    """
    catalog = Catalog.stored(spark, source_dir, warehouse_dir)
    merged = merge_loads(catalog.warehouse, Readings.of(catalog))
    catalog = catalog.using(
        video_snapshots=merged.read(), video_dimension=catalog.derive("video_dimension")
    )
    for_each_mart(
        catalog,
        lambda name, _: replace_mart(catalog, name, merged.progress()),
        _READING_MARTS,
    )

    def summarize_mart(name: str, views_column: str) -> DataFrame:
        date = F.col(MARTS[name].date) if MARTS[name].date else F.lit(None).cast("date")
        by_date = catalog[name].groupBy(
            F.lit(name).alias("model_name"), date.alias("mart_date")
        )
        return by_date.agg(
            F.count("*").alias("row_count"), F.sum(views_column).alias("views_total")
        )

    return union_all(
        summarize_mart(name, views_column)
        for name, views_column in _READING_MARTS.items()
    )


def live_mart_rebuild(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the gains mart, rebuild it from all loads while it stays readable, and return the changed rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    catalog = Catalog(spark, source_dir)
    table = get_mart_table(warehouse, "daily_gains")
    table.replace(catalog["daily_gains"])
    old = table.read()
    merged = merge_loads(warehouse, Readings.of(catalog))
    table.replace(
        catalog.using(video_snapshots=merged.read())["daily_gains"], merged.progress()
    )
    return changed_gains(old, table.read())


def changed_gains(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the publication-days added, removed or changed between two versions of the gains mart.

    Only the weeks of a publication that may differ are joined and compared day by day.
    """
    old, new = drop_equal_blocks(
        old, new, [*PUBLICATION_KEY, F.trunc("metric_date", "week")]
    )
    join_keys = [*PUBLICATION_KEY, "metric_date"]
    values = F.struct(*old.drop(*join_keys).columns)
    joined = old.select(*join_keys, values.alias("old")).join(
        new.select(*join_keys, values.alias("new")), join_keys, "full"
    )
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return joined.filter(~F.equal_null("old", "new")).select(
        *join_keys,
        change_kind.alias("change_kind"),
        F.col("old.views_gain").alias("old_views_gain"),
        F.col("new.views_gain").alias("new_views_gain"),
        F.col("old.completeness_status").alias("old_status"),
        F.col("new.completeness_status").alias("new_status"),
    )


def load_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many days late new and revised readings arrive, and the share each lookback would cover."""
    catalog = Catalog(spark, source_dir)
    return lateness_profile(catalog["video_snapshots"], catalog["snapshot_updates"])


def lateness_profile(snapshots: DataFrame, updates: DataFrame) -> DataFrame:
    """Count new, revised and unchanged readings per platform and `days_late`, the lookback needed to ingest them.

    Lookback is measured from the latest snapshot date seen before the load, so a reading on or after that date is
    0 days late. `share_caught` is the share of the platform's new and revised readings that are at most this late.
    """
    recent_snapshots = snapshots.filter(
        F.col("snapshot_date") >= updates.agg(F.min("snapshot_date")).scalar()
    )
    versions = daily_metrics(
        union_all([recent_snapshots, updates]), carry=["loaded_at"]
    ).distinct()
    values = F.struct(*versions.drop("loaded_at").columns)
    with_previous = versions.withColumn(
        "earlier", F.lag(values).over(series_window(SNAPSHOT_KEY, "loaded_at"))
    )

    previous_max_date = (
        F.max(F.max("snapshot_date"))
        .over(preceding_window([], "loaded_at"))
        .alias("newest_before")
    )
    loads = union_all([snapshots, updates]).groupBy("loaded_at").agg(previous_max_date)
    counts = (
        lookup_join(with_previous, loads, ["loaded_at"], "inner")
        .groupBy(
            "channel_type",
            F.greatest(F.datediff("newest_before", "snapshot_date"), F.lit(0)).alias(
                "days_late"
            ),
        )
        .agg(
            F.count_if(F.isnull("earlier")).alias("new_readings"),
            F.count_if(F.col("earlier") != values).alias("revised_readings"),
            F.count_if(F.col("earlier") == values).alias("unchanged_readings"),
        )
    )
    changes = F.sum(F.col("new_readings") + F.col("revised_readings"))
    cumulative_changes = changes.over(cumulative_window(["channel_type"], "days_late"))
    return counts.withColumn(
        "share_caught",
        F.try_divide(
            cumulative_changes, changes.over(Window.partitionBy("channel_type"))
        ),
    )
