"""Distributed prefix sums over groups and tables that are too large for one task.

Rows are split into ordered partitions, identified by the `lane` column. One window computes the running total
within each partition, and another accumulates the partition totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cliptally.operators.joins import null_safe_semi_join, null_safe_anti_join
from cliptally.storage import materialize


def add_group_offsets(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **totals: Column
) -> DataFrame:
    """Add a column for each of `totals`, summing its expression over the preceding rows of the same group.

    The first `order_by` column must be a 64-bit hash. Its leading bits determine the `lane`, so a group spreads
    over all shuffle partitions and the result does not depend on the partition count.
    """
    prefix_bits = (
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    return _add_offsets(
        df.withColumn("lane", F.shiftright(order_by[0], 64 - prefix_bits)),
        group_by,
        order_by,
        totals,
    )


def add_global_offsets(
    df: DataFrame, order_by: Sequence[Column | str], **totals: Column
) -> DataFrame:
    """Add a column for each of `totals`, summing its expression over all preceding rows using range partitioning.

    Range boundaries are sampled, so rows are materialized with their partition ids to keep all reads consistent.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("lane", F.spark_partition_id())
    )
    return _add_offsets(partitioned, [], order_by, totals)


def add_duplicate_index(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `nth_copy`, a zero-based index among rows with the same `keys`. Requires a unique `row_number` column.

    Hashing the index with the keys spreads out duplicate rows, independently of how the input is partitioned.
    """
    duplicate_keys = materialize(df.groupBy(*keys).count().filter(F.col("count") > 1))
    duplicates = null_safe_semi_join(df, duplicate_keys, keys).withColumn(
        "scatter", F.xxhash64("row_number")
    )
    indexed = materialize(
        add_group_offsets(duplicates, keys, ["scatter"], nth_copy=F.lit(1)).drop(
            "scatter"
        )
    )
    return (
        null_safe_anti_join(df, duplicate_keys, keys)
        .withColumn("nth_copy", F.lit(0))
        .unionByName(indexed)
    )


def _add_offsets(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    totals: dict[str, Column],
) -> DataFrame:
    # A single struct join key is null-safe, and lets the join and the window share a shuffle.
    df = df.withColumn("lane", F.struct(*group_by, F.col("lane").alias("number")))
    partition_sums = df.groupBy("lane").agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    group_window = Window.partitionBy(*(f"lane.{name}" for name in group_by)).orderBy(
        "lane.number"
    )
    partition_sums = partition_sums.withColumns(
        {name: F.sum(name).over(group_window) - F.col(name) for name in totals}
    )
    partition_window = (
        Window.partitionBy("lane")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = {
        name: F.col(name) + F.sum(value).over(partition_window) - value
        for name, value in totals.items()
    }
    return df.join(partition_sums, "lane").withColumns(offsets).drop("lane")
