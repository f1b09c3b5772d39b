"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cliptally.operators.joins import lookup_join
from cliptally.operators.timeseries import cumulative_window


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, output_column: str
) -> DataFrame:
    """Compute the exact median of the integer column `value` per key, ignoring nulls.

    For an even count, the median is the mean of the two middle values.

    Spark's built-in `median` collects a group's values in one task's memory. Here values are counted and
    bucketed by their square root; cumulative bucket counts locate the median, and only the buckets containing
    it are searched. Neither window processes more than about 2 * sqrt(max) rows per group, regardless of its size.
    """
    bucket = F.floor(F.signum(value) * F.sqrt(F.abs(F.col(value).cast("double"))))
    value_counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_rows"))
    )
    value_counts = value_counts.withColumn("_band", bucket)

    group_size = F.sum("_rows").over(Window.partitionBy(*keys))
    buckets = value_counts.groupBy(*keys, "_band").agg(F.sum("_rows").alias("_rows"))
    buckets = buckets.withColumns(
        {
            "_before": F.sum("_rows").over(cumulative_window(keys, "_band"))
            - F.col("_rows"),
            "_size": group_size,
        }
    )
    median_buckets = buckets.filter(_contains_median()).drop("_rows")

    offset_in_bucket = F.sum("_rows").over(
        cumulative_window([*keys, "_band"], value)
    ) - F.col("_rows")
    middle_values = (
        lookup_join(
            value_counts, median_buckets, [*keys, "_band"], "inner", match_nulls=True
        )
        .withColumn("_before", F.col("_before") + offset_in_bucket)
        .filter(_contains_median())
    )
    return middle_values.groupBy(*keys).agg(F.avg(value).alias(output_column))


def _contains_median() -> Column:
    """Check whether the `_rows` positions after offset `_before` include a median position of `_size` rows."""
    return F.col("_size").between(
        2 * F.col("_before"), 2 * (F.col("_before") + F.col("_rows"))
    )


def summarize_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    median_column: str,
    *aggregates: Column
) -> DataFrame:
    """Group by `keys` and return the `aggregates` followed by the exact median of `value`."""
    return lookup_join(
        df.groupBy(*keys).agg(*aggregates),
        exact_median(df, keys, value, median_column),
        keys,
        match_nulls=True,
    )
