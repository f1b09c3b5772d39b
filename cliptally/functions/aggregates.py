"""Aggregate expressions. Each has a fixed-size buffer, so Spark can partially aggregate before the shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cliptally.functions.numbers import rounded_ratio


def sum_where(value_col: str, condition: Column) -> Column:
    """Sum `value_col` over the rows matching `condition`, or return null if none match."""
    return F.sum(F.when(condition, F.col(value_col)))


def bucket_sums(
    value_col: str, buckets: Mapping[str, Column], empty: int | None = None
) -> list[Column]:
    """Return one aliased conditional sum per bucket. Buckets with no values default to `empty`."""
    sums = {
        name: sum_where(value_col, condition) for name, condition in buckets.items()
    }
    return [
        (total if empty is None else F.coalesce(total, F.lit(empty))).alias(name)
        for name, total in sums.items()
    ]


def weighted_average(
    value_col: str, weight_col: str, weight_threshold: int = 0
) -> Column:
    """Return the exact weighted mean, to one decimal place, of non-null values with weight above the threshold."""
    valid_weight = F.when(
        (F.col(weight_col) > weight_threshold) & F.col(value_col).isNotNull(),
        F.col(weight_col),
    )
    return rounded_ratio(F.sum(valid_weight * F.col(value_col)), F.sum(valid_weight))


def last_non_null(value_col: str, date_col: str) -> Column:
    """Return the latest non-null `value_col`, ordered by `date_col`."""
    return F.max_by(value_col, F.when(F.col(value_col).isNotNull(), F.col(date_col)))
