"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cliptally.operators.sieves import bloom_split_duplicates


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows of a stored table. Rows known to be unique are neither held in memory nor shuffled."""
    possible_duplicates, unique_rows = bloom_split_duplicates(df, df.columns)
    return unique_rows.unionByName(possible_duplicates.distinct())


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, numbered from 1 in `rank_column`.

    Spark also applies a limit on `row_number` before the shuffle, so each task shuffles at most `limit`
    rows for a hot key.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_column) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key by `order_by`, with all its columns. Null keys are grouped together."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def descending_nulls_last(*columns: str) -> list[Column]:
    """Build a descending, nulls-last sort expression for each column."""
    return [F.desc_nulls_last(column) for column in columns]


def max_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with the maximum of each column. Values may come from different rows."""
    return df.groupBy(*keys).agg(*(F.max(column).alias(column) for column in columns))
