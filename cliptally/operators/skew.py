"""Hot key detection and data skew mitigation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.operators.joins import lookup_join

COPIES = "copies"
IS_FIRST_COPY = "is_first_copy"
SALT = "lane"

# Approximate row count at which a key is hot, and the expected number of sampled rows for such a key.
HOT_KEY_ROWS = 50_000
_HOT_KEY_SAMPLE_ROWS = 50

# Target rows per key and salt bucket; one task joins these rows to a full daily series.
ROWS_PER_SALT = 1_000


def hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the keys with roughly `min_rows` rows or more, estimated from a small sample of the key columns.

    Callers use this to choose between equivalent plans, so only skewed data incurs the overhead of
    skew handling.
    """
    return (
        df.select(*keys)
        .filter(is_sampled(min_rows))
        .groupBy(*keys)
        .count()
        .filter(is_hot_key("count"))
        .drop("count")
    )


def is_sampled(min_rows: int = HOT_KEY_ROWS) -> Column:
    """Build a sampling predicate under which a key with `min_rows` rows is expected to just qualify as hot."""
    return F.rand(0) < _HOT_KEY_SAMPLE_ROWS / min_rows


def is_hot_key(sample_count_column: str) -> Column:
    return F.col(sample_count_column) >= _HOT_KEY_SAMPLE_ROWS


def collapse_duplicates(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Collapse each group of exact duplicates into one row, with the row count in the `copies` column.

    If rows with equal `keys` are known to be exact duplicates, passing the keys lets Spark prune the other
    columns when they are unused. String columns stay in the grouping key so Spark can still use hash aggregation.
    """
    group_columns = [
        name
        for name, dtype in df.dtypes
        if keys is None or name in keys or dtype == "string"
    ]
    aggregates = [
        F.max(name).alias(name) for name in df.columns if name not in group_columns
    ]
    return df.groupBy(*group_columns).agg(F.count("*").alias(COPIES), *aggregates)


def restore_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, flagging one of them with `is_first_copy`.

    Each row is split into about sqrt(copies) chunks, which are repartitioned across tasks and then exploded.
    """
    copies, offset = F.col(COPIES), F.col("_made")
    chunk_size = F.ceil(F.sqrt(copies))
    chunks = repartition_for_explode(
        df.withColumn("_made", F.explode(F.sequence(F.lit(0), copies - 1, chunk_size)))
    )
    return (
        chunks.withColumn(
            "_nth",
            F.explode(F.sequence(offset + 1, F.least(copies, offset + chunk_size))),
        )
        .withColumn(IS_FIRST_COPY, F.col("_nth") == 1)
        .drop("_made", "_nth", COPIES)
    )


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before an explode, by `keys` if given or else round-robin.

    Adaptive query execution (AQE) sizes partitions by their input and would coalesce these few rows into
    one task; an explicit partition count prevents that.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def salt_hot_keys(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    rows_per_lane: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a join whose output, rather than input, is skewed towards a few keys.

    Both DataFrames are returned with a salt column, `lane`, to add to the join keys. A hot key's rows in
    `skewed` are hashed into salt buckets by `spread_by`, and its rows in `other` are replicated to each bucket.
    All remaining keys have a single bucket and are not replicated.
    """
    salt_counts = skewed.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_lane).cast("int").alias("_lanes")
    )
    num_salts = F.coalesce("_lanes", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup_join(df, salt_counts.filter(F.col("_lanes") > 1), keys)
            .withColumn(SALT, salt)
            .drop("_lanes")
        )

    return (
        with_salt(skewed, F.pmod(F.xxhash64(*spread_by), num_salts).cast("int")),
        with_salt(other, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )
