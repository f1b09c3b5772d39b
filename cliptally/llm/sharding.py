"""Sharding by extendible hashing, using only DataFrame functions.

A row's shard is determined by the leading bits of its key's hash. All rows start in one bucket, and a bucket
splits on the next bit only if it exceeds the byte limit. As the corpus grows, rows in other shards do not move.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.functions import ColumnOrName, as_column
from cliptally.llm.offsets import add_group_offsets
from cliptally.llm.rows import unwrap_row, wrap_row
from cliptally.operators.joins import lookup_join
from cliptally.operators.reshape import union_all
from cliptally.storage import Steps, materialize

MAX_SHARD_BYTES = 64 << 20

_HASH_BITS = 60
# Number of split levels whose bucket sizes are computed in one pass over the rows.
_BITS_PER_PASS = 12


def assign_shards(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    key: ColumnOrName = "doc_id",
    size: ColumnOrName | None = None,
) -> DataFrame:
    """Add `n_bytes` and the shard columns: `depth`, `prefix` (the first `depth` hash bits), `page` and `shard`.

    `size` is the row size in bytes and defaults to the size of `text`; null counts as 0. Null keys are hashed
    like any other key. Rows with the same key cannot be split by hash, so if they alone exceed the limit they are
    spread over overflow pages; all other rows are on page 0. Only a single-row shard can exceed the limit.
    """
    hashed_df = _add_hash_and_size(docs, key, size)
    return unwrap_row(
        _add_shard_columns(hashed_df, _build_directory(hashed_df, max_bytes)),
        "n_bytes",
        "depth",
        "prefix",
        "page",
        "shard",
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    max_bytes: int = MAX_SHARD_BYTES,
    key: ColumnOrName = "doc_id",
    size: ColumnOrName | None = None,
) -> DataFrame:
    """Write each shard (see `assign_shards`) as one Parquet file in `<output_dir>/shards/shard=<name>`.

    The bucket directory is written last, to `<output_dir>/directory`, and returned. Fails if either path exists.
    """
    hashed_df = _add_hash_and_size(docs, key, size)
    directory = _build_directory(hashed_df, max_bytes)
    sharded_df = unwrap_row(_add_shard_columns(hashed_df, directory), "shard")
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(
        f"{output_dir}/shards"
    )
    directory.write.parquet(f"{output_dir}/directory")
    return directory


def locate_keys(
    keys_df: DataFrame, directory: DataFrame, key: ColumnOrName = "doc_id"
) -> DataFrame:
    """Add the `depth` and `prefix` of the bucket each key hashes to, or nulls if that bucket is empty."""
    return unwrap_row(
        _look_up_buckets(wrap_row(keys_df, hash=_hash_key(key)), directory),
        "depth",
        "prefix",
    )


def _hash_key(key: ColumnOrName) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS)


def _add_hash_and_size(
    docs: DataFrame, key: ColumnOrName, size: ColumnOrName | None
) -> DataFrame:
    n_bytes = F.octet_length("text") if size is None else as_column(size)
    return wrap_row(
        docs, hash=_hash_key(key), n_bytes=F.greatest(n_bytes.cast("bigint"), F.lit(0))
    )


def _build_directory(df: DataFrame, max_bytes: int) -> DataFrame:
    """Split oversized buckets where possible and return the non-empty leaves with `bucket_rows` and `bucket_bytes`."""
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    should_split = (F.col("bucket_bytes") > max_bytes) & (
        F.col("least_hash") < F.col("greatest_hash")
    )
    with Steps(df.sparkSession) as steps:
        pending_df, levels = steps.keep(df.select("hash", "n_bytes")), []
        for start_depth in range(0, _HASH_BITS, _BITS_PER_PASS):
            depth = start_depth + _BITS_PER_PASS
            levels.append(
                steps.keep(
                    _aggregate_buckets(
                        pending_df, start_depth + 1 if start_depth else 0, depth
                    )
                )
            )
            oversized_buckets = (
                levels[-1]
                .filter(should_split & (F.col("depth") == depth))
                .select("prefix")
            )
            if oversized_buckets.isEmpty():
                break
            prefixed_df = pending_df.withColumn(
                "prefix", F.shiftright("hash", _HASH_BITS - depth)
            )
            pending_df = steps.keep(
                lookup_join(prefixed_df, oversized_buckets, ["prefix"], "left_semi")
            )

        buckets = union_all(levels)
        child_prefix = F.explode(F.array(2 * F.col("prefix"), 2 * F.col("prefix") + 1))
        children = buckets.filter(should_split).select(
            (F.col("depth") + 1).alias("depth"), child_prefix.alias("prefix")
        )
        leaves = (
            buckets.filter(F.col("depth") == 0)
            .unionByName(buckets.join(children, ["depth", "prefix"]))
            .filter(~should_split)
        )
        page_rows = F.when(
            F.col("bucket_bytes") > max_bytes,
            F.expr(f"greatest({max_bytes} div largest_row, 1)"),
        )
        leaves = leaves.select(
            "depth",
            "prefix",
            "bucket_rows",
            "bucket_bytes",
            page_rows.alias("page_rows"),
        )
        return steps.result(leaves)


def _aggregate_buckets(df: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Compute bucket statistics for each depth in a range by aggregating once at `max_depth` and rolling up."""
    aggregations = [
        F.sum("bucket_rows").alias("bucket_rows"),
        F.sum("bucket_bytes").alias("bucket_bytes"),
        F.max("largest_row").alias("largest_row"),
        F.min("least_hash").alias("least_hash"),
        F.max("greatest_hash").alias("greatest_hash"),
    ]
    size_col = F.col("n_bytes")
    hash_col = F.col("hash")
    row_stats = {
        "bucket_rows": F.lit(1),
        "bucket_bytes": size_col,
        "largest_row": size_col,
    }
    deepest_buckets = (
        df.withColumns({**row_stats, "least_hash": hash_col, "greatest_hash": hash_col})
        .groupBy(F.shiftright(hash_col, _HASH_BITS - max_depth))
        .agg(*aggregations)
    )
    return (
        deepest_buckets.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy(
            "depth",
            F.expr(f"shiftright(least_hash, {_HASH_BITS} - depth)").alias("prefix"),
        )
        .agg(*aggregations)
    )


def _look_up_buckets(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Join each row to its bucket using an index on the leading hash bits.

    The index has roughly one slot per bucket: shallow buckets span several slots, and the few deep ones share a
    slot. It is materialized first so that Spark broadcasts it only if it is small, which avoids shuffling the rows.
    """
    index_bits = directory.count().bit_length()
    min_hash, max_hash = (
        F.expr(f"shiftleft(prefix + {offset}, {_HASH_BITS} - depth) - {offset}")
        for offset in (0, 1)
    )
    slots = F.sequence(
        F.shiftright(min_hash, _HASH_BITS - index_bits),
        F.shiftright(max_hash, _HASH_BITS - index_bits),
    )
    index = materialize(
        directory.select("depth", "prefix", "page_rows", F.explode(slots).alias("slot"))
    )
    df = df.withColumn("slot", F.shiftright("hash", _HASH_BITS - index_bits))
    return lookup_join(
        df, index, ["slot"], condition=F.col("hash").between(min_hash, max_hash)
    )


def _add_shard_columns(df: DataFrame, directory: DataFrame) -> DataFrame:
    df = _look_up_buckets(df, directory)
    is_overflow = F.col("page_rows").isNotNull()
    paged_df = df.filter(~is_overflow).withColumn("page", F.lit(0).cast("bigint"))
    if not directory.filter(is_overflow).isEmpty():
        overflow_df = materialize(
            df.filter(is_overflow).withColumn(
                "draw", F.xxhash64(F.monotonically_increasing_id())
            )
        )
        ranked_df = add_group_offsets(overflow_df, ["hash"], ["draw"], rank=F.lit(1))
        paged_df = paged_df.unionByName(
            ranked_df.withColumn("page", F.expr("rank div page_rows")).drop(
                "draw", "rank"
            )
        )
    prefix_bits = F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))
    return paged_df.withColumn(
        "shard",
        F.concat(F.lit("b"), prefix_bits, F.lit("-"), F.col("page").cast("string")),
    )
