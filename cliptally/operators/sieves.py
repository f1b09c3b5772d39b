"""Bloom filters that separate the few rows needing a shuffle from the rest.

Each filter has a bounded size and is stored as a table of 64-bit words. It has no false negatives but some
false positives, so candidate rows still need an exact check. With tens of millions of keys most rows match,
which is slower but does not affect results. The input is scanned more than once, so it should be file-backed.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.functions import ColumnOrName
from cliptally.storage import materialize

_WORDS = 2**19
_BITS_PER_KEY = 4


class BloomSplit(NamedTuple):
    """A disjoint split into possible matches (`caught`) and non-matches (`others`). A key's rows stay together."""

    caught: DataFrame
    others: DataFrame


def bloom_split_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> BloomSplit:
    """Split out the rows whose key may occur in `other`, treating nulls as equal."""
    if df.select(*keys).dtypes != other.select(*keys).dtypes:
        # Equal values of different types hash differently.
        return BloomSplit(df, df.limit(0))
    return _bloom_split(
        df, F.xxhash64(*keys), other.select(F.xxhash64(*keys).alias("_hash"))
    )


def bloom_split_duplicates(df: DataFrame, keys: Sequence[str]) -> BloomSplit:
    """Split out the rows whose key may be duplicated. Only key hashes are shuffled to find them."""
    counts = df.groupBy(F.xxhash64(*keys).alias("_hash")).count()
    return _bloom_split(df, F.xxhash64(*keys), counts.filter(F.col("count") > 1))


def drop_equal_blocks(
    left: DataFrame, right: DataFrame, block: Sequence[ColumnOrName]
) -> tuple[DataFrame, DataFrame]:
    """Drop most of the blocks that are identical in both DataFrames. Rows with equal `block` values form a block.

    Blocks are compared by checksum (the sum of their rows' 64-bit hashes), so only checksums are shuffled.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(
        *(expr for name in right.columns for expr in (F.isnull(name), F.col(name)))
    )
    block_hash = F.xxhash64(*block)

    def compute_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(block_hash.alias("_hash"), row_hash.alias("_row")).select(
            "_hash",
            (sign * F.shiftright("_row", 32)).alias("_high"),
            (sign * F.col("_row").bitwiseAND(2**32 - 1)).alias("_low"),
        )

    checksums_match = F.try_sum("_high").eqNullSafe(0) & F.try_sum("_low").eqNullSafe(0)
    blocks = (
        compute_signed_hashes(left, 1)
        .union(compute_signed_hashes(right, -1))
        .groupBy("_hash")
        .agg(checksums_match.alias("_is_equal"))
    )
    mismatched = materialize(blocks.filter("not _is_equal").select("_hash"))
    return (
        _bloom_split(left, block_hash, mismatched).caught,
        _bloom_split(right, block_hash, mismatched).caught,
    )


def _bloom_split(
    df: DataFrame, key_hash: Column, target_hashes: DataFrame
) -> BloomSplit:
    hash_column = F.col("_hash")
    word_index = hash_column.bitwiseAND(_WORDS - 1)
    # A 64-bit shift uses only the lowest six bits of the shift amount, so the positions need no masking.
    bit_positions = [
        F.shiftrightunsigned(hash_column, 58 - 6 * i).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    single_bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), single_bits)
    bloom_filter = target_hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined = df.withColumn("_hash", key_hash).join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return BloomSplit(
        *(
            joined.filter(predicate).drop("_hash", "_word", "_bits")
            for predicate in (might_match, ~might_match)
        )
    )
