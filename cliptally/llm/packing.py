"""Pack document pieces into fixed-length sequences."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.llm.offsets import add_duplicate_index, add_group_offsets
from cliptally.llm.packing_plan import Slot, plan_slots
from cliptally.llm.rows import unwrap_row, wrap_row
from cliptally.storage import materialize

# A plan has tens of slots per possible length. Plans above this row count use a shuffle join.
_MAX_BROADCAST_SLOTS = 1_000_000


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, max_depth: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each piece from `tokenize_into_pieces` a `sequence_id` and `offset`, minimizing the sequence count.

    Only the `length` histogram is collected to the driver, to plan with patterns of up to `max_depth` pieces.
    Pieces of each length are then ranked in pseudorandom order, and the n-th piece takes the n-th position planned
    for that length. Sequences are numbered from 0 and have no gaps.

    Duplicate rows are each packed, and ids may be null. A length outside 1 to `capacity` raises `ValueError`.
    """
    if max_depth < 2:
        raise ValueError("A pattern must be allowed at least two pieces.")
    rows = wrap_row(
        pieces,
        doc_id=F.col("doc_id"),
        piece=F.col("piece"),
        length=F.col("length").cast("bigint"),
    )
    rows = materialize(rows.withColumn("row_number", F.monotonically_increasing_id()))
    slots = _build_slot_table(
        pieces.sparkSession,
        plan_slots(_collect_length_histogram(rows, capacity), max_depth),
    )
    placements = _assign_placements(rows.drop("row"), slots, seed)
    return unwrap_row(
        rows.select("row", "row_number").join(placements, "row_number"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated `token_ids` and its pieces' `doc_ids` and `lengths` in order."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _assign_placements(pieces: DataFrame, slots: DataFrame, seed: int) -> DataFrame:
    """Assign a sequence and offset to each `row_number`. Token ids are excluded so they are shuffled only once."""
    piece_keys = ["doc_id", "piece", "length"]
    hashed = add_duplicate_index(pieces, piece_keys).withColumn(
        "draw", F.xxhash64(F.lit(seed), *piece_keys, "nth_copy")
    )
    ranked = add_group_offsets(
        hashed, ["length"], ["draw", "row_number"], rank=F.lit(1)
    )
    return (
        ranked.join(slots, "length")
        .withColumn("nth", F.col("rank") - F.col("first_rank"))
        .filter("nth >= 0 and nth < n_sequences * per_sequence")
        .selectExpr(
            "row_number",
            "first_sequence + nth div per_sequence as sequence_id",
            "offset + nth % per_sequence * length as offset",
        )
    )


def _collect_length_histogram(rows: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    length_bin = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in rows.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}."
        )
    return histogram


def _build_slot_table(spark: SparkSession, slots: list[Slot]) -> DataFrame:
    """Convert the plan to a DataFrame. `first_rank` counts the same-length pieces assigned to earlier slots."""
    columns = dict(
        zip(
            Slot._fields,
            np.array(sorted(slots), np.int64).reshape(-1, len(Slot._fields)).T,
        )
    )
    piece_counts = columns["n_sequences"] * columns["per_sequence"]
    prefix_sums = np.cumsum(piece_counts) - piece_counts
    columns["first_rank"] = (
        prefix_sums - prefix_sums[np.searchsorted(columns["length"], columns["length"])]
    )
    table = spark.createDataFrame(pa.table(columns))
    return F.broadcast(table) if len(slots) <= _MAX_BROADCAST_SLOTS else table
