"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of shuffled documents, repeated for as many epochs as its target requires. A
document's virtual finish time is its source's cumulative size divided by that target. Merging the queues in
finish-time order keeps every prefix of the mix in proportion, and the mix ends when the budget is exhausted.

Documents need `doc_id`, `source` and `size` (in words or tokens). Null is treated as a separate source, and a
null or negative size counts as 0. Every row is a separate document, even if its ID is null or duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.llm.offsets import (
    add_duplicate_index,
    add_group_offsets,
    add_global_offsets,
)
from cliptally.llm.rows import unwrap_row, wrap_row
from cliptally.operators.joins import lookup_join
from cliptally.storage import materialize


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row each time a document is sampled, with its `epoch`, `finish_time` and zero-based `position`.

    `weights` has `source` and `weight` columns. `budget` defaults to the total document size and is split by
    weight. Each target is capped at `max_epochs` times the source size, and the excess goes to the other sources.
    Documents of size 0 and sources without a positive weight are excluded. Output is deterministic for a given seed.
    """
    rows, _, scheduled = _schedule_documents(docs, weights, budget, max_epochs, seed)
    return unwrap_row(
        rows.select("row", "row_number").join(scheduled, "row_number"),
        "epoch",
        "finish_time",
        "position",
    )


def compute_mix_usage(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, `target` and `taken` (size multiplied by occurrences in `mix_sources`) to every document."""
    rows, targets, scheduled = _schedule_documents(
        docs, weights, budget, max_epochs, seed
    )
    usage = scheduled.groupBy("row_number").agg(F.sum("size").alias("taken"))
    rows = lookup_join(rows, targets, ["source"], match_nulls=True).join(
        usage, "row_number", "left"
    )
    return unwrap_row(
        rows.withColumn("taken", F.coalesce("taken", F.lit(0))),
        "source_size",
        "target",
        "taken",
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin from `weight_cycle` to the sources, sorted by code point with nulls last."""
    ranked = add_global_offsets(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], rank=F.lit(1)
    )
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return ranked.select(
        "source", weights[F.col("rank") % len(weight_cycle)].alias("weight")
    )


def allocate_source_targets(
    sources: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Split `budget` by `weight`, capping each source at `source_size * max_epochs` and redistributing the excess.

    Sources reach their caps in order of cap / weight. Each possible number of capped sources gives a candidate
    allocation per unit of weight for the rest. The largest candidate is the correct one, so no iteration is needed.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    active_sources = sources.filter(weight > 0)
    total_weight = active_sources.agg(F.sum(weight)).first()[0] or 0.0
    prefix_sums = add_global_offsets(
        active_sources, [cap / weight, "source"], capped=cap, capped_weight=weight
    )
    candidate_share = F.try_divide(
        budget - F.col("capped"), total_weight - F.col("capped_weight")
    )
    fair_share = prefix_sums.agg(F.max(candidate_share)).first()[0] or 0.0
    return sources.select(
        "source",
        "source_size",
        F.least(cap.cast("double"), weight * fair_share).alias("target"),
    )


def _schedule_documents(
    docs: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int, seed: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the documents with row IDs, the per-source targets, and the queue entries that fit the budget."""
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0))
    rows = wrap_row(docs, doc_id=F.col("doc_id"), source=F.col("source"), size=size)
    rows = materialize(rows.withColumn("row_number", F.monotonically_increasing_id()))

    source_sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = lookup_join(source_sizes, weights, ["source"], match_nulls=True)
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = materialize(allocate_source_targets(sources, budget, max_epochs))

    queues = _build_source_queues(rows.drop("row"), targets, max_epochs, seed)
    merged = add_global_offsets(
        queues,
        ["finish_time", "draw", "row_number"],
        spent=F.col("size"),
        position=F.lit(1),
    )
    return rows, targets, merged.filter(F.col("spent") + F.col("size") <= budget)


def _build_source_queues(
    rows: DataFrame, targets: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents once per epoch and compute their virtual finish times."""
    n_epochs = F.least(
        F.ceil(F.col("target") / F.col("source_size")), F.lit(max_epochs)
    ).cast("int")
    rows = add_duplicate_index(
        rows.filter(F.col("size") > 0), ["doc_id", "source", "size"]
    )
    entries = (
        lookup_join(
            rows,
            targets.filter(F.col("target") > 0),
            ["source"],
            "inner",
            match_nulls=True,
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
        .withColumn(
            "draw",
            F.xxhash64(F.lit(seed), "epoch", "doc_id", "source", "size", "nth_copy"),
        )
    )
    entries = add_group_offsets(
        entries, ["source", "epoch"], ["draw", "row_number"], ahead=F.col("size")
    )
    finish_time = (
        F.col("epoch") * F.col("source_size") + F.col("ahead") + F.col("size")
    ) / F.col("target")
    return entries.select(
        "row_number", "size", "epoch", "draw", finish_time.alias("finish_time")
    )
