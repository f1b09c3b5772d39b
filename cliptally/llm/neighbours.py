"""Approximate nearest neighbour search by cosine similarity, using multiprobe LSH and exact reranking.

Each vector is hashed to one bucket per table, and each query probes several buckets. Buckets are partitioned
into *cells* of bounded size, with skewed buckets salted across several cells. A task takes one cell and one block
of the queries that probe it, and scores only the probed buckets, so candidate pairs are never materialized as
rows. The per-cell top-k results are then merged.

Vectors and queries have `vec_id` and `embedding` columns. Rows are ignored if the id is null, or the vector is
null, zero, not of the most common dimension, or has a null or non-finite component. Duplicate ids are
deduplicated by keeping the greatest vector.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cliptally.llm.arrays import (
    lengths_to_bounds,
    group_bounds,
    is_group_start,
    bounds_to_row_indices,
)
from cliptally.llm.stable_hashing import HashTables
from cliptally.operators.dedupe import top_n_per_key
from cliptally.operators.joins import lookup_join
from cliptally.operators.skew import repartition_for_explode
from cliptally.storage import Steps

_HASH_BATCH_SIZE = 256
_CELL_TO_BUCKET_RATIO = 16
_QUERIES_PER_BLOCK = 2048
# Matrix products may round equal cosines differently, so they only select candidates, within this tolerance.
_ROUNDING_TOLERANCE = 1e-12
_PAIR_BATCH_SIZE = 1 << 14


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    recall: float = 0.97,
    n_tables: int = 12,
    max_probes: int = 96,
    tuning_queries: int = 200,
    cell_entries: int = 1 << 15,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    A query never matches its own id. Scores are exact double-precision cosine similarities, and ties go to the
    smaller id. Hash and probe counts are tuned to reach `recall` on a sample of at most `tuning_queries` queries.
    Queries with fewer than `k` candidates fall back to an exhaustive search.
    """
    if not 0 < recall <= 1:
        raise ValueError("The recall must lie in (0, 1].")
    with Steps(vectors.sparkSession) as steps:
        vectors, queries, exact_tables = _prepare_search_inputs(vectors, queries, steps)
        search = partial(_search, vectors, k=k, cell_entries=cell_entries, steps=steps)

        sample = steps.keep(
            queries.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(tuning_queries)
        )
        finest_tables = HashTables(
            exact_tables.dimension,
            n_tables,
            vectors.count().bit_length(),
            max_probes,
            seed,
        )
        tables = finest_tables.tuned(
            *_collect_ground_truth_pairs(
                search(sample, exact_tables), sample, vectors, exact_tables.dimension
            ),
            recall,
        )

        neighbours = steps.keep(search(queries, tables))
        complete_query_ids = neighbours.filter(F.col("rank") == k).select("query_id")
        fallback_queries = steps.keep(
            queries.join(
                complete_query_ids.withColumnRenamed("query_id", "vec_id"),
                "vec_id",
                "left_anti",
            )
        )
        if not fallback_queries.isEmpty():
            neighbours = neighbours.join(
                complete_query_ids, "query_id", "left_semi"
            ).unionByName(search(fallback_queries, exact_tables))
        return steps.result(neighbours)


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, cell_entries: int = 1 << 15
) -> DataFrame:
    """Compute by brute force the exact result that `find_nearest_neighbours` approximates."""
    with Steps(vectors.sparkSession) as steps:
        vectors, queries, exact_tables = _prepare_search_inputs(vectors, queries, steps)
        return steps.result(
            _search(vectors, queries, exact_tables, k, cell_entries, steps)
        )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in `approximate`, or 1 if `exact` is empty."""
    n_exact = exact.count()
    return (
        exact.join(approximate, ["query_id", "vec_id"], "left_semi").count() / n_exact
        if n_exact
        else 1.0
    )


def _prepare_search_inputs(
    vectors: DataFrame, queries: DataFrame, steps: Steps
) -> tuple[DataFrame, DataFrame, HashTables]:
    """Return the valid, deduplicated vectors and queries, and a single-bucket hash table for exhaustive search."""
    dimension_counts = (
        _filter_valid_vectors(vectors).groupBy(F.size("vector").alias("length")).count()
    )
    most_common = dimension_counts.orderBy(F.desc("count"), "length").first()
    dimension = most_common["length"] if most_common else 1

    def filter_and_deduplicate(df: DataFrame) -> DataFrame:
        valid_rows = _filter_valid_vectors(df).filter(F.size("vector") == dimension)
        return steps.keep(
            valid_rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))
        )

    return (
        filter_and_deduplicate(vectors),
        filter_and_deduplicate(queries),
        HashTables(dimension),
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    rows = df.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("embedding").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    return rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _collect_ground_truth_pairs(
    exact: DataFrame, sample: DataFrame, vectors: DataFrame, dimension: int
) -> list[np.ndarray]:
    """Collect the sampled queries and their true neighbours as two row-aligned matrices of unit vectors."""
    queries = sample.select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query")
    )
    pairs = (
        vectors.join(F.broadcast(exact.join(queries, "query_id")), "vec_id")
        .select("query", "vector")
        .toArrow()
    )
    return [_units(column, dimension) for column in pairs.columns]


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    tables: HashTables,
    k: int,
    cell_entries: int,
    steps: Steps,
) -> DataFrame:
    n_cells = vectors.count() * tables.n_tables // cell_entries + 1
    entries = _hash_to_buckets(vectors, tables, tables.buckets)
    probes = _hash_to_buckets(queries, tables, tables.probes)
    salts_per_bucket = F.ceil(
        F.count("*") * _CELL_TO_BUCKET_RATIO / cell_entries
    ).alias("lanes")
    skewed_buckets = steps.keep(
        entries.groupBy("bucket").agg(salts_per_bucket).filter(F.col("lanes") > 1)
    )

    def assign_cells(keys: DataFrame, rows: DataFrame, salt: Column) -> DataFrame:
        """Return one row per vector and cell, with the vector's salted bucket keys in that cell."""
        keys = lookup_join(keys, skewed_buckets, ["bucket"]).withColumn("lane", salt)
        keys = keys.select(
            "vec_id", F.xxhash64("bucket", "lane").alias("key")
        ).repartition("vec_id")
        cells = keys.groupBy("vec_id", F.pmod("key", F.lit(n_cells)).alias("cell"))
        return cells.agg(F.collect_list("key").alias("keys")).join(rows, "vec_id")

    n_salts = F.coalesce("lanes", F.lit(1))
    vector_cells = assign_cells(entries, vectors, F.pmod(F.xxhash64("vec_id"), n_salts))
    query_cells = steps.keep(
        assign_cells(probes, queries, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    )

    block_counts = query_cells.groupBy("cell").agg(
        F.ceil(F.count("*") / _QUERIES_PER_BLOCK).alias("blocks")
    )

    def group_by_tile(df: DataFrame, block: Column) -> GroupedData:
        df = lookup_join(df, block_counts, ["cell"], "inner").withColumn("block", block)
        aliased_columns = [
            F.col(name).alias(name)
            for name in ("cell", "block", "vec_id", "keys", "vector")
        ]
        return repartition_for_explode(
            df.select(aliased_columns), "cell", "block"
        ).groupBy("cell", "block")

    def score_tile(cell: pa.Table, block: pa.Table) -> pa.Table:
        return _top_k_in_cell(cell, block, tables.dimension, k)

    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = group_by_tile(vector_cells, all_blocks).cogroup(
        group_by_tile(query_cells, F.pmod(F.xxhash64("vec_id"), "blocks"))
    )
    scored = tiles.applyInArrow(
        score_tile, "query_id bigint, vec_id bigint, score double"
    )
    merged = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = top_n_per_key(
        merged, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _hash_to_buckets(
    rows: DataFrame, tables: HashTables, hash_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _HASH_BATCH_SIZE):
                chunk = batch[start : start + _HASH_BATCH_SIZE]
                buckets = hash_fn(_units(chunk["vector"], tables.dimension))
                vec_ids = np.repeat(chunk["vec_id"].to_numpy(), buckets[0].size)
                yield pa.record_batch({"vec_id": vec_ids, "bucket": buckets.ravel()})

    return rows.mapInArrow(hash_batches, "vec_id bigint, bucket bigint")


def _units(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """L2-normalize vectors. Dividing by the largest component first avoids overflow and underflow when squaring."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, dimension)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sort_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened keys in ascending order, and the row index of each."""
    keys = pc.list_flatten(table["keys"]).to_numpy()
    order = np.argsort(keys)
    return (
        keys[order],
        bounds_to_row_indices(
            lengths_to_bounds(pc.list_value_length(table["keys"]).to_numpy())
        )[order],
    )


def _top_k_in_cell(cell: pa.Table, block: pa.Table, dimension: int, k: int) -> pa.Table:
    """Return each query's top `k` matches among the vectors that share a key with it."""
    ids = cell["vec_id"].to_numpy()
    unit_vectors = _units(cell["vector"], dimension)
    query_ids = block["vec_id"].to_numpy()
    unit_queries = _units(block["vector"], dimension)
    (entry_keys, entry_rows), (probe_keys, probe_rows) = _sort_keys(cell), _sort_keys(
        block
    )
    probe_bounds = group_bounds(probe_keys)
    starts, ends = (
        np.searchsorted(entry_keys, probe_keys[probe_bounds[:-1]], side)
        for side in ("left", "right")
    )

    top_k = _TopKAccumulator(unit_queries, unit_vectors, ids, k)
    for start, end, (probe_start, probe_end) in zip(
        starts, ends, pairwise(probe_bounds)
    ):
        if start < end:
            query_rows = probe_rows[probe_start:probe_end]
            vector_rows = entry_rows[start:end]
            cosines = unit_queries[query_rows] @ unit_vectors[vector_rows].T
            cosines[query_ids[query_rows, None] == ids[vector_rows]] = -np.inf
            top_k.offer(query_rows, vector_rows, cosines)
    query_rows, vector_rows, scores = top_k.settle()
    return pa.table(
        {"query_id": query_ids[query_rows], "vec_id": ids[vector_rows], "score": scores}
    )


class _TopKAccumulator:
    """Track the running top `k` for each query. Candidate pairs are buffered and reranked in batches."""

    def __init__(
        self,
        unit_queries: np.ndarray,
        unit_vectors: np.ndarray,
        ids: np.ndarray,
        k: int,
    ) -> None:
        self._query_units = unit_queries
        self._units = unit_vectors
        self._ids = ids
        self._k = k
        self._to_beat = np.full(len(unit_queries), -1.0)
        self._pairs = [np.zeros((2, 0), np.int64)]
        self._n_pending = 0

    def offer(
        self, query_rows: np.ndarray, vector_rows: np.ndarray, cosines: np.ndarray
    ) -> None:
        if len(vector_rows) > self._k and self._to_beat[query_rows].min() == -1:
            kth_best = np.partition(cosines, -self._k, axis=1)[:, -self._k]
            self._to_beat[query_rows] = np.maximum(self._to_beat[query_rows], kth_best)
        rows, columns = np.nonzero(
            cosines >= self._to_beat[query_rows, None] - _ROUNDING_TOLERANCE
        )
        self._pairs.append(np.stack([query_rows[rows], vector_rows[columns]]))
        self._n_pending += len(rows)
        if self._n_pending > _PAIR_BATCH_SIZE:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pairs = np.hstack(self._pairs)
        chunks = np.array_split(pairs, pairs.shape[1] // _PAIR_BATCH_SIZE + 1, axis=1)
        scores = np.concatenate(
            [
                (self._query_units[query_rows] * self._units[vector_rows]).sum(axis=1)
                for query_rows, vector_rows in chunks
            ]
        )
        query_rows, vector_rows = pairs
        order = np.lexsort((self._ids[vector_rows], -scores, query_rows))
        order = order[
            is_group_start(query_rows[order]) | is_group_start(vector_rows[order])
        ]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_rows[order], query_rows[order]
        )
        kth = order[ranks == self._k - 1]
        top_k = order[ranks < self._k]
        self._to_beat[query_rows[kth]] = scores[kth]
        self._pairs, self._n_pending = [pairs[:, top_k]], 0
        return query_rows[top_k], vector_rows[top_k], scores[top_k]
