"""Exact Jaccard similarity self-join on word shingles, using a size-aware heavy-light overlap join.

Identical sets are deduplicated first. Matching sets must share several prefix elements, which reduces this to
an overlap join as in Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018):
small sets generate candidates by enumerating fixed-size subsets, large sets by scanning an inverted index,
and the size boundary between them is chosen to minimise the total cost.

Document pairs are never materialised as rows. Similar sets are grouped into *blocks* of bounded size, the index
references blocks rather than sets, and a set *probes* each block that may contain a match. A task compares a
block with a bounded bucket of its probe sets (a *tile*), and returns link counts and a spanning forest.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    rebatch_by_text_bytes,
    flatten_bytes,
    group_bounds,
    chunk_by_weight,
    concat_ranges,
    bounds_to_row_indices,
    mix64,
    rebatch_by_key,
)
from cliptally.llm.rows import select_keyed_texts, row_key, unwrap_row, wrap_row
from cliptally.llm.shingles import JaccardSimilarity, build_set_profiles
from cliptally.operators.graphs import connected_components
from cliptally.operators.joins import lookup_join
from cliptally.operators.skew import repartition_for_explode
from cliptally.storage import Steps

_SUBSET_SIZE, _BLOCK_SHINGLES = 2, 1 << 18
# Largest size boundary considered. This limits the cost table collected to the driver.
_MAX_SIZE_BOUNDARY = 64
# Minimum weight of a set, in shingles. This limits the number of sets per block.
_MIN_SET_WEIGHT = 512
_SHINGLES_PER_PRODUCT = 2048
_SUBSETS_PER_BATCH = 1 << 18

# A set's role in a tile: block member in the first tile, block member in a later tile, or probe set.
# Block members are compared with each other only in the first tile of their block.
_RESIDENT, _HOST, _VISITOR = range(3)


def find_jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    subset_size: int = _SUBSET_SIZE,
    boundary: int | None = None,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Link and group documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lower-cased. A set holds the distinct shingles of `width` words
    as 64-bit hashes; a shorter text is a single shingle. Each row is returned with `n_shingles`,
    `component_id` (the smallest `doc_id` in its connected component), `n_links` (the number of other rows it
    matches directly) and `is_representative` (true for one document per component and duplicates of that row).

    A null or blank text has an empty set and matches nothing. Duplicate rows are linked like any identical texts.
    `component_id` is null only if every `doc_id` in the component is null. The keyword-only arguments affect the
    plan but never the result; `boundary`, the largest size treated as small, defaults to a cost-based choice.
    """
    groups = _find_groups_by_row_key(
        select_keyed_texts(docs),
        width,
        threshold,
        subset_size,
        boundary,
        block_shingles,
    )
    joined = lookup_join(wrap_row(docs, row_key=row_key()), groups, ["row_key"])
    return unwrap_row(
        joined, "n_shingles", "component_id", "n_links", "is_representative"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per `find_jaccard_groups` component: the one with the smallest `doc_id`.

    Documents without words match nothing, so each of them is kept.
    """
    groups = _find_groups_by_row_key(
        select_keyed_texts(docs), width, threshold, _SUBSET_SIZE, None, _BLOCK_SHINGLES
    )
    rows = wrap_row(docs, row_key=row_key()).dropDuplicates(["row_key"])
    return unwrap_row(
        rows.join(groups.filter("is_representative"), "row_key", "left_semi")
    )


def _find_groups_by_row_key(
    texts: DataFrame,
    width: int,
    threshold: float,
    subset_size: int,
    boundary: int | None,
    block_shingles: int,
) -> DataFrame:
    if not 0 < threshold <= 1 or min(width, subset_size) < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and shingles and subsets must not be empty."
        )
    similarity = JaccardSimilarity(
        width, Fraction(threshold).limit_denominator(10**6), subset_size
    )
    with Steps(texts.sparkSession) as steps:
        with Steps(texts.sparkSession) as prefix_steps:
            profiles = prefix_steps.keep(build_set_profiles(texts, similarity))
            sets = prefix_steps.keep(_deduplicate_sets(profiles))
            blocked_sets = steps.keep(
                _assign_blocks(
                    prefix_steps.keep(_filter_shared_prefixes(sets)), block_shingles
                )
            )
            profiles, sets = steps.keep(profiles.drop("prefix")), steps.keep(
                sets.drop("prefix")
            )
        candidates = steps.keep(
            _find_candidate_blocks(blocked_sets, similarity, boundary, steps)
        )
        tiled_sets = steps.keep(
            _attach_shingle_sets(
                _assign_tiles(blocked_sets, candidates, block_shingles),
                sets,
                texts,
                similarity,
            )
        )
        forest = steps.keep(_verify_candidates(tiled_sets, similarity))
        return steps.result(_build_group_results(profiles, sets, forest))


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with its number of `copies` and its `first` source row."""
    nulls_last = F.struct(F.col("row_key.doc_id").isNull().alias("lacks_id"), "row_key")
    return (
        profiles.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "needed")
        .agg(
            F.min(nulls_last).alias("first"),
            F.count("*").alias("copies"),
            F.first("prefix").alias("prefix"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _filter_shared_prefixes(sets: DataFrame) -> DataFrame:
    """Drop elements that occur in only one prefix, then drop sets with fewer than `needed` elements left.

    `home` is the blocking key: a set's most frequent prefix element, which near-duplicates usually agree on.
    """
    postings = sets.select("set_id", F.explode("prefix").alias("key"))
    key_counts = postings.groupBy("key").count().filter(F.col("count") > 1)
    shared = (
        lookup_join(postings, key_counts.hint("shuffle_hash"), ["key"], "inner")
        .groupBy("set_id")
        .agg(
            F.collect_list("key").alias("shared"),
            F.max(F.struct("count", "key"))["key"].alias("home"),
        )
    )
    return shared.join(sets.select("set_id", "n_shingles", "needed"), "set_id").filter(
        "size(shared) >= needed"
    )


def _total_weight() -> Column:
    return F.sum(F.greatest("n_shingles", F.lit(_MIN_SET_WEIGHT)))


def _assign_blocks(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Assign sets to blocks, salting each blocking key in proportion to the total weight of its sets."""
    key_weights = sets.groupBy("home").agg(_total_weight().alias("home_weight"))
    salt = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("home_weight") / block_shingles))
    return lookup_join(sets, key_weights, ["home"], "inner").withColumn(
        "block", F.xxhash64("home", salt)
    )


def _find_candidate_blocks(
    sets: DataFrame, similarity: JaccardSimilarity, boundary: int | None, steps: Steps
) -> DataFrame:
    """Return the blocks each set must be compared with, excluding its own."""
    postings = sets.select(
        "*", F.size("shared").alias("size"), F.explode("shared").alias("key")
    ).drop("shared")
    index = steps.keep(_build_inverted_index(postings))
    if boundary is None:
        boundary = choose_size_boundary(
            _estimate_scan_costs(postings, index), similarity.subset_size
        )

    either_is_large = F.greatest("size", "host.largest_size") > boundary
    index_hits = _probe_inverted_index(postings, index, similarity).filter(
        either_is_large
    )
    heavy = (
        index_hits.groupBy("set_id", "n_shingles", "needed", "host.block")
        .count()
        .filter("count >= needed")
    )

    small_sets = sets.filter(F.size("shared") <= boundary).select(
        "set_id", "n_shingles", "home_weight", "block", "shared"
    )
    subsets = small_sets.mapInArrow(
        partial(_enumerate_subsets, subset_size=similarity.subset_size),
        "set_id bigint, n_shingles bigint, home_weight bigint, block bigint, size int, key bigint",
    )
    light = _probe_inverted_index(
        subsets, _build_inverted_index(subsets), similarity
    ).select("set_id", "n_shingles", "host.block")
    return heavy.select(*light.columns).union(light).distinct()


def _build_inverted_index(postings: DataFrame) -> DataFrame:
    """Map each key to the blocks containing it (`host`), with the size range of each block's sets for that key."""
    entries = postings.groupBy("key", "home_weight", "block").agg(
        F.min("n_shingles").alias("fewest"),
        F.max("n_shingles").alias("most"),
        F.max("size").alias("largest_size"),
    )
    return entries.select("key", F.struct(*entries.columns[1:]).alias("host"))


def _probe_inverted_index(
    postings: DataFrame, index: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Join each posting to the indexed blocks that may contain a match. Only the lower-weight side probes."""
    numerator, denominator = similarity.threshold.as_integer_ratio()
    size = F.col("n_shingles")
    size_filter = (F.col("host.most") * denominator >= size * numerator) & (
        size * denominator >= F.col("host.fewest") * numerator
    )
    is_probe_side = F.struct("home_weight", "block") < F.struct(
        "host.home_weight", "host.block"
    )
    return lookup_join(
        postings, index, ["key"], "inner", condition=is_probe_side & size_filter
    )


def _estimate_scan_costs(
    postings: DataFrame, index: DataFrame
) -> list[tuple[int, int, int]]:
    """Return (size, number of sets, rows scanned) for each size up to `_MAX_SIZE_BOUNDARY`."""
    key_counts = index.groupBy("key").count()
    candidates = lookup_join(
        postings.filter(F.col("size") <= _MAX_SIZE_BOUNDARY),
        key_counts,
        ["key"],
        "inner",
    )
    costs = (
        candidates.groupBy("size")
        .agg(F.count("*"), F.sum(F.col("count") + 1))
        .collect()
    )
    return [
        (size, n_postings // size, rows_scanned)
        for size, n_postings, rows_scanned in costs
    ]


def choose_size_boundary(
    scan_costs: Iterable[tuple[int, int, int]], subset_size: int
) -> int:
    """Return the size cutoff that saves the most rows by enumerating subsets instead of scanning the index."""
    boundary = max_rows_saved = rows_saved = 0
    for size, n_sets, rows_scanned in sorted(scan_costs):
        rows_saved += rows_scanned - n_sets * comb(size, subset_size)
        if rows_saved > max_rows_saved:
            boundary, max_rows_saved = size, rows_saved
    return boundary


def _enumerate_subsets(
    batches: Iterable[pa.RecordBatch], subset_size: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per `subset_size`-element subset of `shared`, with an order-independent hash as its `key`."""
    for batch in batches:
        sizes = pc.list_value_length(batch["shared"])
        for size in sizes.unique().to_pylist():
            size_group = batch.append_column("size", sizes).filter(
                pc.equal(sizes, size)
            )
            subset_indices = np.array(list(combinations(range(size), subset_size)))
            for chunk in chunk_by_weight(
                np.full(len(size_group), len(subset_indices)), _SUBSETS_PER_BATCH
            ):
                elements = mix64(
                    size_group[chunk]["shared"].flatten().to_numpy().view(np.uint64)
                ).reshape(-1, size)
                keys = elements[:, subset_indices].sum(axis=2).ravel().view(np.int64)
                row_indices = np.repeat(
                    np.arange(chunk.start, chunk.stop), len(subset_indices)
                )
                yield size_group.drop_columns("shared").take(row_indices).append_column(
                    "key", pa.array(keys)
                )


def _assign_tiles(
    sets: DataFrame, candidates: DataFrame, block_shingles: int
) -> DataFrame:
    """Return each set's tile assignments (`seats`). A tile is a block plus one bucket (`lane`) of its probe sets."""
    bucket_counts = candidates.groupBy("block").agg(
        F.ceil(_total_weight() / (2 * block_shingles)).alias("lanes")
    )
    probe_sets = lookup_join(candidates, bucket_counts, ["block"], "inner").select(
        "set_id",
        "block",
        F.pmod(F.xxhash64("block", "set_id"), F.col("lanes")).alias("lane"),
        F.lit(_VISITOR),
    )
    blocks = (
        sets.groupBy("block")
        .count()
        .join(bucket_counts, "block", "left")
        .filter("count > 1 or lanes is not null")
    )
    block_members = (
        sets.join(blocks, "block")
        .withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.coalesce("lanes", F.lit(1)) - 1))
        )
        .select(
            "set_id",
            "block",
            "lane",
            F.when(F.col("lane") == 0, _RESIDENT).otherwise(_HOST).alias("role"),
        )
    )
    assignment = F.struct(F.xxhash64("block", "lane").alias("tile"), "role")
    return (
        block_members.union(probe_sets)
        .groupBy("set_id")
        .agg(F.collect_list(assignment).alias("seats"))
    )


def _attach_shingle_sets(
    assignments: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Recompute full shingle sets for the few sets assigned to tiles, since they take more space than their texts."""
    assigned_sets = assignments.join(
        sets.select("set_id", "copies", "first.row_key"), "set_id"
    )
    with_text = (
        texts.dropDuplicates(["row_key"])
        .join(assigned_sets, "row_key")
        .select("set_id", "copies", "seats", "text")
    )
    return with_text.mapInArrow(
        partial(_build_shingle_batches, similarity=similarity),
        "set_id bigint, copies bigint, seats array<struct<tile: bigint, role: int>>, shingles binary",
    )


def _verify_candidates(
    tiled_sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Compare full sets within each tile, returning each matched set's link count and component `root` per tile."""
    tiles = repartition_for_explode(
        tiled_sets.select(F.inline("seats"), "set_id", "copies", "shingles"), "tile"
    )
    return tiles.sortWithinPartitions("tile", "role").mapInArrow(
        partial(_compare_tiles, similarity=similarity),
        "set_id bigint, root bigint, n_links bigint",
    )


def _build_shingle_batches(
    batches: Iterable[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        sets = similarity.sets(batch["text"])
        packed = to_binary_array(
            np.concatenate(sets),
            lengths_to_bounds([len(shingles) for shingles in sets]),
        )
        yield batch.drop_columns("text").append_column("shingles", packed)


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        data, bounds = flatten_bytes(batch["shingles"])
        shingles = data.view(np.int64)
        bounds = bounds // 8
        tiles, roles, ids, copies = (
            batch[name].to_numpy() for name in ("tile", "role", "set_id", "copies")
        )
        roots = ids.copy()
        n_links = np.zeros(len(batch), np.int64)
        for start, stop in pairwise(group_bounds(tiles).tolist()):
            sizes = np.diff(bounds[start : stop + 1])
            n_members = np.count_nonzero(roles[start:stop] != _VISITOR)
            overlaps = _compute_intersection_sizes(
                shingles[bounds[start] : bounds[stop]], sizes, n_members
            )
            src, dst = np.nonzero(
                similarity.links(overlaps, sizes[:, None] + sizes[:n_members])
            )
            is_new_pair = src > dst if roles[start] == _RESIDENT else src >= n_members
            src, dst = src[is_new_pair], dst[is_new_pair]
            np.add.at(n_links, start + src, copies[start + dst])
            np.add.at(n_links, start + dst, copies[start + src])
            roots[start:stop] = ids[
                start + _find_component_roots(src, dst, stop - start)
            ]
        yield pa.record_batch(
            {"set_id": ids, "root": roots, "n_links": n_links}
        ).filter(n_links > 0)


def _compute_intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, n_members: int
) -> np.ndarray:
    """Compute each set's overlap with every other set in the first `n_members`, using incidence matrix products."""
    order = np.argsort(shingles, kind="stable")
    set_indices = bounds_to_row_indices(lengths_to_bounds(sizes))[order]
    posting_bounds = group_bounds(shingles[order])
    shared_indices = np.flatnonzero(
        (np.diff(posting_bounds) > 1) & (set_indices[posting_bounds[:-1]] < n_members)
    )
    overlaps = np.zeros((len(sizes), n_members))
    for start in range(0, len(shared_indices), _SHINGLES_PER_PRODUCT):
        chunk = shared_indices[start : start + _SHINGLES_PER_PRODUCT]
        lengths = posting_bounds[chunk + 1] - posting_bounds[chunk]
        incidence = np.zeros((len(sizes), len(chunk)), np.float32)
        incidence[
            set_indices[concat_ranges(posting_bounds[chunk], lengths)],
            bounds_to_row_indices(lengths_to_bounds(lengths)),
        ] = 1
        overlaps += incidence @ incidence[:n_members].T
    return overlaps.astype(np.int64)


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node of a small graph with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return roots


def _build_group_results(
    profiles: DataFrame, sets: DataFrame, forest: DataFrame
) -> DataFrame:
    """Return the shingle count, component ID, link count and representative flag for each `row_key`."""
    components = connected_components(forest, "set_id", "root").withColumnRenamed(
        "node", "set_id"
    )
    link_counts = forest.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    members = (
        sets.join(components, "set_id", "left")
        .join(link_counts, "set_id", "left")
        .select(
            "digest",
            "first",
            F.coalesce("component", "set_id").alias("component"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    representatives = members.groupBy("component").agg(
        F.min("first")["row_key"].alias("leader")
    )
    labelled = lookup_join(members, representatives, ["component"], "inner")
    representative_key = F.coalesce("leader", "row_key")
    return lookup_join(
        profiles.select("row_key", "digest", "n_shingles").distinct(),
        labelled,
        ["digest"],
    ).select(
        "row_key",
        "n_shingles",
        representative_key["doc_id"].alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (representative_key == F.col("row_key")).alias("is_representative"),
    )
