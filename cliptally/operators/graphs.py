"""Graph traversal to any depth with a logarithmic number of joins.

Each iteration is materialized to working storage, so query plans stay short and losing an executor
only recomputes one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.operators.joins import lookup_join
from cliptally.operators.reshape import union_all
from cliptally.storage import materialize


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each `node` in an edge list with its `component`, the smallest node it is connected to.

    Each component's smallest node is omitted. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A node's neighbours are only
    aggregated to their minimum, so a high-degree node's edges are never collected in one task.
    """
    edges = df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") > F.col("low")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _min_neighbours(edges: DataFrame, node: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node)).agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("smallest").alias("low"))


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((F.col("degree") > 1) & (F.col("is_high") == 1)).isEmpty()


def find_roots(
    df: DataFrame, node: str, parent: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Find each node's topmost ancestor in `df` by following parent links within `scope`.

    `df` must have one row per node. Each node is returned with `top` (the node reached), `depth` (the number
    of links followed) and `chain_end`: 'root' if the top's parent is null, or 'orphan' if it is missing from `df`.
    Nodes that are in or lead into a cycle get 'cycle', with null `top` and `depth`.
    """
    nodes = materialize(df.select(*scope, node, parent))
    is_root = F.col(parent).isNull()
    resolved = [
        nodes.filter(is_root).select(
            *scope,
            node,
            F.col(node).alias("top"),
            F.lit(0).alias("depth"),
            F.lit("root").alias("chain_end"),
        )
    ]

    parents = nodes.select(
        *scope, F.col(node).alias(parent), is_root.alias("parent_is_root")
    )
    is_orphan = F.col("parent_is_root").isNull()
    paths = lookup_join(nodes.filter(~is_root), parents, [parent, *scope]).select(
        *scope,
        node,
        F.when(is_orphan, F.col(node)).otherwise(F.col(parent)).alias("top"),
        F.when(is_orphan, 0).otherwise(1).cast("bigint").alias("depth"),
        F.when(is_orphan, "orphan")
        .when(F.col("parent_is_root"), "root")
        .alias("chain_end"),
    )

    previous_count = None
    while True:
        paths = materialize(paths)
        resolved.append(paths.filter(F.col("chain_end").isNotNull()))
        unresolved = paths.filter(F.col("chain_end").isNull())
        unresolved_count = unresolved.count()
        # Each iteration resolves at least the shallowest acyclic path, so no progress means only cycles remain.
        if unresolved_count in (0, previous_count):
            return union_all(
                [
                    *resolved,
                    unresolved.select(*scope, node, F.lit("cycle").alias("chain_end")),
                ]
            )
        previous_count = unresolved_count
        paths = _pointer_jump(
            unresolved, union_all([*resolved[1:], unresolved]), node, scope
        )


def _pointer_jump(
    unresolved: DataFrame, children: DataFrame, node: str, scope: Sequence[str]
) -> DataFrame:
    """Advance each unresolved path to its current ancestor's own `top`, doubling the distance covered."""
    ancestors = children.select(
        *scope,
        F.col(node).alias("top"),
        F.struct("top", "depth", "chain_end").alias("ahead"),
    )
    depth = F.col("depth") + F.col("ahead.depth")
    joined = lookup_join(unresolved, ancestors, ["top", *scope], "inner")
    return joined.select(
        *scope, node, "ahead.top", depth.alias("depth"), "ahead.chain_end"
    )
