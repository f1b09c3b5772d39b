"""Skew-tolerant equi-joins."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.operators.reshape import unpivot_column_groups


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join `lookup` to `df` on identically named keys, tolerating heavy key skew in `df`.

    Adaptive query execution (AQE) broadcasts `lookup` if it is small and otherwise splits the skewed
    partitions of `df`. It can only split a join that shuffles both sides itself, and a plain join
    would reuse the partitioning of a table that was just grouped by the keys. Null-safe equality
    hashes differently, so it is used even when nulls should not match.
    """
    if not match_nulls:
        lookup = lookup.filter(all_not_null(keys))
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if condition is not None:
        conditions.append(condition)
    return df.join(
        lookup.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    ).drop(*key_aliases.values())


def all_not_null(columns: Sequence[str]) -> Column:
    """Build a predicate requiring all columns to be non-null. Unlike `dropna`, it is pushed down to the file scan."""
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key occurs in `other`, using null-safe equality."""
    return lookup_join(
        df, other.select(*keys).distinct(), keys, "left_semi", match_nulls=True
    )


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key does not occur in `other`, using null-safe equality."""
    return lookup_join(
        df, other.select(*keys).distinct(), keys, "left_anti", match_nulls=True
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Left-join each row to the version whose [`valid_from`, `valid_to`) interval contains its `time`."""
    as_of, valid_to = F.col(time), F.col("valid_to")
    return lookup_join(
        df,
        versions,
        keys,
        condition=(F.col("valid_from") <= as_of)
        & (valid_to.isNull() | (as_of < valid_to)),
    )


def merge_feeds(
    left: DataFrame, right: DataFrame, keys: Sequence[str], later_of: Sequence[str] = ()
) -> DataFrame:
    """Merge two feeds, each with one row per key, using a full outer join.

    Shared columns are coalesced, preferring the left value; those in `later_of` take the greater value.
    """
    right_aliases = {
        name: f"_right_{name}"
        for name in right.columns
        if name in left.columns and name not in keys
    }
    merged = {
        name: (F.greatest if name in later_of else F.coalesce)(name, alias)
        for name, alias in right_aliases.items()
    }
    return (
        left.join(right.withColumnsRenamed(right_aliases), list(keys), "full")
        .withColumns(merged)
        .drop(*right_aliases.values())
    )


def match_by_priority(
    df: DataFrame,
    candidates: DataFrame,
    scope: str,
    rules: Mapping[str, Mapping[str, tuple[str, str]]],
    rank_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `columns` from each row's best candidate, along with `match_kind` and `candidate_count`.

    `rules` lists the match kinds in descending priority. Each maps a value of the `scope` column to
    a pair of join columns, one from `df` and one from `candidates`. Within a kind, the candidate with
    the greatest `rank_by` values is selected. Unmatched rows are kept, with nulls.

    Candidates are aggregated to one per key before each equi-join, so the join never fans out.
    """
    for kind, key_pairs in rules.items():
        keyed_candidates = unpivot_column_groups(
            candidates,
            [F.struct(*columns).alias("_values"), F.struct(*rank_by).alias("_merit")],
            scope,
            {
                value: {"_key": candidate_key}
                for value, (_, candidate_key) in key_pairs.items()
            },
        )
        match = F.struct(
            F.max_by("_values", "_merit").alias("best"),
            F.lit(kind).alias("match_kind"),
            F.count("*").alias("candidate_count"),
        )
        best_candidates = keyed_candidates.groupBy("_key", scope).agg(
            match.alias(f"_{kind}")
        )
        df = lookup_join(
            df.withColumn("_key", _scoped_join_key(scope, key_pairs)),
            best_candidates,
            ["_key", scope],
        ).drop("_key")

    match_columns = [f"_{kind}" for kind in rules]
    matched = df.withColumn("_match", F.coalesce(*match_columns))
    return matched.select(
        "*", "_match.best.*", "_match.match_kind", "_match.candidate_count"
    ).drop("_match", *match_columns)


def _scoped_join_key(scope: str, key_pairs: Mapping[str, tuple[str, str]]) -> Column:
    """Build a rule's left-side join key. Out-of-scope rows cannot match, but still get a real key to avoid skew."""
    (_, (first_column, _)), *remaining_pairs = key_pairs.items()
    key = F.col(first_column)
    for value, (column, _) in remaining_pairs:
        key = F.when(F.col(scope) == value, F.col(column)).otherwise(key)
    return key
