"""Test the generic operators against brute-force Python reference implementations."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cliptally.functions.times import MICROS_PER_MINUTE
from cliptally.operators import skew, timeseries
from cliptally.operators.calendars import (
    count_open_intervals,
    aggregate_event_slots,
    fill_calendar,
    merge_intervals,
)
from cliptally.operators.changes import upsert
from cliptally.operators.graphs import find_roots, connected_components
from cliptally.operators.joins import lookup_join
from cliptally.operators.medians import exact_median
from tests.builders import timestamp_at, row_multiset, day, make_df

keys = st.sampled_from(["a", "", None])
days = st.integers(1, 9)
counter_values = st.none() | st.integers(-9, 99)


@pytest.mark.parametrize(("match_nulls", "for_null"), [(False, None), (True, 2)])
def test_lookup_join_distinguishes_null_from_empty_string(spark, match_nulls, for_null):
    df = make_df(spark, [("",), (None,), ("x",)], key="string")
    lookup_df = make_df(spark, [("", 1), (None, 2)], key="string", value="int")
    joined_df = lookup_join(df, lookup_df, ["key"], match_nulls=match_nulls)
    assert row_multiset(joined_df) == Counter([("", 1), (None, for_null), ("x", None)])


@given(st.lists(st.tuples(keys, days)), st.lists(st.tuples(keys, days)))
def test_upsert_replaces_all_rows_for_matching_keys(spark, existing, batch):
    batch_keys = {key for key, _ in batch}
    merged_df = upsert(
        *(
            make_df(spark, rows, key="string", value="int")
            for rows in (existing, batch)
        ),
        ["key"],
    )
    assert row_multiset(merged_df) == Counter(
        [row for row in existing if row[0] not in batch_keys] + batch
    )


def test_collapse_and_restore_duplicates_round_trip(spark):
    sizes = [1, 2, 3, 100, 101, 4_099]
    df = make_df(
        spark,
        [(size, None) for size in sizes for _ in range(size)],
        size="int",
        value="int",
    )
    restored_df = skew.restore_duplicates(skew.collapse_duplicates(df, ["size"]))
    counts_df = restored_df.groupBy("size", "value").agg(
        F.count("*"), F.count_if(skew.IS_FIRST_COPY)
    )
    assert row_multiset(counts_df) == Counter((size, None, size, 1) for size in sizes)


def test_salting_splits_hot_key_without_changing_join_result(spark):
    skewed_df = make_df(
        spark,
        [("hot" if n < 200 else f"k{n % 3}", n) for n in range(220)],
        key="string",
        n="int",
    )
    other_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("k0", 3), ("other", 4)], key="string", m="int"
    )
    left, right = skew.salt_hot_keys(
        skewed_df, other_df, ["key"], spread_by=["n"], rows_per_lane=20
    )
    assert left.groupBy("key", skew.SALT).count().agg(F.max("count")).first()[0] <= 40
    assert right.count() == 2 * 10 + 2
    assert row_multiset(
        left.join(right, ["key", skew.SALT]).drop(skew.SALT)
    ) == row_multiset(skewed_df.join(other_df, "key"))


@pytest.mark.parametrize("folded", [False, True])
@given(
    st.dictionaries(
        st.tuples(keys, days), st.tuples(counter_values, st.integers(1, 3)), min_size=4
    )
)
@settings(max_examples=4)
def test_counter_deltas_with_and_without_collapsing_duplicates(
    spark, monkeypatch, folded, snapshots
):
    monkeypatch.setattr(timeseries, "hot_keys", lambda *_: spark.range(int(folded)))
    rows = [
        (key, day(n), value)
        for (key, n), (value, row_count) in snapshots.items()
        for _ in range(row_count)
    ]
    expected, last_by_key = Counter(), {}
    for key, date, value in sorted(rows, key=lambda row: row[1]):
        previous, last_by_key[key] = last_by_key.get(key, 0), value
        expected[
            key, date, None if None in (value, previous) else value - previous
        ] += 1
    series_df = make_df(spark, rows, key="string", date="date", value="bigint")
    assert (
        row_multiset(timeseries.counter_deltas(series_df, ["key"], "date", ["value"]))
        == expected
    )


@given(
    spans=st.lists(st.tuples(st.sampled_from("abc"), days, days), min_size=6),
    observed=st.sets(st.tuples(st.sampled_from("ab"), days)),
)
def test_fill_calendar(spark, spans, observed):
    filled_df = fill_calendar(
        make_df(
            spark,
            [(key, day(a), day(b)) for key, a, b in spans],
            key="string",
            start="date",
            end="date",
        ),
        make_df(
            spark,
            [(key, day(n), n) for key, n in observed],
            key="string",
            date="date",
            value="int",
        ),
        ["key"],
        date="date",
        start="start",
        end="end",
        observed="seen",
    )
    assert row_multiset(filled_df) == Counter(
        (
            key,
            day(start),
            day(end),
            day(n),
            (key, n) in observed,
            n if (key, n) in observed else None,
        )
        for key, start, end in spans
        for n in range(start, end + 1)
    )


@given(st.lists(st.tuples(keys, days, days), min_size=6))
def test_count_open_intervals(spark, intervals):
    df = make_df(
        spark,
        [(key, day(a), day(b)) for key, a, b in intervals],
        key="string",
        start="date",
        stop="date",
    )
    expected = Counter(
        (day(n), key) for key, start, stop in intervals for n in range(start, stop)
    )
    counts_df = count_open_intervals(df, ["key"], "start", "stop", "date", "open")
    assert row_multiset(counts_df) == Counter(
        (*group, count) for group, count in expected.items()
    )


@given(st.lists(st.integers(0, 59), min_size=5))
@example([0, 5, 10, 16, 16, 21])
def test_sessions_from_slots_equal_sessions_from_events(spark, minutes):
    runs = []
    for minute in sorted(minutes):
        if not runs or minute - runs[-1][-1] > 5:
            runs.append([])
        runs[-1].append(minute)
    gap = 5 * MICROS_PER_MINUTE
    timestamps = {minute: timestamp_at(1, f"10:{minute:02}") for minute in minutes}
    events_df = make_df(
        spark,
        [("a", timestamps[minute]) for minute in minutes],
        key="string",
        time="timestamp_ntz",
    )
    sessions_df = merge_intervals(
        aggregate_event_slots(events_df, ["key"], "time", gap, "events"),
        ["key"],
        gap,
        "events",
    )
    assert row_multiset(sessions_df) == Counter(
        ("a", timestamps[run[0]], timestamps[run[-1]], len(run)) for run in runs
    )


def test_exact_median(spark):
    rng = random.Random(0)
    groups = {
        None: [1, 2],
        "far apart": [-(10**15), 10**15 + 1],
        "ties": [7] * 50 + [0, 9],
    }
    for group_id in range(300):
        bound = rng.choice([2, 30, 10**4, 10**12])
        groups[f"g{group_id}"] = [
            rng.randint(-bound, bound) for _ in range(rng.randint(1, 30))
        ]
    rows = [
        (key, value) for key, members in groups.items() for value in [*members, None]
    ] + [("only null", None)]
    medians_df = exact_median(
        make_df(spark, rows, key="string", value="bigint"), ["key"], "value", "median"
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(members) for key, members in groups.items()
    }


def test_connected_components_handles_chains_hubs_and_cycles(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, spoke) for spoke in range(900, 950)),
        (500, 500),
        (501, 502),
        (502, 501),
    ]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(170)]
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    components_df = connected_components(
        make_df(spark, edges, a="bigint", b="bigint"), "a", "b"
    )
    assert row_multiset(components_df) == Counter(
        (node, root) for node, root in labels.items() if node != root
    )


def test_find_roots_handles_deep_chains_orphans_and_cycles(spark):
    rng, parents = random.Random(0), defaultdict(dict)
    parents["deep"] = {0: None} | {n: n - 1 for n in range(1, 70)}
    parents["broken"] = {n: n - 1 for n in range(9)}
    parents["loops"] = {0: 0, 1: 0, 2: 3, 3: 4, 4: 2} | {
        n: n - 1 for n in range(5, 300)
    }
    parents["random"] = {n: rng.choice([None, *range(110)]) for n in range(100)}

    def walk_to_root(parent_by_node, node):
        for depth in range(len(parent_by_node)):
            if parent_by_node[node] not in parent_by_node:
                return node, depth, "root" if parent_by_node[node] is None else "orphan"
            node = parent_by_node[node]
        return None, None, "cycle"

    rows = [
        (scope, node, parent)
        for scope, parent_by_node in parents.items()
        for node, parent in parent_by_node.items()
    ]
    roots_df = find_roots(
        make_df(spark, rows, scope="string", node="int", parent="int"),
        "node",
        "parent",
        ["scope"],
    )
    assert row_multiset(roots_df) == Counter(
        (scope, node, *walk_to_root(parents[scope], node)) for scope, node, _ in rows
    )
