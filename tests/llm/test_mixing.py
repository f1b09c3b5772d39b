import random
from collections import Counter

import pytest

from cliptally.llm.jobs import source_mix
from cliptally.llm.mixing import mix_sources, compute_mix_usage, assign_cyclic_weights
from tests.llm.corpora import (
    assert_no_python,
    assert_input_columns_preserved,
    make_documents_df,
    collect_rows,
    with_clashing_columns,
)

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, size bigint"


def redistribute_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its `max_epochs` cap."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget, total_weight = budget - sum(capped.values()), sum(
            weights[source] for source in uncapped
        )
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(2)
    sources = (
        ["hot"] * 900
        + ["b"] * 300
        + ["Z"] * 200
        + ["é"] * 40
        + [None] * 90
        + ["tiny"] * 2
    )
    return [
        *((n, source, rng.randrange(40)) for n, source in enumerate(sources)),
        (-1, "blank", 0),
        (-2, "b", None),
    ]


@pytest.mark.parametrize("budget", [None, 5_000, 10**9])
def test_source_usage_approximates_redistributed_targets(spark, budget):
    rows = make_skewed_rows()
    docs = spark.createDataFrame(rows, SIZED_DOCS_SCHEMA)
    weights = assign_cyclic_weights(docs, [1, 2, 3])
    expected_weights = {
        "Z": 1,
        "b": 2,
        "blank": 3,
        "hot": 1,
        "tiny": 2,
        "é": 3,
        None: 1,
    }
    assert dict(weights.collect()) == expected_weights

    sizes = {
        source: sum(size or 0 for _, row_source, size in rows if row_source == source)
        for source in expected_weights
    }
    targets = redistribute_targets(
        sizes, expected_weights, budget or sum(sizes.values()), 3
    )
    actual = compute_mix_usage(docs, weights, budget).collect()
    assert Counter(row[:3] for row in actual) == Counter(rows)
    assert sum(row.taken for row in actual) <= (budget or sum(sizes.values()))
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        epoch_counts = {row.taken / row.size for row in source_rows if row.size} or {0}
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 2 * 40
        assert (
            epoch_counts <= {0, 1, 2, 3} and max(epoch_counts) - min(epoch_counts) <= 1
        )


def test_mix_is_deterministic_and_prefixes_are_proportional(spark):
    docs = spark.createDataFrame(
        [(n, "ab"[n % 2], 10) for n in range(400)] + [(0, "unweighted", 10)],
        SIZED_DOCS_SCHEMA,
    )
    weights = spark.createDataFrame([("a", 1), ("b", 3)], "source string, weight int")
    mixed, rerun = (
        mix_sources(df, weights, 4000).orderBy("position").collect()
        for df in (docs, docs.repartition(5))
    )
    assert mixed == rerun and [row.position for row in mixed] == list(range(400))
    assert [row.finish_time for row in mixed if row.source == "a"] == pytest.approx(
        [n / 100 for n in range(1, 101)]
    )
    assert all(
        sum(row.source == "a" for row in mixed[:end]) == end // 4
        for end in range(0, 401, 4)
    )
    sampled_ids = [row.doc_id for row in mixed if row.source == "a"]
    assert sampled_ids != sorted(sampled_ids)


def test_duplicate_rows_null_ids_and_clashing_columns(spark):
    docs = with_clashing_columns(
        spark.createDataFrame(
            [(1, "a", 5)] * 30 + [(None, None, 5)] * 6, SIZED_DOCS_SCHEMA
        ),
        "target",
    )
    actual = collect_rows(compute_mix_usage(docs, assign_cyclic_weights(docs, [1])))
    assert Counter((row["source"], row["taken"]) for row in actual) == {
        ("a", 5): 18,
        ("a", 0): 12,
        (None, 15): 6,
    }
    assert_input_columns_preserved(actual, "size")


def test_empty_table(spark):
    docs = spark.createDataFrame([], SIZED_DOCS_SCHEMA)
    assert compute_mix_usage(docs, assign_cyclic_weights(docs, [1])).collect() == []


def test_job_counts_words_without_python_udfs(spark, tmp_path):
    docs = make_documents_df(
        spark, ["a\tb\x0bc\u00a0d ", None, "", "w " * 50_000], source=["s"] * 4
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    mixed = source_mix(spark, str(tmp_path))
    assert_no_python(mixed)
    sizes = [3, 0, 0, 50_000]
    assert sorted(mixed.collect()) == [
        (n, size, 50_003, 50_003.0, size, "s") for n, size in enumerate(sizes)
    ]
