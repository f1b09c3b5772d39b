from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from cliptally.llm.jobs import embedding_neighbours
from cliptally.llm.neighbours import (
    find_exact_neighbours,
    measure_recall,
    find_nearest_neighbours,
)
from cliptally.llm.stable_hashing import HashTables
from tests.llm.corpora import with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(matrix: np.ndarray, query_ids: range, k: int = 5) -> list[tuple]:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbours = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        for rank, vec_id in enumerate(nearest_ids, 1):
            neighbours.append(
                (query_id, rank, vec_id, pytest.approx(scores[vec_id], abs=1e-12))
            )
    return neighbours


def make_vectors_df(spark, matrix: np.ndarray):
    return spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)


def test_probes_are_lowest_cost_perturbations_in_order():
    unit_vector = np.array([[0.6, 0.0, 0.8]])
    tables = HashTables(dimension=3, n_hashes=5, n_probes=20)
    [(projections, multipliers, base)] = tables._projections(unit_vector)
    perturbations = np.array(list(product((0, -1, 1), repeat=5)))
    costs = (
        np.where(perturbations < 0, projections % 1, 1 - projections % 1) ** 2
        * np.abs(perturbations)
    ).sum(axis=1)
    expected = (
        np.floor(projections).astype(int) + perturbations[np.argsort(costs)[:20]]
    ) @ multipliers + base
    assert tables.probes(unit_vector)[0, 0].tolist() == expected.tolist()
    assert expected[0] == tables.buckets(unit_vector)[0, 0]


def test_recall_generalizes_to_queries_outside_tuning_sample(spark):
    matrix = np.random.default_rng(0).standard_normal((3000, 32))
    vectors = make_vectors_df(spark, matrix)
    queries = vectors.filter("vec_id % 5 = 0")
    exact = find_exact_neighbours(vectors, queries, cell_entries=512)
    assert sorted(exact.collect()) == brute_force(matrix, range(0, 3000, 5))
    assert (
        0.9
        <= measure_recall(
            find_nearest_neighbours(vectors, queries, tuning_queries=60), exact
        )
        < 1
    )


def test_breaks_ties_by_id_for_heavily_duplicated_vector(spark):
    matrix = np.random.default_rng(1).standard_normal((900, 8))
    matrix[::3] = matrix[0]
    vectors = make_vectors_df(spark, matrix)
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 30 = 0"), cell_entries=512
    )
    assert sorted(neighbours.collect()) == brute_force(matrix, range(0, 900, 30))


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [0.0, 1e-200]),
        (3, [3e200, 4e200]),
        (3, [3e200, 4e200]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors = with_clashing_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "vector", "score"
    )
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 or vec_id >= 10 or vec_id is null")
    )
    assert sorted(neighbours.collect()) == [
        (0, 1, 3, pytest.approx(0.6)),
        (0, 2, 2, 0.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_table(spark):
    vectors = spark.createDataFrame([], VECTORS_SCHEMA)
    assert find_nearest_neighbours(vectors, vectors).collect() == []


def test_job_finds_neighbours_of_sample_embeddings(spark, data_dir):
    embeddings = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    expected = brute_force(
        np.array(embeddings["embedding"].to_pylist()), range(0, len(embeddings), 50)
    )
    rows = embedding_neighbours(spark, str(data_dir / "sf0.1")).collect()
    actual = {(row.query_id, row.vec_id): row.score for row in rows}
    assert len(actual) == len(expected)
    assert sum(
        actual.get((query_id, vec_id)) == score
        for query_id, _, vec_id, score in expected
    ) >= 0.9 * len(expected)
