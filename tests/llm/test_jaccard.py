import random
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from cliptally.llm.jaccard import (
    choose_size_boundary,
    drop_near_duplicates,
    find_jaccard_groups,
)
from cliptally.llm.jobs import near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    apply_random_edits,
    random_text,
    collect_rows,
    with_clashing_columns,
    split_words,
)


def brute_force(texts: dict, width: int, threshold: str) -> dict:
    """Compute each document's shingle set size, connected component and link count by comparing all pairs."""
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    components, n_links = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(texts, 0)
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and overlap >= Fraction(threshold) * len(
            shingles[left_id] | shingles[right_id]
        ):
            n_links[left_id] += 1
            n_links[right_id] += 1
            min_root, max_root = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), components[doc_id], n_links[doc_id])
        for doc_id in texts
    }


def make_overlapping_texts() -> list:
    rng = random.Random(3)
    article = random_text(rng, 160)
    footer = random_text(rng, 30)
    long_text = random_text(rng, 12_000)
    numbered_words = [f"w{n}" for n in range(140)]
    return [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(rng, article, rng.randrange(6)) for _ in range(70)),
        *(f"{random_text(rng, rng.randrange(9))} {footer}" for _ in range(40)),
        *(" ".join(numbered_words[start : start + 60]) for start in range(0, 80, 4)),
        *(" ".join(numbered_words[:length]) for length in range(1, 30)),
        *(" ".join(rng.choices("aAb", k=rng.randrange(1, 12))) for _ in range(60)),
        *(random_text(rng, 80) for _ in range(20)),
        long_text,
        apply_random_edits(rng, long_text, 100),
        "École one",
        "école ONE",
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "plan"),
    [
        (4, "0.85", {}),
        (5, "0.8", {"boundary": 0, "block_shingles": 2048}),
        (4, "0.85", {"boundary": 60, "subset_size": 3}),
        (2, "0.5", {"boundary": 6, "block_shingles": 1024}),
    ],
)
def test_groups_match_brute_force_for_any_plan(spark, width, threshold, plan):
    texts = make_overlapping_texts()
    actual = find_jaccard_groups(
        make_documents_df(spark, texts), width, float(threshold), **plan
    ).collect()
    assert len(actual) == len(texts)
    assert {row.doc_id: row[2:5] for row in actual} == brute_force(
        dict(enumerate(texts)), width, threshold
    )
    assert all(
        row.is_representative == (row.doc_id == row.component_id) for row in actual
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    groups = find_jaccard_groups(
        make_documents_df(spark, texts), width=1, threshold=0.85
    )
    assert sorted((row.doc_id, row.component_id) for row in groups.collect()) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_size_boundary_minimizes_estimated_cost():
    assert (
        choose_size_boundary(
            [(2, 10, 60), (4, 10, 100), (9, 10, 200), (30, 1, 500)], subset_size=2
        )
        == 4
    )
    assert (
        choose_size_boundary([(2, 10, 60), (9, 10, 200), (30, 1, 5000)], subset_size=2)
        == 30
    )
    assert (
        choose_size_boundary([(20, 1, 40)], subset_size=2)
        == choose_size_boundary([], subset_size=2)
        == 0
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids_and_clashing_columns(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "A  b"),
        (7, "a b"),
        (5, "other"),
        (None, "alone"),
        (8, None),
        (9, ""),
    ]
    ids, texts = map(list, zip(*rows))
    docs = with_clashing_columns(
        make_documents_df(spark, texts, ids), "component_id", "is_representative"
    )
    deduplicated = drop_near_duplicates(docs)
    actual = collect_rows(deduplicated)
    assert deduplicated.columns == docs.columns
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=str) == sorted(
        [rows[0], *rows[4:]], key=str
    )
    assert_input_columns_preserved(actual)


def test_empty_table(spark):
    assert find_jaccard_groups(make_documents_df(spark, [])).collect() == []


def test_job_groups_sample_corpus(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pydict()
    actual = {
        row[0]: row[1:]
        for row in near_duplicate_groups(spark, str(data_dir / "sf0.001")).collect()
    }
    assert actual == brute_force(dict(zip(docs["doc_id"], docs["text"])), 4, "0.85")
