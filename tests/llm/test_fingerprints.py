import math
import random
from collections import Counter
from statistics import mean

import pytest

from cliptally.llm.fingerprints import Fingerprinter, fingerprint_similarity
from cliptally.llm.jobs import document_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)

RNG = random.Random(8)
CORPUS = [f"the {random_text(RNG, 150)}" for _ in range(300)]


@pytest.fixture(scope="module")
def fingerprinter(spark):
    return Fingerprinter(
        make_documents_df(spark, CORPUS), idf_band=(math.log(5), math.log(100))
    )


def compute_fingerprints(spark, fingerprinter, texts: list) -> list[str]:
    return [
        row[0]
        for row in make_documents_df(spark, texts)
        .select(fingerprinter.fingerprint())
        .collect()
    ]


def compute_similarities(
    spark, fingerprinter, texts: list, other_texts: list
) -> list[float]:
    pairs = make_documents_df(spark, texts, other=other_texts).select(
        *map(fingerprinter.fingerprint, ("text", "other"))
    )
    return [
        row[0]
        for row in pairs.toDF("one", "other")
        .select(fingerprint_similarity("one", "other"))
        .collect()
    ]


def test_fingerprint_uses_exactly_the_distinct_terms_in_idf_band(spark, fingerprinter):
    doc_freqs = Counter(term for text in CORPUS for term in set(text.split()))
    terms = sorted(set(CORPUS[0].split()))
    leave_one_out = [
        " ".join(other for other in terms if other != term) for term in terms
    ]
    reworded_text = ", ".join(terms * 2).upper() + " unheardof"
    original, reworded, *variants = compute_fingerprints(
        spark, fingerprinter, [CORPUS[0], reworded_text, *leave_one_out]
    )
    assert reworded == original
    assert [variant != original for variant in variants] == [
        3 <= doc_freqs[term] <= 60 for term in terms
    ]


def test_similarity_decreases_with_more_edits(spark, fingerprinter):
    rng, texts = random.Random(9), CORPUS[:100]
    unedited, lightly_edited, heavily_edited = (
        mean(
            compute_similarities(
                spark,
                fingerprinter,
                texts,
                [apply_random_edits(rng, text, n_edits) for text in texts],
            )
        )
        for n_edits in (0, 2, 60)
    )
    unrelated = mean(compute_similarities(spark, fingerprinter, texts, CORPUS[100:200]))
    assert (
        unedited == 1
        and lightly_edited > 0.6 > heavily_edited > 0.05
        and unrelated < 0.01
    )


def test_short_and_edge_case_texts_have_distinct_fingerprints_unless_blank(
    spark, fingerprinter
):
    null, empty, blank, *non_blank = compute_fingerprints(
        spark, fingerprinter, [*EDGE_CASE_TEXTS, "y", "the"]
    )
    assert null == empty == blank and len({null, *non_blank}) == len(non_blank) + 1
    assert compute_similarities(
        spark, fingerprinter, [None, "", "x"], ["", "x", "X."]
    ) == [1, 0, 1]


def test_long_text_is_not_truncated(spark, fingerprinter):
    padding = f"{CORPUS[0]} " * 2000
    short, padded, extended = compute_fingerprints(
        spark, fingerprinter, [CORPUS[0], padding, padding + CORPUS[1]]
    )
    assert short == padded != extended


def test_fingerprinter_handles_edge_case_and_empty_corpora(spark):
    edge_cases = with_clashing_columns(
        make_documents_df(
            spark, EDGE_CASE_TEXTS * 2, [None] * 2 * len(EDGE_CASE_TEXTS)
        ),
        "term",
        "n_docs",
    )
    for corpus in (edge_cases, make_documents_df(spark, [])):
        original, reordered, unrelated = compute_fingerprints(
            spark, Fingerprinter(corpus), ["a b", "b a", "c"]
        )
        assert original == reordered != unrelated


def test_rejects_lexicon_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than 10 terms"):
        Fingerprinter(make_documents_df(spark, CORPUS), max_terms=10)


def test_job_fingerprints_every_document(spark, data_dir):
    actual = document_fingerprints(spark, str(data_dir / "sf0.001")).collect()
    assert len(actual) == 200 and 150 < len({row.fingerprint for row in actual}) < 200
