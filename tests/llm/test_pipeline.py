"""End-to-end tests for the corpus pipeline. The corpus and its toxic terms are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cliptally.storage import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    collect_rows,
    with_clashing_columns,
    split_words,
)
from tests.llm.test_packing import sequence_lengths_from_rows
from tests.llm.test_tokens import tokenize_whole_texts

RNG = random.Random(10)
CLEAN = [random_text(RNG, 200) for _ in range(120)]
TOXIC = [
    f"{random_text(RNG, 100)} zork {random_text(RNG, 100)} Z0RK" for _ in range(24)
]
COPIES = [CLEAN[0], apply_random_edits(RNG, CLEAN[1], 2), CLEAN[2].replace(" ", "  ")]
PASSAGE = random_text(RNG, 51)
SHARED_PASSAGE_TEXTS = [
    f"{random_text(RNG, 150)} {PASSAGE} {random_text(RNG, 150)}" for _ in range(3)
]
TEXTS = [
    *CLEAN,
    *EDGE_CASE_TEXTS,
    random_text(RNG, 3000),
    *SHARED_PASSAGE_TEXTS,
    *COPIES,
    *TOXIC,
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("corpus")
    docs = make_documents_df(
        spark, TEXTS, source=[["a", "a", "b", None][n % 4] for n in range(len(TEXTS))]
    )
    docs.withColumn("n_chars", F.length("text").cast("bigint")).write.parquet(
        str(source_dir / "documents.parquet")
    )
    labels = [(n, int(text in TOXIC)) for n, text in enumerate(TEXTS)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        str(source_dir / "labels.parquet")
    )
    return str(source_dir)


def run_each_stage(spark, docs, corpus_dir: str) -> list[list[dict]]:
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        results.append(
            sorted(collect_rows(docs), key=lambda row: (row["doc_id"] or 0, str(row)))
        )
    return results


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    non_toxic, deduplicated, passages_removed, mixed, packed = run_each_stage(
        spark, docs, corpus_dir
    )
    assert [row["text"] for row in non_toxic] == TEXTS[: -len(TOXIC)]
    assert deduplicated == non_toxic[: -len(COPIES)]

    assert (
        passages_removed[: -len(SHARED_PASSAGE_TEXTS)]
        == deduplicated[: -len(SHARED_PASSAGE_TEXTS)]
    )
    for row in passages_removed[-len(SHARED_PASSAGE_TEXTS) :]:
        assert PASSAGE[:60] not in row["text"] and len(split_words(row["text"])) >= 297
        assert row["n_chars"] == len(row["text"])

    word_counts = Counter(
        row["source"] for row in mixed for _ in split_words(row["text"])
    )
    assert (
        all(row in passages_removed for row in mixed)
        and word_counts["a"] < word_counts["b"] < word_counts[None]
    )

    token_ids = tokenize_whole_texts(
        "word_bpe_49k.json", [row["text"] for row in mixed]
    )
    ids_with_eod = [np.array([*ids, 1], "<u4") for ids in token_ids]
    pieces = [
        ids[start : start + 4096].tobytes()
        for ids in ids_with_eod
        for start in range(0, len(ids), 4096)
    ]
    assert Counter(row["token_ids"] for row in packed) == Counter(pieces)
    sequence_lengths_from_rows(packed, 4096)
    assert sorted(
        collect_rows(corpus_pipeline.run(spark, corpus_dir)), key=str
    ) == sorted(packed, key=str)


def test_null_ids_duplicate_rows_and_clashing_columns(spark, corpus_dir):
    docs = make_documents_df(
        spark,
        ["twice", "twice", "no id", None, "same id"],
        [1, 1, None, None, 1],
        source=[None] * 5,
    )
    results = run_each_stage(
        spark, with_clashing_columns(docs, "epoch", "position", "length"), corpus_dir
    )
    assert [len(rows) for rows in results] == [5, 4, 4, 3, 3]


def test_empty_table(spark, corpus_dir):
    assert (
        run_each_stage(spark, make_documents_df(spark, [], source=[]), corpus_dir)
        == [[]] * 5
    )
