"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic test data."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cliptally.llm.folding import TextNormalizer
from cliptally.llm.jobs import toxicity_lexicon, toxicity_scores
from cliptally.llm.lexicon_learning import learn_lexicon
from cliptally.llm.rows import read_table
from cliptally.llm.toxicity import Lexicon, drop_toxic, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    random_text,
    collect_rows,
    with_clashing_columns,
)

LEXICON = Lexicon(
    {"trash": 5, "idiot": 3, "loser": 2, "dimwit*": 1, "total loser": 7},
    ["trash can"],
    bias=-4,
)


def matched_weights(spark, texts: list) -> list[float]:
    scores = [
        row.score
        for row in score_toxicity(
            make_documents_df(spark, texts).coalesce(1), LEXICON
        ).collect()
    ]
    return [round(math.log(score / (1 - score)) - LEXICON.bias, 6) for score in scores]


def test_obfuscated_terms_are_normalized(spark):
    obfuscated = [
        "IDIOT!",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "ídiöt",
        "i\u0301di\u200bot",
        "@idiot",
    ]
    assert matched_weights(
        spark, [*obfuscated, "tr@$h", "7R45H", "1oser", "ΙDΙΟΤ"]
    ) == [3] * 9 + [5, 5, 2, 3]


def test_normalization_preserves_numbers():
    normalized, offsets, n_words = TextNormalizer().fold(["Room 455, a55!", ""])
    assert (normalized, offsets.tolist(), n_words.tolist()) == (
        " room 455 ass  ",
        [0, 14, 15],
        [3, 0],
    )


def test_lexicon_matches_words_stems_and_phrases_and_skips_exceptions(spark):
    expected = {
        "idiot idiot": 6,
        "idiotic trashy": 0,
        "dimwitted dimwit undimwit": 2,
        "a total   loser": 7,
        "the Trash-can": 0,
        "trash can trash": 5,
        "trash cannot": 5,
        "ends in trash": 5,
        "can follow": 0,
    }
    assert matched_weights(spark, list(expected)) == list(expected.values())


def test_long_texts_are_fully_scanned_and_length_normalized(spark):
    texts = ["fine " * (n_words - 1) + "trash" for n_words in (25, 100, 250_000)]
    assert matched_weights(spark, texts) == [5, 2.5, 0.05]


def test_filter_preserves_edge_case_rows_and_colliding_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "same", "same", "trash", "trash"]
    docs = with_clashing_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "score"
    )
    rows = collect_rows(drop_toxic(docs, LEXICON))
    assert rows == collect_rows(docs)[:-2]
    assert_input_columns_preserved(collect_rows(score_toxicity(docs, LEXICON)))


def test_learns_toxic_terms_without_overfitting_to_duplicates(spark):
    rng = random.Random(6)
    clean = [random_text(rng, 60) for _ in range(300)]
    toxic = [
        f"{random_text(rng, 60)} {rng.choice(['zork', 'Z0RK', 'quux'])}"
        for _ in range(40)
    ]
    texts = [*clean, *EDGE_CASE_TEXTS, *toxic, *[f"{toxic[0]} bystander"] * 50]
    labels = [
        (n, int(n >= len(clean) + len(EDGE_CASE_TEXTS))) for n in range(len(texts))
    ] + [(0, None), (None, 1), (1, 0)]
    lexicon = learn_lexicon(
        make_documents_df(spark, texts),
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
    )
    unseen = [
        "you zork",
        "quux!",
        "a bystander",
        *(random_text(rng, 60) for _ in range(100)),
    ]
    assert [
        row.text
        for row in drop_toxic(make_documents_df(spark, unseen), lexicon).collect()
    ] == unseen[2:]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_lexicon_is_empty_without_both_label_classes(spark, labels):
    docs = make_documents_df(spark, ["one text", "another text"])
    lexicon = learn_lexicon(
        docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"), exceptions=[]
    )
    assert not lexicon.weights and drop_toxic(docs, lexicon).count() == 2


def test_empty_table(spark):
    assert score_toxicity(make_documents_df(spark, []), LEXICON).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    source_dir = str(data_dir / "sf0.01")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, source_dir, "labels")
    flipped_labels = labels.withColumn(
        "toxic", F.col("toxic").bitwiseXOR(is_held_out.cast("int"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, source_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert toxicity_lexicon(spark, str(tmp_path)) == toxicity_lexicon(spark, source_dir)


def test_held_out_recall_and_precision(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    labels = read_table(spark, source_dir, "labels")
    scored_df = (
        toxicity_scores(spark, source_dir).filter("held_out").join(labels, "doc_id")
    )
    counts = {
        (toxic, predicted): n
        for toxic, predicted, n in scored_df.groupBy("toxic", "predicted")
        .count()
        .collect()
    }
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts.get((0, 1), 0))
