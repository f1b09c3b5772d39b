import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from cliptally.llm.jobs import token_counts
from cliptally.llm.tokens import count_tokens, tokenize_into_pieces, get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    random_text,
    collect_rows,
    with_clashing_columns,
)

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


def tokenize_whole_texts(name: str, texts: list) -> list[list[int]]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_vocabulary_path(name)
        ).encode(texts)
    tokenizer = tokenizers.Tokenizer.from_file(get_vocabulary_path(name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def make_edge_case_texts() -> list:
    rng = random.Random(5)
    fragments = [
        *"  \n\t'sa1.,é\u0301\u00a0\u2009\u3000\x85\x1f語▁Σ",
        " ",
        "<|endoftext|>",
        "'ll",
        "the",
    ]
    fuzzed_texts = (
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
    )
    return [*EDGE_CASE_TEXTS, *fuzzed_texts, random_text(rng, 120_000), "z" * 30_000]


@pytest.mark.parametrize("name", VOCABULARIES)
@pytest.mark.parametrize("sizes", [{}, {"batch_bytes": 50}])
def test_token_counts_match_whole_text_tokenization(spark, name, sizes):
    texts = make_edge_case_texts()
    result_df = count_tokens(
        make_documents_df(spark, texts), get_vocabulary_path(name), **sizes
    ).select("doc_id", "n_tokens")
    assert [n for _, n in sorted(result_df.collect())] == [
        len(ids) for ids in tokenize_whole_texts(name, texts)
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_token_chunks_match_whole_text_tokenization(spark, name):
    texts = make_edge_case_texts()
    chunks = sorted(
        tokenize_into_pieces(
            make_documents_df(spark, texts),
            get_vocabulary_path(name),
            max_length=16,
            end_id=1,
        ).collect()
    )
    expected = [
        (
            doc_id,
            start // 16,
            start,
            len(ids[start : start + 16]),
            np.array(ids[start : start + 16], "<u4").tobytes(),
        )
        for doc_id, ids in enumerate(
            [*token_ids, 1] for token_ids in tokenize_whole_texts(name, texts)
        )
        for start in range(0, len(ids), 16)
    ]
    assert chunks == expected


def test_texts_are_not_split_when_vocabulary_tokens_span_spaces(spark, tmp_path):
    vocabulary = {"o": 0, "f": 1, " ": 2, "t": 3, "f ": 4, "f t": 5}
    tokenizers.Tokenizer(
        tokenizers.models.BPE(vocabulary, [("f", " "), ("f ", "t")])
    ).save(str(tmp_path / "own.json"))
    [row] = count_tokens(
        make_documents_df(spark, ["of to"]), str(tmp_path / "own.json")
    ).collect()
    assert row.n_tokens == 3


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, ["one two", "one two", None], [1, 1, None]), "n_tokens"
    )
    rows = collect_rows(count_tokens(docs, get_vocabulary_path(VOCABULARIES[0])))
    assert [row["n_tokens"] for row in rows] == [2, 2, 0]
    assert_input_columns_preserved(rows)


def test_empty_table(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), get_vocabulary_path(VOCABULARIES[0])
        ).collect()
        == []
    )


def test_rejects_unsupported_vocabulary_format(spark):
    with pytest.raises(ValueError, match="json or .model"):
        count_tokens(make_documents_df(spark, []), "ranks.txt")


def test_job_flags_texts_over_token_limit(spark, tmp_path):
    make_documents_df(spark, [" the" * 1024, " the" * 1025, None, "é"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(token_counts(spark, str(tmp_path)).collect())
    assert rows == [
        (0, 4096, 1024, False),
        (1, 4100, 1025, True),
        (2, 0, 0, False),
        (3, 2, 1, False),
    ]
