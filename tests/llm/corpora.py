"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = [
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ha",
    "jé",
    "kö",
    "ma",
    "ne",
    "po",
    "ru",
    "sa",
    "te",
    "vo",
    "wi",
]

# Null and blank texts, multibyte and control characters, and the vocabularies' special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "a  b   c \n\n d\te \u00a0 f\u3000 g \u2003h \x1c i \x85 j ",
    "It's <|endoftext|> we've <|startoftext|>'s 12 345 . İ ΟΔΟΣ e\u0301 \u0301e",
    "日本語のテキスト、空白なし。😀 Привет мир \x00 nul",
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """row row_key row_number lane rank draw count hash slot bucket found cut digest set_id component
    address size weight nth_copy first key a.b""".split()


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, rng.randint(1, 2))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_cols: list
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(
        pa.table(
            columns | {name: pa.array(v, pa.string()) for name, v in extra_cols.items()}
        )
    )


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    names = [
        name
        for name in (*INTERNAL_COLUMN_NAMES, *extra_names)
        if name not in df.columns
    ]
    return df.select("*", *(F.lit("mine").alias(name) for name in names))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_input_columns_preserved(rows: list[dict], *excluded: str) -> None:
    assert {
        row[name]
        for row in rows
        for name in INTERNAL_COLUMN_NAMES
        if name not in excluded
    } == {"mine"}


def assert_no_python(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD",
        df._jdf.queryExecution().executedPlan().toString(),
    )
