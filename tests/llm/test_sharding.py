import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cliptally.llm.jobs import document_shards
from cliptally.llm.sharding import assign_shards, locate_keys, write_shards
from tests.llm.corpora import (
    assert_no_python,
    assert_input_columns_preserved,
    make_documents_df,
    collect_rows,
    with_clashing_columns,
)


def bucket_by_hash_prefix(
    rows: list[tuple[str, int]], max_bytes: int, depth: int = 0
) -> dict[str, str]:
    """Map each hash to its bucket prefix, given (hash bit string, row size in bytes) pairs."""
    if len(rows) <= 1 or sum(size for _, size in rows) <= max_bytes:
        return {bits: bits[:depth] for bits, _ in rows}
    zeros, ones = ([row for row in rows if row[0][depth] == bit] for bit in "01")
    return bucket_by_hash_prefix(zeros, max_bytes, depth + 1) | bucket_by_hash_prefix(
        ones, max_bytes, depth + 1
    )


def make_skewed_texts(count: int) -> list:
    rng = random.Random(4)
    return [
        None,
        "",
        "é" * 3000,
        *("x" * int(rng.lognormvariate(3, 1)) for _ in range(count)),
    ]


@pytest.mark.parametrize("max_bytes", [10**9, 2000, 30])
def test_only_oversized_buckets_split(spark, max_bytes):
    sharded_df = assign_shards(
        make_documents_df(spark, make_skewed_texts(1500)), max_bytes
    )
    rows = sharded_df.withColumn("h", F.xxhash64("doc_id")).collect()
    hashes = [f"{row.h % 2**64:064b}" for row in rows]
    expected = bucket_by_hash_prefix(
        [(bits, len((row.text or "").encode())) for bits, row in zip(hashes, rows)],
        max_bytes,
    )
    assert len(rows) == 1503
    assert [row.shard for row in rows] == [f"b{expected[bits]}-0" for bits in hashes]


def test_adding_documents_only_splits_existing_shards(spark):
    texts = make_skewed_texts(900)
    before, after = (
        {
            row.doc_id: row.shard
            for row in assign_shards(make_documents_df(spark, corpus), 2000).collect()
        }
        for corpus in (texts[:800], texts)
    )
    assert all(
        after[doc_id].startswith(shard.removesuffix("-0"))
        for doc_id, shard in before.items()
    )
    assert sum(after[doc_id] == shard for doc_id, shard in before.items()) > 400


def test_hot_and_null_keys_overflow_into_pages_within_size_limit(spark):
    ids = [1] * 200 + [None] * 50 + list(range(2, 100))
    rows = collect_rows(
        assign_shards(
            with_clashing_columns(
                make_documents_df(spark, ["ten bytes!"] * 348, ids), "page"
            ),
            95,
        )
    )
    shard_sizes = defaultdict(int)
    for row in rows:
        shard_sizes[row["shard"]] += row["n_bytes"]
    assert (
        Counter(row["doc_id"] for row in rows) == Counter(ids)
        and max(shard_sizes.values()) <= 95
    )
    assert {row["page"] for row in rows if row["doc_id"] == 1} == set(range(23))
    assert_input_columns_preserved(rows)


def test_written_shards_contain_all_rows_and_match_shard_directory(spark, tmp_path):
    docs = make_documents_df(spark, make_skewed_texts(200))
    write_shards(docs, str(tmp_path), 2000)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    rows = locate_keys(
        stored_df, spark.read.parquet(str(tmp_path / "directory"))
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(docs.collect())
    assert all(row.shard == f"b{row.prefix:0{row.depth}b}-0" for row in rows)
    assert len(stored_df.inputFiles()) == len({row.shard for row in rows})


def test_empty_table(spark):
    assert assign_shards(make_documents_df(spark, [])).collect() == []


def test_job_shards_every_document_without_python_udfs(spark, data_dir):
    sharded_df = document_shards(spark, str(data_dir / "sf0.001"))
    assert_no_python(sharded_df)
    assert (
        sharded_df.filter("shard is not null").select("doc_id").distinct().count()
        == 200
    )
