import hashlib
import random
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cliptally.llm import repeats
from cliptally.llm.jobs import repeated_passages
from cliptally.llm.repeats import find_repeated_spans, remove_repeated_spans
from cliptally.storage import Steps
from tests.builders import configured
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    apply_random_edits,
    random_text,
    collect_rows,
    with_clashing_columns,
)


def brute_force(texts: list, window: int) -> dict:
    """Compute the expected removed spans and kept bytes for each text by counting every byte window."""
    encoded = {text: (text or "").encode() for text in texts}
    counts = Counter(
        encoded[t][i : i + window]
        for t in texts
        for i in range(len(encoded[t]) - window + 1)
    )
    results = {}
    for text, data in encoded.items():
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                mask[i : i + window] = b"\1" * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results[text] = (
            spans,
            bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
        )
    return results


def make_overlapping_texts() -> list:
    rng = random.Random(7)
    passage = random_text(rng, 150)
    line = random_text(rng, 35)
    article = random_text(rng, 400)
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(rng, rng.randrange(60))} {passage} {random_text(rng, rng.randrange(60))}"
            for _ in range(9)
        ),
        *(f"{random_text(rng, 50)}\n{line}\n{random_text(rng, 50)}" for _ in range(20)),
        *(apply_random_edits(rng, article, n_edits) for n_edits in range(8)),
        *[random_text(rng, 90)] * 3,
        "a" * 900,
        "ab" * 200,
        "ab" * 201 + "c",
        f"{line} " * 5,
        passage[:399],
        passage[200:],
        f"{random_text(rng, 15_000)} {article[300:1500]}",
    ]


@pytest.mark.parametrize(
    ("window", "max_bucket_runs"), [(400, 1024), (400, 2), (37, 3), (5, 50), (1, 4)]
)
def test_removed_spans_match_brute_force(spark, window, max_bucket_runs):
    texts = make_overlapping_texts()
    rows = collect_rows(
        find_repeated_spans(
            make_documents_df(spark, texts), window, max_bucket_runs=max_bucket_runs
        )
    )
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    assert {
        row["text"]: (row["removed_spans"], row["kept_bytes"]) for row in rows
    } == brute_force(texts, window)


def test_small_steps_do_not_write_one_file_per_shuffle_partition(spark, monkeypatch):
    original_write, file_counts = Steps._write, []

    def counting_write(steps, df, folder):
        stored_df = original_write(steps, df, folder)
        file_counts.append(len(stored_df.inputFiles()))
        return stored_df

    monkeypatch.setattr(Steps, "_write", counting_write)
    rng = random.Random(3)
    cores = spark.sparkContext.defaultParallelism
    article = random_text(rng, 150)
    texts = [
        *[article] * 40,
        *(apply_random_edits(rng, article, 1) for _ in range(16 * cores)),
    ]
    settings = {
        "spark.sql.shuffle.partitions": str(4 * cores),
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, settings | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = collect_rows(
            find_repeated_spans(make_documents_df(spark, texts), max_bucket_runs=32)
        )
    assert {
        row["text"]: (row["removed_spans"], row["kept_bytes"]) for row in rows
    } == brute_force(texts, 400)
    assert max(file_counts) <= cores


def test_texts_are_processed_in_small_arrow_batches(spark, monkeypatch):
    original_anchor_runs = repeats._anchor_runs
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    n_rows = spark.sparkContext.accumulator(0)
    n_large_batches = spark.sparkContext.accumulator(0)

    def counting_anchor_runs(batches, window):
        for batch in batches:
            n_rows.add(len(batch))
            n_large_batches.add(batch.nbytes > 3_000_000)
            yield from original_anchor_runs([batch], window)

    monkeypatch.setattr(repeats, "_anchor_runs", counting_anchor_runs)
    original_limit = spark.conf.get(conf_key)
    docs = spark.range(80, numPartitions=1).select(
        F.col("id").alias("doc_id"), F.lit("a" * 100_000).alias("text")
    )
    assert find_repeated_spans(docs).select("kept_bytes").collect() == [(b"",)] * 80
    assert (n_rows.value, n_large_batches.value, spark.conf.get(conf_key)) == (
        80,
        0,
        original_limit,
    )


def test_very_long_periodic_texts(spark):
    texts = ["a" * 5_000_000, f"<{'word ' * 500_000}|{'word ' * 500_000}>"]
    result_df = find_repeated_spans(make_documents_df(spark, texts)).select(
        F.size("removed_spans"), "kept_bytes"
    )
    assert sorted(result_df.collect()) == [(1, b""), (2, b"<|>")]


def test_matches_do_not_cross_document_boundaries(spark):
    rows = collect_rows(
        find_repeated_spans(
            make_documents_df(spark, ["0123", "4567", "x01234567"]).coalesce(1),
            window=6,
        )
    )
    assert [row["removed_spans"] for row in rows] == [[], [], []]


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    texts = [
        "same row twice",
        "same row twice",
        "one shared part",
        "no shared part!",
        "all on its own",
        None,
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, texts, [1, 1, None, None, 1, None]), "kept_bytes"
    )
    rows = collect_rows(find_repeated_spans(docs, window=10))
    assert Counter(row["kept_bytes"] for row in rows) == Counter(
        [b"", b"", b"one", b"no!", b"all on its own", b""]
    )
    assert_input_columns_preserved(rows)


def test_empty_table(spark):
    assert find_repeated_spans(make_documents_df(spark, [])).collect() == []


def test_span_removal_preserves_multibyte_characters_and_short_repeats(spark):
    texts = [
        "Aé one two three èB",
        "CĩA one two three êD",
        "twowords repeated 1",
        "twowords repeated 2",
        None,
        "",
    ]
    docs = make_documents_df(spark, [*texts, "x y z w v u", "x y z w v u "]).withColumn(
        "n_chars", F.lit(-1)
    )
    result_df = remove_repeated_spans(docs, window=10, min_words=3)
    assert result_df.columns == docs.columns
    assert sorted(result_df.collect()) == [
        (0, "AéB", 3),
        (1, "CĩAD", 4),
        *((n, texts[n], -1) for n in range(2, 6)),
    ]


def test_job_matches_brute_force_on_sample_corpus(spark, data_dir):
    corpus = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pydict()
    expected = brute_force(corpus["text"], 400)
    actual = {
        row[0]: row[1:]
        for row in repeated_passages(spark, str(data_dir / "sf0.001")).collect()
    }
    for doc_id, text in zip(corpus["doc_id"], corpus["text"]):
        (spans, kept_bytes), size = expected[text], len(text.encode())
        assert actual[doc_id] == (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
