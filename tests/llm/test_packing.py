import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cliptally.llm.jobs import packed_sequences
from cliptally.llm.packing import assemble_sequences, pack_pieces
from cliptally.llm.packing_plan import (
    enumerate_patterns,
    fit_repeats,
    plan_slots,
    round_repeats,
)
from tests.llm.corpora import (
    assert_input_columns_preserved,
    collect_rows,
    with_clashing_columns,
)
from tests.llm.test_tokens import tokenize_whole_texts

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def sequence_lengths(
    placements: list[tuple[int, int, int]], capacity: int
) -> list[int]:
    """Return each sequence's length from (sequence, offset, length) tuples, asserting no gaps or overflow."""
    seq_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence]
        seq_lengths[sequence] += length
    assert (
        list(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values(), default=0) <= capacity
    )
    return list(seq_lengths.values())


def sequence_lengths_from_rows(rows: list[dict], capacity: int) -> list[int]:
    return sequence_lengths(
        [(row["sequence_id"], row["offset"], row["length"]) for row in rows], capacity
    )


@settings(max_examples=150)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=40), st.integers(2, 6))
def test_plan_has_exactly_one_placement_per_piece(counts, max_depth):
    placements = [
        (slot.first_sequence + sequence, slot.offset + i * slot.length, slot.length)
        for slot in plan_slots(np.array([0, *counts]), max_depth)
        for sequence in range(slot.n_sequences)
        for i in range(slot.per_sequence)
    ]
    sequence_lengths(placements, len(counts))
    assert Counter(length for *_, length in placements) == Counter(
        dict(enumerate(counts, 1))
    )


def test_pattern_packing_outperforms_greedy_packing():
    """Greedy longest-first packing would pair the length-4 pieces and need 1,167 sequences."""
    slots = plan_slots(np.array([0, 0, 0, 2000, 1000, 0, 0, 0, 0, 0, 0]), max_depth=3)
    assert [(slot.length, slot.n_sequences, slot.per_sequence) for slot in slots] == [
        (4, 1000, 1),
        (3, 1000, 2),
    ]


def test_fitted_patterns_cover_most_sequences_of_large_corpus_with_small_plan():
    lengths = (
        np.random.default_rng(0).lognormal(6.6, 1.0, 300_000).astype(int) % 4096 + 1
    )
    histogram = np.bincount(lengths, minlength=4097) * 100_000
    patterns = enumerate_patterns(histogram, 4)
    slots = plan_slots(histogram, 4)
    min_sequences = histogram @ np.arange(4097) / 4096
    assert (
        round_repeats(patterns, fit_repeats(patterns, histogram), histogram)[0].sum()
        > 0.85 * min_sequences
    )
    assert (
        max(slot.first_sequence + slot.n_sequences for slot in slots)
        < 1.0001 * min_sequences
    )
    assert len(slots) < 100_000


def test_packs_all_edge_case_rows_identically_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = (
        [(n, 0, rng.randint(1, 64)) for n in range(600)]
        + [(7, 0, 64)] * 300
        + [(None, 0, 5), (None, None, 9)] * 20
    )
    pieces = with_clashing_columns(
        spark.createDataFrame(rows, PIECES_SCHEMA), "offset", "first_rank"
    )
    actual, rerun = (
        collect_rows(pack_pieces(df, capacity=64))
        for df in (pieces, pieces.repartition(3))
    )
    assert Counter(
        (row["doc_id"], row["piece"], row["length"]) for row in actual
    ) == Counter(rows)
    assert (
        len(sequence_lengths_from_rows(actual, 64))
        <= 1.01 * sum(length for *_, length in rows) / 64
    )
    assert sorted(actual, key=str) == sorted(rerun, key=str)
    assert_input_columns_preserved(actual)


def test_assembled_sequences_preserve_piece_order(spark):
    rows = [(1, 0, 3, b"aaaabbbbcccc"), (2, 0, 1, b"dddd"), (3, 0, 2, b"eeeeffff")]
    packed = pack_pieces(
        spark.createDataFrame(rows, f"{PIECES_SCHEMA}, token_ids binary"), capacity=4
    )
    actual = sorted(row[1:] for row in assemble_sequences(packed).collect())
    assert actual == [(b"aaaabbbbccccdddd", [1, 2], [3, 1]), (b"eeeeffff", [3], [2])]


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 64"):
        pack_pieces(spark.createDataFrame([(1, 0, length)], PIECES_SCHEMA), capacity=64)


def test_empty_table(spark):
    assert pack_pieces(spark.createDataFrame([], PIECES_SCHEMA)).collect() == []


def test_job_packs_sample_corpus(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pydict()
    expected = {
        (doc_id, start): zlib.crc32(np.array([*ids, 1][start : start + 4096], "<u4"))
        for doc_id, ids in zip(
            docs["doc_id"], tokenize_whole_texts("word_bpe_49k.json", docs["text"])
        )
        for start in range(0, len(ids) + 1, 4096)
    }
    actual = collect_rows(packed_sequences(spark, str(data_dir / "sf0.01")))
    assert {
        (row["doc_id"], row["start"]): row["ids_crc32"] for row in actual
    } == expected
    seq_lengths = sequence_lengths_from_rows(actual, 4096)
    assert len(seq_lengths) < sum(seq_lengths) / 4096 + 2
