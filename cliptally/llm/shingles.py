"""Word shingle sets and prefix filtering for Jaccard similarity joins."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.llm.arrays import (
    rebatch_by_text_bytes,
    find_sorted,
    concat_ranges,
    mix64,
    sorted_distinct,
    hash_words,
)
from cliptally.llm.rows import ROW_KEY_TYPE, WHITESPACE

# Number of most frequent shingles to rank last. Caps the broadcast at 16 MB; results are exact for any ranking.
_MAX_RANKED_SHINGLES = 1 << 20
# Minimum document frequency within a batch for a shingle to count towards the ranking, and the batch size in bytes.
_NOTABLE_TEXTS, _COUNTED_BYTES = 3, 1 << 24
# Extend the prefix and its required overlap by one per this many shingles, so boilerplate alone fails the filter.
_MARGIN = 20


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text. A text shorter than `width` words is one shingle."""
    word_hashes, bounds = hash_words(pc.ascii_lower(texts), WHITESPACE)
    n_words, padding = np.diff(bounds), width - 1
    starts = bounds[:-1] + padding * np.arange(len(texts))
    size = len(word_hashes) + padding * len(texts)
    padded_hashes = np.zeros(size + padding, np.uint64)
    padded_hashes[concat_ranges(starts, n_words)] = word_hashes
    shingles = padded_hashes[:size]
    for offset in range(1, width):
        shingles = mix64(shingles) + padded_hashes[offset : offset + size]
    shingles = shingles.view(np.int64)
    ends = starts + np.maximum(n_words - padding, n_words > 0)
    return [
        sorted_distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches sets of `width`-word shingles whose Jaccard similarity is at least `threshold`."""

    width: int
    threshold: Fraction
    subset_size: int

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        return build_shingle_sets(texts, self.width)

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size shares with any matching set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def least_prefix_overlap(self, size: int) -> int:
        """Return the minimum overlap between the prefixes of a set of this size and any matching set."""
        return (
            self.subset_size
            + max(self.least_overlap(size) - self.subset_size, 0) // _MARGIN
        )

    def prefix(self, ranked_shingles: np.ndarray) -> np.ndarray:
        """Return the leading shingles of a set ordered by the global ranking.

        A matching set lacks at most `size - least_overlap` of the shingles, so the k-th shared shingle is within
        the first `size - least_overlap + k` positions. Very small sets are padded with shared placeholder values.
        """
        min_overlap = self.least_overlap(len(ranked_shingles))
        length = (
            len(ranked_shingles)
            - min_overlap
            + self.subset_size
            + len(ranked_shingles) // _MARGIN
        )
        return np.append(
            ranked_shingles[:length], np.arange(self.subset_size - min_overlap)
        )

    def links(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )


def build_set_profiles(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return the 128-bit `digest`, size, `prefix` and required prefix overlap of each row's shingle set."""
    counts = texts.select("text").mapInArrow(
        partial(_count_frequent_shingles, similarity=similarity),
        "shingle bigint, n bigint",
    )
    top_shingles = (
        counts.groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle")
    )
    top_shingles = top_shingles.limit(_MAX_RANKED_SHINGLES).toArrow().sort_by("shingle")
    ranking = texts.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in top_shingles.columns]
    )
    return texts.mapInArrow(
        partial(_build_profile_batches, similarity=similarity, ranking=ranking),
        f"row_key {ROW_KEY_TYPE}, digest binary, n_shingles bigint, needed bigint, prefix array<bigint>",
    )


def _count_frequent_shingles(
    batches: Iterable[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, _COUNTED_BYTES):
        hashes = np.concatenate(
            [
                np.concatenate(similarity.sets(chunk["text"]))
                for chunk in rebatch_by_text_bytes([batch])
            ]
        )
        hashes.sort()
        lag = _NOTABLE_TEXTS - 1
        shingles, counts = np.unique(
            hashes[lag:][hashes[lag:] == hashes[:-lag]], return_counts=True
        )
        yield pa.record_batch({"shingle": shingles, "n": counts + lag})


def _build_profile_batches(
    batches: Iterable[pa.RecordBatch], similarity: JaccardSimilarity, ranking: Broadcast
) -> Iterator[pa.RecordBatch]:
    top_shingles, counts = ranking.value
    counts = np.append(counts, 0)
    for batch in rebatch_by_text_bytes(batches):
        shingle_sets = similarity.sets(batch["text"])
        rarest_first = (
            shingles[
                np.argsort(counts[find_sorted(top_shingles, shingles)], kind="stable")
            ]
            for shingles in shingle_sets
        )
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "needed": [
                    similarity.least_prefix_overlap(len(shingles))
                    for shingles in shingle_sets
                ],
                "prefix": pa.array(
                    map(similarity.prefix, rarest_first), pa.list_(pa.int64())
                ),
            }
        )
