"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Only the first `window` bytes of each suffix are compared, and suffixes that are equal to that depth are
exactly the repeated windows. They are sorted most significant digit first, and singleton groups are
dropped from the sort immediately.

1. The leading digit is the window's *anchor* (minimizer), its fixed-length substring with the smallest hash.
   Equal windows have the same anchor at the same offset. Consecutive windows often share an anchor and are
   grouped into one *run*: this pass shuffles one small row per run and no text.
2. Runs that share a bucket are joined to their bytes. While a bucket is too large for a task, Spark splits it
   on the next digit, the bytes around the anchor.
3. Tasks finish sorting the buckets, eight bytes per pass from the first byte of the window to its last.

Hashes are only used to partition suffixes. Equality is checked on the bytes, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    lengths_to_bounds,
    rebatch_by_text_bytes,
    sliding_uint64,
    flatten_bytes,
    group_bounds,
    is_group_start,
    chunk_by_weight,
    concat_ranges,
    bounds_to_row_indices,
    mix64,
    rebatch_by_key,
)
from cliptally.llm.rows import (
    ROW_KEY_TYPE,
    WORD_PATTERN,
    select_keyed_texts,
    row_key,
    unwrap_row,
    wrap_row,
)
from cliptally.operators.joins import lookup_join
from cliptally.operators.reshape import union_all
from cliptally.operators.skew import repartition_for_explode
from cliptally.storage import Steps, setting

# A run is `n_windows` consecutive windows from byte `start`. `lead` is the anchor's byte offset in the first window.
_RUN_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, start int, n_windows int, lead int, bucket bigint"
)
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])

_WINDOWS_PER_BLOCK = 1 << 15
_WINDOWS_PER_SORT = 1 << 16
_BANDS_PER_SPLIT = 4
_RUNS_PER_FILE = 1 << 19
# A batch sent to Python is copied several times in off-heap memory, where Spark cannot spill it.
_BATCH_BYTES = 4 * CHUNK_BYTES


def find_repeated_spans(
    docs: DataFrame, window: int = 400, min_words: int = 0, max_bucket_runs: int = 1024
) -> DataFrame:
    """Find the spans covered by `window`-byte substrings that occur more than once in the corpus.

    Adds `removed_spans`, the maximal repeated UTF-8 byte ranges as `start` and `end`, and `kept_bytes`, the
    remaining bytes. All occurrences are removed, including within one document, and no match crosses documents.
    Spans with fewer than `min_words` words are kept. `max_bucket_runs` limits how much a task sorts at
    once and has no effect on the result.

    Null text is treated as empty, and text shorter than the window is kept in full. Duplicate rows count as
    repeats of each other. Ids do not affect matching and may be null.
    """
    rows = _add_removal_results(docs, window, min_words, max_bucket_runs)
    kept_bytes = F.coalesce(
        "cut.bytes", F.coalesce("row.text", F.lit("")).cast("binary")
    )
    results = {"removed_spans": F.col("cut.spans"), "kept_bytes": kept_bytes}
    return unwrap_row(rows.withColumns(results), *results)


def remove_repeated_spans(
    docs: DataFrame, window: int = 400, min_words: int = 0, max_bucket_runs: int = 1024
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text`, and recompute `n_chars` if present.

    A character is removed if any of its bytes is. Documents left with only whitespace are dropped; those
    without repeats, including null and empty ones, are unchanged.
    """
    rows = _add_removal_results(docs, window, min_words, max_bucket_runs)
    results = {"text": F.coalesce("cut.text", "row.text")}
    if "n_chars" in docs.columns:
        results["n_chars"] = F.coalesce(
            F.length("cut.text").cast(docs.schema["n_chars"].dataType), "row.n_chars"
        )
    rows = rows.filter(
        F.col("cut.text").isNull() | F.col("cut.text").rlike(WORD_PATTERN)
    )
    return unwrap_row(rows.withColumns(results), *results)


def _add_removal_results(
    docs: DataFrame, window: int, min_words: int, max_bucket_runs: int
) -> DataFrame:
    """Wrap the rows and add the removal results as the `cut` struct. Only texts with repeats are sent to Python."""
    spark = docs.sparkSession
    with Steps(spark) as steps, setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    ):
        repeated_ranges = steps.result(
            _find_repeated_ranges(
                select_keyed_texts(docs), window, max_bucket_runs, steps
            )
        )

    @F.arrow_udf("spans array<struct<start: int, end: int>>, bytes binary, text string")
    def remove_spans_udf(texts: pa.Array, found: pa.Array) -> pa.Array:
        return _remove_spans(texts, found, min_words)

    rows = lookup_join(wrap_row(docs, row_key=row_key()), repeated_ranges, ["row_key"])
    text = F.when(F.col("found").isNotNull(), F.col("row.text").cast("binary"))
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return rows.withColumn("cut", remove_spans_udf.asNondeterministic()(text, "found"))


def _find_repeated_ranges(
    texts: DataFrame, window: int, max_bucket_runs: int, steps: Steps
) -> DataFrame:
    """Return `found` per text with repeats: possibly overlapping byte ranges covering exactly its repeated windows."""
    if window < 1:
        raise ValueError("The window must hold at least one byte.")
    anchored = steps.keep(
        texts.mapInArrow(partial(_anchor_runs, window=window), _RUN_SCHEMA)
    )
    n_anchored = anchored.count()
    periodic = anchored.filter(F.col("bucket").isNull())
    candidates = _drop_singleton_buckets(anchored.filter(F.col("bucket").isNotNull()))
    candidates = candidates.groupBy("row_key").agg(
        F.collect_set(F.struct(*candidates.columns[1:])).alias("runs")
    )
    with_text = lookup_join(texts, candidates, ["row_key"], "inner")
    with_bytes = with_text.mapInArrow(
        partial(_fetch_run_bytes, window=window),
        f"{_RUN_SCHEMA}, n_runs bigint, bytes binary",
    )
    runs = steps.keep(_coalesce_for_runs(with_bytes, n_anchored))

    range_columns = [
        "row_key",
        "start",
        (F.col("start") + F.col("n_windows") + window - 1).alias("end"),
    ]
    sortable = []
    repeated_ranges = [periodic.select(range_columns)]
    band_width = _count_anchor_positions(window)
    while True:
        sortable.append(runs.filter(F.col("n_runs") <= max_bucket_runs))
        skewed_runs = runs.filter(F.col("n_runs") > max_bucket_runs)
        n_skewed = skewed_runs.count()
        if not n_skewed:
            break
        # Identical runs are repeated in full. Keep one in the sort to detect partial matches with other runs.
        grouped = (
            skewed_runs.groupBy("bytes", "n_windows", "lead", "bucket")
            .agg(
                F.min(F.struct("row_key", "start")).alias("first"),
                F.count("*").alias("copies"),
            )
            .select("*", "first.*")
        )
        distinct_runs = steps.keep(_coalesce_for_runs(grouped, n_skewed))
        # This text is small on disk but large in memory, so force a sort-merge join to prevent a broadcast.
        duplicate_bytes = (
            distinct_runs.filter(F.col("copies") > 1).select("bytes").hint("merge")
        )
        duplicate_ranges = lookup_join(
            skewed_runs, duplicate_bytes, ["bytes"], "left_semi"
        ).select(range_columns)
        repeated_ranges.append(
            steps.keep(_coalesce_for_runs(duplicate_ranges, n_skewed))
        )
        if band_width == 1:
            break
        band_width = -(-band_width // _BANDS_PER_SPLIT)
        split_runs = _drop_singleton_buckets(
            _split_on_next_digit(distinct_runs, window, band_width)
        )
        runs = steps.keep(_coalesce_for_runs(split_runs, n_skewed * _BANDS_PER_SPLIT))

    buckets = repartition_for_explode(
        union_all(sortable).drop("n_runs"), "bucket"
    ).sortWithinPartitions("bucket")
    matched_ranges = buckets.mapInArrow(
        partial(_find_repeats_in_batches, window=window),
        f"row_key {ROW_KEY_TYPE}, start int, end int",
    )
    by_text = union_all([matched_ranges, *repeated_ranges]).groupBy("row_key")
    return _coalesce_for_runs(
        by_text.agg(F.collect_set(F.struct("start", "end")).alias("found")), n_anchored
    )


def _coalesce_for_runs(df: DataFrame, n_runs: int) -> DataFrame:
    """Coalesce to the number of output files needed for `n_runs` runs, rounded up to a multiple of the core count.

    One file per shuffle partition produces thousands of small files when buckets are skewed. Each costs an
    executor write buffers and, on a mounted file system, the subprocesses Hadoop spawns to set permissions.
    A task still joins or aggregates one shuffle partition at a time.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(cores * (1 + n_runs // (cores * _RUNS_PER_FILE)))


def _count_anchor_positions(window: int) -> int:
    """Return the number of possible anchor offsets in a window. More offsets give longer runs but shorter anchors."""
    return max(1, window * 5 // 8)


def _drop_singleton_buckets(runs: DataFrame) -> DataFrame:
    """Drop single-run buckets and add the bucket size as `n_runs`. Windows within one run are always distinct."""
    bucket_sizes = (
        runs.groupBy("bucket")
        .agg(F.count("*").alias("n_runs"))
        .filter(F.col("n_runs") > 1)
    )
    return lookup_join(runs, bucket_sizes, ["bucket"], "inner")


def _split_on_next_digit(runs: DataFrame, window: int, band_width: int) -> DataFrame:
    """Split runs into bands of `band_width` anchor offsets, and rebucket by the bytes all windows in a band cover."""
    lead = F.col("lead")
    min_lead = F.col("lead") - F.col("n_windows") + 1
    band_floor = F.col("band_floor")
    new_lead = F.least(lead, band_floor + band_width - 1)
    n_windows = new_lead - F.greatest(min_lead, band_floor) + 1
    bands = F.sequence(min_lead - min_lead % band_width, lead, F.lit(band_width))
    return runs.withColumn("band_floor", F.explode(bands)).select(
        "row_key",
        (F.col("start") + lead - new_lead).alias("start"),
        n_windows.alias("n_windows"),
        new_lead.alias("lead"),
        F.xxhash64(
            "bucket",
            band_floor,
            F.substring("bytes", lead - band_floor + 1, window - band_width + 1),
        ).alias("bucket"),
        F.substring("bytes", lead - new_lead + 1, n_windows + window - 1).alias(
            "bytes"
        ),
    )


def _anchor_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Group all windows into runs. Concatenated texts are read in blocks, so memory use is independent of length."""
    for batch in batches:
        data, bounds = flatten_bytes(batch["text"])
        block_runs = []
        for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BLOCK):
            block_runs.append(
                _extract_block_runs(
                    data[offset : offset + _WINDOWS_PER_BLOCK + window - 1],
                    bounds - offset,
                    window,
                )
            )
        if block_runs:
            runs = pa.concat_batches(block_runs)
            yield runs.set_column(0, "row_key", batch["row_key"].take(runs["row"]))


def _extract_block_runs(
    data: np.ndarray, bounds: np.ndarray, window: int
) -> pa.RecordBatch:
    """Extract the runs in a block, excluding windows that cross a text boundary.

    Text with a short period produces one identical run per period. Only the first of those is sorted;
    one extra row with a null bucket covers all of them and marks their windows as known repeats.
    """
    anchors, hashes = _find_anchors(data, window)
    is_run_start = is_group_start(anchors)
    breaks = np.concatenate([bounds, bounds - window + 1])
    is_run_start[breaks[(breaks >= 0) & (breaks < len(anchors))]] = True
    starts = np.flatnonzero(is_run_start)
    ends = np.append(starts[1:], len(anchors))
    rows = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts + window <= bounds[rows + 1]

    maybe_periodic = in_bounds & ~(
        is_group_start(rows)
        | is_group_start(ends - starts)
        | is_group_start(hashes[anchors[starts]])
    )
    repeats_previous = np.zeros(len(starts), bool)
    for period in np.unique((ends - starts)[maybe_periodic]):
        candidates = np.flatnonzero(maybe_periodic & (ends - starts == period))
        mismatches = lengths_to_bounds(data[:-period] != data[period:])
        repeats_previous[candidates] = (
            mismatches[starts[candidates] - period]
            == mismatches[starts[candidates] + window - 1]
        )
    first_periodic, last_periodic = (
        np.flatnonzero(np.diff(repeats_previous, append=False)).reshape(-1, 2).T
    )

    runs_to_sort = np.flatnonzero(in_bounds & ~repeats_previous)
    first = np.append(runs_to_sort, first_periodic)
    last = np.append(runs_to_sort, last_periodic)
    return pa.record_batch(
        {
            "row": rows[first],
            "start": (starts - bounds[rows])[first].astype(np.int32),
            "n_windows": (ends[last] - starts[first]).astype(np.int32),
            "lead": (anchors[starts] - starts)[first].astype(np.int32),
            "bucket": pa.array(
                hashes[anchors[starts[first]]].view(np.int64), mask=first != last
            ),
        }
    )


def _find_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor position (leftmost on ties) and the hash of every candidate anchor."""
    n_positions = _count_anchor_positions(window)
    anchor_length = window - n_positions + 1
    width = 8 if anchor_length >= 8 else 1
    hashes = (sliding_uint64(data)[:-7] if width == 8 else data).astype(np.uint64)
    for step in _doubling_steps(width, anchor_length):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    hashes = mix64(hashes)

    position_bits = (_WINDOWS_PER_BLOCK + window).bit_length()
    minimizers = (hashes << position_bits) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, n_positions):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    return minimizers.view(np.int64) & ((1 << position_bits) - 1), hashes


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _fetch_run_bytes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Explode `runs` into one row per run, with the bytes that its windows cover."""
    for batch in rebatch_by_text_bytes(batches):
        data, bounds = flatten_bytes(batch["text"])
        rows = bounds_to_row_indices(
            lengths_to_bounds(pc.list_value_length(batch["runs"]).to_numpy())
        )
        runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
        starts = bounds[rows] + runs["start"].to_numpy()
        lengths = runs["n_windows"].to_numpy() + window - 1
        for chunk in chunk_by_weight(lengths, 4 * CHUNK_BYTES):
            run_bytes = to_binary_array(
                data[concat_ranges(starts[chunk], lengths[chunk])],
                lengths_to_bounds(lengths[chunk]),
            )
            yield runs[chunk].add_column(
                0, "row_key", batch["row_key"].take(rows[chunk])
            ).append_column("bytes", run_bytes)


def _find_repeats_in_batches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        bounds = group_bounds(batch["bucket"].to_numpy())
        sizes = np.add.reduceat(batch["n_windows"].to_numpy(), bounds[:-1])
        for chunk in chunk_by_weight(sizes, _WINDOWS_PER_SORT):
            yield _find_repeats_in_buckets(
                batch[bounds[chunk.start] : bounds[chunk.stop]], window
            )


def _find_repeats_in_buckets(runs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the byte ranges covered by repeated windows in a batch of complete buckets."""
    data, bounds = flatten_bytes(runs["bytes"])
    n_windows = runs["n_windows"].to_numpy()
    content_ids = runs["bytes"].dictionary_encode().indices.to_numpy()
    _, distinct_runs, counts = np.unique(
        content_ids, return_index=True, return_counts=True
    )

    suffixes = concat_ranges(bounds[distinct_runs], n_windows[distinct_runs])
    anchors = bounds[:-1] + runs["lead"].to_numpy()
    buckets = np.cumsum(is_group_start(runs["bucket"].to_numpy()))
    bucket_and_lead = (
        np.repeat((buckets * window + anchors)[distinct_runs], n_windows[distinct_runs])
        - suffixes
    )

    is_repeated = np.zeros(len(data), bool)
    is_repeated[_find_duplicate_suffixes(data, suffixes, bucket_and_lead, window)] = (
        True
    )
    duplicate_runs = np.flatnonzero(counts[content_ids] > 1)
    is_repeated[concat_ranges(bounds[duplicate_runs], n_windows[duplicate_runs])] = True

    # All windows in a run overlap, so its first and last repeated windows cover the ones in between.
    repeated = np.flatnonzero(is_repeated)
    repeat_bounds = np.searchsorted(repeated, bounds)
    matched_runs = np.flatnonzero(np.diff(repeat_bounds))
    shift = runs["start"].to_numpy()[matched_runs] - bounds[matched_runs]
    starts = repeated[repeat_bounds[matched_runs]] + shift
    ends = repeated[repeat_bounds[matched_runs + 1] - 1] + shift + window
    return pa.record_batch(
        {
            "row_key": runs["row_key"].take(matched_runs),
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _find_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, leading_digit: np.ndarray, depth: int
) -> np.ndarray:
    """Radix-sort suffixes on their first `depth` bytes and return those that have a duplicate."""
    width = min(depth, 8)
    digit_at = sliding_uint64(data, ">").astype(np.uint64) >> 8 * (8 - width)
    order = np.argsort(leading_digit, kind="stable")
    suffixes, group_start_mask = _drop_singleton_groups(
        suffixes[order], is_group_start(leading_digit[order])
    )
    for offset in [*range(0, depth - width, width), depth - width]:
        digits = digit_at[offset:][suffixes]
        is_mismatch = is_group_start(digits) & ~group_start_mask
        if is_mismatch.any():
            bounds = np.append(np.flatnonzero(group_start_mask), len(suffixes))
            groups_to_split = np.searchsorted(bounds, np.flatnonzero(is_mismatch)) - 1
            groups_to_split = groups_to_split[is_group_start(groups_to_split)]
            sizes = bounds[groups_to_split + 1] - bounds[groups_to_split]
            indices = concat_ranges(bounds[groups_to_split], sizes)
            sorted_indices = indices[
                np.lexsort((digits[indices], np.repeat(groups_to_split, sizes)))
            ]
            suffixes[indices] = suffixes[sorted_indices]
            group_start_mask[indices] |= is_group_start(digits[sorted_indices])
            suffixes, group_start_mask = _drop_singleton_groups(
                suffixes, group_start_mask
            )
    return suffixes


def _drop_singleton_groups(
    suffixes: np.ndarray, group_start_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    non_singleton = ~(group_start_mask & np.append(group_start_mask[1:], True))
    return suffixes[non_singleton], group_start_mask[non_singleton]


def _remove_spans(texts: pa.Array, found: pa.Array, min_words: int) -> pa.Array:
    """Return each text's merged spans and its remaining content, as bytes and as text without partial characters."""
    all_spans, kept_bytes, kept_texts = [], [], []
    for text, ranges in zip(texts, found):
        text = text.as_py()
        spans = [] if text is None else _merge_ranges(ranges.values)
        spans = [
            (start, end)
            for start, end in spans
            if len(text[start:end].split(None, min_words)) >= min_words
        ]
        bounds = [0, *(bound for span in spans for bound in span), None]
        parts = (
            [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
            if spans
            else None
        )
        all_spans.append(spans)
        kept_bytes.append(parts and b"".join(parts))
        kept_texts.append(
            parts and "".join(part.decode(errors="ignore") for part in parts)
        )
    columns = (
        pa.array(all_spans, pa.list_(_SPAN_TYPE)),
        pa.array(kept_bytes, pa.binary()),
        pa.array(kept_texts, pa.string()),
    )
    return pa.StructArray.from_arrays(columns, ["spans", "bytes", "text"])


def _merge_ranges(ranges: pa.StructArray) -> list[tuple[int, int]]:
    starts, ends = (np.sort(bounds.to_numpy()) for bounds in ranges.flatten())
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
        )
    )
