"""NumPy and Arrow helpers for code that runs on executors.

A string or list column is stored as a flat array plus row offsets (`bounds`): row i is `flat[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in chunks of about this size to limit task memory and improve CPU cache locality.
CHUNK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's slice of `flat`."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_bounds(lengths: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length pair."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def is_group_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def group_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(is_group_start(values)), len(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[is_group_start(sorted_values)]


def find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def chunk_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is below `target_weight`."""
    for start, stop in pairwise(
        group_bounds(lengths_to_bounds(weights)[:-1] // target_weight).tolist()
    ):
        yield slice(start, stop)


def chunk_texts(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about `target_bytes` bytes each, without splitting any text."""
    return chunk_by_weight(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), target_bytes
    )


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` bytes in its `text` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_texts(batch["text"], target_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so that no key spans two batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = int(group_bounds(batch[key].to_numpy())[-2])
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 64-bit integer starting at each byte offset, zero-padding the end of the input."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=1)


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on `separators` and return a 64-bit hash per word, along with the row offsets."""
    data, bounds = flatten_bytes(texts)
    is_word_byte = np.frombuffer(
        data.tobytes().translate(bytes(byte not in separators for byte in range(256))),
        bool,
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

    n_chunks = (ends - starts + 7) >> 3
    chunk_bounds = lengths_to_bounds(n_chunks)
    byte_offsets = np.repeat(starts - 8 * chunk_bounds[:-1], n_chunks) + np.arange(
        0, 8 * chunk_bounds[-1], 8
    )
    bytes_left = np.repeat(ends, n_chunks) - byte_offsets
    chunks = (
        sliding_uint64(data)[byte_offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    hashes = np.add.reduceat(
        mix64(chunks + bytes_left.view(np.uint64) * _ODD_MULTIPLIER), chunk_bounds[:-1]
    )
    return hashes, np.searchsorted(starts, bounds)
