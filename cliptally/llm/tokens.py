"""Count tokens and split documents into pieces of token ids, using a pretrained vocabulary.

A vocabulary is a `tokenizers` `.json` file or a SentencePiece `.model` file, on any file system that Spark can
read. Texts are split at *safe boundaries*, which no token spans: before a single space between two words, and
before a full stop or comma that follows a letter. Encoding the segments gives the same ids as encoding the whole
text, and repeated segments are encoded only once. Each vocabulary is first checked against a short probe text,
and any boundary type that proves unsafe for it is disabled.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    rebatch_by_text_bytes,
    flatten_bytes,
    is_group_start,
    chunk_by_weight,
    concat_ranges,
    bounds_to_row_indices,
    chunk_texts,
)
from cliptally.llm.rows import sanitize_utf8
from cliptally.storage import Location

# Each distinct word is encoded once per this many bytes of text.
_WORD_CACHE_BYTES = 1 << 25
_BYTES_PER_CALL = 1 << 12
_WORDS_PER_BATCH = 1 << 17

# A single-token separator, and the words that can go between two separators with safe boundaries on both sides.
_MARKER = "~"
_PLAIN_WORD_PATTERN = r"[\pL\pN\pP]([^~]*[\pL\pN\pP])?"

_PROBE_TEXT = "One of the best, in a way: it's 12 345 (or so).\n\nIt is to be  seen, e.g. at example.com."

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Lead byte of the three-byte marker that SentencePiece treats as a space.
_SPACE_MARKER_LEAD_BYTE = 0xE2
_IS_WORD_START = np.array(
    [byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return f"{directory.rstrip('/')}/{name}"


def count_tokens(
    docs: DataFrame, vocabulary_path: str, batch_bytes: int = _BYTES_PER_CALL
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text, excluding BOS, EOS and padding tokens.

    Texts are split at safe boundaries and encoded in batches of about `batch_bytes`, regardless of row sizes.
    Only the counts are returned to the JVM. A span with no safe boundary is encoded whole, so counts are always
    exact. Null or empty texts have 0 tokens; duplicate rows are counted independently.
    """
    vocabulary_broadcast = _broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    @F.arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder.load(*vocabulary_broadcast.value)
        for texts in batches:
            counts = [
                _count_batch_tokens(encoder, texts[row_slice], batch_bytes)
                for row_slice in chunk_texts(texts, _WORD_CACHE_BYTES)
            ]
            yield pa.array(np.concatenate(counts))

    return docs.withColumn("n_tokens", token_count(sanitize_utf8("text")))


def tokenize_into_pieces(
    docs: DataFrame, vocabulary_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Encode each document, append `end_id`, and split it into pieces of `max_length` ids; the last may be shorter.

    Returns one row per piece with `doc_id`, `piece` (zero-based), `start` (token offset), `length` and `token_ids`
    (little-endian unsigned 32-bit integers). A null or empty text produces only `end_id`. Duplicate rows each
    produce their own pieces, and a null `doc_id` stays null.
    """
    build_pieces = partial(
        _build_piece_batches,
        stored=_broadcast_vocabulary(docs.sparkSession, vocabulary_path),
        max_length=max_length,
        end_id=end_id,
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_utf8("text").alias("text"),
    )
    return texts.mapInArrow(
        build_pieces,
        "doc_id bigint, piece int, start bigint, length bigint, token_ids binary",
    )


@dataclass(frozen=True)
class _Encoder:
    ids: Callable[[list[str]], list[list[int]]]
    # Prefix for a word that follows a space. SentencePiece adds the space itself.
    word_prefix: str
    splits_at_spaces: bool = True
    splits_at_stops: bool = True

    @classmethod
    def load(cls, suffix: str, content: bytes) -> "_Encoder":
        encoder = (
            cls(_load_sentencepiece_encoder(content), "")
            if suffix == ".model"
            else cls(_load_huggingface_encoder(content), " ")
        )
        spaces_only = replace(encoder, splits_at_stops=False)
        return next(
            filter(
                cls._splits_safely,
                (encoder, spaces_only, replace(spaces_only, splits_at_spaces=False)),
            )
        )

    def _splits_safely(self) -> bool:
        expected_ids, *segment_ids = self.ids(
            [_PROBE_TEXT, *self.split(pa.array([_PROBE_TEXT]))[0].to_pylist()]
        )
        return expected_ids == list(chain.from_iterable(segment_ids))

    def ids_one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word separately and return the concatenated ids and the token count per word."""
        encoded = self.ids(words)
        return np.fromiter(chain.from_iterable(encoded), "<u4"), np.fromiter(
            map(len, encoded), np.int64
        )

    def ids_as_one_text(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like `ids_one_by_one`, but encode plain words as a single marker-separated text.

        This avoids the encoder's per-text overhead, which costs as much as encoding a word.
        """
        marker = self.word_prefix + _MARKER
        separator = f" {_MARKER} ".removesuffix(self.word_prefix)
        marker_ids, ids = self.ids(
            [marker, self.word_prefix + separator.join(["", *words, ""]).strip(" ")]
        )
        ids = np.array(ids, "<u4")
        marker_positions = (
            np.flatnonzero(ids == marker_ids[0]) if len(marker_ids) == 1 else []
        )
        if len(marker_positions) != len(words) + 1:
            return self.ids_one_by_one(words)
        return np.delete(ids, marker_positions), np.diff(marker_positions) - 1

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at safe boundaries and return the segments (mostly single words) and their count per text."""
        data, bounds = flatten_bytes(texts)
        is_safe = np.zeros(len(data) + 1, bool)
        if self.splits_at_spaces:
            positions = np.flatnonzero((data[1:-1] == 0x20) & (data[:-2] > 0x20)) + 1
            is_safe[positions] = _IS_WORD_START[data[positions + 1]] & (
                data[positions - 3] != _SPACE_MARKER_LEAD_BYTE
            )
            is_safe[bounds - 1] = False
        if self.splits_at_stops:
            positions = (
                np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
            )
            is_safe[positions] = _IS_LETTER[data[positions - 1]]
        is_safe[bounds] = False
        split_points = np.flatnonzero(is_safe)

        n_segments = np.diff(np.searchsorted(split_points, bounds)) + 1
        segments = to_binary_array(
            data, np.sort(np.concatenate([bounds, split_points]), kind="stable")
        )
        if not self.word_prefix:
            segments = pc.if_else(
                is_group_start(bounds_to_row_indices(lengths_to_bounds(n_segments))),
                segments,
                pc.binary_replace_slice(segments, 0, 1, b""),
            )
        return segments.view(pa.string()), n_segments


def _load_sentencepiece_encoder(
    content: bytes,
) -> Callable[[list[str]], list[list[int]]]:
    return partial(
        sentencepiece.SentencePieceProcessor(model_proto=content).encode, num_threads=1
    )


def _load_huggingface_encoder(content: bytes) -> Callable[[list[str]], list[list[int]]]:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _broadcast_vocabulary(spark: SparkSession, vocabulary_path: str) -> Broadcast:
    """Broadcast a vocabulary to the executors. Its size does not depend on the data."""
    suffix = os.path.splitext(vocabulary_path)[1]
    if suffix not in (".json", ".model"):
        raise ValueError(
            f"A vocabulary is a .json or .model file, not {vocabulary_path}"
        )
    # Use file:// for local files, since Spark's default file system may not be the local one.
    uri = (
        f"file://{os.path.abspath(vocabulary_path)}"
        if os.path.isfile(vocabulary_path)
        else vocabulary_path
    )
    return spark.sparkContext.broadcast((suffix, Location(spark, uri).read_bytes()))


def _count_batch_tokens(
    encoder: _Encoder, texts: pa.Array, batch_bytes: int
) -> np.ndarray:
    words, codes, n_words = _dictionary_encode_words(encoder, texts)
    *_, lengths = _encode_all(encoder, words, batch_bytes)
    return np.add.reduceat(lengths[codes], lengths_to_bounds(n_words)[:-1])


def _dictionary_encode_words(
    encoder: _Encoder, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct segments, each segment's dictionary index, and the segment count per text."""
    segments, n_segments = zip(
        *(encoder.split(texts[row_slice]) for row_slice in chunk_texts(texts))
    )
    chunks = pa.chunked_array(segments).dictionary_encode().chunks
    dictionary = chunks[-1].dictionary
    codes = np.concatenate([chunk.indices for chunk in chunks])
    # Arrow would otherwise retain this memory for the lifetime of the worker.
    del segments, chunks
    pa.default_memory_pool().release_unused()
    return dictionary, codes, np.concatenate(n_segments)


def _build_piece_batches(
    batches: Iterable[pa.RecordBatch], stored: Broadcast, max_length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder.load(*stored.value)
    for batch in rebatch_by_text_bytes(batches, _WORD_CACHE_BYTES):
        for row_slice, ids, bounds in _encode_by_word(encoder, batch["text"]):
            ids = np.insert(ids, bounds[1:], end_id)
            doc_lengths = np.diff(bounds) + 1
            n_pieces = -(-doc_lengths // max_length)
            doc_indices = bounds_to_row_indices(lengths_to_bounds(n_pieces))
            piece_indices = concat_ranges(np.zeros_like(doc_lengths), n_pieces)
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_length,
                    "length": piece_lengths,
                    "token_ids": to_binary_array(ids, lengths_to_bounds(piece_lengths)),
                }
            )


def _encode_by_word(
    encoder: _Encoder, texts: pa.Array
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, token ids and per-row bounds of each chunk of texts, encoding each distinct word once."""
    words, codes, n_words = _dictionary_encode_words(encoder, texts)
    cached_ids, cached_starts, cached_lengths = _encode_all(
        encoder, words, _BYTES_PER_CALL
    )
    word_bounds = lengths_to_bounds(n_words)
    for row_slice in chunk_by_weight(n_words, _WORDS_PER_BATCH):
        chunk_codes = codes[word_bounds[row_slice.start] : word_bounds[row_slice.stop]]
        lengths = cached_lengths[chunk_codes]
        yield row_slice, cached_ids[
            concat_ranges(cached_starts[chunk_codes], lengths)
        ], lengths_to_bounds(lengths)[lengths_to_bounds(n_words[row_slice])]


def _encode_all(
    encoder: _Encoder, words: pa.Array, batch_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode all words and return the concatenated ids with each word's start offset and token count."""
    is_plain = pc.match_substring_regex(
        words, f"^{encoder.word_prefix}{_PLAIN_WORD_PATTERN}$"
    ).to_numpy(zero_copy_only=False)
    is_plain = is_plain & encoder.splits_at_spaces
    plain_indices = np.flatnonzero(is_plain)
    other_indices = np.flatnonzero(~is_plain)
    strategies = (encoder.ids_as_one_text, words.take(plain_indices)), (
        encoder.ids_one_by_one,
        words.take(other_indices),
    )
    encoded_batches = (
        encode(subset[batch].to_numpy(zero_copy_only=False).tolist())
        for encode, subset in strategies
        for batch in chunk_texts(subset, batch_bytes)
    )
    ids, lengths = map(np.concatenate, zip(*encoded_batches))
    inverse_order = np.argsort(np.append(plain_indices, other_indices), kind="stable")
    return ids, lengths_to_bounds(lengths)[inverse_order], lengths[inverse_order]
