"""I-Match fingerprints with randomised lexicons.

Following Chowdhury et al. (2002) and Kolcz et al. (2004), a document is reduced to its distinct terms with
mid-range inverse document frequency (IDF), which drops both stop words and typos. The sorted terms are hashed
once for each of several random subsets of that lexicon. A small edit leaves some of these signatures unchanged.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import ceil, exp, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.functions import ColumnOrName, as_column
from cliptally.llm.arrays import (
    lengths_to_bounds,
    rebatch_by_text_bytes,
    find_sorted,
    bounds_to_row_indices,
    mix64,
    sorted_distinct,
    chunk_texts,
    hash_words,
)
from cliptally.llm.rows import sanitize_utf8
from cliptally.storage import Steps

# Selects terms with a document frequency between 1 in 5,000 and 1 in 5.
IDF_RANGE = (log(5), log(5000))

# Fraction of the lexicon sampled for each subset. The first is standard I-Match, which is sensitive to every
# selected term. Sparser subsets tolerate larger edits, so the number of matching signatures measures similarity.
SUBSET_FRACTIONS = tuple(2 ** (-step / 6) for step in range(64))

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_COUNT_BATCH_BYTES = 1 << 24
_EMPTY_SIGNATURE = "0" * 8


class Fingerprinter:
    """Computes text fingerprints using a lexicon built from a corpus.

    Texts are lowercased and split on ASCII punctuation and whitespace, and terms are counted over all of `docs`.
    Every row counts as a document, including nulls and duplicates. Terms found in only one document are excluded.

    For `idf_band=(low, high)`, every lexicon term occurs in at least e^-high of the documents, so the lexicon size
    is at most e^high times the mean number of distinct terms per document, regardless of corpus size. The lexicon
    is broadcast at eight bytes per term, and a `ValueError` is raised if it has more than `max_terms` terms.
    """

    def __init__(
        self,
        docs: DataFrame,
        idf_band: tuple[float, float] = IDF_RANGE,
        shares: Sequence[float] = SUBSET_FRACTIONS,
        min_terms: int = 8,
        max_terms: int = 16_000_000,
    ) -> None:
        with Steps(docs.sparkSession) as steps:
            selected_terms = steps.keep(
                _select_terms_by_idf(docs, *idf_band).select("term")
            )
            if selected_terms.count() > max_terms:
                raise ValueError(
                    f"The band holds more than {max_terms} terms; lower its upper end."
                )
            terms = selected_terms.toArrow()["term"].to_numpy()
        self._lexicon = docs.sparkSession.sparkContext.broadcast(
            np.sort(terms.view(np.uint64))
        )
        self._shares = tuple(shares)
        self._min_terms = min_terms

    def fingerprint(self, text: ColumnOrName = "text") -> Column:
        """Return a fingerprint with eight hex digits per subset, all zeros if the text has no terms in that subset.

        Texts with fewer than `min_terms` lexicon terms fall back to all their terms, to avoid false matches between
        short texts. Nulls are treated as empty. Identical texts have identical fingerprints.
        """
        lexicon = self._lexicon
        shares = self._shares
        min_terms = self._min_terms

        @F.arrow_udf("string")
        def fingerprint(texts: pa.Array) -> pa.Array:
            term_chunks = (
                _select_fingerprint_terms(texts[rows], lexicon.value, min_terms)
                for rows in chunk_texts(texts)
            )
            return pa.array(
                [
                    row.tobytes().hex()
                    for chunk in term_chunks
                    for row in _compute_signatures(*chunk, shares)
                ],
                pa.string(),
            )

        return fingerprint(sanitize_utf8(text))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching signatures, ignoring pairs where both are empty, or 1 if all are empty."""
    left, right = (
        F.regexp_extract_all(as_column(side), F.lit(f".{{{len(_EMPTY_SIGNATURE)}}}"), 0)
        for side in (left, right)
    )
    matches = F.zip_with(
        left,
        right,
        lambda a, b: F.when(
            (a != _EMPTY_SIGNATURE) | (b != _EMPTY_SIGNATURE), (a == b).cast("int")
        ),
    )
    return F.aggregate(
        F.array_compact(matches),
        F.struct(F.lit(0).alias("equal"), F.lit(0).alias("compared")),
        lambda acc, is_match: F.struct(
            (acc.equal + is_match).alias("equal"), (acc.compared + 1).alias("compared")
        ),
        lambda acc: F.when(acc.compared == 0, 1.0).otherwise(acc.equal / acc.compared),
    )


def _select_terms_by_idf(docs: DataFrame, min_idf: float, max_idf: float) -> DataFrame:
    n_docs = docs.count()
    min_docs = max(ceil(round(n_docs * exp(-max_idf), 6)), 2)
    max_docs = floor(round(n_docs * exp(-min_idf), 6))
    counts = docs.select(sanitize_utf8("text").alias("text")).mapInArrow(
        _count_document_frequencies, "term bigint, n_docs bigint"
    )
    return (
        counts.groupBy("term")
        .agg(F.sum("n_docs").alias("n_docs"))
        .filter(F.col("n_docs").between(min_docs, max_docs))
    )


def _extract_distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct term hashes in ascending order, along with the row offsets."""
    word_hashes, bounds = hash_words(pc.utf8_lower(texts), _SEPARATORS)
    terms_by_doc = [
        sorted_distinct(doc_hashes)
        for doc_hashes in np.split(word_hashes, bounds[1:-1])
    ]
    return np.concatenate(terms_by_doc), lengths_to_bounds(
        [len(doc_terms) for doc_terms in terms_by_doc]
    )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, _COUNT_BATCH_BYTES):
        batch_terms = np.concatenate(
            [
                _extract_distinct_terms(chunk["text"])[0]
                for chunk in rebatch_by_text_bytes([batch])
            ]
        )
        terms, counts = np.unique(batch_terms, return_counts=True)
        yield pa.record_batch({"term": terms.view(np.int64), "n_docs": counts})


def _select_fingerprint_terms(
    texts: pa.Array, lexicon: np.ndarray, min_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    terms, bounds = _extract_distinct_terms(texts)
    in_lexicon = find_sorted(lexicon, terms) >= 0
    has_too_few_terms = np.diff(lengths_to_bounds(in_lexicon)[bounds]) < min_terms
    is_selected = in_lexicon | has_too_few_terms[bounds_to_row_indices(bounds)]
    return terms[is_selected], lengths_to_bounds(is_selected)[bounds]


def _compute_signatures(
    terms: np.ndarray, bounds: np.ndarray, shares: Sequence[float]
) -> np.ndarray:
    """Compute a 32-bit signature per text and subset. A salted hash of each term determines subset membership."""
    signatures = np.empty((len(bounds) - 1, len(shares)), ">u4")
    salts = mix64(np.arange(1, len(shares) + 1, dtype=np.uint64))
    for subset, (fraction, salt) in enumerate(zip(shares, salts)):
        salted_hashes = mix64(terms + salt)
        member_indices = np.flatnonzero(salted_hashes <= ceil(fraction * 2**64) - 1)
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(salted_hashes[member_indices])]
        )
        signatures[:, subset] = (
            mix64(np.diff(prefix_sums[np.searchsorted(member_indices, bounds)])) >> 32
        )
    return signatures
