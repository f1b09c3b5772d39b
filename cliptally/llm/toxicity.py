"""Toxicity scoring with a weighted lexicon, matched by an Aho-Corasick automaton over normalised text."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.llm.arrays import is_group_start, chunk_texts
from cliptally.llm.folding import TextNormalizer
from cliptally.llm.rows import sanitize_utf8

THRESHOLD = 0.3

# Harmless English phrases that contain an otherwise insulting word.
ALLOWLIST_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "garbage collection",
    "idiot proof",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "trash bag",
    "trash can",
)

# Matches get full weight in texts of up to this many words, then decay with the square root of the word count.
_FULL_WEIGHT_WORDS = 25


@dataclass(frozen=True)
class Lexicon:
    """Words or phrases with positive weights, plus exception phrases in which matches are ignored.

    Entries match whole words, regardless of obfuscation in the entry or the text. An entry ending in * is a stem
    and matches a word prefix. If several entries match at the same position, the longest is used. Weights are
    toxicity log-odds, and `bias` is the log-odds of a text with no matches.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLIST_PHRASES
    bias: float = -4.0


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `score`, from 0 to 1: the logistic function of the bias plus the length-normalised weights of all matches.

    The score uses the full text and no other column. Null or empty texts have no matches and get the lowest score.
    Duplicate rows are scored independently.
    """
    return docs.withColumn("score", _toxicity_score(lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to documents that score below the threshold (see `score_toxicity`). Null and empty texts are kept."""
    return docs.filter(_toxicity_score(lexicon) < threshold)


def log_odds(lexicon: Lexicon) -> Column:
    """Return the lexicon's bias plus the length-normalised weights of its matches in `text`."""
    weights = np.array(list(lexicon.weights.values()), float)
    if not (weights > 0).all():
        raise ValueError("The weights of a lexicon must be positive.")

    @F.arrow_udf("double")
    def sum_match_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(list(lexicon.weights), lexicon.exceptions)
        for texts in batches:
            totals = np.zeros(len(texts))
            for row_slice in chunk_texts(texts):
                row_indices, term_indices, strengths = matcher.matches(
                    texts[row_slice].to_pylist()
                )
                np.add.at(
                    totals[row_slice], row_indices, weights[term_indices] * strengths
                )
            yield pa.array(totals)

    return sum_match_weights(sanitize_utf8("text")) + lexicon.bias


def _toxicity_score(lexicon: Lexicon) -> Column:
    return 1 / (1 + F.exp(-log_odds(lexicon)))


class LexiconMatcher:
    """Matches any number of terms and exception phrases in a single pass over a text."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]) -> None:
        self._folder = TextNormalizer()
        self._n_terms = len(terms)
        patterns = [self._pattern(entry) for entry in (*terms, *exceptions)]
        self._lengths = np.array([len(pattern) for pattern in patterns], np.int64)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, pattern in enumerate(patterns):
            if pattern.strip():
                self._automaton.add_word(pattern, index)
        self._automaton.make_automaton()

    def _pattern(self, entry: str) -> str:
        normalized = self._folder.fold([entry])[0]
        return normalized.rstrip() if entry.endswith("*") else normalized

    def matches(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, term index and length-normalised strength of each match not nested in a longer one."""
        normalized, bounds, n_words = self._folder.fold(texts)
        raw_matches = self._automaton.iter(normalized) if len(self._automaton) else ()
        ends, entry_indices = (
            np.fromiter(chain.from_iterable(raw_matches), np.int64).reshape(-1, 2).T
        )
        starts = ends - self._lengths[entry_indices]
        is_term = entry_indices < self._n_terms

        order = np.lexsort((-ends, starts))
        is_outermost = is_group_start(np.maximum.accumulate(ends[order]))
        match_indices = order[is_outermost & is_term[order]]
        row_indices = np.searchsorted(bounds, ends[match_indices], "right") - 1
        return (
            row_indices,
            entry_indices[match_indices],
            np.maximum(n_words[row_indices] / _FULL_WEIGHT_WORDS, 1) ** -0.5,
        )
