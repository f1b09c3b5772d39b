"""Learn a toxicity lexicon from labelled documents.

A word or prefix is selected if it is much more frequent in toxic documents, and the difference is significant
after correcting for multiple comparisons. Its weight is proportional to its toxic rate (the fraction of its
occurrences in toxic documents), and a logistic regression fits a shared scale and bias to calibrate scores as
probabilities. A second pass restricts the toxic examples to false negatives, where rarer terms are easier to detect.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cliptally.llm.arrays import rebatch_by_text_bytes, chunk_texts
from cliptally.llm.folding import TextNormalizer
from cliptally.llm.rows import sanitize_utf8
from cliptally.llm.shingles import build_shingle_sets
from cliptally.llm.toxicity import ALLOWLIST_PHRASES, Lexicon, drop_toxic, log_odds
from cliptally.operators.dedupe import latest_per_key
from cliptally.operators.joins import lookup_join
from cliptally.storage import Steps

_PREFIX_LENGTHS = (4, 5, 6, 7)
_PASSES = 2
# A term's toxic rate must exceed the base rate by at least this fraction of (1 - base rate).
_MIN_LIFT = 0.25
_MAX_WORD_LENGTH = 40
_DEDUP_SHINGLE_WORDS = 5
_COUNT_BATCH_BYTES = 1 << 22
_NEWTON_STEPS = 30
_RIDGE_PENALTY = 0.1


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 30_000,
    max_terms: int = 10_000,
    exceptions: Sequence[str] = ALLOWLIST_PHRASES,
) -> Lexicon:
    """Learn a lexicon from a sample of up to `max_labelled` documents whose `toxic` label is 0 or 1.

    A document with multiple labels is toxic if any of them is 1. Null IDs and labels are ignored, and
    near-duplicates count once so that their rare words are not mistaken for toxic terms. Unless both classes
    are present, the lexicon is empty and classifies nothing as toxic.
    """
    with Steps(docs.sparkSession) as steps:
        examples = steps.keep(_sample_training_examples(docs, labels, max_labelled))
        non_toxic_counts = steps.keep(
            _sum_term_counts(
                _compute_partial_term_counts(examples.filter(F.col("toxic") == 0))
            )
        )
        lexicon, toxic_rates = Lexicon({}, exceptions), {}
        for _ in range(_PASSES):
            # Materialise this step separately to avoid a second Python worker per task.
            false_negatives = steps.keep(
                drop_toxic(examples.filter(F.col("toxic") == 1), lexicon)
            )
            counts = steps.keep(
                _sum_term_counts(
                    non_toxic_counts.unionByName(
                        _compute_partial_term_counts(false_negatives)
                    )
                ).filter(F.col("total") > 1)
            )
            selected_terms = dict(
                _select_discriminative_terms(counts)
                .limit(max_terms - len(toxic_rates))
                .collect()
            )
            if not selected_terms:
                break
            toxic_rates = _prune_redundant_terms(
                Counter(toxic_rates) | Counter(selected_terms)
            )
            lexicon = _calibrate_lexicon(
                Lexicon(toxic_rates, exceptions, bias=0.0), examples
            )
    return lexicon


def _prune_redundant_terms(toxic_rates: Mapping[str, float]) -> dict[str, float]:
    """Drop terms already matched by a more general prefix with an equal or higher toxic rate."""

    def get_max_prefix_rate(term: str) -> float:
        return max(
            toxic_rates.get(f"{term[:n]}*", 0)
            for n in _PREFIX_LENGTHS
            if f"{term[:n]}*" != term
        )

    return {
        term: rate
        for term, rate in toxic_rates.items()
        if rate > get_max_prefix_rate(term)
    }


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    scored = examples.select(log_odds(lexicon), "toxic").toArrow()
    bias, scale = _fit_logistic(*(column.to_numpy() for column in scored.columns))
    weights = {term: weight * scale for term, weight in lexicon.weights.items()}
    return Lexicon(weights if scale > 0 else {}, lexicon.exceptions, bias)


def _compute_partial_term_counts(examples: DataFrame) -> DataFrame:
    return examples.mapInArrow(_count_terms, "term string, toxic bigint, total bigint")


def _sum_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Sample labelled texts and deduplicate them by label and MinHash (the smallest shingle hash)."""

    @F.arrow_udf("bigint")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        sets = (
            shingles
            for chunk in chunk_texts(texts)
            for shingles in build_shingle_sets(texts[chunk], _DEDUP_SHINGLE_WORDS)
        )
        return pa.array(
            [shingles[0] if len(shingles) else 0 for shingles in sets], pa.int64()
        )

    valid_labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    valid_labels = valid_labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .withColumn("text", sanitize_utf8("text"))
    )
    hashed_texts = texts.withColumn("family", compute_minhash("text"))
    return latest_per_key(
        hashed_texts, ["toxic", "family"], [F.asc("doc_id"), F.asc("text")]
    ).select("text", "toxic")


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and prefixes in toxic texts and in all texts. Each distinct word counts once per text."""
    normalizer = TextNormalizer()
    for batch in rebatch_by_text_bytes(batches, _COUNT_BATCH_BYTES):
        toxic, total = Counter(), Counter()
        for terms, is_toxic in zip(
            _extract_terms(batch["text"], normalizer), batch["toxic"].to_pylist()
        ):
            total.update(terms)
            toxic.update(terms if is_toxic else ())
        if total:
            yield pa.record_batch(
                {
                    "term": list(total),
                    "toxic": [toxic[t] for t in total],
                    "total": [*total.values()],
                }
            )


def _extract_terms(texts: pa.Array, normalizer: TextNormalizer) -> Iterator[list[str]]:
    for chunk in chunk_texts(texts):
        normalized, bounds, _ = normalizer.fold(texts[chunk].to_pylist())
        for start, end in pairwise(bounds):
            words = {
                word
                for word in normalized[start:end].split()
                if len(word) <= _MAX_WORD_LENGTH
            }
            yield [
                *words,
                *(
                    f"{word[:n]}*"
                    for n in _PREFIX_LENGTHS
                    for word in words
                    if len(word) >= n
                ),
            ]


def _select_discriminative_terms(counts: DataFrame) -> DataFrame:
    """Return the terms that indicate toxicity with their smoothed toxic rates, most significant first.

    Under the null hypothesis, a term's log-likelihood ratio exceeds x with probability at most e^-x. The
    threshold is therefore based on the log of the number of terms that are at least as frequent (`rivals`).
    """
    base_rate = counts.agg(F.sum("toxic") / F.sum("total")).first()[0]
    if base_rate is None or not 0 < base_rate < 1:
        return counts.select("term", "toxic").limit(0)
    # The unpartitioned window is small: there are fewer than sqrt(2 * sum of counts) distinct counts.
    frequency_ranks = counts.groupBy("total").agg(
        F.sum(F.count("*")).over(Window.orderBy(F.desc("total"))).alias("rivals")
    )
    toxic, total = F.col("toxic"), F.col("total")
    rate, non_toxic = toxic / total, total - toxic
    llr = toxic * F.log(rate / base_rate) + F.coalesce(
        non_toxic * F.log((1 - rate) / (1 - base_rate)), F.lit(0)
    )
    return (
        lookup_join(
            counts.filter(rate >= base_rate + _MIN_LIFT * (1 - base_rate)),
            frequency_ranks,
            ["total"],
        )
        .filter(llr >= F.log("rivals") - 1)
        .orderBy(llr.desc(), "term")
        .select("term", toxic / (total + 1))
    )


def _fit_logistic(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a ridge-penalised logistic regression with Newton's method and return its intercept and slope."""
    order = np.lexsort((labels, scores))
    features = np.column_stack([np.ones(len(scores)), scores[order]])
    labels = labels[order]
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -features @ coefficients))
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian,
            features.T @ (labels - probabilities) - _RIDGE_PENALTY * coefficients,
        )
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
