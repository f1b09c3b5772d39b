"""Jobs that run the corpus operators with production settings on full tables from a source directory.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, toxic), `embeddings` (vec_id, embedding)
and `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.llm.fingerprints import Fingerprinter
from cliptally.llm.jaccard import find_jaccard_groups
from cliptally.llm.lexicon_learning import learn_lexicon
from cliptally.llm.mixing import compute_mix_usage, assign_cyclic_weights
from cliptally.llm.neighbours import find_nearest_neighbours
from cliptally.llm.packing import pack_pieces
from cliptally.llm.repeats import find_repeated_spans
from cliptally.llm.rows import read_table, word_count
from cliptally.llm.sharding import assign_shards
from cliptally.llm.tokens import count_tokens, tokenize_into_pieces, get_vocabulary_path
from cliptally.llm.toxicity import THRESHOLD, Lexicon, score_toxicity
from cliptally.llm.urls import (
    ALLOW,
    BLOCK,
    extract_alias_links,
    apply_url_rules,
    build_rule_table,
)

PACKING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SOURCE_WEIGHTS, MAX_EPOCHS = (1, 2, 3), 3
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def packed_sequences(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token IDs."""
    vocab_path = get_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = tokenize_into_pieces(
        read_table(spark, source_dir, "documents"),
        vocab_path,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def toxicity_lexicon(spark: SparkSession, source_dir: str) -> Lexicon:
    """Learn a toxicity lexicon, holding out a quarter of the labels for evaluation."""
    train_labels = read_table(spark, source_dir, "labels").filter(~_is_held_out())
    return learn_lexicon(read_table(spark, source_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score, its predicted label and whether it was held out from training."""
    scored = score_toxicity(
        read_table(spark, source_dir, "documents"), toxicity_lexicon(spark, source_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    groups = find_jaccard_groups(
        read_table(spark, source_dir, "documents"), width=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint."""
    docs = read_table(spark, source_dir, "documents")
    return docs.select("doc_id", Fingerprinter(docs).fingerprint().alias("fingerprint"))


def token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context length."""
    docs = count_tokens(
        read_table(spark, source_dir, "documents"),
        get_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir),
    )
    return docs.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    usage = compute_mix_usage(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much of each document is covered by repeated 400-byte substrings, and hash the remaining bytes."""
    deduplicated = find_repeated_spans(
        read_table(spark, source_dir, "documents").select("doc_id", "text"), window=400
    )
    return deduplicated.select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_neighbours(
    spark: SparkSession, source_dir: str, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose ID is a multiple of `query_every`."""
    vectors = read_table(spark, source_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k=5
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a shard of at most 64 MiB of text."""
    shards = assign_shards(
        read_table(spark, source_dir, "documents").select("doc_id", _n_bytes()),
        size="n_bytes",
    )
    return shards.select("doc_id", "n_bytes", "shard", "depth", "prefix", "page")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Determine whether each page's URL is allowed, by a direct rule match or through its aliases."""
    pages = read_table(spark, source_dir, "pages")
    verdicts = apply_url_rules(
        pages.select("page_id", "url"),
        build_rule_table(spark, URL_RULES),
        extract_alias_links(pages),
    )
    return verdicts.drop("url")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _n_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
