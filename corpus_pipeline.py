"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source table directory. Every stage
except the last preserves its input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.llm import jobs
from cliptally.llm.jaccard import drop_near_duplicates
from cliptally.llm.mixing import mix_sources, assign_cyclic_weights
from cliptally.llm.packing import pack_pieces
from cliptally.llm.repeats import remove_repeated_spans
from cliptally.llm.rows import read_table, unwrap_row, word_count, wrap_row
from cliptally.llm.tokens import tokenize_into_pieces, get_vocabulary_path
from cliptally.llm.toxicity import drop_toxic
from cliptally.storage import Steps

# Repeated passages of at least 50 words are removed. Prose of that length always exceeds the byte window.
PASSAGE_WORDS, PASSAGE_WINDOW_BYTES = 50, 200


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learnt from the labels in `sf_dir`. Null and empty texts are kept."""
    return drop_toxic(docs, jobs.toxicity_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group and deduplicate identical rows.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage, and drop documents that contain only repeated passages."""
    return remove_repeated_spans(docs, PASSAGE_WINDOW_BYTES, PASSAGE_WORDS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source's share of words follows its weight.

    A document appears once for each time it is sampled and keeps its original ID. Documents without words are
    excluded, and a null source is treated as a separate source.
    """
    sized = wrap_row(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=word_count("text")
    )
    return unwrap_row(
        mix_sources(
            sized,
            assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS),
            max_epochs=jobs.MAX_EPOCHS,
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack each input row, returning one row per piece with its token IDs and sequence position."""
    pieces = tokenize_into_pieces(
        docs,
        get_vocabulary_path(jobs.PACKING_VOCABULARY),
        jobs.SEQUENCE_TOKENS,
        jobs.END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")), jobs.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Steps(spark) as steps:
        for _, stage in upstream_stages:
            docs = steps.keep(stage(spark, docs, sf_dir))
        return steps.result(final_stage(spark, docs, sf_dir))
