"""Score comments by how likely moderators are to flag them."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.storage import materialize

# Tokens are hashed into this many buckets, which caps the broadcast model size regardless of vocabulary size.
NUM_HASH_FEATURES = 2**20

# Pseudo-count that smooths each token's flag rate towards the overall rate, limiting the effect of rare tokens.
PRIOR_COMMENTS = 3

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\S"


def comment_flag_scores(comments: DataFrame, train_before: datetime.date) -> DataFrame:
    """Train on moderated comments posted before `train_before`, and score all other comments by their text.

    A single link or insult can get a comment flagged regardless of its length. The model therefore computes
    per-token flag rates in a single pass and scores each comment by its highest token rate, with the overall
    flag rate as a lower bound.
    """
    is_training = F.col("moderation_flagged").isNotNull() & (
        F.col("comment_published_at").cast("date") < train_before
    )
    group_cols = ["platform", "comment_id", "moderation_flagged"]
    texts = materialize(
        comments.select(
            *group_cols,
            "comment_text",
            is_training.eqNullSafe(True).alias("is_training")
        )
    )
    training = texts.filter("is_training").withColumn(
        "flag", F.col("moderation_flagged").cast("int")
    )

    overall_rate = training.agg(F.avg("flag")).first()[0] or 0.0
    smoothed_rate = (F.sum("flag") + PRIOR_COMMENTS * overall_rate) / (
        F.count("*") + PRIOR_COMMENTS
    )
    token_rates = (
        _extract_hashed_tokens(training)
        .groupBy("word")
        .agg(smoothed_rate.alias("rate"))
    )
    high_risk_tokens = token_rates.filter(F.col("rate") > overall_rate)

    scored_tokens = _extract_hashed_tokens(texts.filter(~F.col("is_training"))).join(
        F.broadcast(high_risk_tokens), "word", "left"
    )
    return scored_tokens.groupBy(*group_cols).agg(
        F.coalesce(F.max("rate"), F.lit(overall_rate)).alias("flag_score")
    )


def _extract_hashed_tokens(comments: DataFrame) -> DataFrame:
    """Return one row per comment and distinct token, with its hash bucket. Comments with no tokens keep one row."""
    tokens = F.array_distinct(
        F.regexp_extract_all(F.lower("comment_text"), F.lit(_TOKEN_PATTERN), 0)
    )
    exploded = comments.withColumn("word", F.explode_outer(tokens))
    return exploded.withColumn(
        "word", F.pmod(F.xxhash64("word"), F.lit(NUM_HASH_FEATURES))
    )
