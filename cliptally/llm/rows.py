"""Helpers for reading corpus tables, building document keys, and passing input columns through an operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.sources.files import source_location

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_location(spark, source_dir, name).uri)


def row_key() -> Column:
    """Build a non-null join key from the document id and a hash of its text."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key().alias("row_key"), F.col("text").cast("string").alias("text")
    )


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe to decode in Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def wrap_row(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions with `working_columns`."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items())
    )


def unwrap_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the `row` struct and append `result_columns`. A result replaces a same-named column in place."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(columns | {name: F.col(name) for name in result_columns}).values()
    )
