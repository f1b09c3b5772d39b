"""Read raw tables with their declared schemas. Each is a Parquet file or directory named `<table>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.functions.times import utc_instant, utc_wall_time
from cliptally.sources.schemas import SCHEMAS
from cliptally.sources.warehouse import Table
from cliptally.storage import Location


class MissingColumnsError(ValueError):
    """Raised when a raw table is missing columns declared in its schema."""


def source_location(spark: SparkSession, source_dir: str, name: str) -> Location:
    return Location(spark, str(source_dir)) / f"{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table and cast it to its declared types. Undeclared columns pass through.

    Also supports warehouse tables, such as those written by the extract and quarantine steps.
    """
    location = source_location(spark, source_dir, name)
    is_warehouse_table = location.is_folder() and Table(location).exists()
    return conform_to_schema(
        (
            Table(location).read()
            if is_warehouse_table
            else spark.read.parquet(location.uri)
        ),
        name,
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate `df` against the declared schema of the raw table `name` and cast mismatched columns.

    Passing the schema to the reader instead would silently fill a missing column with nulls.
    """
    actual_types = dict(df.dtypes)
    _require_declared_columns(name, list(actual_types))
    mismatched = {
        column: dtype
        for column, dtype in SCHEMAS[name].items()
        if actual_types[column] != dtype
    }
    casts = {
        column: _cast(column, actual_types[column], dtype)
        for column, dtype in mismatched.items()
    }
    return df.withColumns(casts) if casts else df


def _require_declared_columns(name: str, actual_columns: Sequence[str]) -> None:
    missing = [column for column in SCHEMAS[name] if column not in actual_columns]
    if missing:
        raise MissingColumnsError(
            f"Source {name} lacks the declared columns: {', '.join(missing)}"
        )


def _cast(column: str, source_type: str, target_type: str) -> Column:
    """Cast a column, treating `timestamp_ntz` as UTC. A plain cast would use the session time zone."""
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        return utc_wall_time(column)
    if (source_type, target_type) == ("timestamp_ntz", "timestamp"):
        return utc_instant(column)
    return F.col(column).cast(target_type)


def stream_source(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the declared columns of a raw table as a file stream, oldest files first."""
    location = source_location(spark, source_dir, name)
    is_folder = location.is_folder()
    if is_folder and Table(location).exists():
        raise ValueError(
            f"{location.uri} is replaced as a whole, so no files land in it to be streamed"
        )
    if not is_folder or any(
        not entry.startswith(("_", ".")) for entry in location.names()
    ):
        _require_declared_columns(name, spark.read.parquet(location.uri).columns)

    reader = spark.readStream.schema(
        ", ".join(f"`{column}` {dtype}" for column, dtype in SCHEMAS[name].items())
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a directory or a glob, so read a single file through a glob that matches only it.
    return reader.parquet(
        location.uri
        if is_folder
        else location.uri.removesuffix("parquet") + "{parquet}"
    )
