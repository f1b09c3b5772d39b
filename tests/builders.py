"""Builders for small raw test tables. Columns omitted from a row default to null."""

import datetime
import itertools
import os
import time
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cliptally.sources.schemas import SCHEMAS

_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "boolean": (pa.bool_(), bool),
    "decimal(18,6)": (pa.decimal128(18, 6), lambda value: Decimal(str(value))),
    "date": (pa.date32(), lambda value: datetime.date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.datetime.fromisoformat(str(value)),
    ),
    "timestamp": (
        pa.timestamp("us", "UTC"),
        lambda value: datetime.datetime.fromisoformat(str(value)),
    ),
}
_arrival_times = itertools.count(int(time.time()) - 3600)


def day(day_number: int) -> datetime.date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return datetime.date(2023, 12, 31) + datetime.timedelta(days=day_number)


def timestamp_at(day_number: int, time_of_day: str = "00:00") -> datetime.datetime:
    return datetime.datetime.combine(
        day(day_number), datetime.time.fromisoformat(time_of_day)
    )


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    dtypes = SCHEMAS[name]
    parsed = [
        {
            c: None if value is None else _TYPES[dtypes[c]][1](value)
            for c, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        parsed,
        pa.schema([(column, _TYPES[dtype][0]) for column, dtype in dtypes.items()]),
    )


def make_raw_df(
    spark: SparkSession, name: str, rows: Iterable[dict] = (), **defaults
) -> DataFrame:
    """Build a DataFrame with a raw table's schema, using `defaults` for values that a row omits."""
    return spark.createDataFrame(
        arrow_table(name, [defaults | row for row in rows]), _ddl(SCHEMAS[name])
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], **dtypes: str) -> DataFrame:
    """Build a DataFrame from tuples, with the schema given as `column=type` keyword arguments."""
    schema = pa.schema([(column, _TYPES[dtype][0]) for column, dtype in dtypes.items()])
    table = pa.Table.from_pylist(
        [dict(zip(dtypes, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table, _ddl(dtypes))


def _ddl(dtypes: dict[str, str]) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in dtypes.items())


def append_source_file(source_dir: Path | str, name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to a raw table, with a later modification time than any previous file."""
    mtime = next(_arrival_times)
    path = Path(source_dir) / f"{name}.parquet" / f"part-{mtime}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), path)
    os.utime(path, (mtime, mtime))


def write_sources(source_dir: Path, **tables: list[dict]) -> str:
    """Write every raw table to `source_dir` and return its path. Tables not provided are written empty."""
    for name in SCHEMAS:
        append_source_file(source_dir, name, tables.get(name, []))
    return str(source_dir)


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect `columns` as tuples, or scalars for a single column, sorted by `by` (if given) and then `columns`."""
    rows = df.orderBy(*([by] if by else []), *columns).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def row_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
