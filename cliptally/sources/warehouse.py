"""Warehouse tables backed by immutable Parquet directories and atomic commits.

Every write goes to a new directory under the table root. A small commit file then lists the directories that
make up the table, and readers use the latest commit. Readers therefore always see a consistent snapshot, and a
failed or interrupted write has no effect. A merge rewrites only the date partitions affected by its batch.
Concurrent writers to the same table are not supported.
"""

import datetime
import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cliptally.functions import ColumnOrName
from cliptally.operators.changes import (
    ColumnChanges,
    empty_dataframe,
    align_schema,
    upsert,
    upsert_small_batch,
)
from cliptally.storage import Location, setting, create_scratch_dir

log = logging.getLogger(__name__)

Partition = datetime.date | None
Progress = int | str | None

_COMMITS_DIR = "_commits"
_WRITE_DIR_PREFIX = "write="
_CODEC = "zstd"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum number of monthly partitions a task writes concurrently before falling back to sorting its remaining rows.
_OPEN_MONTHS = 12


class MissingTableError(LookupError):
    """Raised when a table has no committed writes."""


def distinct_dates(df: DataFrame, date_col: ColumnOrName) -> set[Partition]:
    """Collect the distinct values of a date column. Dates have low cardinality, so the result is small."""
    return {row[0] for row in df.select(date_col).distinct().collect()}


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block. It is recomputed only if an executor is lost."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


@dataclass(frozen=True)
class _Commit:
    """A table version. `dropped` lists columns removed from the schema that may still exist in data files."""

    schema: dict
    folders: list[str]
    dropped: list[str]
    progress: Progress


class Table:
    """A warehouse table. `partition_by` names a date column and is required for merges.

    With `gather_dates`, writes shuffle rows by date to minimize the file count. Otherwise, each task writes one
    file per date in its input.
    """

    def __init__(
        self,
        location: Location,
        partition_by: str | None = None,
        *,
        gather_dates: bool = True,
    ):
        self.location = location
        self.partition_by = partition_by
        self.gather_dates = gather_dates

    def exists(self) -> bool:
        return bool(self._commit_names())

    def progress(self) -> Progress:
        """Return the high-water mark of the latest commit, such as a load time or batch ID."""
        return self._current().progress if self.exists() else None

    def has_reached(self, progress: int | str) -> bool:
        high_water_mark = self.progress()
        return high_water_mark is not None and high_water_mark >= progress

    def schema(self) -> StructType:
        return StructType.fromJson(self._current().schema)

    def partitions(self) -> dict[Partition, Location]:
        """Map each non-empty partition's date to its directory. Reads metadata only."""
        return {
            _parse_partition_date(folder): self.location / folder
            for folder in self._current().folders
        }

    def newest_date(self) -> datetime.date | None:
        """Return the latest partition date, or None if the table is missing or empty."""
        return (
            max(filter(None, self.partitions()), default=None)
            if self.exists()
            else None
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to `partitions`. Later writes do not affect the result."""
        commit = self._current()
        schema = StructType.fromJson(commit.schema)
        folders = [
            folder
            for folder in commit.folders
            if partitions is None or _parse_partition_date(folder) in partitions
        ]
        if not folders:
            return empty_dataframe(self.location.spark, schema)
        reader = self.location.spark.read.schema(schema).option(
            "basePath", self.location.uri
        )
        df = reader.parquet(*((self.location / folder).uri for folder in folders))
        return df.select(*map(quoted, schema.names))

    def read_since(self, start_date: datetime.date) -> DataFrame:
        return self.read(
            [date for date in self.partitions() if date and date >= start_date]
        )

    def replace(self, df: DataFrame, progress: Progress = None) -> Location:
        """Overwrite the table with `df` and return the plain Parquet directory it was written to."""
        if any(
            not name.startswith((_WRITE_DIR_PREFIX, _COMMITS_DIR))
            for name in self.location.names()
        ):
            raise FileExistsError(
                f"{self.location.uri} holds files that are not a stored table"
            )
        write_dir, folders = self._write(df)
        self._commit(_Commit(df.schema.jsonValue(), folders, [], progress))
        return write_dir

    def replace_partitions(self, df: DataFrame, progress: Progress = None) -> None:
        """Overwrite only the partitions present in `df`, which may be derived from this table."""
        previous = self._current()
        folders = {
            _parse_partition_date(folder): folder
            for folder in (*previous.folders, *self._write(df)[1])
        }
        dropped = (
            previous.dropped
            + ColumnChanges.between(
                StructType.fromJson(previous.schema), df.schema
            ).dropped
        )
        self._commit(
            _Commit(df.schema.jsonValue(), list(folders.values()), dropped, progress)
        )

    def upsert(
        self, batch: DataFrame, keys: Sequence[str], progress: Progress = None
    ) -> set[Partition]:
        """Insert the batch, replacing existing rows that match on `keys`."""
        return self.merge(
            batch, lambda existing, incoming: upsert(existing, incoming, keys), progress
        )

    def fold(
        self,
        batch: DataFrame,
        reduce: Callable[[DataFrame], DataFrame],
        progress: Progress = None,
    ) -> set[Partition]:
        """Incrementally maintain the result of `reduce` over all batches. `reduce` must accept its own output."""
        return self.merge(
            reduce(batch),
            lambda existing, incoming: reduce(existing.unionByName(incoming)),
            progress,
        )

    def merge(
        self,
        batch: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress = None,
    ) -> set[Partition]:
        """Overwrite the partitions affected by the batch with `combine(existing, batch)` and return their dates.

        `combine` must not leave any affected partition empty. A missing table is created from the batch. The
        schema evolves to match the batch: adding or dropping a column leaves other partitions untouched, while
        changing a column's type or re-adding a dropped column triggers a one-time full rewrite.
        """
        if not self.exists():
            self.replace(batch, progress)
            return set(self.partitions())

        schema_changes = ColumnChanges.between(self.schema(), batch.schema)
        if schema_changes:
            log.info("Changing the layout of %s: %s", self.location.uri, schema_changes)
        with cached(batch):
            affected_dates = distinct_dates(batch, self._partition())
            if schema_changes.retyped or set(schema_changes.added) & set(
                self._current().dropped
            ):
                unaffected_rows = align_schema(
                    self.read(self.partitions().keys() - affected_dates), batch.schema
                )
                self.replace(
                    self._combined(affected_dates, batch, combine).unionByName(
                        unaffected_rows
                    ),
                    progress,
                )
            else:
                self.replace_partitions(
                    self._combined(affected_dates, batch, combine), progress
                )
        return affected_dates

    def superseded(self, num_retained: int) -> list[Location]:
        """List directories and commit files not needed by the last `num_retained` commits or an in-progress write."""
        commit_names = self._commit_names()
        retained = {
            folder
            for name in commit_names[-num_retained:]
            for folder in self._load(name).folders
        }
        stale = [f"{_COMMITS_DIR}/{name}" for name in commit_names[:-num_retained]]
        for write_dir in self.location.names():
            if (
                _WRITE_DIR_PREFIX <= write_dir < _WRITE_DIR_PREFIX + self._next_number()
                and write_dir not in retained
            ):
                paths = [
                    f"{write_dir}/{name}"
                    for name in (self.location / write_dir).names()
                    if "=" in name
                ]
                stale += (
                    [write_dir]
                    if retained.isdisjoint(paths)
                    else [path for path in paths if path not in retained]
                )
        return [self.location / name for name in stale]

    def _combined(
        self,
        partitions: set[Partition],
        batch: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        return combine(align_schema(self.read(partitions), batch.schema), batch)

    def _write(self, df: DataFrame) -> tuple[Location, list[str]]:
        """Write `df` to a new directory. Return that directory and the relative paths to record in the commit."""
        write_dir = (
            self.location
            / f"{_WRITE_DIR_PREFIX}{self._next_number()}_{uuid.uuid4().hex[:8]}"
        )
        if not self.partition_by:
            df.write.parquet(write_dir.uri, compression=_CODEC)
            return write_dir, [write_dir.name]
        self._write_partitions(df, write_dir)
        return write_dir, [
            f"{write_dir.name}/{name}"
            for name in write_dir.names()
            if name.startswith(self.partition_by)
        ]

    def _partition(self) -> Column:
        return F.col(self.partition_by)

    def _write_partitions(self, df: DataFrame, write_dir: Location) -> None:
        if self.gather_dates:
            # Rebalancing produces well-sized files and still splits skewed dates across tasks.
            df = df.hint("rebalance", self.partition_by)
        df.write.partitionBy(self.partition_by).parquet(
            write_dir.uri, compression=_CODEC
        )

    def _commit(self, commit: _Commit) -> None:
        (self.location / _COMMITS_DIR / f"{self._next_number()}.json").write_text(
            json.dumps(asdict(commit))
        )

    def _commit_names(self) -> list[str]:
        return sorted(
            name
            for name in (self.location / _COMMITS_DIR).names()
            if name.endswith(".json")
        )

    def _next_number(self) -> str:
        latest_name = max(self._commit_names(), default="0.json")
        return f"{int(latest_name.removesuffix('.json')) + 1:09d}"

    def _load(self, name: str) -> _Commit:
        return _Commit(**json.loads((self.location / _COMMITS_DIR / name).read_bytes()))

    def _current(self) -> _Commit:
        commit_names = self._commit_names()
        if not commit_names:
            raise MissingTableError(f"No complete table at {self.location.uri}")
        return self._load(commit_names[-1])


class MonthlyTable(Table):
    """A table partitioned by month, for wide data where each batch updates a few rows across many dates.

    Rows are written without a shuffle, so each file holds many days of a time series and stores their repeated
    strings only once. Partitions are identified by the first day of the month.
    """

    def upsert(
        self, batch: DataFrame, keys: Sequence[str], progress: Progress = None
    ) -> set[Partition]:
        return self.merge(
            batch,
            lambda existing, incoming: upsert_small_batch(existing, incoming, keys),
            progress,
        )

    def merge(
        self,
        batch: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress = None,
    ) -> set[Partition]:
        """Merge as in `Table.merge`, first migrating a table with daily partitions to monthly partitions."""
        if self.exists() and any(
            f"/{self.partition_by}=" in folder for folder in self._current().folders
        ):
            self.replace(self.read(), self.progress())
        return super().merge(batch, combine, progress)

    def read_since(self, start_date: datetime.date) -> DataFrame:
        return (
            super()
            .read_since(start_date.replace(day=1))
            .filter(F.col(self.partition_by) >= start_date)
        )

    def _partition(self) -> Column:
        return F.trunc(self.partition_by, "month")

    def _write_partitions(self, df: DataFrame, write_dir: Location) -> None:
        month_col = f"{self.partition_by}_month"
        with setting(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(_OPEN_MONTHS),
        ):
            df.withColumn(month_col, self._partition()).write.partitionBy(
                month_col
            ).parquet(write_dir.uri, compression=_CODEC)


def _parse_partition_date(folder: str) -> Partition:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else datetime.date.fromisoformat(value)


def quoted(name: str) -> str:
    """Quote `name` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """A directory of warehouse tables. Uses a new scratch directory if `root_dir` is not given."""

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        self.location = Location(
            spark, str(root_dir or create_scratch_dir(spark, "warehouse"))
        )

    def table(self, name: str, partition_by: str | None = None) -> Table:
        if not name.isidentifier():
            raise ValueError(f"Not a table name: {name!r}")
        return Table(self.location / name, partition_by)

    def tables(self) -> list[Table]:
        table_dirs = filter(
            Location.is_folder,
            (self.location / name for name in sorted(self.location.names())),
        )
        return list(filter(Table.exists, map(Table, table_dirs)))

    def stream_checkpoint(self, table: Table) -> str:
        """Return the checkpoint location of the streaming query that writes to `table`."""
        return (self.location / "_checkpoints" / table.location.name).uri


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as the session-scoped temporary view `name`, without materializing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
