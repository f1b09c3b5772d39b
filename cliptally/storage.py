"""Cluster file system access and scratch storage for intermediate results."""

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on any Hadoop-compatible file system."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return posixpath.basename(self.uri)

    @cached_property
    def hadoop(self) -> tuple:
        """The Hadoop `FileSystem` and `Path` of this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self.hadoop
        return file_system.exists(path)

    def is_folder(self) -> bool:
        file_system, path = self.hadoop
        return file_system.isDirectory(path)

    def names(self) -> list[str]:
        """List the names of this directory's direct children, or return an empty list if it does not exist."""
        file_system, path = self.hadoop
        if not file_system.exists(path):
            return []
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def absolute_uri(self) -> str:
        file_system, path = self.hadoop
        return file_system.makeQualified(path).toString()

    def read_bytes(self) -> bytes:
        file_system, path = self.hadoop
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        file_system, path = self.hadoop
        _, temp_path = Location(
            self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft"
        ).hadoop
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"Could not create {self.uri}")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Make a fresh folder under `spark.checkpoint.dir`, which all executors share.

    It lasts as long as the application, because returned DataFrames may still read from it.
    """
    scratch_dir = (
        Location(spark, _checkpoint_dir(spark))
        / f"cliptally-{purpose}-{uuid.uuid4().hex}"
    )
    file_system, path = scratch_dir.hadoop
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir.uri


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_scratch_dir()


@cache
def _local_scratch_dir() -> str:
    scratch_dir = tempfile.mkdtemp(prefix="cliptally-")
    atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, Parquet supports column
    pruning and gives the planner accurate size statistics.
    """
    scratch_dir = create_scratch_dir(df.sparkSession, "step")
    df.write.parquet(scratch_dir, mode="append", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


class Steps:
    """Scratch storage that minimizes disk usage for jobs with many large intermediate results.

    Each step's shuffle files are cleaned up once its output is written, and intermediate results are deleted
    when the `with` block exits. Only DataFrames returned by `result` remain readable after that.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def __enter__(self) -> "Steps":
        self._folder = Location(self._spark, create_scratch_dir(self._spark, "steps"))
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, path = self._folder.hadoop
        file_system.delete(path, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as an intermediate result, readable until the `with` block exits."""
        return self._write(df, (self._folder / uuid.uuid4().hex).uri)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a final result, readable until the application exits."""
        return self._write(df, create_scratch_dir(self._spark, "step"))

    def _write(self, df: DataFrame, output_dir: str) -> DataFrame:
        with setting(
            self._spark,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
            "true",
        ):
            df.write.parquet(output_dir, mode="append", compression="zstd")
        return self._spark.read.schema(df.schema).parquet(output_dir)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
