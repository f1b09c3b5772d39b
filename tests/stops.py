"""Helpers for injecting commit failures and recording warehouse table reads and writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame

from cliptally.sources.warehouse import Table


@contextmanager
def stopped_during_merge(table_name: str) -> Iterator[None]:
    """Fail the first update to an existing table between write and commit, and assert that the block raises."""
    original_commit = Table._commit

    def failing_commit(table: Table, state: object) -> None:
        if table.location.name == table_name and table.exists():
            raise RuntimeError("stopped by the test")
        original_commit(table, state)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_commit", failing_commit)
        yield


@contextmanager
def recorded_writes() -> Iterator[list[tuple[str, DataFrame]]]:
    """Record the table name and DataFrame of every write in the block."""
    original_write, writes = Table._write, []

    def recording_write(table: Table, df: DataFrame) -> object:
        writes.append((table.location.name, df))
        return original_write(table, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", recording_write)
        yield writes


@contextmanager
def opened_partitions(table_name: str) -> Iterator[set]:
    """Record which of a table's existing date partitions are read before the last write in the block."""
    original_read = Table.read
    original_write = Table._write
    read_dates = set()
    dates_read_before_write = set()

    def recording_read(table: Table, partitions: list | None = None) -> DataFrame:
        if table.location.name == table_name:
            read_dates.update(
                date
                for date in table.partitions()
                if partitions is None or date in partitions
            )
        return original_read(table, partitions)

    def recording_write(table: Table, df: DataFrame) -> object:
        dates_read_before_write.update(read_dates)
        return original_write(table, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "read", recording_read)
        patch.setattr(Table, "_write", recording_write)
        yield dates_read_before_write
