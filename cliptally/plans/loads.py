"""Helpers for batch-loaded feeds. A load is identified by its timestamp string, which sorts chronologically."""

import datetime
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.functions.times import wall_time_literal
from cliptally.marts.catalog import Catalog
from cliptally.marts.metrics import SNAPSHOT_KEY
from cliptally.operators.changes import filter_since
from cliptally.operators.dedupe import descending_nulls_last, latest_per_key
from cliptally.operators.reshape import union_all
from cliptally.operators.sieves import bloom_split_duplicates
from cliptally.sources.schemas import SCHEMAS

INITIAL_LOAD_MARKER = ""

_SNAPSHOT_COLUMNS = list(SCHEMAS["video_snapshots"])


def is_after_load(time_column: str, load: str) -> Column:
    return (
        F.lit(True)
        if load == INITIAL_LOAD_MARKER
        else F.col(time_column) > wall_time_literal(load)
    )


def loads_after(feed: DataFrame, time_column: str, load: str) -> Iterator[str]:
    """Yield the loads after `load` in ascending order, fetching one at a time to support a backlog of any size."""
    while (
        load := feed.filter(is_after_load(time_column, load))
        .agg(F.min(time_column).cast("string"))
        .first()[0]
    ):
        yield load


def filter_by_load(feed: DataFrame, time_column: str, load: str) -> DataFrame:
    return feed.filter(F.col(time_column) == wall_time_literal(load))


def get_latest_readings(
    snapshots: DataFrame, updates: DataFrame, *, few_revised: bool = False
) -> DataFrame:
    """Return the latest version of each reading. Duplicates are combined map-side, before the shuffle.

    With `few_revised`, a Bloom filter first finds readings that may have multiple versions; the rest skip the shuffle.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(df, SNAPSHOT_KEY, descending_nulls_last("loaded_at"))

    versions = union_all([snapshots, updates.select(*snapshots.columns, "loaded_at")])
    if not few_revised:
        return deduplicate(versions).drop("loaded_at")
    candidate_duplicates, unique_rows = bloom_split_duplicates(versions, SNAPSHOT_KEY)
    return unique_rows.unionByName(deduplicate(candidate_duplicates)).drop("loaded_at")


@dataclass(frozen=True)
class Readings:
    """The initial counter readings and the subsequent loads of new, late and revised readings."""

    snapshots: DataFrame
    updates: DataFrame

    @classmethod
    def of(cls, catalog: Catalog) -> "Readings":
        return cls(
            catalog["video_snapshots"].select(*_SNAPSHOT_COLUMNS),
            catalog["snapshot_updates"],
        )

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Readings":
        """Apply a filter, such as by video or date, to both inputs before they are unioned."""
        return Readings(filter_fn(self.snapshots), filter_fn(self.updates))

    def loads_after(self, load: str) -> Iterator[str]:
        return loads_after(self.updates, "loaded_at", load)

    def brought_by(self, load: str) -> DataFrame:
        return (
            filter_by_load(self.updates, "loaded_at", load)
            .select(*self.snapshots.columns)
            .distinct()
        )

    def after(
        self, load: str | None = None, since: datetime.date | None = None
    ) -> DataFrame:
        """Return one row per reading dated `since` or later, as of `load` (the latest load by default)."""
        recent = self.narrowed(lambda df: filter_since(df, "snapshot_date", since))
        updates = (
            recent.updates
            if load is None
            else recent.updates.filter(~is_after_load("loaded_at", load))
        )
        return get_latest_readings(recent.snapshots, updates, few_revised=since is None)
