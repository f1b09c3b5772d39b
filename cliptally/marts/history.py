"""SCD Type 2 history of the publishing records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.functions.times import utc_now, wall_time_literal
from cliptally.marts.videos import get_latest_records
from cliptally.operators.changes import apply_scd2_changes
from cliptally.sources.schemas import SCHEMAS
from cliptally.sources.warehouse import Progress, Warehouse, distinct_dates

_OPEN_PARTITION = None


def capture_current_records(videos: DataFrame) -> DataFrame:
    """Return the latest publishing records with `captured_at` set to the current UTC time."""
    return get_latest_records(videos).withColumn(
        "captured_at", wall_time_literal(utc_now())
    )


def video_history(captures: DataFrame) -> DataFrame:
    """Compute the full history from all captures in one pass, without persisting it."""
    return _apply_captures(None, captures).drop("closed_on")


def _apply_captures(open_versions: DataFrame | None, captures: DataFrame) -> DataFrame:
    tracked = captures.select(*SCHEMAS["video_captures"])
    return apply_scd2_changes(
        open_versions,
        tracked,
        key="id",
        updated_at="updated_at",
        captured_at="captured_at",
    )


class HistoryStore:
    """SCD Type 2 table partitioned by the date of the run that closed each version.

    Open versions have their own partition, so a run compares captures only with those and does not
    rewrite partitions for earlier dates.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = warehouse.table(name, partition_by="closed_on")

    def read(self) -> DataFrame:
        return self.table.read().drop("closed_on")

    def advance(self, captures: DataFrame, progress: Progress = None) -> None:
        """Merge captures into the history table, creating it if needed. The merge is idempotent."""
        if not self.table.exists():
            self.table.replace(_apply_captures(None, captures), progress)
            return
        merged = _apply_captures(self.table.read([_OPEN_PARTITION]), captures)
        previously_closed = self.table.read(
            distinct_dates(captures, F.col("captured_at").cast("date"))
        )
        versions = merged.unionByName(previously_closed)
        self.table.replace_partitions(versions, progress or self.table.progress())
