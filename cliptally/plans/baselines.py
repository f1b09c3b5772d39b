"""Baseline state for the incremental lifecycle mart, so that a load does not have to scan the full history."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.marts.metrics import DELTA_SERIES_KEY
from cliptally.operators.joins import null_safe_semi_join, null_safe_anti_join
from cliptally.operators.reshape import union_all
from cliptally.plans.loads import Readings, is_after_load, get_latest_readings
from cliptally.sources.warehouse import Warehouse

_SERIES_READING_KEY = (*DELTA_SERIES_KEY, "snapshot_date")
_INITIAL_LOOKBACK = datetime.timedelta(days=7)


class BaselineTable:
    """A state table with each YouTube series' last reading before the lookback window and its first reading date.

    The table's progress marker records the load and cutoff date for which the baselines are valid.
    """

    def __init__(self, warehouse: Warehouse, readings: Readings):
        self.table = warehouse.table("video_lifecycle_baselines")
        youtube_readings = readings.narrowed(
            lambda df: df.filter(F.col("channel_type") == "youtube")
        )
        self.readings = Readings(
            youtube_readings.snapshots.select(*_SERIES_READING_KEY, "views"),
            youtube_readings.updates,
        )

    def start(self, date: datetime.date, load: str) -> None:
        """Initialize the baselines for `date` from the full history as of `load`."""
        self._store(
            self._older_than(date)
            .after(load)
            .withColumn("first_date", F.col("snapshot_date")),
            date,
            load,
        )

    def before(self, date: datetime.date, load: str) -> DataFrame:
        """Update and return the baselines for `date` as of `load`, incrementally if the stored state allows."""
        stored_load, _, stored_date = (self.table.progress() or "").rpartition("|")
        if stored_date and stored_load <= load and stored_date <= date.isoformat():
            self._move_on(
                datetime.date.fromisoformat(stored_date), stored_load, date, load
            )
        else:
            self.start(date, load)
        return self.table.read().drop("first_date")

    def _move_on(
        self,
        stored_date: datetime.date,
        stored_load: str,
        date: datetime.date,
        load: str,
    ) -> None:
        """Merge in late-arriving rows since `stored_load` and the days that have left the lookback window."""
        stored = self.table.read()
        history = self._older_than(date)
        is_new = is_after_load("loaded_at", stored_load) & ~is_after_load(
            "loaded_at", load
        )
        late_updates = history.updates.filter(
            is_new & (F.col("snapshot_date") < stored_date)
        )
        revised = get_latest_readings(stored.drop("first_date"), late_updates)
        rebranded = null_safe_anti_join(
            stored.filter("first_date < snapshot_date"), revised, _SERIES_READING_KEY
        )
        readings = [
            revised,
            history.after(load, since=stored_date),
            *_find_replacement_baselines(rebranded, history, load),
        ]
        self._store(
            union_all([*readings, stored.select(*DELTA_SERIES_KEY, "first_date")]),
            date,
            load,
        )

    def _older_than(self, date: datetime.date) -> Readings:
        return self.readings.narrowed(
            lambda df: df.filter(F.col("snapshot_date") < date)
        )

    def _store(self, readings: DataFrame, date: datetime.date, load: str) -> None:
        baselines = readings.groupBy(*DELTA_SERIES_KEY).agg(
            F.max("snapshot_date").alias("snapshot_date"),
            F.max_by("views", "snapshot_date").alias("views"),
            F.min(F.least("first_date", "snapshot_date")).alias("first_date"),
        )
        self.table.replace(
            baselines.filter(F.col("snapshot_date").isNotNull()), f"{load}|{date}"
        )


def _find_replacement_baselines(
    rebranded: DataFrame, readings: Readings, load: str
) -> list[DataFrame]:
    """Find readings to replace any baselines that a revision reassigned to another brand.

    The lookback starts at one week and doubles while any series that began earlier still has no replacement.
    """
    min_baseline_date, min_first_date = rebranded.agg(
        F.min("snapshot_date"), F.min("first_date")
    ).first()
    if min_baseline_date is None:
        return []
    affected_readings = readings.narrowed(
        lambda df: null_safe_semi_join(df, rebranded, ["video_id"])
    )
    lookback = _INITIAL_LOOKBACK
    while True:
        since = min_baseline_date - min(lookback, min_baseline_date - min_first_date)
        candidates = affected_readings.after(load, since)
        if null_safe_anti_join(
            rebranded.filter(F.col("first_date") < since), candidates, DELTA_SERIES_KEY
        ).isEmpty():
            return [candidates]
        lookback *= 2
