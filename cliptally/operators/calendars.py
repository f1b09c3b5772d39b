"""Gap-free calendars and time intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.functions import ColumnOrName, as_column
from cliptally.functions.times import epoch_micros, micros_between
from cliptally.operators.timeseries import (
    series_window,
    preceding_window,
    cumulative_window,
)


def date_spine(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName, date: str
) -> DataFrame:
    """Explode each row into one row per `date` from `start` to `end` inclusive. A reversed range yields no rows."""
    day_diff = F.datediff(end, start)
    offsets = F.explode(F.when(day_diff >= 0, F.sequence(F.lit(0), day_diff)))
    return (
        df.withColumn("_offset", offsets)
        .withColumn(date, F.date_add(start, "_offset"))
        .drop("_offset")
    )


def fill_calendar(
    spans: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    date: str,
    start: str,
    end: str,
    observed: str,
) -> DataFrame:
    """Return one row per span and day from `start` to `end`, with that day's observation or nulls.

    `observations` must have one row per key and date. The `observed` column flags days with an observation.

    The expanded calendar is never shuffled. Spans are joined to their series before being exploded. Each
    observation then generates its own day and the missing days up to the next observation; the first one
    in a series also generates the days before it.
    """
    window = series_window(keys, date)
    value_columns = [name for name in observations.columns if name not in (*keys, date)]
    intervals = observations.select(
        *(F.col(key).alias(f"_series_{key}") for key in keys),
        *value_columns,
        F.col(date).alias("_read_on"),
        F.when(F.lag(date).over(window).isNotNull(), F.col(date)).alias("_from"),
        F.date_sub(F.lead(date).over(window), 1).alias("_until"),
    )
    # `greatest` and `least` skip nulls, so an open-ended or missing interval falls back to the span's bounds.
    first_day = F.greatest(start, "_from")
    last_day = F.least(end, "_until")
    key_conditions = [F.col(key) == F.col(f"_series_{key}") for key in keys]
    # The window already partitions and sorts the intervals as a sort-merge join requires.
    joined = spans.join(
        intervals.hint("merge"), [*key_conditions, first_day <= last_day], "left"
    )

    is_observed = F.col(date).eqNullSafe(F.col("_read_on"))
    return date_spine(joined, first_day, last_day, date).select(
        *spans.columns,
        date,
        is_observed.alias(observed),
        *(F.when(is_observed, F.col(name)).alias(name) for name in value_columns),
    )


def count_open_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: ColumnOrName,
    stop: ColumnOrName,
    date: str,
    count: str,
) -> DataFrame:
    """Count the active [`start`, `stop`) intervals per key and day, omitting days with none.

    Intervals are first aggregated to a net change per key and day, which avoids exploding each one into days.
    """
    start, stop = as_column(start), as_column(stop)
    deltas = F.explode(F.create_map(start, F.lit(1), stop, F.lit(-1))).alias(
        "_day", "_step"
    )
    net_changes = (
        df.filter(start < stop)
        .select(*keys, deltas)
        .groupBy(*keys, "_day")
        .agg(F.sum("_step").alias("_net"))
    )
    running_counts = net_changes.select(
        *keys,
        "_day",
        F.date_sub(F.lead("_day").over(series_window(keys, "_day")), 1).alias("_until"),
        F.sum("_net").over(cumulative_window(keys, "_day")).alias(count),
    )
    return date_spine(
        running_counts.filter(F.col(count) > 0), "_day", "_until", date
    ).select(date, *keys, count)


def aggregate_event_slots(
    events: DataFrame, keys: Sequence[str], time: str, slot_micros: int, count: str
) -> DataFrame:
    """Aggregate events per key and fixed time slot into `first_at`, `last_at` and `count`.

    If slots are no longer than the session gap, a slot never contains two sessions. The number of slots
    per key is bounded by the time range, regardless of event volume.
    """
    slot = F.floor(epoch_micros(time) / slot_micros).alias("_slot")
    bounds = F.min(time).alias("first_at"), F.max(time).alias("last_at")
    return (
        events.groupBy(*keys, slot)
        .agg(*bounds, F.count("*").alias(count))
        .drop("_slot")
    )


def merge_intervals(
    df: DataFrame, keys: Sequence[str], gap_micros: int, count: str
) -> DataFrame:
    """Merge each key's [`first_at`, `last_at`] intervals that overlap or are within `gap_micros`, summing `count`."""
    previous_max_end = F.max("last_at").over(preceding_window(keys, "first_at"))
    flagged = df.withColumn(
        "_breaks", micros_between(previous_max_end, "first_at") > gap_micros
    )
    # The default range frame assigns the same session number to intervals with the same start.
    sessionized = flagged.withColumn(
        "_session", F.count_if("_breaks").over(series_window(keys, "first_at"))
    )
    bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    return (
        sessionized.groupBy(*keys, "_session")
        .agg(*bounds, F.sum(count).alias(count))
        .drop("_session")
    )
