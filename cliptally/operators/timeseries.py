"""Window functions for daily time series.

A series consists of the rows that share `keys`, ordered by `date`. It has one row per date, so window
size is bounded by the date range regardless of table size. `counter_deltas` and `with_lag_columns` also
accept any number of exact duplicates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cliptally.functions.numbers import counter_gain
from cliptally.operators.skew import (
    IS_FIRST_COPY,
    collapse_duplicates,
    hot_keys,
    restore_duplicates,
)


def series_window(keys: Sequence[str], date: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(date)


def cumulative_window(keys: Sequence[str], date: str) -> WindowSpec:
    return series_window(keys, date).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def preceding_window(keys: Sequence[str], date: str) -> WindowSpec:
    return series_window(keys, date).rowsBetween(Window.unboundedPreceding, -1)


def deduplicate_by_day(
    df: DataFrame, keys: Sequence[str], date: str, order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key and day by `order_by`, sharing the shuffle and sort of the series' other windows.

    A single task processes each series; use `latest_per_key` if duplicates may cause skew.
    """
    previous_date = F.lag(date).over(Window.partitionBy(*keys).orderBy(date, *order_by))
    return (
        df.withColumn("_repeats", previous_date.eqNullSafe(F.col(date)))
        .filter("not _repeats")
        .drop("_repeats")
    )


def counter_deltas(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    metrics: Sequence[str],
    *,
    has_copies: bool = True,
) -> DataFrame:
    """Replace each counter with its signed delta from the previous row; the first row keeps its value.

    A null value makes both its own delta and the next one null. Duplicates are adjacent, so those after
    the first show no change.
    """
    lag_names = {metric: f"_previous_{metric}" for metric in metrics}
    lagged = with_lag_columns(
        df, keys, date, lag_names, at_start=0, has_copies=has_copies
    )
    deltas = {
        metric: F.col(metric) - F.col(lag_name)
        for metric, lag_name in lag_names.items()
    }
    return lagged.withColumns(deltas).drop(*lag_names.values())


def with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    lag_names: Mapping[str, str],
    *,
    at_start: int | None = None,
    has_copies: bool = True,
) -> DataFrame:
    """Add the previous row's values, with `lag_names` mapping each source column to its output name.

    Duplicates after the first lag to an identical row. If duplicates cause skew, they are collapsed to a
    count before the window and restored afterwards. Pass `has_copies=False` to skip the hot key check.
    """
    window = series_window(keys, date)
    lag_columns = {
        name: F.lag(column, 1, at_start).over(window)
        for column, name in lag_names.items()
    }
    if not has_copies or hot_keys(df, keys).isEmpty():
        return df.withColumns(lag_columns)
    restored = restore_duplicates(
        collapse_duplicates(df, [*keys, date]).withColumns(lag_columns)
    )
    is_first = F.col(IS_FIRST_COPY)
    previous_values = [
        F.when(is_first, F.col(name)).otherwise(F.col(column)).alias(name)
        for column, name in lag_names.items()
    ]
    return restored.select(*df.columns, *previous_values)


def forward_fill(
    df: DataFrame, keys: Sequence[str], date: str, metrics: Sequence[str]
) -> DataFrame:
    """Add `<metric>_filled` and `<metric>_filled_on`: the last non-null value so far and its date."""
    return _with_last_observation(
        df, cumulative_window(keys, date), date, metrics, "filled"
    )


def with_previous_observation(
    df: DataFrame, keys: Sequence[str], date: str, metrics: Sequence[str]
) -> DataFrame:
    """Add `<metric>_previous` and `<metric>_previous_on`: the last non-null value before this row and its date."""
    return _with_last_observation(
        df, preceding_window(keys, date), date, metrics, "previous"
    )


def _with_last_observation(
    df: DataFrame, window: WindowSpec, date: str, metrics: Sequence[str], suffix: str
) -> DataFrame:
    new_columns = {}
    for metric in metrics:
        new_columns[f"{metric}_{suffix}"] = F.last(metric, ignorenulls=True).over(
            window
        )
        new_columns[f"{metric}_{suffix}_on"] = F.max(
            F.when(F.col(metric).isNotNull(), F.col(date))
        ).over(window)
    return df.withColumns(new_columns)


def counter_gains(
    df: DataFrame, keys: Sequence[str], date: str, gain_names: Mapping[str, str]
) -> DataFrame:
    """Add each counter's previous observation and its non-negative increase since then, named by `gain_names`."""
    with_previous = with_previous_observation(df, keys, date, list(gain_names))
    return with_previous.withColumns(
        {
            name: counter_gain(metric, f"{metric}_previous")
            for metric, name in gain_names.items()
        }
    )


def running_total(
    df: DataFrame, keys: Sequence[str], date: str, metrics: Sequence[str]
) -> DataFrame:
    """Add `<metric>_total`: the cumulative sum, which is null until the first non-null value."""
    window = cumulative_window(keys, date)
    return df.withColumns(
        {f"{metric}_total": F.sum(metric).over(window) for metric in metrics}
    )


def trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    metrics: Sequence[str],
    spans: Sequence[int],
) -> DataFrame:
    """Add `<metric>_total` and a rolling sum `<metric>_<span>d` for each span. The series must be gap-free.

    Each rolling sum covers the last `span` days and is null if all their values are null. It is computed as
    a difference of running totals because Spark recomputes a sliding window frame for every row.
    """
    window = series_window(keys, date)
    totals = forward_fill(running_total(df, keys, date, metrics), keys, date, metrics)
    new_columns = []
    for metric in metrics:
        total = F.col(f"{metric}_total")
        days_since_observation = F.datediff(date, f"{metric}_filled_on")
        new_columns.append(total)
        for span in spans:
            lagged_total = F.coalesce(F.lag(total, span).over(window), F.lit(0))
            new_columns.append(
                F.when(days_since_observation < span, total - lagged_total).alias(
                    f"{metric}_{span}d"
                )
            )
    return totals.select(*df.columns, *new_columns)


def running_corrections(
    df: DataFrame, keys: Sequence[str], date: str, metrics: Sequence[str]
) -> DataFrame:
    """Add `<metric>_corrections`: the running count of decreases from the counter's previous observation."""
    window = cumulative_window(keys, date)
    correction_counts = [
        F.count_if(F.col(metric) < F.col(f"{metric}_previous"))
        .over(window)
        .alias(f"{metric}_corrections")
        for metric in metrics
    ]
    return with_previous_observation(df, keys, date, metrics).select(
        *df.columns, *correction_counts
    )
