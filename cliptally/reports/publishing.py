"""Reports on the publishing workflow: delays, status transitions and backlog."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros_between,
    next_midnight_date,
)
from cliptally.marts.platforms import PUBLISHED_AT_COLUMNS
from cliptally.marts.videos import is_published
from cliptally.operators.calendars import count_open_intervals
from cliptally.operators.medians import summarize_with_median
from cliptally.operators.reshape import unpivot_column_groups
from cliptally.operators.timeseries import series_window

LATE_AFTER_MINUTES = 60


def publish_delays(video_dim: DataFrame) -> DataFrame:
    """Summarize the delay between planned and actual publish times per brand and platform."""
    delays = unpivot_column_groups(
        video_dim.filter(is_published()),
        ["brand_id"],
        "platform",
        {
            platform: {"micros": micros_between("planned_publish_at", column)}
            for platform, column in PUBLISHED_AT_COLUMNS.items()
        },
    )
    delay_micros = F.col("micros")
    summary = summarize_with_median(
        delays.filter(delay_micros.isNotNull()),
        ["brand_id", "platform"],
        "micros",
        "median_micros",
        F.count("*").alias("publications"),
        F.count_if(delay_micros < 0).alias("early_count"),
        F.count_if(delay_micros > LATE_AFTER_MINUTES * MICROS_PER_MINUTE).alias(
            "late_count"
        ),
        F.max(delay_micros).alias("max_micros"),
    )
    delay_minutes_cols = {
        "median_delay_minutes": F.col("median_micros") / MICROS_PER_MINUTE,
        "max_delay_minutes": F.col("max_micros") / MICROS_PER_MINUTE,
    }
    return summary.withColumns(delay_minutes_cols).drop("median_micros", "max_micros")


def publish_status_transitions(history: DataFrame) -> DataFrame:
    """Count transitions between publishing statuses and summarize the time spent in the previous status."""
    window = series_window(["id"], "valid_from")
    status = F.col("publish_status")
    is_new_status = (F.row_number().over(window) == 1) | ~status.eqNullSafe(
        F.lag(status).over(window)
    )
    status_starts = history.withColumn("begins_stay", is_new_status).filter(
        "begins_stay"
    )
    transitions = status_starts.select(
        "id",
        status.alias("from_status"),
        F.lead(status).over(window).alias("to_status"),
        micros_between("valid_from", F.lead("valid_from").over(window)).alias("micros"),
    )
    return (
        transitions.filter(F.col("micros").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("id").alias("videos"),
            (F.avg("micros") / MICROS_PER_HOUR).alias("mean_hours"),
            (F.max("micros") / MICROS_PER_HOUR).alias("max_hours"),
        )
    )


def publishing_backlog_daily(
    history: DataFrame, first_day: datetime.date, last_day: datetime.date
) -> DataFrame:
    """Count clips per brand and publishing status as of the start of each UTC day."""
    return count_open_intervals(
        history.filter(F.col("valid_from").isNotNull()),
        ["brand_id", "publish_status"],
        start=F.greatest(next_midnight_date("valid_from"), F.lit(first_day)),
        stop=F.least(next_midnight_date("valid_to"), F.date_add(F.lit(last_day), 1)),
        date="as_of_date",
        count="videos",
    )
