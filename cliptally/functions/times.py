"""Date and time helpers that are independent of the session time zone.

Wall-clock times are represented as `timestamp_ntz`. Spark's `timestampdiff`, `date_trunc` and casts to `timestamp`
are avoided because they use the session time zone and give wrong results around its daylight saving transitions.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cliptally.functions import ColumnOrName, as_column

# The platforms' reporting day ends at midnight in this time zone.
REPORTING_ZONE = "America/Los_Angeles"

SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_MICROSECOND = "interval 1 microsecond"

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_ZONE_PATTERN = r"Z|[+-]\d{2}:?\d{2}"
_TIMESTAMP_PATTERN = (
    rf"\A *({_DATE_PATTERN}(?:{_TIME_PATTERN}|(?= *\z)))(?:{_ZONE_PATTERN})? *\z"
)


def utc_now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc)


def wall_time_literal(value: datetime.datetime | str) -> Column:
    """Create a `timestamp_ntz` literal. Timezone-aware datetimes are converted to UTC first."""
    if isinstance(value, datetime.datetime) and value.tzinfo:
        value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return F.lit(str(value)).cast("timestamp_ntz")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def parse_wall_time(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse an ISO date or timestamp as `timestamp_ntz`, dropping any UTC offset without applying it.

    Invalid input returns null. With `strict`, invalid non-blank input fails the job.
    """
    parsed = F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("Invalid time text: "), text))
    return F.when(parsed.isNull() & ~is_blank(text), parse_error).otherwise(parsed)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds between two wall-clock times."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(_MICROSECOND)
    )


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours between two wall-clock times."""
    return micros_between(start, end) / MICROS_PER_HOUR


def epoch_micros(time: ColumnOrName) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), time)


def utc_instant(time: ColumnOrName) -> Column:
    """Convert a UTC wall-clock time to an instant (`timestamp`)."""
    return F.timestamp_micros(epoch_micros(time))


def utc_wall_time(instant: ColumnOrName) -> Column:
    """Convert an instant to a UTC wall-clock time (`timestamp_ntz`)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def local_time(utc_time: ColumnOrName, zone: str = REPORTING_ZONE) -> Column:
    """Convert a UTC wall-clock time to local time in `zone`, accounting for daylight saving.

    `convert_timezone` is equivalent but parses both zone names for every row, making it four times slower.
    """
    return utc_wall_time(F.from_utc_timestamp(utc_instant(utc_time), zone))


def local_date(utc_time: ColumnOrName, zone: str = REPORTING_ZONE) -> Column:
    """Convert a UTC wall-clock time to a date in `zone`. Using epoch days is twice as fast as casting local time."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(utc_instant(utc_time), zone))
    return F.date_from_unix_date(F.floor(local_seconds / SECONDS_PER_DAY).cast("int"))


def next_midnight_date(time: ColumnOrName) -> Column:
    """Return the date of the first midnight at or after a wall-clock time."""
    return F.date_add((as_column(time) - F.expr(_MICROSECOND)).cast("date"), 1)


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a wall-clock time to the hour."""
    midnight = as_column(time).cast("date").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(time), midnight)


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date or wall-clock time."""
    return F.trunc(as_column(day).cast("date"), "week")


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month for a date or wall-clock time."""
    return F.trunc(as_column(day).cast("date"), "month")
