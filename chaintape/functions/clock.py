"""Microsecond-precision arithmetic on local timestamps, independent of the session time zone.

Arguments of type ``str`` are column names or SQL expressions.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, timestamp_micros

_MICROSECOND = "INTERVAL '0.000001' SECOND"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(value: time | timedelta) -> int:
    """Convert a duration, or a time of day measured from midnight, to microseconds."""
    if isinstance(value, time):
        value = datetime.combine(date.min, value) - datetime.min
    return value // timedelta(microseconds=1)


def local_literal(moment: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. ``lit`` would produce a timestamp with a time zone."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'")


def is_on_date(ts: str, day: date) -> Column:
    """Check whether a timestamp falls on ``day``, using a range for Parquet predicate pushdown."""
    day_start, day_end = (
        local_literal(datetime.combine(day, bound)) for bound in (time.min, time.max)
    )
    return col(ts).between(day_start, day_end)


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return expr(f"(({end}) - ({start})) div {_MICROSECOND}")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def micros_since_midnight(ts: str) -> Column:
    """Return the microseconds since midnight."""
    return expr(_time_of_day_sql(ts))


def time_is_between(ts: str, start: time, end: time) -> Column:
    """Check whether the time of day is strictly between ``start`` and ``end``."""
    return expr(
        f"{_time_of_day_sql(ts)} BETWEEN {to_micros(start) + 1} AND {to_micros(end) - 1}"
    )


def time_bucket_index(ts: str, width: timedelta) -> Column:
    """Return the zero-based index of the ``width``-sized time bucket, counted from midnight."""
    return expr(f"{_time_of_day_sql(ts)} div {to_micros(width)}")


def date_hour_key(ts: str) -> Column:
    """Return the date and hour as a YYYYMMDDHH integer key."""
    return expr(
        f"year({ts}) * 1000000L + month({ts}) * 10000 + day({ts}) * 100 + hour({ts})"
    )


def timestamp_at(day: str, moment: time | timedelta | str) -> Column:
    """Build a local timestamp from ``day`` and a time, duration or SQL offset in microseconds."""
    offset_micros = moment if isinstance(moment, str) else to_micros(moment)
    return expr(f"CAST({day} AS TIMESTAMP_NTZ) + {_MICROSECOND} * ({offset_micros})")


def format_time_of_day(ts: str) -> Column:
    """Format the time of day as ``HH:MM:SS.ffffff``."""
    time_str = f"substring_index(CAST({ts} AS STRING), ' ', -1)"
    return expr(f"rpad({time_str}, 15, if(length({time_str}) = 8, '.000000', '0'))")


def epoch_micros(ts: str) -> Column:
    """Return the microseconds since 1970-01-01 in local wall-clock time."""
    return micros_between(_EPOCH, ts)


def from_epoch_micros(micros: str) -> Column:
    """Convert the result of ``epoch_micros`` back to a local timestamp."""
    return expr(f"{_EPOCH} + {_MICROSECOND} * ({micros})")


def to_event_time(ts: str) -> Column:
    """Interpret a local timestamp as UTC, so that time windows ignore the session time zone."""
    return timestamp_micros(epoch_micros(ts))


def from_event_time(event_time: str) -> Column:
    """Convert the result of ``to_event_time`` back to a local timestamp."""
    return from_epoch_micros(f"unix_micros({event_time})")


def _time_of_day_sql(ts: str) -> str:
    return (
        f"pmod((({ts}) - {_EPOCH}) div {_MICROSECOND}, {to_micros(timedelta(days=1))})"
    )
