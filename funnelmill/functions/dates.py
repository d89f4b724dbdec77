"""Calendar arithmetic on dates and naive timestamps (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``timestamp_diff`` are deliberately avoided. They convert through the
session time zone, which shifts timestamps that fall into one of its daylight-saving gaps.
"""

from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    dayofmonth,
    expr,
    hour,
    last_day,
    lit,
    lpad,
    make_date,
    make_dt_interval,
    rpad,
    substring,
    substring_index,
    timestamp_micros,
    to_date,
    when,
)

MICROS_PER_HOUR = 3_600_000_000


def to_local_time(utc_time: Column, zone: str) -> Column:
    """Convert a naive UTC timestamp to local time in ``zone``. Fixed-offset zones skip the per-row lookup."""
    fixed_offset = ZoneInfo(zone).utcoffset(None)
    if fixed_offset is None:
        return convert_timezone(lit("UTC"), lit(zone), utc_time)
    return utc_time + make_dt_interval(secs=lit(int(fixed_offset.total_seconds())))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(time: Column) -> Column:
    """Convert a naive timestamp to microseconds since the Unix epoch, preserving order and differences."""
    return micros_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), time)


def to_instant(utc_time: Column) -> Column:
    """Convert a naive UTC timestamp to the corresponding instant (``timestamp``)."""
    return timestamp_micros(epoch_micros(utc_time))


def start_of_hour(time: Column) -> Column:
    """Truncate a naive timestamp to the hour."""
    return to_date(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def time_of_day(time: Column) -> Column:
    """Format the time component of a naive timestamp as ``HH:mm:ss.SSSSSS``."""
    time_str = substring_index(time.cast("string"), " ", -1)
    return concat(
        substring(time_str, 1, 8), lit("."), rpad(substring(time_str, 10, 6), 6, "0")
    )


def month_of(day: Column | str) -> Column:
    """Format a date or naive timestamp as ``yyyy-MM``."""
    return substring_index(to_date(day).cast("string"), "-", 2)


def month_key(year: Column, month: Column) -> Column:
    """Build a key such as ``2024-03``. The month is padded or truncated to two characters but not validated."""
    return concat(year.cast("string"), lit("-"), lpad(month.cast("string"), 2, "0"))


def first_of_month(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if ``month`` is not between 1 and 12."""
    return when(month.between(1, 12), make_date(year, month, lit(1)))


def days_in_month(day: Column) -> Column:
    """Return the number of days in the month containing ``day``."""
    return dayofmonth(last_day(day))
