"""Calendar keys and spans of time. None of them depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, as_column
from footfall.window import HISTORY_YEARS

# Event times are microseconds since 1970-01-01 UTC.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def month_key(day: ColumnOrName) -> Column:
    """yyyy-MM of a day written as yyyy-MM-dd."""
    return F.substring(day, 1, 7)


def week_key(day: ColumnOrName) -> Column:
    """The report's week label: calendar year and ISO week number, so 2024-12-30 is 2024-W1."""
    week = F.weekofyear(F.to_date(day)).cast("string")
    return F.concat(F.substring(day, 1, 4), F.lit("-W"), week)


def week_start(day: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    return F.trunc(day, "week")


def explode_periods(day: ColumnOrName) -> Column:
    """Generator: the day, ISO week and month that a date lies in, as `grain` and `period_start`."""
    starts = {
        "day": as_column(day),
        "week": week_start(day),
        "month": F.trunc(day, "month"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return F.inline(F.array(*periods))


def lookback_start(day: ColumnOrName) -> Column:
    """The first date on which a purchase makes this date's buyer an existing one."""
    return F.add_months(day, -12 * HISTORY_YEARS)


def time_bucket_start(micros: ColumnOrName, length: int) -> Column:
    """The greatest multiple of `length` microseconds that is not after a time."""
    micros = as_column(micros)
    return micros - F.pmod(micros, F.lit(length))


def utc_day(micros: ColumnOrName) -> Column:
    """The date of a time in UTC, which need not be the reporting day of its event."""
    return F.date_from_unix_date(
        (time_bucket_start(micros, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    )
