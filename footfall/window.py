"""The range of reporting days that one run covers."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTORY_YEARS = 2

# Defaults for jobs that are run without explicit dates.
DEFAULT_START = date(2024, 10, 1)
DEFAULT_END = date(2024, 10, 31)
DEFAULT_DAY = date(2024, 10, 2)

DateLike = date | str


@dataclass(frozen=True)
class ExtractWindow:
    """An inclusive date range from `start` to `end`. Empty if `start` is after `end`."""

    start: date
    end: date

    @classmethod
    def of(cls, start: DateLike, end: DateLike) -> "ExtractWindow":
        return cls(as_date(start), as_date(end))

    @property
    def days(self) -> list[date]:
        return [
            self.start + timedelta(days=n)
            for n in range((self.end - self.start).days + 1)
        ]

    @property
    def lookback(self) -> "ExtractWindow":
        """The purchase history range used to identify existing buyers in this window."""
        return ExtractWindow(
            years_before(self.start, HISTORY_YEARS), self.end - timedelta(days=1)
        )

    def holds_event(self) -> Column:
        """Return a predicate matching rows whose `event_date` is in the window.

        The column is compared as a string: yyyy-MM-dd sorts chronologically, and without a cast
        the filter prunes partitions and Parquet row groups.
        """
        return F.col("event_date").between(str(self.start), str(self.end))

    def rows_of(self, events: DataFrame) -> DataFrame:
        return events.where(self.holds_event())


def as_date(day: DateLike) -> date:
    return date.fromisoformat(day) if isinstance(day, str) else day


def years_before(day: date, years: int) -> date:
    """Subtract `years` from `day`, clamping 29 February to the 28th in non-leap years."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)
