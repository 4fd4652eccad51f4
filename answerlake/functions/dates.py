"""Date ranges used to filter projects."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

DateLike = str | dt.date

# Lookback window for selecting projects to sync.
SYNC_WINDOW_DAYS = 365

_SECONDS_PER_DAY = 86_400


def parse_date(value: DateLike, arg_name: str) -> dt.date:
    """Parse a valid ``YYYY-MM-DD`` date, or raise a ``ValueError`` that mentions ``arg_name``."""
    text = str(value)
    try:
        parsed = dt.date.fromisoformat(text)
    except ValueError:
        parsed = None
    if parsed is None or parsed.isoformat() != text:
        raise ValueError(
            f"{arg_name} must be a real date written YYYY-MM-DD, not {value!r}"
        )
    return parsed


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of whole days from ``start`` to ``end``. ``None`` means unbounded."""

    start: dt.date | None = None
    end: dt.date | None = None

    @classmethod
    def between(
        cls, start_date: DateLike | None = None, end_date: DateLike | None = None
    ) -> "DateRange":
        """Build a range from bounds given as dates or strings."""
        return cls(
            None if start_date is None else parse_date(start_date, "start_date"),
            None if end_date is None else parse_date(end_date, "end_date"),
        )

    @classmethod
    def trailing(
        cls, as_of: DateLike | None = None, days: int = SYNC_WINDOW_DAYS
    ) -> "DateRange":
        """Build the range from ``days`` before ``as_of`` through ``as_of`` (default: today)."""
        end = dt.date.today() if as_of is None else parse_date(as_of, "as_of")
        return cls(end - dt.timedelta(days=days), end)

    @property
    def is_open(self) -> bool:
        """Whether the range is unbounded on both sides."""
        return self.start is None and self.end is None

    def contains(self, timestamp: Column) -> Column:
        """Check if a ``timestamp_ntz`` is in range; plain comparisons allow predicate pushdown."""
        in_range = lit(True)
        if self.start is not None:
            in_range &= timestamp >= _timestamp_literal(self.start, dt.time.min)
        if self.end is not None:
            in_range &= timestamp <= _timestamp_literal(self.end, dt.time.max)
        return in_range


def days_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in fractional days, or null if negative."""
    seconds = (end - start).cast("decimal(20,6)").cast("double")
    return when(end >= start, seconds / _SECONDS_PER_DAY)


def _timestamp_literal(day: dt.date, time: dt.time) -> Column:
    return lit(dt.datetime.combine(day, time).isoformat()).cast("timestamp_ntz")
