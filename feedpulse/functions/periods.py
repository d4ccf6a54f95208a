"""Helpers for date ranges, calendar periods and 15-minute slots.

Event times are timezone-naive UTC, and nothing here depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
SLOT = timedelta(minutes=15)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def before(cls, run_date: date, days: int = 1) -> DateRange:
        """Return the last ``days`` complete days before ``run_date``."""
        return cls(run_date - days * DAY, run_date - DAY)

    @classmethod
    def parse(cls, text: str) -> DateRange:
        """Parse a range such as ``2022-06-13..2022-06-19``, or a single date."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def days(self) -> list[date]:
        return [
            self.first + offset * DAY
            for offset in range((self.last - self.first).days + 1)
        ]

    def covers(self, column: str = "event_date") -> Column:
        """Return a predicate for this range. It enables partition pruning on date-partitioned logs."""
        return F.col(column).between(date_literal(self.first), date_literal(self.last))


def build_date_ranges(
    days: Iterable[date], max_days: int | None = None
) -> list[DateRange]:
    """Group the given dates into contiguous ranges of at most ``max_days`` days."""
    ranges: list[DateRange] = []
    for day in sorted(set(days)):
        if (
            ranges
            and ranges[-1].last + DAY == day
            and (day - ranges[-1].first).days != max_days
        ):
            ranges[-1] = DateRange(ranges[-1].first, day)
        else:
            ranges.append(DateRange(day, day))
    return ranges


def on_or_after(day: date, column: str | Column = "event_date") -> Column:
    """Return a predicate matching dates on or after ``day``."""
    return F.to_date(column) >= date_literal(day)


def on_dates(days: Iterable[date], column: str = "event_date") -> Column:
    """Return a predicate matching any of the given dates."""
    dates_sql = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(f"{column} IN ({dates_sql})") if dates_sql else F.lit(False)


def utc_now() -> Column:
    """Return the query start time in UTC."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def time_literal(timestamp: datetime) -> Column:
    return F.lit(_to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def floor_to_slot(timestamp: datetime, duration: timedelta = SLOT) -> datetime:
    """Round ``timestamp`` down to the start of its slot."""
    timestamp = _to_naive_utc(timestamp)
    return timestamp - (timestamp - datetime(1970, 1, 1)) % duration


def slot_start(column: str | Column = "ts", duration: timedelta = SLOT) -> Column:
    """Return the start of the slot (tumbling window) containing a timestamp. The start is inclusive."""
    return F.window(column, format_interval(duration))["start"]


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and triggers."""
    return f"{int(duration.total_seconds())} seconds"


def period_start(grain: str, column: str | Column = "event_date") -> Column:
    """Truncate a date to the start of its ``day``, ``week`` (Monday) or ``month``."""
    if grain not in ("day", "week", "month"):
        raise ValueError(f"unknown grain {grain!r}")
    return F.to_date(column) if grain == "day" else F.trunc(column, grain)


def explode_grains(*grains: str) -> Column:
    """Explode each row into one row per grain, adding ``grain`` and ``period_start``."""
    periods = [
        F.struct(F.lit(grain).alias("grain"), period_start(grain).alias("period_start"))
        for grain in grains
    ]
    return F.inline(F.array(*periods))


def day_label(column: str = "event_date") -> Column:
    """Format a date as a chart label, such as ``26.06``."""
    return F.format_string("%02d.%02d", F.day(column), F.month(column))


def time_label(column: str) -> Column:
    """Format a timestamp for display, such as ``27.06.2022 18:45``."""
    parts = [extract(column) for extract in (F.day, F.month, F.year, F.hour, F.minute)]
    return F.format_string("%02d.%02d.%04d %02d:%02d", *parts)


def _to_naive_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
