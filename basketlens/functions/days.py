"""Arithmetic on day numbers. The first week and the first period of any length start on day 1."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_diff,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    to_date,
    when,
)

# Calendar date of day 1, used to convert arrival timestamps to day numbers.
FIRST_DATE = "2021-01-04"

# Maximum number of distinct days a job will list on the driver (nearly three centuries).
MAX_DAYS = 100_000


@dataclass(frozen=True, order=True)
class DayRange:
    """An inclusive range of days from ``first`` to ``last``."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"day range ends before it starts: {self.first} to {self.last}"
            )

    @property
    def label(self) -> str:
        """The range formatted for file names, such as ``day29-day56``."""
        return f"day{self.first}-day{self.last}"

    def holds(self, day_column: str = "day") -> Column:
        """Return a filter on this range that supports predicate pushdown."""
        return col(day_column).between(self.first, self.last)

    def overlaps(self, other: "DayRange") -> bool:
        """Return whether the two ranges share at least one day."""
        return self.first <= other.last and other.first <= self.last

    def covers(self, other: "DayRange") -> bool:
        """Return whether this range contains every day of ``other``."""
        return other.is_within(self.stretches())

    def is_within(self, day_ranges: Iterable["DayRange"]) -> bool:
        """Return whether ``day_ranges`` together cover every day from ``first`` to ``last``."""
        first_uncovered_day = self.first
        for day_range in sorted(day_ranges):
            if day_range.first <= first_uncovered_day <= day_range.last:
                first_uncovered_day = day_range.last + 1
        return first_uncovered_day > self.last

    def stretches(self) -> list["DayRange"]:
        """Return the days as contiguous ranges."""
        return [self]

    def listed(self) -> list[int] | None:
        """Return the individual days if they may be non-contiguous, otherwise None."""
        return None

    def meets_period(self, start_day: Column, period_days: int) -> Column:
        """Check whether any of the days is in the period of ``period_days`` from ``start_day``."""
        return start_day.between(self.first - period_days + 1, self.last)


@dataclass(frozen=True)
class DaySet(DayRange):
    """A subset of the days from ``first`` to ``last``, such as those affected by an input batch."""

    members: tuple[int, ...]

    @classmethod
    def of(cls, days: Iterable[int]) -> "DaySet":
        """Create a ``DaySet`` from one or more days."""
        members = tuple(sorted(set(days)))
        return cls(members[0], members[-1], members)

    def holds(self, day_column: str = "day") -> Column:
        return super().holds(day_column) & expr(
            f"`{day_column}` IN ({', '.join(map(str, self.members))})"
        )

    def overlaps(self, other: DayRange) -> bool:
        return any(other.first <= day <= other.last for day in self.members)

    def stretches(self) -> list[DayRange]:
        members = set(self.members)
        range_starts = (day for day in self.members if day - 1 not in members)
        range_ends = (day for day in self.members if day + 1 not in members)
        return list(map(DayRange, range_starts, range_ends))

    def listed(self) -> list[int]:
        return list(self.members)

    def meets_period(self, start_day: Column, period_days: int) -> Column:
        return start_day.isin(
            sorted({day - (day - 1) % period_days for day in self.members})
        )


def day_number(timestamp: Column | str) -> Column:
    """Convert a timestamp to the day number of its date."""
    return date_diff(to_date(timestamp), lit(FIRST_DATE).cast("date")).cast("long") + 1


def period_number(day: Column, period_days: int) -> Column:
    """Return the zero-based index of the period containing ``day``; negative before day 1."""
    return floor((day.cast("long") - 1) / period_days)


def period_start(day: Column, period_days: int) -> Column:
    """Return the first day of the period of length ``period_days`` that contains ``day``."""
    return period_number(day, period_days) * period_days + 1


def day_of_week(day: Column) -> Column:
    """Return the position of ``day`` in its week, from 1 to 7."""
    return (pmod(day.cast("long") - 1, lit(7)) + 1).cast("int")


def day_sequence(first_day: Column, last_day: Column) -> Column:
    """Return the inclusive array of days, or null if a bound is null or the bounds are reversed."""
    return when(first_day <= last_day, sequence(first_day, last_day))


def is_valid_hhmm(time: Column) -> Column:
    """Check whether an integer is a valid time of day in HHMM format."""
    return time.between(0, 2359) & (pmod(time, lit(100)) < 60)
