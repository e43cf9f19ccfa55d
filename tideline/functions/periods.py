"""Period arithmetic for the six boundary units, on Python values and as column expressions.

All timestamps are timezone-naive. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` use
the session time zone and start weeks on Monday, so periods are numbered from a fixed epoch instead.
"""

from calendar import monthrange
from datetime import date, datetime, timedelta
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideline.errors import InvalidSetup

# Midnight on a January 1 that was a Sunday, so it aligns with a period start for every unit.
EPOCH = datetime(2023, 1, 1)

UNIX_EPOCH = datetime(1970, 1, 1)


class Unit(Enum):
    """The interval between boundaries, measured in either months or hours."""

    YEAR = (12, 0)
    QUARTER = (3, 0)
    MONTH = (1, 0)
    WEEK = (0, 168)
    DAY = (0, 24)
    HOUR = (0, 1)

    def __init__(self, months: int, hours: int):
        self.months = months
        self.hours = hours

    @classmethod
    def parse(cls, name: "str | Unit") -> "Unit":
        """Look up a unit by name, case-insensitively."""
        if isinstance(name, Unit):
            return name
        if name.upper() not in cls.__members__:
            raise InvalidSetup(
                f"unknown unit {name!r}; use one of {', '.join(cls.__members__)}"
            )
        return cls[name.upper()]

    def ordinal(self, timestamp: datetime) -> int:
        """Return the index of the period containing ``timestamp``; adjacent periods differ by one."""
        if self.months:
            return (
                (timestamp.year - EPOCH.year) * 12 + timestamp.month - 1
            ) // self.months
        return (timestamp - EPOCH) // timedelta(hours=self.hours)

    def add(self, timestamp: datetime, count: int) -> datetime:
        """Add ``count`` units to ``timestamp``, clamping the day to the end of a shorter month."""
        years, month = divmod(timestamp.month - 1 + count * self.months, 12)
        year, month = timestamp.year + years, month + 1
        day = min(timestamp.day, monthrange(year, month)[1])
        return timestamp.replace(year, month, day) + timedelta(hours=count * self.hours)

    def start(self, timestamp: datetime, ahead: int = 0) -> datetime:
        """Truncate ``timestamp`` to the start of its period, then advance by ``ahead`` periods."""
        return self.add(EPOCH, self.ordinal(timestamp) + ahead)

    def series(self, first: datetime, last: datetime) -> list[datetime]:
        """Return timestamps one unit apart, from ``first`` through the period containing ``last``."""
        return [
            self.add(first, n)
            for n in range(self.ordinal(last) - self.ordinal(first) + 1)
        ]


# A fixed unit, or a column of upper-case unit names when the unit varies by row.
AnyUnit = Unit | Column


def time_literal(timestamp: datetime) -> Column:
    """Return a timestamp_ntz literal; ``lit`` would shift a datetime by the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp}'")


def date_literal(day: date) -> Column:
    return F.expr(f"DATE '{day.year:04}-{day.month:02}-{day.day:02}'")


def integer_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def _unit_length(unit: Column, measure: str) -> Column:
    """Look up a unit's length in ``months`` or ``hours``; null if the unit uses the other measure."""
    entries = [
        f"'{member.name}', {getattr(member, measure)}"
        for member in Unit
        if getattr(member, measure)
    ]
    return F.try_element_at(F.expr(f"map({', '.join(entries)})"), unit)


def _dispatch_by_measure(unit: AnyUnit, months_fn, hours_fn) -> Column:
    if isinstance(unit, Unit):
        return months_fn(unit.months) if unit.months else hours_fn(unit.hours)
    return F.coalesce(
        months_fn(_unit_length(unit, "months")), hours_fn(_unit_length(unit, "hours"))
    )


def unit_ordinal(timestamp: Column, unit: AnyUnit) -> Column:
    """Column equivalent of ``Unit.ordinal``."""
    periods = _dispatch_by_measure(
        unit,
        lambda months: ((F.year(timestamp) - EPOCH.year) * 12 + F.month(timestamp) - 1)
        / months,
        lambda hours: (
            F.datediff(timestamp, date_literal(EPOCH)) * 24 + F.hour(timestamp)
        )
        / hours,
    )
    return F.floor(periods)


def add_units(timestamp: Column, count: Column, unit: AnyUnit) -> Column:
    """Column equivalent of ``Unit.add``."""
    return _dispatch_by_measure(
        unit,
        lambda months: F.timestamp_add("MONTH", count * months, timestamp),
        lambda hours: F.timestamp_add("HOUR", count * hours, timestamp),
    )


def ordinal_start(ordinal: Column, unit: AnyUnit) -> Column:
    """Return the start of the period with the given ordinal."""
    return add_units(time_literal(EPOCH), ordinal, unit)


def unit_start(timestamp: Column, unit: AnyUnit, ahead: Column | int = 0) -> Column:
    """Column equivalent of ``Unit.start``."""
    return ordinal_start(unit_ordinal(timestamp, unit) + ahead, unit)


def units_between(start: Column, end: Column, unit: AnyUnit) -> Column:
    """Count the period boundaries crossed: January 31 to February 1 counts as one month."""
    return unit_ordinal(end, unit) - unit_ordinal(start, unit)


def week_start(timestamp: Column) -> Column:
    """Return the date of the Sunday on or before ``timestamp``."""
    return F.date_sub(F.next_day(timestamp, "Sunday"), 7)


def elapsed_ticks(start: Column, end: Column, interval: timedelta) -> Column:
    """Count the whole intervals between ``start`` and a later ``end``."""
    return integer_div(
        end - start, F.expr(f"INTERVAL '{interval.total_seconds():f}' SECOND")
    )


def period_label(timestamp: Column, unit: AnyUnit) -> Column:
    """Format a period label such as 2024, 2024_Q1, 2024_01, 2024_W02, 2024_01_07 or 2024_01_07_09.

    Week 01 starts on January 1 and every later week on a Sunday, so a week that spans two years has
    two labels.
    """
    year = F.year(timestamp)
    month = F.month(timestamp)
    day = F.day(timestamp)
    week = (
        integer_div(F.datediff(timestamp, week_start(F.trunc(timestamp, "year"))), 7)
        + 1
    )
    formats = {
        Unit.YEAR: ("%04d", year),
        Unit.QUARTER: ("%04d_Q%d", year, F.quarter(timestamp)),
        Unit.MONTH: ("%04d_%02d", year, month),
        Unit.WEEK: ("%04d_W%02d", year, week),
        Unit.DAY: ("%04d_%02d_%02d", year, month, day),
        Unit.HOUR: ("%04d_%02d_%02d_%02d", year, month, day, F.hour(timestamp)),
    }
    if isinstance(unit, Unit):
        label = F.format_string(*formats[unit])
    else:
        label = F.coalesce(
            *(
                F.when(unit == member.name, F.format_string(*formats[member]))
                for member in Unit
            )
        )
    return F.when(timestamp.isNotNull(), label)
