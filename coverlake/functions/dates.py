"""Date arithmetic and reporting periods.

Accounting months are represented as a *month index*, the number of months since January of year 0.
This reduces month ranges, differences and sequences to integer arithmetic.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    @classmethod
    def trailing_months(cls, end: date, months: int) -> Period:
        """Return the period of ``months`` months ending on ``end``."""
        next_day = end + ONE_DAY
        start_month = _first_day(_to_month_index(next_day) - months)
        return cls(
            start_month.replace(day=min(next_day.day, _last_day(start_month).day)), end
        )

    @classmethod
    def trailing_days(cls, end: date, days: int) -> Period:
        """Return the period of ``days`` days ending on ``end``."""
        return cls(end - timedelta(days=days - 1), end)

    @classmethod
    def coming_days(cls, as_of: date, days: int) -> Period:
        """Return the period of ``days`` days starting the day after ``as_of``."""
        return cls(as_of + ONE_DAY, as_of + timedelta(days=days))

    @classmethod
    def accounting_months(cls, as_of: date, months: int) -> Period:
        """Return ``months`` full calendar months, ending with the month containing ``as_of``."""
        return cls.trailing_months(_last_day(as_of), months)

    @property
    def first_month(self) -> int:
        """The month index of the start date."""
        return _to_month_index(self.start)

    @property
    def last_month(self) -> int:
        """The month index of the end date."""
        return _to_month_index(self.end)

    def months_before(self, months: int) -> Period:
        """Return the period of ``months`` months ending the day before this period starts."""
        return Period.trailing_months(self.start - ONE_DAY, months)

    def contains(self, date_col: str) -> Column:
        """Return whether a date column falls within the period."""
        return F.col(date_col).between(
            _date_literal(self.start), _date_literal(self.end)
        )

    def contains_key(self, key_col: str) -> Column:
        """Return whether a date key column falls within the period; supports predicate pushdown."""
        return F.col(key_col).between(
            date_key(_date_literal(self.start)), date_key(_date_literal(self.end))
        )

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """Return whether the inclusive range ``start_col`` to ``end_col`` overlaps the period."""
        return (F.col(start_col) <= self.end) & (F.col(end_col) >= self.start)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key_col: str) -> Column:
    """Convert a ``yyyyMMdd`` integer key to a date; the inverse of :func:`date_key`."""
    year = (F.col(key_col) / 10000).cast("int")
    month = (F.col(key_col) / 100).cast("int") % 100
    return F.make_date(year, month, F.col(key_col) % 100)


def month_index(date_col: Column | str) -> Column:
    """Convert a date to its month index."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: str) -> Column:
    """Convert a month index to the first day of that month."""
    return F.make_date(_year(index), _month(index), F.lit(1))


def month_key(index: str) -> Column:
    """Convert a month index to the date key of that month's first day."""
    return _year(index) * 10000 + _month(index) * 100 + 1


def month_label(index: str) -> Column:
    """Format a month index as ``yyyy-MM``."""
    year = _year(index).cast("string")
    month = _month(index).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month, 2, "0"))


def whole_months(since: Column | str, as_of: date) -> Column:
    """Count completed months from ``since`` to ``as_of``; negative if ``since`` is later.

    If ``as_of`` is a month end, that month counts as complete regardless of the start day.
    """
    months = _to_month_index(as_of) - month_index(since)
    if as_of == _last_day(as_of):
        return months
    return months - (F.dayofmonth(since) > as_of.day).cast("int")


def whole_years(since: Column | str, as_of: date) -> Column:
    """Count completed years from ``since`` to ``as_of``; negative if ``since`` is later."""
    return F.floor(whole_months(since, as_of) / 12).cast("int")


def _date_literal(day: date) -> Column:
    """Build a SQL date literal, since ``lit`` cannot handle years with fewer than four digits."""
    return F.expr(f"DATE '{day.isoformat()}'")


def _year(index: str) -> Column:
    return (F.col(index) / 12).cast("int")


def _month(index: str) -> Column:
    return F.col(index) % 12 + 1


def _to_month_index(day: date) -> int:
    return day.year * 12 + day.month - 1


def _first_day(index: int) -> date:
    return date(index // 12, index % 12 + 1, 1)


def _last_day(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])
