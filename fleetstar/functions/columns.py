"""Column expressions shared by loads and reports.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse calendar (dim_date) spans these days; dates outside are typing errors.
CALENDAR_START = dt.date(2018, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Business periods around the pandemic, inclusive bounds, used by the period reports.
PERIODS: tuple[tuple[str, dt.date, dt.date], ...] = (
    ("pre_covid", dt.date(2018, 1, 1), dt.date(2020, 2, 29)),
    ("covid", dt.date(2020, 3, 1), dt.date(2022, 6, 30)),
    ("post_covid", dt.date(2022, 7, 1), dt.date(2030, 12, 31)),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime | str) -> Column:
    """A zoneless timestamp literal (compares with ``timestamp_ntz`` columns)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def date_key(d: str | Column) -> Column:
    """yyyymmdd integer key of a date; null for a null date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when reversed)."""
    return F.datediff(_col(later), _col(earlier)).cast("int")


def norm_text(c: str | Column) -> Column:
    """Group value of free text: surrounding white space trimmed, lower case."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first last``; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def age_at(birth: str | Column, as_of: dt.date) -> Column:
    """Age as a difference of calendar years (the documented definition)."""
    return (F.lit(as_of.year) - F.year(_col(birth))).cast("int")


def in_calendar(d: str | Column) -> Column:
    d = _col(d)
    return d.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))


def covid_period(d: str | Column) -> Column:
    """'pre_covid', 'covid' or 'post_covid'; null outside the calendar or for null."""
    d = _col(d)
    expr = None
    for name, start, end in PERIODS:
        cond = d.between(F.lit(start), F.lit(end))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when the values differ, nulls comparing equal only to nulls."""
    return ~a.eqNullSafe(b)


def array_median(values: Column) -> Column:
    """The median of an array's numbers; of an even count the mean of the middle two."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2
