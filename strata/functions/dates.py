"""Date parsing rules for ISO (``yyyy-MM-dd``) and compact (``yyyyMMdd``) text.

Dates are assembled from their digit fields with ``make_date`` after the
fields are range-checked, which is cheaper than a formatter parse (that builds
and discards an exception for every bad value) and exact about calendar
validity: Feb 30, month 13 and year 0 are all rejected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, _col


def _only_digits(t: Column) -> Column:
    return F.translate(t, "0123456789", "") == F.lit("")


def _assemble(ok: Column, y: Column, m: Column, d: Column) -> Column:
    """The date y-m-d when ``ok`` holds and the fields form a real calendar
    date from year 1; NULL otherwise.  The fields are ``try_cast`` ints, so
    evaluating them early (as common subexpressions) never raises."""
    fields_ok = ok & (y >= 1) & (m >= 1) & (m <= 12) & (d >= 1)
    in_month = d <= F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(fields_ok & in_month, F.make_date(y, m, d))


def parse_iso_date(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text as a date, NULL when it is not a real calendar date
    (year 1 or later).  The caller decides about trimming."""
    t = _col(c)
    y = F.substring(t, 1, 4).try_cast("int")
    m = F.substring(t, 6, 2).try_cast("int")
    d = F.substring(t, 9, 2).try_cast("int")
    shape = ((F.length(t) == 10) & (F.substring(t, 5, 1) == F.lit("-")) & (F.substring(t, 8, 1) == F.lit("-"))
             & _only_digits(F.concat(F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2))))
    return _assemble(shape, y, m, d)


def strict_iso_date(c: ColumnOrName, what: str) -> Column:
    """Like :func:`parse_iso_date`, but a non-NULL value that fails stops the job."""
    col = _col(c)
    d = parse_iso_date(col)
    return F.when(col.isNotNull() & d.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot convert {what} to date: "), col))
                  ).otherwise(d).cast("date")


def parse_compact_date(c: ColumnOrName) -> Column:
    """``yyyyMMdd`` text (trailing spaces ignored) as a date; NULL for ``0``,
    negatives, wrong lengths, non-digits and impossible dates such as Feb 30."""
    t = F.rtrim(_col(c))
    y = F.substring(t, 1, 4).try_cast("int")
    m = F.substring(t, 5, 2).try_cast("int")
    d = F.substring(t, 7, 2).try_cast("int")
    return _assemble((F.length(t) == 8) & _only_digits(t), y, m, d)


def null_after(c: ColumnOrName, as_of: dt.date | str) -> Column:
    """NULL for dates later than ``as_of``; earlier dates are kept."""
    col = _col(c)
    return F.when(col <= F.lit(as_of).cast("date"), col)


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` value: a Python datetime is taken as wall-clock time
    (no time-zone conversion); a Column is cast as it is."""
    if isinstance(value, dt.datetime):
        return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole calendar months from ``start`` to ``end``:
    ``12 * (year(end) - year(start)) + month(end) - month(start)``."""
    a, b = _col(start), _col(end)
    return (F.lit(12) * (F.year(b) - F.year(a)) + F.month(b) - F.month(a)).cast("int")
