"""Column expressions shared by the report and the analytics jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.  Timestamps are zone-less, and no
expression here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: str | Column) -> Column:
    """Calendar date of a zone-less timestamp: the report's day bucket."""
    return col(ts).cast("date")


def month_of(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(day_of(ts), "month")


def week_of(ts: str | Column) -> Column:
    """Monday of the timestamp's ISO week, as a date."""
    return F.date_trunc("week", col(ts)).cast("date")


def elapsed_whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    47 hours give 1 and minus 36 hours give -1 (a calendar ``datediff`` would
    give 2 for those 47 hours).  NULL when either end is NULL, e.g. while a
    rental is still out.  Integer result.
    """
    return F.extract(F.lit("DAY"), col(end) - col(start))


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Exact elapsed microseconds from ``start`` to ``end`` as a long (negative when ``end`` is earlier)."""
    gap = col(end) - col(start)
    return (
        F.extract(F.lit("DAY"), gap).cast("long") * 86_400_000_000
        + F.extract(F.lit("HOUR"), gap).cast("long") * 3_600_000_000
        + F.extract(F.lit("MINUTE"), gap).cast("long") * 60_000_000
        + (F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("long")
    )


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double; negative when ``end`` is earlier."""
    return elapsed_micros(start, end) / 3_600_000_000.0


def days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed days from ``start`` to ``end`` as a double, microsecond exact."""
    return elapsed_micros(start, end) / 86_400_000_000.0


def exact_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` in exact decimal arithmetic, rounded half away from zero.

    NULL when ``count`` is 0, e.g. a day whose rentals are all still out.
    """
    quotient = total.cast("decimal(20,0)") / count.cast("decimal(20,0)")
    return F.when(count > 0, F.round(quotient, scale))


def exact_percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """``part * 100 / whole``, exact, rounded half away from zero (23 of 160 gives 14.38)."""
    return exact_mean(part * 100, whole, scale)


def integer_percent(part: Column, whole: Column) -> Column:
    """``part * 100`` divided by ``whole`` in integer arithmetic, truncated (2 of 3 gives 66).

    NULL when ``whole`` is 0 or NULL.
    """
    scaled = part * 100
    # scaled - scaled % whole is an exact multiple of whole, so the division is exact.
    return F.when(whole != 0, ((scaled - scaled % whole) / whole).cast("bigint"))


def display_name(first: str | Column, last: str | Column) -> Column:
    """``first``, one space, ``last``; a NULL part reads as empty text, the space always stays."""
    return F.concat(F.coalesce(col(first), F.lit("")), F.lit(" "), F.coalesce(col(last), F.lit("")))
