"""Operators over short day-keyed series (one row per day after aggregation)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_present(df: DataFrame, order: str, value: str | Column) -> Column:
    """``value`` on the previous row present in ``order`` (gaps skipped); NULL on the first.

    The window has no partition: use it only on aggregated series (one row
    per day), never on facts.
    """
    return F.lag(value, 1).over(Window.orderBy(order))


def calendar(spark, first_day: str, last_day: str, name: str = "day") -> DataFrame:
    """One row per calendar day from ``first_day`` to ``last_day`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias(name)
    )

