"""Time intervals: what overlaps, and what is covered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merged_intervals(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """The time covered by each key's intervals, as intervals that neither overlap nor touch.

    ``end`` is exclusive; intervals that end at or before their start cover nothing.
    """
    order = Window.partitionBy(*keys).orderBy(start, end)
    covered_to = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col(start) > covered_to, F.lit(True)).cast("int")
    return (
        df.filter(F.col(end) > F.col(start)).withColumn("_begins", begins)
        .withColumn("_run", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_run").agg(F.min(start).alias(start), F.max(end).alias(end))
        .drop("_run")
    )


def intervals_at_level(df: DataFrame, keys: Sequence[str], start: str, end: str, level: Column) -> DataFrame:
    """The times at which as many of a key's intervals are open as ``level`` says: keys, start, end.

    ``level`` is the same on all rows of a key.  Starts and ends are swept in
    order of time with a running count, so no two intervals are compared.
    Times that touch come out as one.
    """
    changes = df.filter(F.col(end) > F.col(start)).select(*keys, level.alias("_level"), F.explode(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("by")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("by"))
    )).alias("_change"))
    # changes at one moment that cancel each other out leave no trace
    moments = changes.groupBy(*keys, "_level", F.col("_change.at").alias(start)).agg(F.sum("_change.by").alias("_by")).filter("_by <> 0")
    order = Window.partitionBy(*keys).orderBy(start)
    return (
        moments.withColumn("_open", F.sum("_by").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn(end, F.lead(start).over(order))
        .filter(F.col("_open") == F.col("_level")).select(*keys, start, end)
    )
