"""Reduce delivered feeds to their current state.

A feed may deliver a record several times: exact re-deliveries and newer
versions.  Both reductions here are hash aggregations on the record key, so
Spark combines map-side, shuffles once on the key and never sorts the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Rows equal in ``key`` and ``order`` must be equal in all columns (exact
    re-deliveries), which makes the result deterministic.  Each column is
    taken with ``max_by(column, order)``; for fixed-width columns that keeps
    the aggregation buffer fixed-width, so Spark plans a hash aggregate with
    partial (map-side) aggregation instead of a sort.  A NULL in the newest
    version (a rental still out) is kept as NULL.
    """
    others = [c for c in df.columns if c not in (key, order)]
    aggs = [F.max_by(c, order).alias(c) for c in others] + [F.max(order).alias(order)]
    return df.groupBy(key).agg(*aggs).select(*df.columns)


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` value for a feed whose rows equal in ``key`` are copies."""
    return df.dropDuplicates([key])
