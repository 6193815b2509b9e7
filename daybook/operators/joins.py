"""Join helpers: the report's chained left join and a lookup that spreads hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def chain_left_join(first: DataFrame, stages: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join ``stages`` one after another, each on the previous stage's ``key``.

    Stage ``i`` matches only when its key equals the key of stage ``i-1`` as
    joined so far, so a key missing from one stage leaves every later stage
    unmatched.  Each stage's key is renamed ``{key}__{i}`` to keep the
    self-joins of frames derived from one source unambiguous; the renamed
    keys stay in the result for the caller to use or drop.
    """
    acc = first.withColumnRenamed(key, f"{key}__0")
    prev = f"{key}__0"
    for i, stage in enumerate(stages, start=1):
        cur = f"{key}__{i}"
        right = stage.withColumnRenamed(key, cur)
        acc = acc.join(right, F.col(prev) == F.col(cur), "left")
        prev = cur
    return acc


def skew_aware_lookup(facts: DataFrame, lookup: DataFrame, key: str, how: str = "left",
                      keys: DataFrame | None = None, hot_share: float = 0.01) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with one row per ``key``, without one task per hot key.

    Keys with more than ``hot_share`` of the rows (at most ``1 / hot_share``
    of them) get their lookup rows by broadcast; all others by a shuffle, in
    which rows that need nothing from it (hot or NULL keys) are spread by a
    hash of the whole row.  ``keys`` is a cheaper frame to count the keys in,
    such as the table that ``facts`` derive from; it decides the plan only.
    The result equals ``facts.join(lookup, key, how)`` for ``how`` in
    ``"left"`` and ``"inner"``.
    """
    keys = (facts if keys is None else keys).select(key)
    many = keys.count() * hot_share
    hot = [r[key] for r in keys.groupBy(key).count().filter((F.col("count") > many) & F.col(key).isNotNull()).collect()]
    is_hot = F.col(key).isin(hot)
    found = [c for c in lookup.columns if c != key]
    few = lookup.filter(is_hot).select(F.col(key).alias("_hot"), F.struct(F.lit(True), *found).alias("_hot_row"))
    rest = lookup.filter(~is_hot).select(F.col(key).cast("string").alias("_rest"), F.struct(F.lit(True), *found).alias("_rest_row"))
    spread = F.concat(F.lit("row "), F.xxhash64(*facts.columns).cast("string"))
    joined = (
        facts.withColumn("_key", F.when(is_hot | F.col(key).isNull(), spread).otherwise(F.col(key).cast("string")))
        .join(F.broadcast(few), F.col(key) == F.col("_hot"), "left")
        .join(rest, F.col("_key") == F.col("_rest"), "left")
        .withColumn("_row", F.coalesce("_hot_row", "_rest_row"))
    )
    if how == "inner":
        joined = joined.filter(F.col("_row").isNotNull())
    return joined.select(key, *[c for c in facts.columns if c != key], *[F.col("_row")[c].alias(c) for c in found])
