"""Co-occurrence counts of item pairs within groups, with large groups split across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 256


def co_occurrence_counts(items: DataFrame, group: Sequence[str], item: str, chunk: int = DEFAULT_CHUNK,
                         left: str = "item_a", right: str = "item_b", out: str = "groups") -> DataFrame:
    """For every unordered pair of distinct items, the number of groups holding both.

    ``items`` holds distinct (group..., item) rows.  Each group's items are
    numbered and cut into chunks of ``chunk`` items; the pairs of a group are
    produced per pair of chunks, keyed by (group, chunk a, chunk b), so a
    large group is spread over many join tasks, none of which forms more than
    ``chunk * chunk`` pairs.  A group within one chunk is joined with itself
    once, as a plain self-join would.  Pair counts are combined map-side
    before the shuffle on the pair.  Output: ``left < right`` and the count.
    """
    g = list(group)
    numbered = items.select(*g, item).withColumn(
        "_chunk", ((F.row_number().over(Window.partitionBy(*g).orderBy(item)) - 1) / chunk).cast("int")
    )
    last = numbered.groupBy(*g).agg(F.max("_chunk").alias("_last"))
    tagged = numbered.join(last, g)
    # a row of chunk c meets chunks c..last on the left side and chunks 0..c on the right side
    lhs = tagged.select(*g, F.col(item).alias(left), F.col("_chunk").alias("_ca"),
                        F.explode(F.sequence(F.col("_chunk"), F.col("_last"))).alias("_cb"))
    rhs = tagged.select(*g, F.col(item).alias(right), F.col("_chunk").alias("_cb"),
                        F.explode(F.sequence(F.lit(0), F.col("_chunk"))).alias("_ca"))
    pairs = lhs.join(rhs, [*g, "_ca", "_cb"]).filter(F.col(left) < F.col(right))
    return pairs.groupBy(left, right).agg(F.count(F.lit(1)).alias(out))
