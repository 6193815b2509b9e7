"""Most and least frequent label per group, and top-k lists.

``label_extremes`` finds both ends of a count table in one aggregation: the
minimum of a struct (ordering key, is-NULL flag, label) picks the winner of
each group with a deterministic tie-break (label ascending in binary order,
NULL last).  No window and no per-group sort of the facts is needed, and the
input is already aggregated to one row per (group, label).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import run_folder


def _winner(order_key: Column, label: str) -> Column:
    return F.min(
        F.struct(
            order_key.alias("k"),
            F.col(label).isNull().alias("label_is_null"),
            F.col(label).alias("label"),
        )
    )


def label_extremes(
    counts: DataFrame,
    group: Sequence[str],
    label: str,
    count: str,
    *,
    top: tuple[str, str] | None = None,
    bottom: tuple[str, str] | None = None,
) -> DataFrame:
    """Per group, the label with the largest and/or smallest count, with that count.

    ``counts`` holds one row per (group, label).  ``top`` and ``bottom`` name
    the (label, count) output columns of each end; ties go to the label first
    in ascending binary order, NULL last.  A NULL label is a label like any
    other and can win.
    """
    aggs = []
    if top:
        aggs.append(_winner(-F.col(count), label).alias("_top"))
    if bottom:
        aggs.append(_winner(F.col(count), label).alias("_bottom"))
    out = counts.groupBy(*group).agg(*aggs)
    cols = [F.col(g) for g in group]
    if top:
        cols += [F.col("_top.label").alias(top[0]), (-F.col("_top.k")).alias(top[1])]
    if bottom:
        cols += [F.col("_bottom.label").alias(bottom[0]), F.col("_bottom.k").alias(bottom[1])]
    return out.select(*cols)


def first_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                      place: str = "place") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in column ``place``.

    Spark turns ``row_number() <= k`` into a per-group limit before the
    window, so each task keeps at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(place, F.row_number().over(w)).filter(F.col(place) <= k)


def competition_rank(df: DataFrame, group: Sequence[str], value: str, out: str) -> DataFrame:
    """``out`` = 1 + number of rows in the group with a strictly greater ``value``."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return df.withColumn(out, F.rank().over(w))


def global_positions(df: DataFrame, order: Sequence[Column], out: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Number every row 1..N in ``order`` without gathering the rows into one task.

    The frame is range-partitioned on ``order`` (partition ``i`` holds keys
    before partition ``i + 1``) and written once with its partition numbers,
    since a second run may sample other boundaries.  Rows are numbered within each partition, and each
    partition's first number is offset by the row counts of the partitions
    before it.  Only the per-partition counts (one row per partition) meet in
    a small window.  ``order`` must be a total order (end it with a unique
    column) for the numbering to be deterministic.
    """
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    folder = run_folder(df.sparkSession, "positions")
    df.repartitionByRange(int(n), *order).withColumn("_pid", F.spark_partition_id()).write.parquet(folder)
    ranged = df.sparkSession.read.parquet(folder)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid", (F.sum("_size").over(Window.orderBy("_pid")) - F.col("_size")).alias("_offset")
    )
    return (
        local.join(F.broadcast(offsets), "_pid")  # one row per partition
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )


def ntile_of_position(position: Column, total: Column, n: int) -> Column:
    """The ``ntile(n)`` group of a 1-based ``position`` among ``total`` rows.

    Groups are consecutive, their sizes differ by at most one and the larger
    groups come first, as SQL's ``NTILE`` defines them.
    """
    q = F.floor(total / n)
    r = total - q * n
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((position - big - 1) / q) + 1
    ).cast("int")
