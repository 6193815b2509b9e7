"""As-of join: the latest earlier row of the same key, however many rows a key has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import run_folder


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, partitions: int | None = None) -> DataFrame:
    """``left`` with a struct column ``as_of``: the ``right`` row of its ``key`` with the greatest time at or before its own.

    ``as_of`` is null where there is none, as for a null key or time.  Rows
    of ``right`` equal in key and time must be equal in everything.  Both
    sides are sorted together by key and time into ranges, so a hot key
    spreads over several tasks; a range's first rows take the last ``right``
    row of the ranges before it, of which there is one per range.
    """
    spark = left.sparkSession
    matched = left.filter(F.col(key).isNotNull() & F.col(left_time).isNotNull())
    version = F.struct(*[c for c in right.columns if c != key])
    rows = right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_time).alias("_time"), version.alias("_version"), F.lit(None).cast(left.schema).alias("_row")
    ).unionAll(matched.select(
        F.col(key).alias("_key"), F.col(left_time).alias("_time"), F.lit(None).cast(right.drop(key).schema).alias("_version"),
        F.struct(*left.columns).alias("_row"),
    ))
    asks = F.col("_row").isNotNull()  # a version holds from its own time on, so it stands before rows of that time
    folder = run_folder(spark, "as-of")
    count = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    # written once, since a second run may draw other ranges
    rows.repartitionByRange(count, "_key", "_time", asks).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    ranged = spark.read.parquet(folder)

    last = ranged.filter(~asks).groupBy("_range").agg(F.max(F.struct("_key", "_time")).alias("_at"), F.max_by("_version", F.struct("_key", "_time")).alias("_held"))
    ranges = spark.range(count).select(F.col("id").cast("int").alias("_range")).join(last, "_range", "left")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    end = F.when(F.col("_at").isNotNull(), F.struct(F.col("_at._key").alias("key"), F.col("_held").alias("version")))
    carried = ranges.select("_range", F.last(end, ignorenulls=True).over(before).alias("_carried"))
    order = Window.partitionBy("_range", "_key").orderBy("_time", asks).rowsBetween(Window.unboundedPreceding, 0)
    found = ranged.withColumn("_latest", F.last("_version", ignorenulls=True).over(order)).filter(asks).join(F.broadcast(carried), "_range")
    held = F.coalesce("_latest", F.when(F.col("_carried.key") == F.col("_key"), F.col("_carried.version")))
    unmatched = left.filter(F.col(key).isNull() | F.col(left_time).isNull())
    return found.select("_row.*", held.alias("as_of")).unionByName(unmatched.withColumn("as_of", F.lit(None).cast(right.drop(key).schema)))
