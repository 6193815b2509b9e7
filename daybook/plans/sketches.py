"""Distinct customers of any date range from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.series import calendar
from daybook.plans.model import data_of
from daybook.session import run_folder

#: 16,384 registers: a standard error of 0.8%, and 16 KB for a busy day.
LG_REGISTERS = 14


def write_daily_customers(spark: SparkSession, source, folder: str) -> None:
    """Write one mergeable summary of the customers of each rental day to ``folder``."""
    data_of(spark, source).rentals.groupBy("rental_day").agg(F.hll_sketch_agg("customer_id", LG_REGISTERS).alias("customers")).write.parquet(folder)


def estimate_customers(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (first_day, last_day) with ``customers_est``, from ``summaries`` alone.

    Days are merged to months first where a range covers the whole month, so a
    range of years reads one summary a month.
    """
    month = F.trunc("day", "month")
    ranges = ranges.distinct()
    days = ranges.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    whole = (F.col("first_day") <= month) & (F.last_day("day") <= F.col("last_day"))
    parts = days.select("first_day", "last_day", F.when(whole, month).otherwise(F.col("day")).alias("start"), whole.alias("whole")).distinct()
    by_month = summaries.groupBy(F.trunc("rental_day", "month").cast("date").alias("start")).agg(F.hll_union_agg("customers").alias("customers"))
    parts_found = summaries.select(F.col("rental_day").alias("start"), F.lit(False).alias("whole"), "customers").unionAll(
        by_month.select("start", F.lit(True), "customers")
    )
    merged = parts.join(parts_found, ["start", "whole"]).groupBy("first_day", "last_day").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("n"))
    return ranges.join(merged, ["first_day", "last_day"], "left").select("first_day", "last_day", F.coalesce("n", F.lit(0)).cast("double").alias("customers_est"))


def distinct_customers_any_range(spark: SparkSession, source, first_day: str = "2024-01-01", last_day: str = "2025-12-31") -> DataFrame:
    """Estimated distinct customers of every run of whole calendar months between two days."""
    folder = run_folder(spark, "daily-customers")
    write_daily_customers(spark, source, folder)
    months = calendar(spark, first_day, last_day, "first_day").filter(F.dayofmonth("first_day") == 1)
    ends = F.transform(F.sequence(F.col("first_day"), F.lit(last_day).cast("date"), F.expr("interval 1 month")), lambda m: F.last_day(m))
    return estimate_customers(spark.read.parquet(folder), months.select("first_day", F.explode(ends).alias("last_day")))
