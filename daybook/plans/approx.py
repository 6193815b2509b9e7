"""Approximate, one-pass summaries with stated error bounds.

* distinct counts use mergeable HLL sketches (``hll_sketch_agg``, lgK 16):
  small sets are kept as exact coupon lists, larger ones as 65,536 registers
  with a relative standard error of about 0.4%, far inside a 5% tolerance;
* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``) with
  accuracy 10,000, a rank error of at most 0.01% of each group;
* heavy hitters are counted exactly per film: the key space is the film
  catalog, so the map-side partial aggregation holds at most one counter per
  film per task and the shuffle carries one row per film per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import elapsed_whole_days, month_of
from daybook.plans.model import data_of

SKETCH_LG_K = 16
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_customers(spark: SparkSession, source) -> DataFrame:
    """Per rental day: estimated distinct customers and distinct films (via inventory)."""
    d = data_of(spark, source)
    copies = d.table("inventory").select("inventory_id", "film_id")
    return (
        d.rentals.join(copies, "inventory_id", "left")
        .groupBy("rental_day")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_LG_K)).cast("double")
            .alias("customers_est"),
            F.hll_sketch_estimate(F.hll_sketch_agg("film_id", SKETCH_LG_K)).cast("double").alias("films_est"),
        )
    )


def approx_top_films(spark: SparkSession, source, share: float = 0.002) -> DataFrame:
    """Films taking at least ``share`` of all current rentals of known copies, with their counts."""
    d = data_of(spark, source)
    per_copy = d.current_rentals.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    per_film = (
        per_copy.join(d.table("inventory").select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id").agg(F.sum("n").alias("n"))
    )
    # one row per catalog film: the total is a window over a bounded set
    total = F.sum("n").over(Window.partitionBy())
    return (
        per_film.withColumn("_total", total)
        .filter(F.col("n") >= F.col("_total") * share)
        .select("film_id", F.col("n").cast("double").alias("rentals_est"))
    )


def approx_duration_quantiles(spark: SparkSession, source) -> DataFrame:
    """Per category name: returned rentals and approximate median and 90th percentile of whole days."""
    d = data_of(spark, source)
    copies = d.table("inventory").select("inventory_id", "film_id")
    returned = (
        d.current_rentals.withColumn("_dur", elapsed_whole_days("rental_date", "return_date"))
        .filter(F.col("_dur").isNotNull())
        .join(copies, "inventory_id")
        .join(d.film_categories, "film_id")
    )
    q = F.percentile_approx("_dur", [0.5, 0.9], QUANTILE_ACCURACY)
    return returned.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("returned"), q.alias("_q")
    ).select(
        "category_name", "returned",
        F.col("_q")[0].cast("double").alias("p50_days"), F.col("_q")[1].cast("double").alias("p90_days"),
    )


def approx_payment_quantiles(spark: SparkSession, source) -> DataFrame:
    """Per payment month: payments and approximate 50th, 90th and 99th percentile of amounts."""
    d = data_of(spark, source)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return d.payments.groupBy(month_of("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), q.alias("_q")
    ).select(
        "month", "payments",
        F.col("_q")[0].cast("double").alias("p50_amount"),
        F.col("_q")[1].cast("double").alias("p90_amount"),
        F.col("_q")[2].cast("double").alias("p99_amount"),
    )
