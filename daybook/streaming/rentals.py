"""Streams over the current version of every rental: unpaid rentals and customer visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.plans.stages_sql import CURRENT_RENTALS
from daybook.session import run_folder
from daybook.sources import load_table
from daybook.streaming.feeds import feed_stream
from daybook.streaming.state import read_states, run_states

_UNPAID = "rental_id long, version struct<last_update: timestamp_ntz, customer_id: long, rental_date: timestamp_ntz>, first_paid timestamp_ntz"
_VISITS = "rental_id long, version struct<last_update: timestamp_ntz, customer_id: long, inventory_id: long, rental_date: timestamp_ntz>"


def run_unpaid_rentals(spark: SparkSession, feed: str, out: str, checkpoint: str, max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Follow the rental and payment feeds; keep each rental's newest version and its first payment under ``out``."""
    rentals = feed_stream(spark, feed, "rental", max_files).select(
        "rental_id", F.struct("last_update", "customer_id", "rental_date").alias("version"), F.lit(None).cast("timestamp_ntz").alias("paid_at")
    )
    payments = feed_stream(spark, feed, "payment", max_files).filter("rental_id is not null").select(
        "rental_id", F.lit(None).cast(rentals.schema["version"].dataType).alias("version"), F.col("payment_date").alias("paid_at")
    )
    states = rentals.unionAll(payments).groupBy("rental_id").agg(F.max("version").alias("version"), F.min("paid_at").alias("first_paid"))
    return run_states(states, out, checkpoint, available_now)


def read_unpaid_rentals(spark: SparkSession, out: str, days: int = 7) -> DataFrame:
    """Rentals without a payment up to ``days`` whole days after they began, by the rows seen so far."""
    in_time = F.col("first_paid") <= F.col("version.rental_date") + F.expr(f"interval {int(days) * 24} hours")
    return read_states(spark, out, _UNPAID).filter(F.col("version").isNotNull() & ~F.coalesce(in_time, F.lit(False))).select(
        "rental_id", "version.customer_id", "version.rental_date"
    )


def stream_unpaid_rentals(spark: SparkSession, source: str) -> DataFrame:
    """Rentals that nobody paid for within seven days, after both feeds under ``source`` ran through the stream."""
    base = run_folder(spark, "stream_unpaid_rentals")
    run_unpaid_rentals(spark, source, f"{base}/states", f"{base}/checkpoint").awaitTermination()
    return read_unpaid_rentals(spark, f"{base}/states")


STREAM_UNPAID_RENTALS_SQL = f"""WITH {CURRENT_RENTALS}
SELECT rental_id, customer_id, rental_date FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = c.rental_id AND p.payment_date <= c.rental_date + INTERVAL 168 HOUR)"""


def run_customer_visits(spark: SparkSession, feed: str, out: str, checkpoint: str, max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Follow the rental feed; keep each rental's newest version under ``out``."""
    version = F.struct("last_update", "customer_id", "inventory_id", "rental_date")
    return run_states(feed_stream(spark, feed, "rental", max_files).groupBy("rental_id").agg(F.max(version).alias("version")), out, checkpoint, available_now)


def visits(rentals: DataFrame, minutes: int = 60) -> DataFrame:
    """Runs of rentals (customer_id, store_id, rental_date) of one customer at one store, each at most ``minutes`` after the one before.

    Rentals within one slot of ``minutes`` always belong together, so they are
    counted by slot before the slots are put in order: an account with very
    many rentals has few slots.
    """
    micros = F.unix_micros(F.to_utc_timestamp("rental_date", "UTC"))
    slots = rentals.groupBy("customer_id", "store_id", F.floor(micros / (minutes * 60_000_000)).alias("slot")).agg(
        F.min("rental_date").alias("first"), F.max("rental_date").alias("last"), F.count("*").alias("n")
    )
    order = Window.partitionBy("customer_id", "store_id").orderBy("slot")
    gap: Column = F.col("first") - F.lag("last").over(order)
    begins = F.coalesce(gap > F.expr(f"interval {int(minutes)} minutes"), F.lit(True)).cast("int")
    return (
        slots.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("customer_id", "store_id", "visit").agg(F.min("first").alias("visit_start"), F.max("last").alias("last_rental"), F.sum("n").alias("rentals"))
        .drop("visit")
    )


def read_customer_visits(spark: SparkSession, out: str, inventory: DataFrame) -> DataFrame:
    """Visits by the rentals seen so far; a rental's store is that of its copy, NULL if unknown."""
    stores = inventory.select("inventory_id", "store_id")
    return visits(read_states(spark, out, _VISITS).select("version.*").join(stores, "inventory_id", "left"))


def stream_customer_visits(spark: SparkSession, source: str) -> DataFrame:
    """What customers took home in one go, after the rental feed under ``source`` ran through the stream."""
    base = run_folder(spark, "stream_customer_visits")
    run_customer_visits(spark, source, f"{base}/rentals", f"{base}/checkpoint").awaitTermination()
    return read_customer_visits(spark, f"{base}/rentals", load_table(spark, source, "inventory"))


STREAM_CUSTOMER_VISITS_SQL = f"""WITH {CURRENT_RENTALS},
r AS (SELECT c.customer_id, i.store_id, c.rental_date FROM cur c LEFT JOIN inventory i USING (inventory_id)),
m AS (
  SELECT *, coalesce(rental_date > lag(rental_date) OVER w + INTERVAL 60 MINUTE, true) AS begins FROM r
  WINDOW w AS (PARTITION BY customer_id, store_id ORDER BY rental_date)
),
g AS (SELECT *, sum(begins::INT) OVER (PARTITION BY customer_id, store_id ORDER BY rental_date ROWS UNBOUNDED PRECEDING) AS visit FROM m)
SELECT customer_id, store_id, min(rental_date) AS visit_start, max(rental_date) AS last_rental, count(*) AS rentals
FROM g GROUP BY customer_id, store_id, visit"""
