"""Feature frames shared by the learned jobs.

Customer history features are built per (customer, day) and accumulated in
day order, so every window here holds at most two rows per customer and
calendar day, however many rentals the customer made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from daybook.functions import elapsed_whole_days
from daybook.plans.model import RentalData


def labelled_returns(d: RentalData) -> DataFrame:
    """Current rentals that came back and whose film allowance is known, with ``late`` (0/1).

    Late: whole 24-hour periods from rental to return exceed the film's rental_duration.
    """
    allowance = d.films.select("film_id", "rental_duration").filter(F.col("rental_duration").isNotNull())
    return (
        d.facts.filter(F.col("return_date").isNotNull())
        .join(allowance, "film_id")
        .withColumn("days_out", elapsed_whole_days("rental_date", "return_date"))
        .withColumn("late", (F.col("days_out") > F.col("rental_duration")).cast("int"))
    )


def prior_late_by_day(returns: DataFrame, rentals: DataFrame) -> DataFrame:
    """Per (customer, rental day) of ``rentals``: returns and late returns completed on earlier days.

    Return outcomes per (customer, return day) and the distinct (customer,
    rental day) pairs asked about are merged in one ordered pass per
    customer; on a shared day the question comes first, so a return of that
    same day is not yet counted.  Both sides hold at most one row per
    customer and calendar day.
    """
    events = returns.groupBy("customer_id", F.col("return_date").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("late").alias("_l")
    ).withColumn("_kind", F.lit(1))
    asks = rentals.select("customer_id", F.col("rental_date").cast("date").alias("day")).distinct().select(
        "customer_id", "day", F.lit(None).cast("long").alias("_n"), F.lit(None).cast("long").alias("_l"),
        F.lit(0).alias("_kind"),
    )
    w = Window.partitionBy("customer_id").orderBy("day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    merged = events.unionByName(asks).select(
        "customer_id", "day", "_kind",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("prior_returns"),
        F.coalesce(F.sum("_l").over(w), F.lit(0)).alias("prior_late"),
    )
    return merged.filter(F.col("_kind") == 0).select(
        "customer_id", F.col("day").alias("rental_day"), "prior_returns", "prior_late"
    )
