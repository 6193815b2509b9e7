"""Dashboard cube: rentals, revenue and exact distinct customers with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import month_of
from daybook.operators.components import stored
from daybook.plans.model import data_of
from daybook.plans.stages_sql import CURRENT_RENTALS, DISTINCT_PAYMENTS
from daybook.session import run_folder

LABELS = ("month", "store_id", "country", "rating")


def _level(kept: tuple[str, ...]) -> int:
    return sum(1 << (len(LABELS) - 1 - n) for n, label in enumerate(LABELS) if label not in kept)


def rental_cube(spark: SparkSession, source) -> DataFrame:
    """Rentals, distinct customers and revenue for each of the 16 ways to keep or total month, store, country and rating.

    A label totalled over is NULL and adds its bit to ``level`` (8 month, 4
    store, 2 country, 1 rating).  Rentals and revenue are summed from one row
    per combination of labels.  Customers need their distinct (labels,
    customer) rows, each set made from the next finer one; a customer has one
    country, so totals over countries are sums, and 8 sets serve all levels.
    """
    d = data_of(spark, source)
    ratings = d.catalog("film", "film_id", "rating")
    countries = (
        d.table("renter").select("customer_id", "address_id")
        .join(d.table("address").select("address_id", "city_id"), "address_id")
        .join(d.catalog("city", "city_id", "country"), "city_id").select("customer_id", "country")
    )
    # the counter account's many rentals are few rows here, before customers are looked up
    cells = stored(
        d.facts.join(ratings, "film_id", "left").groupBy(month_of("rental_date").alias("month"), "store_id", "rating", "customer_id")
        .agg(F.count("*").alias("rentals"), F.sum("paid_total").alias("revenue")).join(countries, "customer_id", "left"),
        run_folder(spark, "cube"),
    )
    sums = cells.groupBy(*LABELS).agg(F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue"))
    sums = sums.cube(*LABELS).agg(
        F.grouping_id().cast("int").alias("level"), F.sum("rentals").alias("rentals"), F.lit(0).cast("bigint").alias("customers"), F.sum("revenue").alias("revenue")
    )

    free = ("month", "store_id", "rating")
    sets = {free: cells.filter("customer_id is not null").select(*free, "country", "customer_id").distinct()}
    for size in (2, 1, 0):
        for kept in combinations(free, size):
            finer = next(s for s in sets if len(s) == size + 1 and set(kept) < set(s))
            sets[kept] = sets[finer].select(*kept, "country", "customer_id").distinct()
    result = sums.select("level", *LABELS, "rentals", "customers", "revenue")
    for kept, members in sets.items():
        per_country = members.groupBy(*kept, "country").agg(F.count("*").alias("customers"))
        for level, counts in (
            (_level((*kept, "country")), per_country),
            (_level(kept), per_country.groupBy(*kept).agg(F.sum("customers").alias("customers"))),
        ):
            result = result.unionByName(
                counts.select(F.lit(level).alias("level"), *kept, *(["country"] if "country" in counts.columns else []), "customers"), allowMissingColumns=True
            )
    return result.groupBy("level", *LABELS).agg(
        F.sum("rentals").alias("rentals"), F.sum("customers").alias("customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    ).filter("rentals > 0")


RENTAL_CUBE_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
paid AS (SELECT rental_id, sum(amount) AS amount FROM pay GROUP BY 1),
labelled AS (
  SELECT CAST(date_trunc('month', c.rental_date) AS DATE) AS month, i.store_id, ci.country, f.rating, c.customer_id, p.amount
  FROM cur c LEFT JOIN inventory i ON i.inventory_id = c.inventory_id LEFT JOIN film f ON f.film_id = i.film_id
  LEFT JOIN renter r ON r.customer_id = c.customer_id LEFT JOIN address a ON a.address_id = r.address_id
  LEFT JOIN city ci ON ci.city_id = a.city_id LEFT JOIN paid p ON p.rental_id = c.rental_id
)
SELECT CAST(grouping_id(month, store_id, country, rating) AS INTEGER) AS level, month, store_id, country, rating, count(*) AS rentals,
       count(DISTINCT customer_id) AS customers, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS revenue
FROM labelled GROUP BY CUBE (month, store_id, country, rating)"""
