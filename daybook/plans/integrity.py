"""Source integrity report: rows breaking each integrity rule, checked before the report is built.

Every rule is counted with aggregations that Spark combines map-side.  The
existence rules first count current rentals per foreign key and only then
look the keys up, so a hot key (the walk-in account) becomes one row before
any join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans.model import RentalData, data_of

RULES = (
    "rental_repeat",
    "payment_repeat",
    "film_category_repeat",
    "rental_null_staff",
    "rental_no_inventory",
    "rental_no_customer",
    "rental_no_staff",
    "rental_return_before",
    "payment_null_rental",
    "payment_no_rental",
    "payment_not_positive",
    "inventory_no_film",
    "renter_no_address",
    "address_no_city",
)


def _rule(name: str, count: DataFrame) -> DataFrame:
    """``count`` is a one-row frame with column ``n``."""
    return count.select(F.lit(name).alias("rule"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("violations"))


def exact_repeats(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each group of identical rows, as one row ``n``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c")).agg(F.sum(F.col("c") - 1).alias("n"))


def _unmatched(d: RentalData, fk: str, dim: str, dim_key: str) -> DataFrame:
    per_key = (
        d.facts.filter(F.col(fk).isNotNull())
        .groupBy(fk).agg(F.count(F.lit(1)).alias("c"))
    )
    keys = d.table(dim).select(F.col(dim_key).alias(fk)).distinct()
    return per_key.join(keys, fk, "left_anti").agg(F.sum("c").alias("n"))


def _counted(df: DataFrame, **rules) -> DataFrame:
    """Several ``count_if`` rules over one frame in a single pass, one output row per rule."""
    counts = df.agg(*[F.count_if(cond).cast("bigint").alias(name) for name, cond in rules.items()])
    return counts.unpivot([], list(rules), "rule", "violations")


def _missing(df: DataFrame, fk: str, dim: DataFrame, dim_key: str, null_counts: bool = False) -> DataFrame:
    keys = dim.select(F.col(dim_key).alias(fk)).distinct()
    rows = df if null_counts else df.filter(F.col(fk).isNotNull())
    return rows.join(keys, fk, "left_anti").agg(F.count(F.lit(1)).alias("n"))


def source_integrity_report(spark: SparkSession, source) -> DataFrame:
    """One row per rule, always all fourteen, with the number of offending rows (0 if none).

    The current rentals are reduced once and written with their copy lookup
    (the shared fact frame); the five rules over current rentals read that.
    """
    d = data_of(spark, source).materialized()
    cur = d.facts
    pay = d.payments
    rental_ids = d.table("rental").select("rental_id")
    parts = [
        _rule("rental_repeat", exact_repeats(d.table("rental"))),
        _rule("payment_repeat", exact_repeats(d.table("payment"))),
        _rule("film_category_repeat", exact_repeats(d.table("film_category"))),
        _counted(
            cur,
            rental_null_staff=F.col("staff_id").isNull(),
            rental_no_inventory=F.col("inventory_id").isNotNull() & ~F.col("copy_known"),
            rental_return_before=F.col("return_date") < F.col("rental_date"),
        ),
        _rule("rental_no_customer", _unmatched(d, "customer_id", "renter", "customer_id")),
        _rule("rental_no_staff", _unmatched(d, "staff_id", "staff", "staff_id")),
        _counted(pay, payment_null_rental=F.col("rental_id").isNull(), payment_not_positive=F.col("amount") <= 0),
        _rule("payment_no_rental", _missing(pay, "rental_id", rental_ids, "rental_id")),
        _rule("inventory_no_film",
              _missing(d.table("inventory"), "film_id", d.table("film"), "film_id", null_counts=True)),
        _rule("renter_no_address",
              _missing(d.table("renter"), "address_id", d.table("address"), "address_id", null_counts=True)),
        _rule("address_no_city",
              _missing(d.table("address"), "city_id", d.table("city"), "city_id", null_counts=True)),
    ]
    return reduce(DataFrame.unionByName, parts)


SOURCE_INTEGRITY_REPORT_SQL = """WITH cur AS (
  SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
), pay AS (SELECT DISTINCT * FROM payment)
SELECT 'rental_repeat' AS rule, CAST((SELECT count(*) FROM rental) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rental)) AS BIGINT) AS violations
UNION ALL SELECT 'payment_repeat', CAST((SELECT count(*) FROM payment) - (SELECT count(*) FROM pay) AS BIGINT)
UNION ALL SELECT 'film_category_repeat', CAST((SELECT count(*) FROM film_category) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film_category)) AS BIGINT)
UNION ALL SELECT 'rental_null_staff', CAST((SELECT count(*) FROM cur WHERE staff_id IS NULL) AS BIGINT)
UNION ALL SELECT 'rental_no_inventory', CAST((SELECT count(*) FROM cur WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM inventory WHERE inventory_id IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'rental_no_customer', CAST((SELECT count(*) FROM cur WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'rental_no_staff', CAST((SELECT count(*) FROM cur WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'rental_return_before', CAST((SELECT count(*) FROM cur WHERE return_date < rental_date) AS BIGINT)
UNION ALL SELECT 'payment_null_rental', CAST((SELECT count(*) FROM pay WHERE rental_id IS NULL) AS BIGINT)
UNION ALL SELECT 'payment_no_rental', CAST((SELECT count(*) FROM pay WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rental)) AS BIGINT)
UNION ALL SELECT 'payment_not_positive', CAST((SELECT count(*) FROM pay WHERE amount <= 0) AS BIGINT)
UNION ALL SELECT 'inventory_no_film', CAST((SELECT count(*) FROM inventory i WHERE NOT EXISTS (SELECT 1 FROM film f WHERE f.film_id = i.film_id)) AS BIGINT)
UNION ALL SELECT 'renter_no_address', CAST((SELECT count(*) FROM renter r WHERE NOT EXISTS (SELECT 1 FROM address a WHERE a.address_id = r.address_id)) AS BIGINT)
UNION ALL SELECT 'address_no_city', CAST((SELECT count(*) FROM address a WHERE NOT EXISTS (SELECT 1 FROM city c WHERE c.city_id = a.city_id)) AS BIGINT)"""
