"""Money owed: by customers for their rentals, and between stores for each other's copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import elapsed_whole_days, month_of
from daybook.operators.asof import as_of_join
from daybook.plans.model import data_of
from daybook.plans.stages_sql import CURRENT_RENTALS, DISTINCT_PAYMENTS, WHOLE_DAYS

LATE_FEE = "1.00"


def customer_balances(spark: SparkSession, source, billed_at: str = "2026-01-01", late_fee: str = LATE_FEE) -> DataFrame:
    """What each customer owes: film rates and late fees of all rentals, less all payments that carry the customer.

    Days out beyond the film's allowance cost ``late_fee`` each; an open
    rental counts up to ``billed_at``.  Rentals of unknown films cost nothing.
    """
    d = data_of(spark, source)
    films = d.table("film").select("film_id", "rental_rate", "rental_duration")
    copies = d.table("inventory").select("inventory_id", "film_id").join(films, "film_id")
    days_late = elapsed_whole_days("rental_date", F.coalesce("return_date", F.lit(billed_at).cast("timestamp_ntz"))) - F.col("rental_duration")
    fee = F.greatest(days_late, F.lit(0)).cast("decimal(9,0)") * F.lit(late_fee).cast("decimal(5,2)")
    charges = d.current_rentals.join(copies, "inventory_id").groupBy("customer_id").agg(
        F.sum("rental_rate").alias("rental_charges"), F.sum(F.when(F.col("rental_duration").isNotNull(), fee)).alias("late_fees")
    )
    paid = d.payments.groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    money = {c: F.coalesce(c, F.lit(0)).cast("decimal(22,2)") for c in ("rental_charges", "late_fees", "paid")}
    owed = d.table("renter").select("customer_id").join(charges, "customer_id", "left").join(paid, "customer_id", "left").withColumns(money)
    balance = (F.col("rental_charges") + F.col("late_fees") - F.col("paid")).cast("decimal(22,2)")
    return owed.select("customer_id", *money, balance.alias("balance"))


CUSTOMER_BALANCES_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
due AS (
  SELECT c.customer_id, sum(f.rental_rate) AS charges,
         sum(greatest({WHOLE_DAYS.format(s="c.rental_date", e="coalesce(c.return_date, TIMESTAMP '2026-01-01')")} - f.rental_duration, 0)
             * CASE WHEN f.rental_duration IS NULL THEN 0 ELSE 1 END) AS fees
  FROM cur c JOIN inventory i USING (inventory_id) JOIN film f USING (film_id) GROUP BY 1
),
paid AS (SELECT customer_id, sum(amount) AS paid FROM pay GROUP BY 1)
SELECT r.customer_id, CAST(coalesce(charges, 0) AS DECIMAL(22,2)) AS rental_charges, CAST(coalesce(fees, 0) AS DECIMAL(22,2)) AS late_fees,
       CAST(coalesce(paid, 0) AS DECIMAL(22,2)) AS paid,
       CAST(coalesce(charges, 0) + coalesce(fees, 0) - coalesce(paid, 0) AS DECIMAL(22,2)) AS balance
FROM renter r LEFT JOIN due USING (customer_id) LEFT JOIN paid USING (customer_id)"""


def store_settlement(spark: SparkSession, source) -> DataFrame:
    """Per month and pair of stores, what each one's staff took for the other's copies, and who owes whom.

    Payments are summed by rental, staff member and month before stores are looked up.
    """
    d = data_of(spark, source)
    takers = d.table("staff").select("staff_id", F.col("store_id").alias("taker"))
    owners = d.current_rentals.select("rental_id", "inventory_id").join(
        d.table("inventory").select("inventory_id", F.col("store_id").alias("owner")), "inventory_id"
    )
    taken = (
        d.payments.groupBy("rental_id", "staff_id", month_of("payment_date").alias("month")).agg(F.sum("amount").alias("amount"))
        .join(owners, "rental_id").join(takers, "staff_id").where("taker <> owner")
    )
    by_a = F.col("taker") < F.col("owner")
    return taken.groupBy("month", F.least("taker", "owner").alias("store_a"), F.greatest("taker", "owner").alias("store_b")).agg(
        F.coalesce(F.sum(F.when(by_a, F.col("amount"))), F.lit(0)).cast("decimal(22,2)").alias("taken_by_a"),
        F.coalesce(F.sum(F.when(~by_a, F.col("amount"))), F.lit(0)).cast("decimal(22,2)").alias("taken_by_b"),
    ).withColumn("a_owes_b", (F.col("taken_by_a") - F.col("taken_by_b")).cast("decimal(22,2)"))


STORE_SETTLEMENT_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
t AS (
  SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month, s.store_id AS taker, i.store_id AS owner, p.amount
  FROM pay p JOIN staff s USING (staff_id) JOIN cur c USING (rental_id) JOIN inventory i USING (inventory_id) WHERE s.store_id <> i.store_id
)
SELECT month, least(taker, owner) AS store_a, greatest(taker, owner) AS store_b,
       CAST(coalesce(sum(amount) FILTER (taker < owner), 0) AS DECIMAL(22,2)) AS taken_by_a,
       CAST(coalesce(sum(amount) FILTER (taker > owner), 0) AS DECIMAL(22,2)) AS taken_by_b,
       CAST(coalesce(sum(CASE WHEN taker < owner THEN amount ELSE -amount END), 0) AS DECIMAL(22,2)) AS a_owes_b
FROM t GROUP BY ALL"""


def payment_rental_version(spark: SparkSession, source) -> DataFrame:
    """The version of its rental that the books held when each payment was taken.

    ``known_since`` is when that version was entered and ``known_return`` its
    return date; both are NULL for a payment whose rental was not known yet.
    """
    d = data_of(spark, source)
    payments = d.payments.select("payment_id", "rental_id", "payment_date")
    versions = d.table("rental").select("rental_id", "last_update", "return_date")
    return as_of_join(payments, versions, "rental_id", "payment_date", "last_update").select(
        "payment_id", "rental_id", "payment_date", F.col("as_of.last_update").alias("known_since"), F.col("as_of.return_date").alias("known_return")
    )


PAYMENT_RENTAL_VERSION_SQL = f"""WITH {DISTINCT_PAYMENTS}
SELECT p.payment_id, p.rental_id, p.payment_date, max(r.last_update) AS known_since, arg_max_null(r.return_date, r.last_update) AS known_return
FROM pay p LEFT JOIN rental r ON r.rental_id = p.rental_id AND r.last_update <= p.payment_date GROUP BY ALL"""
