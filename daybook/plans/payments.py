"""Payment analytics: reconciliation, refunds, re-delivered payments and payment delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import day_of, hours_between, month_of
from daybook.plans.model import data_of
from daybook.plans.stages_sql import CURRENT_RENTALS, DISTINCT_PAYMENTS

LATE_PAYMENT_HOURS = 168.0


def nul(type_name: str):
    """A typed NULL column."""
    return F.lit(None).cast(type_name)


def payment_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Per rental day: paid and unpaid rentals and takings; per payment day: orphan payments.

    Rows of the first part have ``pay_day`` NULL; rows of the second part
    (payments whose rental_id is NULL or matches no rental) have
    ``rental_day`` NULL.  Other columns of each part are NULL.
    """
    d = data_of(spark, source)
    totals = d.payment_totals.select("rental_id", "payments", "paid_total")
    part1 = (
        d.rentals.select("rental_id", "rental_day").join(totals, "rental_id", "left")
        .groupBy("rental_day")
        .agg(
            F.count(F.lit(1)).alias("rentals"),
            F.count("payments").alias("paid_rentals"),
            F.count_if(F.col("payments").isNull()).alias("unpaid_rentals"),
            F.coalesce(F.sum("paid_total"), F.lit(0)).cast("decimal(22,2)").alias("paid_amount"),
        )
    )
    rental_ids = d.table("rental").select("rental_id").distinct()
    # payments without a rental id match nothing; kept out of the join, they don't meet in one of its tasks
    unlinked = d.payments.filter(F.col("rental_id").isNull())
    unknown = d.payments.filter(F.col("rental_id").isNotNull()).join(rental_ids, "rental_id", "left_anti")
    orphans = (
        unlinked.unionByName(unknown)
        .groupBy(day_of("payment_date").alias("pay_day"))
        .agg(
            F.count(F.lit(1)).alias("orphan_payments"),
            F.sum("amount").cast("decimal(22,2)").alias("orphan_amount"),
        )
    )
    a = part1.select(
        "rental_day", nul("date").alias("pay_day"), F.col("rentals").cast("bigint"),
        F.col("paid_rentals").cast("bigint"), F.col("unpaid_rentals").cast("bigint"), "paid_amount",
        nul("bigint").alias("orphan_payments"), nul("decimal(22,2)").alias("orphan_amount"),
    )
    b = orphans.select(
        nul("date").alias("rental_day"), "pay_day", nul("bigint").alias("rentals"),
        nul("bigint").alias("paid_rentals"), nul("bigint").alias("unpaid_rentals"),
        nul("decimal(22,2)").alias("paid_amount"), F.col("orphan_payments").cast("bigint"), "orphan_amount",
    )
    return a.unionByName(b)


PAYMENT_RECONCILIATION_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
pt AS (SELECT rental_id, count(*) AS n, sum(amount) AS paid FROM pay GROUP BY 1)
SELECT CAST(c.rental_date AS DATE) AS rental_day, CAST(NULL AS DATE) AS pay_day, CAST(count(*) AS BIGINT) AS rentals,
       CAST(count(pt.n) AS BIGINT) AS paid_rentals, CAST(count(*) - count(pt.n) AS BIGINT) AS unpaid_rentals,
       CAST(coalesce(sum(pt.paid), 0) AS DECIMAL(22,2)) AS paid_amount,
       CAST(NULL AS BIGINT) AS orphan_payments, CAST(NULL AS DECIMAL(22,2)) AS orphan_amount
FROM cur c LEFT JOIN pt ON pt.rental_id = c.rental_id GROUP BY 1
UNION ALL
SELECT NULL, CAST(payment_date AS DATE), NULL, NULL, NULL, NULL, CAST(count(*) AS BIGINT),
       CAST(sum(amount) AS DECIMAL(22,2))
FROM pay WHERE rental_id IS NULL OR rental_id NOT IN (SELECT rental_id FROM rental)
GROUP BY 2"""


def refund_summary(spark: SparkSession, source) -> DataFrame:
    """Per payment month: payments, refunds and their total, zero-amount payments and the net total."""
    d = data_of(spark, source)
    return d.payments.groupBy(month_of("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0)).cast("decimal(22,2)")
        .alias("refund_total"),
        F.count_if(F.col("amount") == 0).alias("zero_payments"),
        F.sum("amount").cast("decimal(22,2)").alias("net_total"),
    )


REFUND_SUMMARY_SQL = f"""WITH {DISTINCT_PAYMENTS}
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS payments,
       CAST(count(CASE WHEN amount < 0 THEN 1 END) AS BIGINT) AS refunds,
       CAST(coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0) AS DECIMAL(22,2)) AS refund_total,
       CAST(count(CASE WHEN amount = 0 THEN 1 END) AS BIGINT) AS zero_payments,
       CAST(sum(amount) AS DECIMAL(22,2)) AS net_total
FROM pay GROUP BY 1"""


def duplicate_payment_report(spark: SparkSession, source) -> DataFrame:
    """Payment ids delivered in more than one row, with the number of copies and their values."""
    d = data_of(spark, source)
    return (
        d.table("payment").groupBy("payment_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("rental_id").alias("rental_id"),
            F.max("amount").alias("amount"),
            F.max("payment_date").alias("payment_date"),
        )
        .filter(F.col("copies") > 1)
    )


DUPLICATE_PAYMENT_REPORT_SQL = """SELECT payment_id, CAST(count(*) AS BIGINT) AS copies, max(rental_id) AS rental_id,
       max(amount) AS amount, max(payment_date) AS payment_date
FROM payment GROUP BY 1 HAVING count(*) > 1"""


def payment_delay_stats(spark: SparkSession, source) -> DataFrame:
    """Per rental month: payments of current rentals, mean and largest delay in hours, share after a week."""
    d = data_of(spark, source)
    rentals = d.current_rentals.select("rental_id", "rental_date")
    p = d.payments.select("rental_id", "payment_date").join(rentals, "rental_id").withColumn(
        "_delay", hours_between("rental_date", "payment_date")
    )
    return p.groupBy(month_of("rental_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg("_delay").alias("mean_delay_hours"),
        F.max("_delay").alias("max_delay_hours"),
        (F.count_if(F.col("_delay") > LATE_PAYMENT_HOURS) / F.count(F.lit(1))).alias("late_share"),
    )


PAYMENT_DELAY_STATS_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
p AS (
  SELECT CAST(date_trunc('month', c.rental_date) AS DATE) AS month,
         (epoch_us(p.payment_date) - epoch_us(c.rental_date)) / 3600000000.0 AS delay
  FROM pay p JOIN cur c ON c.rental_id = p.rental_id
)
SELECT month, CAST(count(*) AS BIGINT) AS payments, avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours,
       count(CASE WHEN delay > 168 THEN 1 END) / count(*) AS late_share
FROM p GROUP BY 1"""
