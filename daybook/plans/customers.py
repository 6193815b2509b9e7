"""Customer analytics: lifetime value, RFM scores, inactivity, cohorts, streaks, gaps, late returns.

The walk-in counter account holds a large share of all rentals, so nothing
here groups a customer's raw rentals into one window partition: per-customer
results are hash aggregations (combined map-side), windows run only over
rows bounded per customer (distinct days, months), and consecutive-rental
gaps use a range-partitioned sort that splits a hot customer across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import day_of, days_between, elapsed_whole_days, month_of
from daybook.operators import skew_aware_lookup
from daybook.operators.ranking import global_positions, ntile_of_position
from daybook.plans.model import RentalData, data_of
from daybook.plans.stages_sql import CURRENT_RENTALS, DISTINCT_PAYMENTS, whole_days

REFERENCE_TIME = "2026-01-01 00:00:00"
INACTIVE_CUTOFF = "2025-10-03 00:00:00"
LAST_MONTH = "2025-12-01"


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def _paid(d: RentalData) -> DataFrame:
    return d.current_rentals.join(d.payment_totals.select("rental_id", "paid_total"), "rental_id", "left")


def customer_lifetime_value(spark: SparkSession, source) -> DataFrame:
    """Per renter row: rentals, payments of those rentals, first/last rental time, distinct films."""
    d = data_of(spark, source)
    copies = d.table("inventory").select("inventory_id", "film_id")
    per = (
        _paid(d).join(copies, "inventory_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("rentals"),
            F.sum("paid_total").alias("paid_total"),
            F.min("rental_date").alias("first_rental"),
            F.max("rental_date").alias("last_rental"),
            F.count_distinct("film_id").alias("distinct_films"),
        )
    )
    return d.table("renter").select("customer_id").join(per, "customer_id", "left").select(
        "customer_id",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce("paid_total", F.lit(0)).cast("decimal(22,2)").alias("paid_total"),
        "first_rental",
        "last_rental",
        F.coalesce("distinct_films", F.lit(0)).cast("bigint").alias("distinct_films"),
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
pt AS (SELECT rental_id, sum(amount) AS paid FROM pay GROUP BY 1),
per AS (
  SELECT c.customer_id, count(*) AS rentals, sum(pt.paid) AS paid, min(c.rental_date) AS first_rental,
         max(c.rental_date) AS last_rental, count(DISTINCT i.film_id) AS films
  FROM cur c LEFT JOIN pt ON pt.rental_id = c.rental_id LEFT JOIN inventory i ON i.inventory_id = c.inventory_id
  GROUP BY 1
)
SELECT r.customer_id, CAST(coalesce(rentals, 0) AS BIGINT) AS rentals,
       CAST(coalesce(paid, 0) AS DECIMAL(22,2)) AS paid_total, first_rental, last_rental,
       CAST(coalesce(films, 0) AS BIGINT) AS distinct_films
FROM renter r LEFT JOIN per ON per.customer_id = r.customer_id"""


def customer_rfm_scores(spark: SparkSession, source, reference_time: str = REFERENCE_TIME) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1 worst .. 5 best) of renting customers.

    Each measure orders customers worst to best (ties by customer_id) and cuts
    them into five consecutive groups as ``NTILE(5)`` does.  Positions are
    numbered with a range-partitioned sort, never in a single task.
    """
    d = data_of(spark, source)
    per = (
        _paid(d).groupBy("customer_id")
        .agg(
            F.max("rental_date").alias("last"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("paid_total"), F.lit(0)).cast("decimal(22,2)").alias("monetary"),
        )
        .join(d.table("renter").select("customer_id"), "customer_id", "left_semi")
        .withColumn("recency_days", elapsed_whole_days("last", _ts(reference_time)).cast("int"))
        .drop("last")
    )
    from daybook.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    per = per.checkpoint()  # one materialised input for the three numberings
    total = per.count()
    scored = per
    for measure, order in (
        ("r", [F.col("recency_days").desc(), F.col("customer_id")]),
        ("f", [F.col("frequency"), F.col("customer_id")]),
        ("m", [F.col("monetary"), F.col("customer_id")]),
    ):
        pos = global_positions(per.select("customer_id", "recency_days", "frequency", "monetary"), order,
                               out="_pos")
        scored = scored.join(
            pos.select("customer_id", ntile_of_position(F.col("_pos"), F.lit(total), 5).alias(f"{measure}_score")),
            "customer_id",
        )
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


CUSTOMER_RFM_SCORES_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
pt AS (SELECT rental_id, sum(amount) AS paid FROM pay GROUP BY 1),
per AS (
  SELECT c.customer_id, {whole_days('max(c.rental_date)', "TIMESTAMP '2026-01-01'")} AS recency_days,
         count(*) AS frequency, coalesce(sum(pt.paid), 0) AS monetary
  FROM cur c LEFT JOIN pt ON pt.rental_id = c.rental_id
  WHERE c.customer_id IN (SELECT customer_id FROM renter) GROUP BY 1
)
SELECT customer_id, recency_days, CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DECIMAL(22,2)) AS monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM per"""


def inactive_customers(spark: SparkSession, source, cutoff: str = INACTIVE_CUTOFF) -> DataFrame:
    """Renters with no current rental at or after ``cutoff``, with their last rental time."""
    d = data_of(spark, source)
    last = d.current_rentals.groupBy("customer_id").agg(F.max("rental_date").alias("last_rental"))
    return (
        d.table("renter").select("customer_id", "active")
        .join(last, "customer_id", "left")
        .filter(F.col("last_rental").isNull() | (F.col("last_rental") < _ts(cutoff)))
    )


INACTIVE_CUSTOMERS_SQL = f"""WITH {CURRENT_RENTALS},
last AS (SELECT customer_id, max(rental_date) AS last_rental FROM cur GROUP BY 1)
SELECT r.customer_id, r.active, last.last_rental
FROM renter r LEFT JOIN last ON last.customer_id = r.customer_id
WHERE last.last_rental IS NULL OR last.last_rental < TIMESTAMP '2025-10-03'"""


def cohort_retention(spark: SparkSession, source, last_month: str = LAST_MONTH) -> DataFrame:
    """Monthly cohorts by first rental: customers active in each later month, zeros included."""
    d = data_of(spark, source)
    months = d.current_rentals.select("customer_id", month_of("rental_date").alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    end = F.to_date(F.lit(last_month))
    active = (
        months.join(first, "customer_id")
        .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    )
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(end, "cohort_month").cast("int"))).alias("month_offset"),
    )
    return grid.join(active, ["cohort_month", "month_offset"], "left").select(
        "cohort_month",
        F.col("month_offset").cast("int"),
        F.col("cohort_size").cast("bigint"),
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


COHORT_RETENTION_SQL = f"""WITH {CURRENT_RENTALS},
months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month FROM cur),
first AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1),
grid AS (
  SELECT s.cohort_month, s.cohort_size, CAST(k AS INTEGER) AS month_offset
  FROM sizes s, range(0, 24) t(k)
  WHERE s.cohort_month + to_months(CAST(k AS INTEGER)) <= DATE '2025-12-01'
),
act AS (
  SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS month_offset,
         count(*) AS n
  FROM months m JOIN first f ON f.customer_id = m.customer_id GROUP BY 1, 2
)
SELECT g.cohort_month, g.month_offset, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(act.n, 0) AS BIGINT) AS active_customers, coalesce(act.n, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act ON act.cohort_month = g.cohort_month AND act.month_offset = g.month_offset"""


def customer_rental_streaks(spark: SparkSession, source) -> DataFrame:
    """Per customer: active days, the longest run of consecutive rental days and its first day.

    Runs are found over distinct (customer, day) rows, so a customer's window
    holds at most one row per calendar day of the span.
    """
    d = data_of(spark, source)
    days = d.current_rentals.select("customer_id", day_of("rental_date").alias("day")).distinct()
    w = Window.partitionBy("customer_id").orderBy("day")
    runs = (
        days.withColumn("_run", F.date_sub("day", F.row_number().over(w).cast("int")))
        .groupBy("customer_id", "_run").agg(F.count(F.lit(1)).alias("len"), F.min("day").alias("start"))
    )
    best = runs.groupBy("customer_id").agg(
        F.sum("len").alias("active_days"),
        F.min(F.struct((-F.col("len")).alias("neg"), F.col("start").alias("start"))).alias("_best"),
    )
    return best.select(
        "customer_id",
        F.col("active_days").cast("bigint"),
        (-F.col("_best.neg")).cast("int").alias("longest_streak"),
        F.col("_best.start").alias("streak_start"),
    )


CUSTOMER_RENTAL_STREAKS_SQL = f"""WITH {CURRENT_RENTALS},
days AS (SELECT DISTINCT customer_id, CAST(rental_date AS DATE) AS day FROM cur),
runs AS (
  SELECT customer_id, day - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS grp, day
  FROM days
),
lens AS (SELECT customer_id, grp, count(*) AS len, min(day) AS start FROM runs GROUP BY 1, 2)
SELECT customer_id, CAST(sum(len) AS BIGINT) AS active_days, CAST(max(len) AS INTEGER) AS longest_streak,
       arg_min(start, (-len, start)) AS streak_start
FROM lens GROUP BY 1"""


def customer_rental_intervals(spark: SparkSession, source) -> DataFrame:
    """Per customer with two or more rentals: rentals, mean and largest gap in days between consecutive ones.

    The mean gap is (last - first) / (rentals - 1).  The largest gap needs
    consecutive pairs: rentals are range-partitioned on (customer, time, id),
    which splits a hot customer over several tasks; gaps are taken inside each
    partition, and the gap across a partition boundary comes from a small
    table of each (partition, customer) segment's first and last time.
    """
    d = data_of(spark, source)
    r = d.current_rentals.select("customer_id", "rental_date", "rental_id")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = r.repartitionByRange(n, "customer_id", "rental_date", "rental_id").withColumn(
        "_pid", F.spark_partition_id()
    )
    seg_w = Window.partitionBy("_pid", "customer_id").orderBy("rental_date", "rental_id")
    inner = (
        ranged.withColumn("_prev", F.lag("rental_date").over(seg_w))
        .groupBy("_pid", "customer_id")
        .agg(
            F.max(days_between("_prev", "rental_date")).alias("_inner_max"),
            F.min("rental_date").alias("_first"),
            F.max("rental_date").alias("_last"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    # one row per (partition, customer) segment: a hot customer has at most one per partition
    prev_last = F.lag("_last").over(Window.partitionBy("customer_id").orderBy("_pid"))
    segs = inner.withColumn("_edge", days_between(prev_last, F.col("_first")))
    per = segs.groupBy("customer_id").agg(
        F.sum("_n").alias("rentals"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.greatest(F.max("_inner_max"), F.max("_edge")).alias("max_gap_days"),
    )
    return per.filter(F.col("rentals") >= 2).select(
        "customer_id",
        F.col("rentals").cast("bigint"),
        (days_between("_first", "_last") / (F.col("rentals") - 1)).alias("mean_gap_days"),
        "max_gap_days",
    )


CUSTOMER_RENTAL_INTERVALS_SQL = f"""WITH {CURRENT_RENTALS},
g AS (
  SELECT customer_id, rental_date,
         (epoch_us(rental_date) - epoch_us(lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id)))
           / 86400000000.0 AS gap
  FROM cur
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS rentals,
       (epoch_us(max(rental_date)) - epoch_us(min(rental_date))) / 86400000000.0 / (count(*) - 1) AS mean_gap_days,
       max(gap) AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2"""


def late_returns_by_customer(spark: SparkSession, source, top: int = 100) -> DataFrame:
    """The ``top`` known customers by late returns (ties by customer_id), with returned and late counts."""
    d = data_of(spark, source)
    r = (
        d.current_rentals.join(d.copy_films.select("inventory_id", "rental_duration"), "inventory_id")
        .withColumn("_dur", elapsed_whole_days("rental_date", "return_date"))
        .filter(F.col("_dur").isNotNull() & F.col("rental_duration").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("returned"),
            F.count_if(F.col("_dur") > F.col("rental_duration")).alias("late"),
        )
        .filter(F.col("late") >= 1)
        .join(d.table("renter").select("customer_id"), "customer_id", "left_semi")
    )
    best = r.orderBy(F.col("late").desc(), "customer_id").limit(top)
    place = F.row_number().over(Window.orderBy(F.col("late").desc(), "customer_id"))
    return best.select(place.cast("int").alias("place"), "customer_id",
                       F.col("returned").cast("bigint"), F.col("late").cast("bigint"))


LATE_RETURNS_BY_CUSTOMER_SQL = f"""WITH {CURRENT_RENTALS},
r AS (
  SELECT c.customer_id, {whole_days('c.rental_date', 'c.return_date')} AS dur, f.rental_duration
  FROM cur c JOIN inventory i ON i.inventory_id = c.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE c.customer_id IN (SELECT customer_id FROM renter)
),
per AS (
  SELECT customer_id, count(*) AS returned, count(CASE WHEN dur > rental_duration THEN 1 END) AS late
  FROM r WHERE dur IS NOT NULL AND rental_duration IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY late DESC, customer_id) AS INTEGER) AS place, customer_id,
       CAST(returned AS BIGINT) AS returned, CAST(late AS BIGINT) AS late
FROM per WHERE late >= 1 ORDER BY late DESC, customer_id LIMIT 100"""


def overdue_open_rentals(spark: SparkSession, source, cutoff: str = REFERENCE_TIME) -> DataFrame:
    """Open rentals at ``cutoff`` whose allowance has run out, with whole days overdue and the email."""
    d = data_of(spark, source)
    cut = _ts(cutoff)
    allowance = d.copy_films.select("inventory_id", "rental_duration").filter(F.col("rental_duration").isNotNull())
    due = F.col("rental_date") + F.make_dt_interval(F.col("rental_duration"))
    open_ = (
        d.current_rentals.filter(F.col("return_date").isNull() & (F.col("rental_date") <= cut))
        .join(allowance, "inventory_id")
        .filter(due < cut)
        .withColumn("days_overdue", elapsed_whole_days(due, cut).cast("int"))
    )
    emails = d.table("renter").select("customer_id", "email")
    # the walk-in account can hold a large share of open rentals: split it off before the lookup
    return skew_aware_lookup(open_, emails, "customer_id", keys=d.table("rental")).select(
        "rental_id", "customer_id", "email", "rental_date", "days_overdue"
    )


OVERDUE_OPEN_RENTALS_SQL = f"""WITH {CURRENT_RENTALS}
SELECT c.rental_id, c.customer_id, r.email, c.rental_date,
       {whole_days("c.rental_date + to_days(f.rental_duration)", "TIMESTAMP '2026-01-01'")} AS days_overdue
FROM cur c JOIN inventory i ON i.inventory_id = c.inventory_id JOIN film f ON f.film_id = i.film_id
LEFT JOIN renter r ON r.customer_id = c.customer_id
WHERE c.return_date IS NULL AND c.rental_date <= TIMESTAMP '2026-01-01' AND f.rental_duration IS NOT NULL
  AND c.rental_date + to_days(f.rental_duration) < TIMESTAMP '2026-01-01'"""
