"""Calendar, weekly, monthly and per-store views of rentals and revenue.

All jobs start from current rentals and de-duplicated payments.  Revenue is
joined per rental from ``payment_totals`` (already one row per rental), so a
rental's payments are never multiplied by another join.  Series over the
calendar (gap-free days) join a generated calendar of the span to per-day
aggregates, so windows run over one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import day_of, elapsed_whole_days, exact_percent, month_of, week_of
from daybook.operators import calendar, competition_rank, skew_aware_lookup
from daybook.plans.model import RentalData, data_of
from daybook.plans.stages_sql import CURRENT_RENTALS, DISTINCT_PAYMENTS, rounded_ratio, whole_days

SPAN_FIRST = "2024-01-01"
SPAN_LAST = "2025-12-31"


def _paid_rentals(d: RentalData) -> DataFrame:
    """Current rentals with ``paid_total`` (0 when unpaid)."""
    return d.rentals.join(d.payment_totals.select("rental_id", "paid_total"), "rental_id", "left").withColumn(
        "paid_total", F.coalesce("paid_total", F.lit(0))
    )


def _late_flag(d: RentalData, r: DataFrame) -> DataFrame:
    """Adds ``is_late``: whole elapsed days exceed the film's non-NULL allowance."""
    allowance = d.copy_films.select("inventory_id", F.col("rental_duration").alias("_allow"))
    return (
        r.join(allowance, "inventory_id", "left")
        .withColumn("_dur", elapsed_whole_days("rental_date", "return_date"))
        .withColumn("is_late", F.coalesce(F.col("_dur") > F.col("_allow"), F.lit(False)))
    )


def weekly_report(spark: SparkSession, source) -> DataFrame:
    """Per ISO week of rental: rentals, revenue, returns, late returns and late share."""
    d = data_of(spark, source)
    r = _late_flag(d, _paid_rentals(d)).withColumn("week_start", week_of("rental_date"))
    agg = r.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.sum("paid_total").cast("decimal(22,2)").alias("revenue"),
        F.count("return_date").alias("returned"),
        F.count_if(F.col("is_late") & F.col("return_date").isNotNull()).cast("bigint").alias("late"),
    )
    return agg.withColumn(
        "late_share", F.when(F.col("returned") > 0, F.col("late") / F.col("returned"))
    )


WEEKLY_REPORT_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
pt AS (SELECT rental_id, sum(amount) AS paid FROM pay GROUP BY 1),
r AS (
  SELECT CAST(date_trunc('week', c.rental_date) AS DATE) AS week_start, c.return_date,
         coalesce(pt.paid, 0) AS paid,
         {whole_days('c.rental_date', 'c.return_date')} AS dur, f.rental_duration
  FROM cur c LEFT JOIN pt ON pt.rental_id = c.rental_id
  LEFT JOIN inventory i ON i.inventory_id = c.inventory_id LEFT JOIN film f ON f.film_id = i.film_id
)
SELECT week_start, CAST(count(*) AS BIGINT) AS rentals, CAST(sum(paid) AS DECIMAL(22,2)) AS revenue,
       CAST(count(return_date) AS BIGINT) AS returned,
       CAST(count(CASE WHEN return_date IS NOT NULL AND dur > rental_duration THEN 1 END) AS BIGINT) AS late,
       CASE WHEN count(return_date) > 0
            THEN count(CASE WHEN return_date IS NOT NULL AND dur > rental_duration THEN 1 END) / count(return_date)
       END AS late_share
FROM r GROUP BY 1"""


def monthly_revenue_by_category(spark: SparkSession, source) -> DataFrame:
    """Per (month, category name): linked rentals and their full revenue (a rental counts in each category)."""
    d = data_of(spark, source)
    copies = d.table("inventory").select("inventory_id", "film_id")
    per_film = (
        _paid_rentals(d).join(copies, "inventory_id")
        .groupBy(month_of("rental_date").alias("month"), "film_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("paid_total").alias("rev"))
    )
    return (
        per_film.join(d.film_categories, "film_id")
        .groupBy("month", "category_name")
        .agg(F.sum("n").cast("bigint").alias("rentals"), F.sum("rev").cast("decimal(22,2)").alias("revenue"))
    )


MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
pt AS (SELECT rental_id, sum(amount) AS paid FROM pay GROUP BY 1)
SELECT CAST(date_trunc('month', c.rental_date) AS DATE) AS month, k.name AS category_name,
       CAST(count(*) AS BIGINT) AS rentals, CAST(coalesce(sum(pt.paid), 0) AS DECIMAL(22,2)) AS revenue
FROM cur c LEFT JOIN pt ON pt.rental_id = c.rental_id
JOIN inventory i ON i.inventory_id = c.inventory_id
JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = i.film_id
JOIN category k ON k.category_id = fc.category_id
GROUP BY 1, 2"""


def monthly_revenue_by_store(spark: SparkSession, source) -> DataFrame:
    """Per (month, store of the rented copy): rentals, distinct customers and revenue."""
    d = data_of(spark, source)
    stores = d.table("inventory").select("inventory_id", "store_id")
    return (
        _paid_rentals(d).join(stores, "inventory_id")
        .groupBy(month_of("rental_date").alias("month"), "store_id")
        .agg(
            F.count(F.lit(1)).alias("rentals"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("paid_total").cast("decimal(22,2)").alias("revenue"),
        )
    )


MONTHLY_REVENUE_BY_STORE_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
pt AS (SELECT rental_id, sum(amount) AS paid FROM pay GROUP BY 1)
SELECT CAST(date_trunc('month', c.rental_date) AS DATE) AS month, i.store_id,
       CAST(count(*) AS BIGINT) AS rentals, CAST(count(DISTINCT c.customer_id) AS BIGINT) AS customers,
       CAST(coalesce(sum(pt.paid), 0) AS DECIMAL(22,2)) AS revenue
FROM cur c LEFT JOIN pt ON pt.rental_id = c.rental_id JOIN inventory i ON i.inventory_id = c.inventory_id
GROUP BY 1, 2"""


def daily_store_report(spark: SparkSession, source) -> DataFrame:
    """Per (rental day, store): rentals, revenue, late returns and rentals by active customers."""
    d = data_of(spark, source)
    stores = d.table("inventory").select("inventory_id", "store_id")
    r = _late_flag(d, _paid_rentals(d).join(stores, "inventory_id"))
    per_customer = r.groupBy("rental_day", "store_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("paid_total").alias("rev"), F.count_if("is_late").alias("late")
    )
    flags = d.table("renter").select("customer_id", "active")
    return (
        skew_aware_lookup(per_customer, flags, "customer_id", keys=d.table("rental"))
        .groupBy("rental_day", "store_id")
        .agg(
            F.sum("n").cast("bigint").alias("rentals"),
            F.sum("rev").cast("decimal(22,2)").alias("revenue"),
            F.sum("late").cast("bigint").alias("late_returns"),
            F.sum(F.when(F.col("active") == 1, F.col("n")).otherwise(0)).cast("bigint").alias("active_rentals"),
        )
    )


DAILY_STORE_REPORT_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
pt AS (SELECT rental_id, sum(amount) AS paid FROM pay GROUP BY 1)
SELECT CAST(c.rental_date AS DATE) AS rental_day, i.store_id, CAST(count(*) AS BIGINT) AS rentals,
       CAST(coalesce(sum(pt.paid), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(count(CASE WHEN {whole_days('c.rental_date', 'c.return_date')} > f.rental_duration THEN 1 END) AS BIGINT)
         AS late_returns,
       CAST(count(CASE WHEN r.active = 1 THEN 1 END) AS BIGINT) AS active_rentals
FROM cur c LEFT JOIN pt ON pt.rental_id = c.rental_id JOIN inventory i ON i.inventory_id = c.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id LEFT JOIN renter r ON r.customer_id = c.customer_id
GROUP BY 1, 2"""


def _daily_totals(d: RentalData) -> DataFrame:
    return _paid_rentals(d).groupBy("rental_day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("paid_total").alias("rev")
    )


def calendar_daily_rentals(spark: SparkSession, source, first_day: str = SPAN_FIRST,
                           last_day: str = SPAN_LAST) -> DataFrame:
    """Gap-free daily series: rentals, revenue and change against the previous calendar day."""
    d = data_of(spark, source)
    days = calendar(spark, first_day, last_day, "day")
    daily = _daily_totals(d).withColumnRenamed("rental_day", "day")
    s = days.join(daily, "day", "left").select(
        "day",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce("rev", F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )
    prev = F.lag("rentals", 1).over(Window.orderBy("day"))
    return s.withColumn("change", F.coalesce(F.col("rentals") - prev, F.lit(0)).cast("bigint"))


CALENDAR_DAILY_RENTALS_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
pt AS (SELECT rental_id, sum(amount) AS paid FROM pay GROUP BY 1),
daily AS (
  SELECT CAST(c.rental_date AS DATE) AS day, count(*) AS n, coalesce(sum(pt.paid), 0) AS rev
  FROM cur c LEFT JOIN pt ON pt.rental_id = c.rental_id GROUP BY 1
),
cal AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY))
SELECT cal.day, CAST(coalesce(n, 0) AS BIGINT) AS rentals, CAST(coalesce(rev, 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(coalesce(n, 0) - lag(coalesce(n, 0)) OVER (ORDER BY cal.day), 0) AS BIGINT) AS change
FROM cal LEFT JOIN daily ON daily.day = cal.day"""


def rolling_7day_revenue(spark: SparkSession, source, first_day: str = SPAN_FIRST,
                         last_day: str = SPAN_LAST) -> DataFrame:
    """Per calendar day: rentals and revenue of that day and the six days before it."""
    d = data_of(spark, source)
    days = calendar(spark, first_day, last_day, "day")
    daily = _daily_totals(d).withColumnRenamed("rental_day", "day")
    s = days.join(daily, "day", "left").select(
        "day", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("rev", F.lit(0)).alias("rev")
    )
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return s.select(
        "day",
        F.sum("n").over(w).cast("bigint").alias("rentals_7d"),
        F.sum("rev").over(w).cast("decimal(22,2)").alias("revenue_7d"),
    )


ROLLING_7DAY_REVENUE_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
pt AS (SELECT rental_id, sum(amount) AS paid FROM pay GROUP BY 1),
daily AS (
  SELECT CAST(c.rental_date AS DATE) AS day, count(*) AS n, coalesce(sum(pt.paid), 0) AS rev
  FROM cur c LEFT JOIN pt ON pt.rental_id = c.rental_id GROUP BY 1
),
cal AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY))
SELECT cal.day,
  CAST((SELECT coalesce(sum(n), 0) FROM daily WHERE daily.day BETWEEN cal.day - 6 AND cal.day) AS BIGINT) AS rentals_7d,
  CAST((SELECT coalesce(sum(rev), 0) FROM daily WHERE daily.day BETWEEN cal.day - 6 AND cal.day) AS DECIMAL(22,2)) AS revenue_7d
FROM cal"""


def rental_hour_profile(spark: SparkSession, source) -> DataFrame:
    """Current rentals by ISO weekday (1 Monday .. 7 Sunday) and hour, all 168 slots, with share."""
    d = data_of(spark, source)
    counts = d.current_rentals.groupBy(
        (F.weekday("rental_date") + 1).alias("weekday"), F.hour("rental_date").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    slots = spark.range(168).select(
        (F.col("id") / 24 + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    total = F.sum("rentals").over(Window.partitionBy())
    return (
        slots.join(F.broadcast(counts), ["weekday", "hour"], "left")  # at most 168 rows
        .select("weekday", "hour", F.coalesce("n", F.lit(0)).cast("bigint").alias("rentals"))
        .withColumn("share", F.col("rentals") / total)
    )


RENTAL_HOUR_PROFILE_SQL = f"""WITH {CURRENT_RENTALS},
slots AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour FROM range(1, 8) t(w), range(0, 24) u(h)),
c AS (SELECT isodow(rental_date) AS weekday, hour(rental_date) AS hour, count(*) AS n FROM cur GROUP BY 1, 2)
SELECT s.weekday, s.hour, CAST(coalesce(n, 0) AS BIGINT) AS rentals,
       coalesce(n, 0) / (SELECT count(*) FROM cur) AS share
FROM slots s LEFT JOIN c ON c.weekday = s.weekday AND c.hour = s.hour"""


def rating_mix_by_month(spark: SparkSession, source) -> DataFrame:
    """Per (month, rating as stored): rentals of found films and their share of the month."""
    d = data_of(spark, source)
    ratings = d.copy_films.select("inventory_id", "rating")
    counts = (
        d.current_rentals.join(ratings, "inventory_id")
        .groupBy(month_of("rental_date").alias("month"), "rating").agg(F.count(F.lit(1)).alias("rentals"))
    )
    return counts.withColumn("share", F.col("rentals") / F.sum("rentals").over(Window.partitionBy("month")))


RATING_MIX_BY_MONTH_SQL = f"""WITH {CURRENT_RENTALS},
c AS (
  SELECT CAST(date_trunc('month', c.rental_date) AS DATE) AS month, f.rating, count(*) AS n
  FROM cur c JOIN inventory i ON i.inventory_id = c.inventory_id JOIN film f ON f.film_id = i.film_id
  GROUP BY 1, 2
)
SELECT month, rating, CAST(n AS BIGINT) AS rentals, n / sum(n) OVER (PARTITION BY month) AS share FROM c"""


def open_rentals_per_day(spark: SparkSession, source, first_day: str = SPAN_FIRST,
                         last_day: str = SPAN_LAST) -> DataFrame:
    """Rentals out at the end of each calendar day of the span.

    A rental is out at the end of days ``date(rental_date)`` through
    ``date(return_date) - 1`` (to the end of the span while open); a return
    before the rental gives no day.  Each rental contributes +1 on its first
    day and -1 on its return day; a running sum of the per-day changes gives
    the count, so no rental is expanded into days.
    """
    d = data_of(spark, source)
    start = F.to_date(F.lit(first_day))
    cur = d.current_rentals.filter(
        F.col("return_date").isNull() | (day_of("return_date") > day_of("rental_date"))
    )
    opens = cur.select(day_of("rental_date").alias("day"), F.lit(1).alias("delta"))
    closes = cur.filter(F.col("return_date").isNotNull()).select(
        day_of("return_date").alias("day"), F.lit(-1).alias("delta")
    )
    changes = (
        opens.unionByName(closes)
        .withColumn("day", F.greatest(F.col("day"), start))  # changes before the span count at its start
        .groupBy("day").agg(F.sum("delta").alias("delta"))
    )
    days = calendar(spark, first_day, last_day, "day")
    running = F.sum(F.coalesce("delta", F.lit(0))).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return days.join(changes, "day", "left").select("day", running.cast("bigint").alias("out_at_end"))


OPEN_RENTALS_PER_DAY_SQL = f"""WITH {CURRENT_RENTALS},
cal AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY))
SELECT cal.day, CAST((
  SELECT count(*) FROM cur
  WHERE cur.rental_date < cal.day + INTERVAL 1 DAY
    AND (cur.return_date IS NULL OR cur.return_date >= cal.day + INTERVAL 1 DAY)
    AND (cur.return_date IS NULL OR cur.return_date >= cur.rental_date)
) AS BIGINT) AS out_at_end
FROM cal"""


def daily_distinct_customers(spark: SparkSession, source) -> DataFrame:
    """Per rental day: current rentals, distinct customers, distinct films via inventory (exact)."""
    d = data_of(spark, source)
    copies = d.table("inventory").select("inventory_id", "film_id")
    return (
        d.rentals.join(copies, "inventory_id", "left")
        .groupBy("rental_day")
        .agg(
            F.count(F.lit(1)).alias("rentals"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("film_id").alias("films"),
        )
    )


DAILY_DISTINCT_CUSTOMERS_SQL = f"""WITH {CURRENT_RENTALS}
SELECT CAST(c.rental_date AS DATE) AS rental_day, CAST(count(*) AS BIGINT) AS rentals,
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS customers, CAST(count(DISTINCT i.film_id) AS BIGINT) AS films
FROM cur c LEFT JOIN inventory i ON i.inventory_id = c.inventory_id GROUP BY 1"""


def staff_monthly_ranking(spark: SparkSession, source) -> DataFrame:
    """Per (month, staff member with rentals): rentals, their revenue and place by rentals (ties share)."""
    d = data_of(spark, source)
    per = (
        _paid_rentals(d).filter(F.col("staff_id").isNotNull())
        .groupBy(month_of("rental_date").alias("month"), "staff_id")
        .agg(F.count(F.lit(1)).alias("rentals"), F.sum("paid_total").cast("decimal(22,2)").alias("revenue"))
    )
    staff = d.table("staff").select("staff_id", "store_id")
    ranked = competition_rank(per.join(staff, "staff_id"), ["month"], "rentals", "place")
    return ranked.select("month", "staff_id", "store_id", "rentals", "revenue", F.col("place").cast("int"))


STAFF_MONTHLY_RANKING_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
pt AS (SELECT rental_id, sum(amount) AS paid FROM pay GROUP BY 1),
per AS (
  SELECT CAST(date_trunc('month', c.rental_date) AS DATE) AS month, s.staff_id, s.store_id,
         count(*) AS rentals, coalesce(sum(pt.paid), 0) AS revenue
  FROM cur c JOIN staff s ON s.staff_id = c.staff_id LEFT JOIN pt ON pt.rental_id = c.rental_id
  GROUP BY 1, 2, 3
)
SELECT month, staff_id, store_id, CAST(rentals AS BIGINT) AS rentals, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(rank() OVER (PARTITION BY month ORDER BY rentals DESC) AS INTEGER) AS place
FROM per"""


def active_share_by_city(spark: SparkSession, source) -> DataFrame:
    """Per customer city name: rentals, rentals by active customers and the active share in percent."""
    d = data_of(spark, source)
    per_customer = d.current_rentals.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    flags = d.table("renter").select("customer_id", "active")
    agg = (
        per_customer.join(d.customer_cities, "customer_id").join(flags, "customer_id")
        .groupBy("city")
        .agg(
            F.sum("n").cast("bigint").alias("rentals"),
            F.sum(F.when(F.col("active") == 1, F.col("n")).otherwise(0)).cast("bigint").alias("active_rentals"),
        )
    )
    return agg.withColumn(
        "active_share", exact_percent(F.col("active_rentals"), F.col("rentals")).cast("decimal(5,2)")
    )


ACTIVE_SHARE_BY_CITY_SQL = f"""WITH {CURRENT_RENTALS},
g AS (
  SELECT ci.city, count(*) AS rentals, count(CASE WHEN r.active = 1 THEN 1 END) AS active_rentals
  FROM cur c JOIN renter r ON r.customer_id = c.customer_id JOIN address a ON a.address_id = r.address_id
  JOIN city ci ON ci.city_id = a.city_id GROUP BY 1
)
SELECT city, CAST(rentals AS BIGINT) AS rentals, CAST(active_rentals AS BIGINT) AS active_rentals,
       CAST({rounded_ratio('active_rentals', 'rentals', 100)} AS DECIMAL(5,2)) AS active_share
FROM g"""
