"""The ten day-keyed stages of the daily report, and the count tables under them.

Every function takes ``(spark, source)``: ``source`` is a folder holding the
ten tables as ``<name>.parquet``, a ``Sources``/``FrameSources`` binding or a
``RentalData``.  All facts start from the current version of each rental.

The stages keep the report's historical definitions, even where a column name
suggests something else:

* ``total_rentals`` of ``daily_revenue`` counts rental rows after joining
  payments: a rental with three payments counts three times, an unpaid one once.
* "customer" counts count rentals, not distinct customers.
* "on time" means returned after exactly the film's allowance in whole days.
* Rankings group by label (title, city name, staff name), so equal labels of
  different ids merge; ties go to the label first in binary order, NULL last.

Scale: facts are aggregated to (day, key) before they meet a dimension that
grows with the business, so the hot walk-in account (a large share of all
rentals) is collapsed map-side and never forms one oversized join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import display_name, elapsed_whole_days, exact_mean, exact_percent
from daybook.operators import label_extremes, previous_present
from daybook.plans.model import RentalData, data_of

# ---- per-rental tables ------------------------------------------------------


def rental_payment_totals(spark: SparkSession, source) -> DataFrame:
    """Per current rental: number of distinct payments, their total, largest and smallest amount."""
    d = data_of(spark, source)
    return d.paid_rentals.select(
        "rental_id",
        F.col("payments").cast("bigint").alias("payments"),
        F.coalesce("paid_total", F.lit(0)).cast("decimal(22,2)").alias("paid_total"),
        F.col("max_amount").cast("decimal(12,2)").alias("max_amount"),
        F.col("min_amount").cast("decimal(12,2)").alias("min_amount"),
    )


def _with_allowance(d: RentalData) -> DataFrame:
    """Current rentals left-joined to their film's allowance (NULL when copy or film is unknown)."""
    allowance = d.films.select("film_id", F.col("rental_duration").alias("allowed_days"))
    return d.facts.join(allowance, "film_id", "left")


def rental_elapsed_days(spark: SparkSession, source) -> DataFrame:
    """Per current rental: whole elapsed days, the film's allowance and the return status."""
    d = data_of(spark, source)
    r = _with_allowance(d).withColumn(
        "duration_days", elapsed_whole_days("rental_date", "return_date")
    )
    status = (
        F.when(F.col("return_date").isNull(), "open")
        .when(F.col("allowed_days").isNull(), "unknown")
        .when(F.col("duration_days") == F.col("allowed_days"), "on_time")
        .when(F.col("duration_days") > F.col("allowed_days"), "late")
        .otherwise("early")
    )
    return r.select(
        "rental_id", "rental_day", F.col("duration_days").cast("int"),
        F.col("allowed_days").cast("int"), status.alias("status"),
    )


def staff_display_names(spark: SparkSession, source) -> DataFrame:
    """Each staff member's display name: first name, one space, last name (NULL parts empty)."""
    d = data_of(spark, source)
    return d.table("staff").select("staff_id", display_name("first_name", "last_name").alias("full_name"))


# ---- volume and revenue -----------------------------------------------------


def _daily_revenue_base(d: RentalData) -> DataFrame:
    return d.paid_rentals.groupBy("rental_day").agg(
        # k payments give k rows, none gives one row
        F.sum(F.greatest(F.lit(1), F.col("payments"))).cast("bigint").alias("total_rentals"),
        F.coalesce(F.sum("paid_total"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        F.max("max_amount").cast("decimal(12,2)").alias("max_paid_amount"),
        F.min("min_amount").cast("decimal(12,2)").alias("min_paid_amount"),
    )


def daily_revenue(spark: SparkSession, source) -> DataFrame:
    """Per rental day: rental rows after joining payments, revenue, payment extremes, change.

    ``previous_day`` is the total of the previous day present (calendar gaps
    skipped), 0 on the first day; ``rental_difference`` is the change against
    it, 0 on the first day.  The lag runs over the aggregated days only.
    """
    daily = _daily_revenue_base(data_of(spark, source))
    prev = previous_present(daily, "rental_day", "total_rentals")
    return daily.select(
        "rental_day", "total_rentals", "total_revenue", "max_paid_amount", "min_paid_amount",
        F.coalesce(prev, F.lit(0)).cast("bigint").alias("previous_day"),
        F.coalesce(F.col("total_rentals") - prev, F.lit(0)).cast("bigint").alias("rental_difference"),
    )


def daily_revenue_change(spark: SparkSession, source) -> DataFrame:
    """Per rental day: revenue of its current rentals, the previous present day's, and the change."""
    d = data_of(spark, source)
    daily = d.paid_rentals.groupBy("rental_day").agg(
        F.coalesce(F.sum("paid_total"), F.lit(0)).cast("decimal(22,2)").alias("revenue")
    )
    prev = previous_present(daily, "rental_day", "revenue")
    return daily.select(
        "rental_day", "revenue",
        prev.cast("decimal(22,2)").alias("previous_revenue"),
        (F.col("revenue") - prev).cast("decimal(23,2)").alias("revenue_change"),
    )


# ---- durations --------------------------------------------------------------


def _film_rentals(d: RentalData) -> DataFrame:
    """Current rentals whose copy and film exist, with film attributes (the film catalog is small)."""
    return d.facts.join(d.films, "film_id")


def daily_duration_stats(spark: SparkSession, source) -> DataFrame:
    """Per rental day: rentals resolved to a film, mean whole days, on-time and late counts."""
    d = data_of(spark, source)
    r = _film_rentals(d).withColumn("_dur", elapsed_whole_days("rental_date", "return_date"))
    agg = r.groupBy("rental_day").agg(
        F.count(F.lit(1)).alias("total_rentals"),
        F.sum("_dur").alias("_dur_sum"),
        F.count("_dur").alias("_dur_n"),
        F.count_if(F.col("_dur") == F.col("rental_duration")).alias("returned_on_time"),
        F.count_if(F.col("_dur") > F.col("rental_duration")).alias("late_returns"),
    )
    return agg.select(
        "rental_day",
        "total_rentals",
        exact_mean(F.col("_dur_sum"), F.col("_dur_n")).cast("decimal(12,2)").alias("avg_rental_duration"),
        F.col("returned_on_time").cast("bigint"),
        F.col("late_returns").cast("bigint"),
    )


# ---- count tables -----------------------------------------------------------


def _film_day_counts(d: RentalData) -> DataFrame:
    return _film_rentals(d).groupBy("rental_day", "film_id").agg(F.count(F.lit(1)).alias("rentals"))


def daily_film_counts(spark: SparkSession, source) -> DataFrame:
    """Rentals per (rental day, film), with the film's title as stored."""
    d = data_of(spark, source)
    titles = d.films.select("film_id", "title")
    return _film_day_counts(d).join(titles, "film_id").select("rental_day", "film_id", "title", "rentals")


def daily_rating_counts(spark: SparkSession, source) -> DataFrame:
    """Rentals per (rental day, film rating exactly as stored; NULL is one group)."""
    d = data_of(spark, source)
    ratings = d.films.select("film_id", "rating")
    return (
        _film_day_counts(d).join(ratings, "film_id")
        .groupBy("rental_day", "rating").agg(F.sum("rentals").cast("bigint").alias("rentals"))
    )


def daily_category_counts(spark: SparkSession, source) -> DataFrame:
    """Rental-category links per (rental day, category name); a film in two categories counts twice."""
    d = data_of(spark, source)
    film_day = (
        d.facts.filter(F.col("film_id").isNotNull())
        .groupBy("rental_day", "film_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        film_day.join(d.film_categories, "film_id")
        .groupBy("rental_day", "category_name").agg(F.sum("n").cast("bigint").alias("rentals"))
    )


def _customer_day_counts(d: RentalData) -> DataFrame:
    """Current rentals per (rental day, customer_id), aggregated before any customer lookup."""
    return d.paid_rentals.groupBy("rental_day", "customer_id").agg(F.count(F.lit(1)).alias("n"))


def daily_city_counts(spark: SparkSession, source) -> DataFrame:
    """Rentals per (rental day, customer city name); a customer renting twice counts twice."""
    d = data_of(spark, source)
    return (
        _customer_day_counts(d).join(d.customer_cities, "customer_id")
        .groupBy("rental_day", "city").agg(F.sum("n").cast("bigint").alias("rentals"))
    )


def daily_staff_counts(spark: SparkSession, source) -> DataFrame:
    """Rentals per (rental day, staff member); staff with no rental at all give one NULL-day row of 0."""
    d = data_of(spark, source)
    per_staff = (
        d.paid_rentals.filter(F.col("staff_id").isNotNull())
        .groupBy("rental_day", "staff_id").agg(F.count(F.lit(1)).alias("n"))
    )
    staff = d.table("staff").select("staff_id", display_name("first_name", "last_name").alias("full_name"))
    return staff.join(per_staff, "staff_id", "left").select(
        "rental_day", "staff_id", "full_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("rentals")
    )


def customer_day_film_counts(spark: SparkSession, source) -> DataFrame:
    """Per (rental day, known customer): rentals and distinct films (copies of one film count once)."""
    d = data_of(spark, source)
    per_day = (
        _film_rentals(d)
        .groupBy("rental_day", "customer_id")
        .agg(F.count(F.lit(1)).alias("rentals"), F.count_distinct("film_id").alias("distinct_films"))
    )
    known = d.table("renter").select("customer_id")
    return per_day.join(known, "customer_id", "left_semi").select(
        "rental_day", "customer_id", F.col("rentals").cast("bigint"), F.col("distinct_films").cast("bigint")
    )


# ---- rankings ---------------------------------------------------------------


def daily_top_category(spark: SparkSession, source) -> DataFrame:
    """Per rental day, the category name with most rental links, and its count."""
    counts = daily_category_counts(spark, source)
    return label_extremes(counts, ["rental_day"], "category_name", "rentals",
                          top=("most_rented_category", "total_rentals_per_cat"))


def daily_bottom_category(spark: SparkSession, source) -> DataFrame:
    """Per rental day, the category name with fewest rental links among those rented that day."""
    counts = daily_category_counts(spark, source)
    return label_extremes(counts, ["rental_day"], "category_name", "rentals",
                          bottom=("least_rented_category", "total_rentals_per_least_cat"))


def daily_top_movie(spark: SparkSession, source) -> DataFrame:
    """Per rental day, the title rented most often (films sharing a title merge)."""
    d = data_of(spark, source)
    by_title = (
        _film_day_counts(d).join(d.films.select("film_id", "title"), "film_id")
        .groupBy("rental_day", "title").agg(F.sum("rentals").alias("rentals"))
    )
    return label_extremes(by_title, ["rental_day"], "title", "rentals",
                          top=("most_rented_movie", "_n")).drop("_n")


def daily_top_city(spark: SparkSession, source) -> DataFrame:
    """Per rental day, the city name whose customers made most rentals; the count as total_customers."""
    counts = daily_city_counts(spark, source)
    return label_extremes(counts, ["rental_day"], "city", "rentals",
                          top=("city_with_most_customers", "total_customers"))


def daily_top_rating(spark: SparkSession, source) -> DataFrame:
    """Per rental day, the rating (as stored) rented most often, and its count."""
    counts = daily_rating_counts(spark, source)
    return label_extremes(counts, ["rental_day"], "rating", "rentals",
                          top=("most_rented_rating", "rentals_per_rating"))


def daily_top_staff(spark: SparkSession, source) -> DataFrame:
    """Per rental day, the staff name with most rentals; idle staff form one NULL-day row of 0."""
    counts = (
        daily_staff_counts(spark, source)
        .groupBy("rental_day", "full_name").agg(F.sum("rentals").alias("rentals"))
    )
    return label_extremes(counts, ["rental_day"], "full_name", "rentals",
                          top=("best_staff_name", "best_staff_rental_count"))


# ---- customers --------------------------------------------------------------


def daily_customer_activity(spark: SparkSession, source) -> DataFrame:
    """Per rental day: rentals by known customers, those by active ones (active = 1), active share."""
    d = data_of(spark, source)
    flags = d.table("renter").select("customer_id", "active")
    agg = (
        _customer_day_counts(d).join(flags, "customer_id")
        .groupBy("rental_day")
        .agg(
            F.sum("n").cast("bigint").alias("total_customers"),
            F.sum(F.when(F.col("active") == 1, F.col("n")).otherwise(0)).cast("bigint")
            .alias("total_active_customers"),
        )
    )
    return agg.withColumn(
        "active_customers_percentage",
        exact_percent(F.col("total_active_customers"), F.col("total_customers")).cast("decimal(5,2)"),
    )


def daily_multi_film_customers(spark: SparkSession, source) -> DataFrame:
    """Per rental day, the number of known customers who rented two or more distinct films."""
    per_customer = customer_day_film_counts(spark, source)
    return (
        per_customer.filter(F.col("distinct_films") >= 2)
        .groupBy("rental_day")
        .agg(F.count(F.lit(1)).alias("total_customers_renting_more_than_one_movie_per_day"))
    )
