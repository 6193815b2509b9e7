"""The 24-column daily business report, its date-range view and its key check.

The report starts from ``daily_revenue``'s days and attaches the other nine
stages with a chained left join: each stage matches on the day of the stage
before it, so a day missing from one stage leaves every later stage NULL
(the multi-film count then reads 0).  Every stage is already one row per day,
so the chain joins a few thousand rows however large the facts are.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions import integer_percent
from daybook.operators import chain_left_join, label_extremes
from daybook.plans import stages
from daybook.plans.model import RentalData, data_of

REPORT_SCHEMA = T.StructType([
    T.StructField("rental_day", T.DateType()),
    T.StructField("total_rentals", T.LongType()),
    T.StructField("rental_difference", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(22, 2)),
    T.StructField("max_paid_amount", T.DecimalType(12, 2)),
    T.StructField("min_paid_amount", T.DecimalType(12, 2)),
    T.StructField("avg_rental_duration", T.DecimalType(12, 2)),
    T.StructField("returned_on_time", T.LongType()),
    T.StructField("late_returns", T.LongType()),
    T.StructField("percentage_late_returns", T.LongType()),
    T.StructField("most_rented_category", T.StringType()),
    T.StructField("total_rentals_per_cat", T.LongType()),
    T.StructField("least_rented_category", T.StringType()),
    T.StructField("total_rentals_per_least_cat", T.LongType()),
    T.StructField("most_rented_movie", T.StringType()),
    T.StructField("city_with_most_customers", T.StringType()),
    T.StructField("most_rented_rating", T.StringType()),
    T.StructField("rentals_per_rating", T.LongType()),
    T.StructField("total_customers", T.LongType()),
    T.StructField("total_active_customers", T.LongType()),
    T.StructField("active_customers_perc", T.DecimalType(5, 2)),
    T.StructField("total_customers_renting_more_than_one_movie_per_day", T.LongType()),
    T.StructField("best_staff_name", T.StringType()),
    T.StructField("best_staff_rental_count", T.LongType()),
])

REPORT_KEY = "rental_day"


def report_stages(spark: SparkSession, source) -> tuple[DataFrame, list[DataFrame]]:
    """The revenue stage and the nine later stages, in the order the report chains them.

    The rental facts are written once and every stage reads them, so the
    rental feed is reduced to current versions and joined to payments and
    copies a single time for the whole report.
    """
    d = data_of(spark, source).materialized()
    return stages.daily_revenue(spark, d), _later_stages(spark, d)


def _later_stages(spark: SparkSession, d: RentalData) -> list[DataFrame]:
    duration = stages.daily_duration_stats(spark, d).withColumnRenamed("total_rentals", "_r2_rentals")
    # Top and bottom category come from one aggregation of the same counts.
    cat = label_extremes(
        stages.daily_category_counts(spark, d), ["rental_day"], "category_name", "rentals",
        top=("most_rented_category", "total_rentals_per_cat"),
        bottom=("least_rented_category", "total_rentals_per_least_cat"),
    )
    top_cat = cat.select("rental_day", "most_rented_category", "total_rentals_per_cat")
    bottom_cat = cat.select("rental_day", "least_rented_category", "total_rentals_per_least_cat")
    movie = stages.daily_top_movie(spark, d)
    city = stages.daily_top_city(spark, d).drop("total_customers")
    rating = stages.daily_top_rating(spark, d)
    activity = stages.daily_customer_activity(spark, d)
    # The idle-staff row has no day and never matches a report day.
    staff = stages.daily_top_staff(spark, d).filter(F.col("rental_day").isNotNull())
    multi = stages.daily_multi_film_customers(spark, d)
    return [duration, top_cat, bottom_cat, movie, city, rating, activity, staff, multi]


def daily_report(spark: SparkSession, source) -> DataFrame:
    """One row per rental day with the report's 24 columns, in order and with their types."""
    return _assemble(*report_stages(spark, source))


def _assemble(first: DataFrame, later: list[DataFrame]) -> DataFrame:
    chained = chain_left_join(first, later, REPORT_KEY)
    out = chained.select(
        F.col(f"{REPORT_KEY}__0").alias("rental_day"),
        "total_rentals",
        "rental_difference",
        "total_revenue",
        F.coalesce("max_paid_amount", F.lit(0)).alias("max_paid_amount"),
        F.coalesce("min_paid_amount", F.lit(0)).alias("min_paid_amount"),
        "avg_rental_duration",
        "returned_on_time",
        "late_returns",
        integer_percent(F.col("late_returns"), F.col("_r2_rentals")).alias("percentage_late_returns"),
        "most_rented_category",
        "total_rentals_per_cat",
        "least_rented_category",
        "total_rentals_per_least_cat",
        "most_rented_movie",
        "city_with_most_customers",
        "most_rented_rating",
        "rentals_per_rating",
        "total_customers",
        "total_active_customers",
        F.col("active_customers_percentage").alias("active_customers_perc"),
        F.coalesce("total_customers_renting_more_than_one_movie_per_day", F.lit(0))
        .alias("total_customers_renting_more_than_one_movie_per_day"),
        "best_staff_name",
        "best_staff_rental_count",
    )
    return conform(out, REPORT_SCHEMA)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order ``df``'s columns to ``schema`` by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def daily_report_range(spark: SparkSession, source, first_day: date | str = "2025-03-01",
                       last_day: date | str = "2025-03-31") -> DataFrame:
    """The report's rows for ``first_day`` to ``last_day`` inclusive, equal to the full report's.

    Only rentals of these days are written for the stages after the first and
    read by them.  The first stage is computed over every day, since the first
    day's ``rental_difference`` is measured against the day before it in the
    whole history.
    """
    lo, hi = F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date")
    d = data_of(spark, source)
    first = stages.daily_revenue(spark, d).filter(F.col(REPORT_KEY).between(lo, hi))
    return _assemble(first, _later_stages(spark, d.between(lo, hi).materialized()))


def key_violations(report: DataFrame, key: str = REPORT_KEY) -> DataFrame:
    """Key values (NULL counts as one value) that are NULL or appear in more than one row."""
    return (
        report.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col(key).isNull() | (F.col("rows") > 1))
    )


def report_key_check(spark: SparkSession, source) -> DataFrame:
    """Key check of the report as built, before storing: NULL or repeated ``rental_day`` values."""
    return key_violations(daily_report(spark, source))


STAGE_NAMES = ("duration_stats", "top_category", "bottom_category", "top_movie", "top_city", "top_rating",
               "customer_activity", "top_staff", "multi_film_customers")


def stage_coverage(spark: SparkSession, source) -> DataFrame:
    """Per rental day: which later stages have a row for the day, and the first one that does not.

    A report row's columns are blank from the first stage in chain order that
    has no row for that day (the multi-film count then reads 0), so
    ``first_missing_stage`` names why a row is incomplete; NULL when every
    stage has the day (a day simply without multi-film customers also shows
    that stage as missing, with no effect on earlier columns).
    """
    first, later = report_stages(spark, source)
    days = first.select(REPORT_KEY)
    flags = []
    for name, stage in zip(STAGE_NAMES, later):
        present = stage.select(REPORT_KEY).distinct().withColumn(f"has_{name}", F.lit(True))
        days = days.join(present, REPORT_KEY, "left")
        flags.append(F.coalesce(F.col(f"has_{name}"), F.lit(False)).alias(f"has_{name}"))
    first_missing = F.coalesce(
        *[F.when(~F.coalesce(F.col(f"has_{n}"), F.lit(False)), F.lit(n)) for n in STAGE_NAMES]
    )
    return days.select(REPORT_KEY, *flags, first_missing.alias("first_missing_stage"))
