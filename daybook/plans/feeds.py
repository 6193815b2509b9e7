"""Jobs over the raw feeds: current-state merge, enriched fact table, arrival audit, sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import day_of, display_name, hours_between
from daybook.operators import latest_version, skew_aware_lookup
from daybook.plans.model import data_of
from daybook.plans.stages_sql import CURRENT_RENTALS, DISTINCT_PAYMENTS
from daybook.plans.store import SnapshotTable
from daybook.session import path_exists, run_folder
from daybook.sources.schemas import RENTAL

LATE_ARRIVAL_HOURS = 48.0


# ---- current state ----------------------------------------------------------


def merge_versions(rows: DataFrame, folder: str, batch: int) -> None:
    """Merge feed rows into the current-state table at ``folder``.

    The newest version of each rental in ``rows`` goes to a folder of its own;
    merging a batch again writes that folder anew with the same rows.
    """
    latest_version(rows, "rental_id", "last_update").write.mode("overwrite").parquet(f"{folder}/batch={batch}")


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every rental merged so far, whatever the order in which versions came."""
    rows = spark.read.schema(RENTAL).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], RENTAL)
    return latest_version(rows.select(*RENTAL.names), "rental_id", "last_update")


def rewrite_versions(spark: SparkSession, folder: str, into: str) -> None:
    """Write the table at ``folder`` without its older versions to the new folder ``into``, for later merges to go on there."""
    current_versions(spark, folder).write.parquet(f"{into}/batch=-1")


def rental_current_state(spark: SparkSession, source) -> DataFrame:
    """Merge the rental feed into a fresh current-state table and return the stored rows."""
    folder = run_folder(spark, "rental_current_state")
    merge_versions(data_of(spark, source).table("rental"), folder, 0)
    return current_versions(spark, folder)


RENTAL_CURRENT_STATE_SQL = f"""WITH {CURRENT_RENTALS}
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM cur"""


# ---- enriched fact table ----------------------------------------------------


def enriched_rentals(spark: SparkSession, source) -> DataFrame:
    """Each current rental with film, store, categories, city, staff name and payment totals.

    Every lookup is a left join, so a failed lookup gives NULL and never drops
    the rental.  Category lists are built per film (bounded by the catalog)
    before they meet the rentals.
    """
    d = data_of(spark, source)
    inv = d.table("inventory").select("inventory_id", "film_id", "store_id")
    films = d.films.select("film_id", "title", "rating", "rental_duration")
    cats = (
        d.film_categories.filter(F.col("category_name").isNotNull())
        .groupBy("film_id").agg(F.sort_array(F.collect_set("category_name")).alias("categories"))
    )
    staff = d.table("staff").select("staff_id", display_name("first_name", "last_name").alias("staff_name"))
    totals = d.payment_totals.select("rental_id", "payments", "paid_total")
    r = (
        d.current_rentals.join(totals, "rental_id", "left")
        .join(inv, "inventory_id", "left")
        .join(films, "film_id", "left")
        .join(F.broadcast(cats), "film_id", "left")  # one row per film of the fixed catalog
        .join(staff, "staff_id", "left")
    )
    # the walk-in account holds a large share of rentals: split it off before the city lookup
    r = skew_aware_lookup(r, d.customer_cities, "customer_id", keys=d.table("rental"))
    return r.select(
        "rental_id", "rental_date", "return_date", "customer_id", "film_id", "title", "rating",
        F.col("rental_duration").cast("int"), "store_id",
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        "city", "staff_name",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("paid_total", F.lit(0)).cast("decimal(22,2)").alias("paid_total"),
    )


def write_enriched(spark: SparkSession, source, path: str) -> DataFrame:
    """Write the enriched rental table as a new snapshot under ``path`` and read it back."""
    table = SnapshotTable(spark, path)
    df = enriched_rentals(spark, source)
    table.replace(df, -1)
    return table.read()


def rental_enriched(spark: SparkSession, source) -> DataFrame:
    """Write the enriched table under the session's shared folder and return the stored rows."""
    return write_enriched(spark, source, run_folder(spark, "rental_enriched") + "/rental_enriched")


RENTAL_ENRICHED_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
pt AS (SELECT rental_id, count(*) AS n, sum(amount) AS paid FROM pay GROUP BY 1),
cats AS (
  SELECT fc.film_id, list_sort(list_distinct(list(k.name))) AS categories
  FROM film_category fc JOIN category k ON k.category_id = fc.category_id WHERE k.name IS NOT NULL GROUP BY 1
),
cc AS (
  SELECT r.customer_id, ci.city FROM renter r JOIN address a ON a.address_id = r.address_id
  JOIN city ci ON ci.city_id = a.city_id
)
SELECT c.rental_id, c.rental_date, c.return_date, c.customer_id, i.film_id, f.title, f.rating,
       CAST(f.rental_duration AS INTEGER) AS rental_duration, i.store_id,
       coalesce(cats.categories, CAST([] AS VARCHAR[])) AS categories, cc.city,
       CASE WHEN s.staff_id IS NOT NULL THEN coalesce(s.first_name, '') || ' ' || coalesce(s.last_name, '') END
         AS staff_name,
       CAST(coalesce(pt.n, 0) AS BIGINT) AS payments, CAST(coalesce(pt.paid, 0) AS DECIMAL(22,2)) AS paid_total
FROM cur c LEFT JOIN pt ON pt.rental_id = c.rental_id LEFT JOIN inventory i ON i.inventory_id = c.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id LEFT JOIN cats ON cats.film_id = i.film_id
LEFT JOIN cc ON cc.customer_id = c.customer_id LEFT JOIN staff s ON s.staff_id = c.staff_id"""


# ---- arrival audit and sampling ---------------------------------------------


def late_arrival_report(spark: SparkSession, source, threshold_hours: float = LATE_ARRIVAL_HOURS) -> DataFrame:
    """Per rental day: feed rows that arrived more than ``threshold_hours`` after their event, and the worst delay.

    The event of a row is its return when it has one, else the rental.
    Exact re-deliveries count once.
    """
    d = data_of(spark, source)
    rows = d.table("rental").dropDuplicates(["rental_id", "last_update"])
    delay = hours_between(F.coalesce("return_date", "rental_date"), "last_update")
    per_day = rows.groupBy(day_of("rental_date").alias("rental_day")).agg(
        F.count_if(delay > threshold_hours).cast("bigint").alias("late_rows"),
        F.max(delay).alias("max_delay_hours"),
    )
    return per_day.filter(F.col("late_rows") > 0)


LATE_ARRIVAL_REPORT_SQL = """WITH r AS (
  SELECT DISTINCT * FROM rental
), d AS (
  SELECT CAST(rental_date AS DATE) AS rental_day,
         (epoch_us(last_update) - epoch_us(coalesce(return_date, rental_date))) / 3600000000.0 AS delay
  FROM r
)
SELECT rental_day, CAST(count(CASE WHEN delay > 48 THEN 1 END) AS BIGINT) AS late_rows, max(delay) AS max_delay_hours
FROM d GROUP BY 1 HAVING count(CASE WHEN delay > 48 THEN 1 END) > 0"""


def sample_rentals_per_day(spark: SparkSession, source, k: int = 5, seed: int = 7) -> DataFrame:
    """A uniform random sample of ``k`` current rentals per rental day (all of a day's when fewer).

    Each rental gets a seeded 64-bit hash of its id as a random key; a day's
    sample is its ``k`` smallest keys.  Spark applies the per-day limit before
    the shuffle, so each task forwards at most ``k`` rows per day.
    """
    d = data_of(spark, source)
    keyed = d.rentals.withColumn("_key", F.xxhash64(F.col("rental_id"), F.lit(seed)))
    w = Window.partitionBy("rental_day").orderBy("_key", "rental_id")
    return (
        keyed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
        .select("rental_day", "rental_id", "customer_id")
    )
