"""Film, category and inventory analytics over the whole rental history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import elapsed_whole_days, hours_between
from daybook.operators import first_k_per_group
from daybook.operators.pairs import co_occurrence_counts
from daybook.plans.model import RentalData, data_of
from daybook.plans.stages_sql import CURRENT_RENTALS, DISTINCT_PAYMENTS, whole_days

WALK_IN_CUSTOMER = 1  # the counter account shared by walk-in renters; not one person's taste
SPAN_START = "2024-01-01 00:00:00"
SPAN_END = "2026-01-01 00:00:00"
SPAN_HOURS = 17544.0  # hours from SPAN_START to SPAN_END


def _film_rentals(d: RentalData) -> DataFrame:
    """Current rentals whose copy and film exist, with the film's id and attributes."""
    return d.current_rentals.join(d.copy_films, "inventory_id")


def film_revenue_ranking(spark: SparkSession, source) -> DataFrame:
    """Every rented film with rentals, revenue and rank by revenue (1 + films with more revenue)."""
    d = data_of(spark, source)
    paid = d.payment_totals.select("rental_id", "paid_total")
    per_film = (
        _film_rentals(d).join(paid, "rental_id", "left")
        .groupBy("film_id", "title")
        .agg(
            F.count(F.lit(1)).alias("rentals"),
            F.coalesce(F.sum("paid_total"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        )
    )
    # one row per film of the fixed catalog: a global rank over a bounded set
    rank = F.rank().over(Window.orderBy(F.col("revenue").desc()))
    return per_film.select("film_id", "title", "rentals", "revenue", rank.cast("int").alias("revenue_rank"))


FILM_REVENUE_RANKING_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
pt AS (SELECT rental_id, sum(amount) AS paid FROM pay GROUP BY 1),
per AS (
  SELECT f.film_id, f.title, count(*) AS rentals, coalesce(sum(pt.paid), 0) AS revenue
  FROM cur c JOIN inventory i ON i.inventory_id = c.inventory_id JOIN film f ON f.film_id = i.film_id
  LEFT JOIN pt ON pt.rental_id = c.rental_id GROUP BY 1, 2
)
SELECT film_id, title, CAST(rentals AS BIGINT) AS rentals, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM per"""


def top_films_per_category(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The ``k`` most rented films of each category name (ties by film_id), numbered by place."""
    d = data_of(spark, source)
    per_film = _film_rentals(d).groupBy("film_id", "title").agg(F.count(F.lit(1)).alias("rentals"))
    names = d.film_categories.select("film_id", "category_name").distinct()
    ranked = first_k_per_group(
        per_film.join(names, "film_id"), ["category_name"], [F.col("rentals").desc(), F.col("film_id")], k
    )
    return ranked.select("category_name", F.col("place").cast("int"), "film_id", "title",
                         F.col("rentals").cast("bigint"))


TOP_FILMS_PER_CATEGORY_SQL = f"""WITH {CURRENT_RENTALS},
per AS (
  SELECT f.film_id, f.title, count(*) AS rentals
  FROM cur c JOIN inventory i ON i.inventory_id = c.inventory_id JOIN film f ON f.film_id = i.film_id GROUP BY 1, 2
),
names AS (SELECT DISTINCT fc.film_id, k.name AS category_name
          FROM film_category fc JOIN category k ON k.category_id = fc.category_id)
SELECT category_name, CAST(place AS INTEGER) AS place, film_id, title, CAST(rentals AS BIGINT) AS rentals FROM (
  SELECT n.category_name, p.film_id, p.title, p.rentals,
         row_number() OVER (PARTITION BY n.category_name ORDER BY p.rentals DESC, p.film_id) AS place
  FROM per p JOIN names n ON n.film_id = p.film_id
) WHERE place <= 10"""


def late_return_rate_by_category(spark: SparkSession, source) -> DataFrame:
    """Per category name: returned rentals with a known allowance, late ones and the late share."""
    d = data_of(spark, source)
    r = (
        _film_rentals(d)
        .withColumn("_dur", elapsed_whole_days("rental_date", "return_date"))
        .filter(F.col("_dur").isNotNull() & F.col("rental_duration").isNotNull())
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_dur") > F.col("rental_duration")).alias("l"))
    )
    agg = r.join(d.film_categories, "film_id").groupBy("category_name").agg(
        F.sum("n").cast("bigint").alias("returned"), F.sum("l").cast("bigint").alias("late")
    )
    return agg.withColumn("late_share", F.col("late") / F.col("returned"))


LATE_RETURN_RATE_BY_CATEGORY_SQL = f"""WITH {CURRENT_RENTALS},
r AS (
  SELECT i.film_id, f.rental_duration, {whole_days('c.rental_date', 'c.return_date')} AS dur
  FROM cur c JOIN inventory i ON i.inventory_id = c.inventory_id JOIN film f ON f.film_id = i.film_id
)
SELECT k.name AS category_name, CAST(count(*) AS BIGINT) AS returned,
       CAST(count(CASE WHEN dur > rental_duration THEN 1 END) AS BIGINT) AS late,
       count(CASE WHEN dur > rental_duration THEN 1 END) / count(*) AS late_share
FROM r JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = r.film_id
JOIN category k ON k.category_id = fc.category_id
WHERE dur IS NOT NULL AND rental_duration IS NOT NULL
GROUP BY 1"""


def never_rented_films(spark: SparkSession, source) -> DataFrame:
    """Catalog films no copy of which was ever rented, with their number of copies (0 allowed)."""
    d = data_of(spark, source)
    inv = d.table("inventory").select("inventory_id", "film_id")
    rented = d.current_rentals.select("inventory_id").distinct().join(inv, "inventory_id").select("film_id")
    copies = inv.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    return (
        d.table("film").select("film_id", "title")
        .join(rented, "film_id", "left_anti")
        .join(copies, "film_id", "left")
        .select("film_id", "title", F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"))
    )


NEVER_RENTED_FILMS_SQL = f"""WITH {CURRENT_RENTALS}
SELECT f.film_id, f.title, CAST((SELECT count(*) FROM inventory i WHERE i.film_id = f.film_id) AS BIGINT) AS copies
FROM film f
WHERE NOT EXISTS (SELECT 1 FROM cur c JOIN inventory i ON i.inventory_id = c.inventory_id WHERE i.film_id = f.film_id)"""


def never_rented_inventory(spark: SparkSession, source) -> DataFrame:
    """Physical copies whose inventory_id appears in no current rental."""
    d = data_of(spark, source)
    rented = d.current_rentals.select("inventory_id")
    return d.table("inventory").select("inventory_id", "film_id", "store_id").join(rented, "inventory_id", "left_anti")


NEVER_RENTED_INVENTORY_SQL = f"""WITH {CURRENT_RENTALS}
SELECT inventory_id, film_id, store_id FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.inventory_id = i.inventory_id)"""


def inventory_utilization(spark: SparkSession, source, span_start: str = SPAN_START,
                          span_end: str = SPAN_END) -> DataFrame:
    """Per copy: current rentals, hours out inside the span (overlaps counted once) and the share.

    Intervals ``[rental_date, return_date)`` (open ones to the span end) are
    clipped to the span and merged per copy with a running maximum of ends,
    so overlapping rentals of one copy count their union once.  The window is
    partitioned by copy; a copy's rentals are bounded by its time on the shelf.
    """
    d = data_of(spark, source)
    lo = F.lit(span_start).cast("timestamp_ntz")
    hi = F.lit(span_end).cast("timestamp_ntz")
    span_hours = hours_between(lo, hi)
    r = d.current_rentals.select(
        "inventory_id",
        F.greatest("rental_date", lo).alias("s"),
        F.least(F.coalesce("return_date", hi), hi).alias("e"),
    )
    w = Window.partitionBy("inventory_id").orderBy("s", "e")
    seg = (
        r.filter(F.col("e") > F.col("s"))
        .withColumn("_reach", F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_new", F.col("_reach").isNull() | (F.col("s") > F.col("_reach")))
        .withColumn("_grp", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("inventory_id", "_grp").agg(F.min("s").alias("s"), F.max("e").alias("e"))
        .groupBy("inventory_id").agg(F.sum(hours_between("s", "e")).alias("out_hours"))
    )
    counts = d.current_rentals.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    return (
        d.table("inventory").select("inventory_id")
        .join(counts, "inventory_id", "left")
        .join(seg, "inventory_id", "left")
        .select(
            "inventory_id",
            F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
            F.coalesce("out_hours", F.lit(0.0)).alias("out_hours"),
            (F.coalesce("out_hours", F.lit(0.0)) / span_hours).alias("utilization"),
        )
    )


INVENTORY_UTILIZATION_SQL = f"""WITH {CURRENT_RENTALS},
iv AS (
  SELECT inventory_id, greatest(rental_date, TIMESTAMP '2024-01-01') AS s,
         least(coalesce(return_date, TIMESTAMP '2026-01-01'), TIMESTAMP '2026-01-01') AS e
  FROM cur
),
ok AS (SELECT * FROM iv WHERE e > s),
marked AS (
  SELECT *, max(e) OVER (PARTITION BY inventory_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM ok
),
grp AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
            OVER (PARTITION BY inventory_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM marked
),
merged AS (SELECT inventory_id, g, min(s) AS s, max(e) AS e FROM grp GROUP BY 1, 2),
hrs AS (SELECT inventory_id, sum((epoch_us(e) - epoch_us(s)) / 3600000000.0) AS h FROM merged GROUP BY 1),
cnt AS (SELECT inventory_id, count(*) AS n FROM cur GROUP BY 1)
SELECT i.inventory_id, CAST(coalesce(cnt.n, 0) AS BIGINT) AS rentals, coalesce(hrs.h, 0.0) AS out_hours,
       coalesce(hrs.h, 0.0) / 17544.0 AS utilization
FROM inventory i LEFT JOIN cnt ON cnt.inventory_id = i.inventory_id LEFT JOIN hrs ON hrs.inventory_id = i.inventory_id"""


def _film_renters(d: RentalData) -> DataFrame:
    """Distinct (film, customer) pairs of current rentals, the walk-in account left out.

    Distinct pairs bound every customer's group by the size of the film
    catalog, however many times the customer rented.
    """
    return (
        _film_rentals(d).filter(F.col("customer_id") != WALK_IN_CUSTOMER)
        .select("film_id", "customer_id").distinct()
    )


def similar_films(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """For each film, the ``k`` films whose renters overlap most by Jaccard similarity.

    Shared renters of two films are co-occurrence counts over the distinct
    (film, customer) rows grouped by customer; a customer with many films is
    split over several tasks (see ``co_occurrence_counts``).
    """
    d = data_of(spark, source)
    fc = _film_renters(d)
    sizes = fc.groupBy("film_id").agg(F.count(F.lit(1)).alias("renters"))
    shared = co_occurrence_counts(fc, ["customer_id"], "film_id", left="film_a", right="film_b", out="shared")
    sa = sizes.select(F.col("film_id").alias("film_a"), F.col("renters").alias("na"))
    sb = sizes.select(F.col("film_id").alias("film_b"), F.col("renters").alias("nb"))
    pairs = shared.join(sa, "film_a").join(sb, "film_b").withColumn(
        "jaccard", F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))
    )
    both = pairs.select(F.col("film_a").alias("film_id"), F.col("film_b").alias("other_film_id"),
                        "shared", "jaccard").unionByName(
        pairs.select(F.col("film_b").alias("film_id"), F.col("film_a").alias("other_film_id"),
                     "shared", "jaccard"))
    ranked = first_k_per_group(both, ["film_id"], [F.col("jaccard").desc(), F.col("other_film_id")], k)
    return ranked.select("film_id", F.col("place").cast("int"), "other_film_id",
                         F.col("shared").cast("bigint"), "jaccard")


SIMILAR_FILMS_SQL = f"""WITH {CURRENT_RENTALS},
fc AS (
  SELECT DISTINCT f.film_id, c.customer_id
  FROM cur c JOIN inventory i ON i.inventory_id = c.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE c.customer_id <> 1
),
sizes AS (SELECT film_id, count(*) AS n FROM fc GROUP BY 1),
shared AS (
  SELECT a.film_id AS fa, b.film_id AS fb, count(*) AS shared
  FROM fc a JOIN fc b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY 1, 2
),
scored AS (
  SELECT fa, fb, shared, shared / (sa.n + sb.n - shared) AS jaccard
  FROM shared JOIN sizes sa ON sa.film_id = fa JOIN sizes sb ON sb.film_id = fb
)
SELECT fa AS film_id, CAST(place AS INTEGER) AS place, fb AS other_film_id, CAST(shared AS BIGINT) AS shared, jaccard
FROM (SELECT *, row_number() OVER (PARTITION BY fa ORDER BY jaccard DESC, fb) AS place FROM scored)
WHERE place <= 5"""


def film_pair_cooccurrence(spark: SparkSession, source, top: int = 1000) -> DataFrame:
    """The ``top`` film pairs found together most often in one customer's basket of one day.

    A basket is the distinct films one customer (not the walk-in account)
    rented on one rental date.  Pairs are co-occurrence counts over baskets
    (large baskets split over several tasks), then the ``top`` pairs are kept
    (baskets descending, then film_a, film_b) with a per-task top-k.
    """
    d = data_of(spark, source)
    items = (
        _film_rentals(d).filter(F.col("customer_id") != WALK_IN_CUSTOMER)
        .select("customer_id", F.col("rental_date").cast("date").alias("day"), "film_id").distinct()
    )
    counts = co_occurrence_counts(items, ["customer_id", "day"], "film_id", left="film_a", right="film_b",
                                  out="baskets")
    return counts.orderBy(F.col("baskets").desc(), "film_a", "film_b").limit(top)


FILM_PAIR_COOCCURRENCE_SQL = f"""WITH {CURRENT_RENTALS},
items AS (
  SELECT DISTINCT c.customer_id, CAST(c.rental_date AS DATE) AS day, f.film_id
  FROM cur c JOIN inventory i ON i.inventory_id = c.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE c.customer_id <> 1
)
SELECT a.film_id AS film_a, b.film_id AS film_b, CAST(count(*) AS BIGINT) AS baskets
FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.day = b.day AND a.film_id < b.film_id
GROUP BY 1, 2 ORDER BY baskets DESC, film_a, film_b LIMIT 1000"""
