"""Derived frames shared by the report and the analytics jobs.

``RentalData`` wraps the ten source tables and builds, once per instance,
the frames most jobs start from: the current version of every rental, the
distinct payments, per-rental payment totals and the dimension lookups.
Keeping one DataFrame object per derived frame lets Spark reuse identical
shuffles when several stages of one plan read it.

Scale notes:

* ``current_rentals`` and ``payment_totals`` are both hash-aggregated on
  ``rental_id``, so joining them needs no further shuffle.
* No join is forced to broadcast.  Spark's planner broadcasts a side only when
  its size estimate is under ``spark.sql.autoBroadcastJoinThreshold``, and
  adaptive execution revisits that choice with the measured size of each
  shuffle; beyond the threshold the join is a sort-merge join.  The catalog
  tables (film, category, film_category, city) do not grow with the business,
  so they stay under the threshold at any scale; the growing dimensions
  (inventory, renter, address, staff) are broadcast only while they are small.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import day_of
from daybook.operators import distinct_by, latest_version
from daybook.sources import FrameSources, Sources, read_sources


class RentalData:
    """The ten source tables plus the derived frames built from them."""

    def __init__(self, sources: Sources | FrameSources):
        self.src = sources
        self._materialized = False

    def table(self, name: str) -> DataFrame:
        return self.src.table(name)

    def catalog(self, name: str, *cols: str) -> DataFrame:
        """A catalog table's columns (film, category, film_category or city)."""
        return self.table(name).select(*cols)

    # ---- facts -------------------------------------------------------------

    @cached_property
    def current_rentals(self) -> DataFrame:
        """Latest delivered version of every rental (greatest ``last_update`` per ``rental_id``)."""
        return latest_version(self.table("rental"), "rental_id", "last_update")

    @cached_property
    def rentals(self) -> DataFrame:
        """Current rentals with their ``rental_day``."""
        return self.current_rentals.withColumn("rental_day", day_of("rental_date"))

    @cached_property
    def payments(self) -> DataFrame:
        """Payments, one row per ``payment_id`` (re-deliveries removed)."""
        return distinct_by(self.table("payment"), "payment_id")

    @cached_property
    def payment_totals(self) -> DataFrame:
        """Per ``rental_id`` with payments: count, total, largest and smallest amount.

        Re-delivered payments are removed inside each rental's group: copies
        share their ``rental_id``, so one shuffle on ``rental_id`` serves both
        the de-duplication and the totals.
        """
        per_payment = (
            self.table("payment")
            .filter(F.col("rental_id").isNotNull())
            .select("rental_id", "payment_id", "amount")
            .repartition("rental_id")
            .dropDuplicates(["rental_id", "payment_id"])
        )
        return per_payment.groupBy("rental_id").agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").alias("paid_total"),
            F.max("amount").alias("max_amount"),
            F.min("amount").alias("min_amount"),
        )

    @cached_property
    def paid_rentals(self) -> DataFrame:
        """Current rentals with their payment totals (``payments`` 0 when unpaid), without the copy.

        Both sides are partitioned by ``rental_id``, so the join needs no shuffle.
        """
        return self.rentals.join(self.payment_totals, "rental_id", "left").withColumn(
            "payments", F.coalesce("payments", F.lit(0))
        )

    @cached_property
    def facts(self) -> DataFrame:
        """One row per current rental with everything the daily stages read.

        ``rental_id, rental_date, return_date, rental_day, inventory_id,
        customer_id, staff_id, film_id, store_id`` (NULL when the copy is
        unknown), ``copy_known`` and the rental's payment totals
        (``payments`` 0 when unpaid).
        The payment join needs no shuffle (both sides are partitioned by
        ``rental_id``); the copy lookup shuffles the facts once by
        ``inventory_id``, or not at all when inventory is small enough to
        broadcast.
        """
        copies = self.table("inventory").select(
            "inventory_id", "film_id", "store_id", F.lit(True).alias("copy_known")
        )
        return (
            self.paid_rentals.join(copies, "inventory_id", "left")
            .select(
                "rental_id", "rental_date", "return_date", "rental_day", "inventory_id", "customer_id",
                "staff_id", "film_id", "store_id", F.coalesce("copy_known", F.lit(False)).alias("copy_known"),
                "payments", "paid_total", "max_amount", "min_amount",
            )
        )

    def between(self, first_day: Column, last_day: Column) -> RentalData:
        """The same data with the rental facts of some days only."""
        other = RentalData(self.src)
        other.facts = other.paid_rentals = self.facts.filter(F.col("rental_day").between(first_day, last_day))
        return other

    def materialized(self) -> RentalData:
        """A copy whose ``facts`` are written once as Parquet under the shared checkpoint folder.

        A job that reads the facts many times (the report reads them in ten
        stages) then reduces the rental feed and joins payments and copies
        once instead of once per stage, and its lineage is cut there.  Each
        stage's scan of the written facts reads only the columns it needs, and
        day filters are pushed into it.  Calling it on materialized data
        returns the data unchanged.
        """
        if self._materialized:
            return self
        from daybook.session import run_folder

        spark = self.facts.sparkSession
        path = run_folder(spark, "facts")
        self.facts.write.parquet(path)
        other = RentalData(self.src)
        other.facts = other.paid_rentals = spark.read.schema(self.facts.schema).parquet(path)
        other._materialized = True
        return other

    # ---- dimension lookups --------------------------------------------------

    @cached_property
    def films(self) -> DataFrame:
        return self.catalog("film", "film_id", "title", "rating", "rental_duration")

    @cached_property
    def copy_films(self) -> DataFrame:
        """Copies whose film exists: ``inventory_id, film_id, store_id`` plus film attributes."""
        inv = self.table("inventory").select("inventory_id", "film_id", "store_id")
        return inv.join(self.films, "film_id")

    @cached_property
    def film_categories(self) -> DataFrame:
        """Distinct (film, category) links with the category's name as stored."""
        links = self.table("film_category").select("film_id", "category_id").distinct()
        names = self.catalog("category", "category_id", F.col("name").alias("category_name"))
        return links.join(names, "category_id")

    @cached_property
    def customer_cities(self) -> DataFrame:
        """Customers whose address and city exist: ``customer_id, city``."""
        renter = self.table("renter").select("customer_id", "address_id")
        address = self.table("address").select("address_id", "city_id")
        city = self.catalog("city", "city_id", "city")
        return renter.join(address, "address_id").join(city, "city_id").select("customer_id", "city")


def data_of(spark: SparkSession, source: str | Sources | FrameSources | RentalData) -> RentalData:
    """Bind a folder of Parquet tables, a set of source frames or an existing ``RentalData``."""
    if isinstance(source, RentalData):
        return source
    if isinstance(source, (Sources, FrameSources)):
        return RentalData(source)
    return RentalData(read_sources(spark, source))
