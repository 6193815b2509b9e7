"""Sets of films that many customers have all rented."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.components import stored
from daybook.plans.model import data_of
from daybook.session import run_folder


#: FP-growth keeps a customer's films as one branch of a tree; longer branches than this are counted apart.
LONG_BASKET = 500


def film_sets(spark: SparkSession, source, smallest: int = 3, least_customers: int = 5, least_per_mille: int = 2, long_basket: int = LONG_BASKET) -> DataFrame:
    """Every set of ``smallest`` or more films that enough customers have each rented in full.

    Enough is ``least_customers`` and ``least_per_mille`` thousandths of all
    customers with a known film.  FP-growth grows the sets from prefix trees
    that spread over the cluster, so neither customers nor films are paired.
    Accounts with very many films, such as the counter account, are left out
    there, and sets need as many customers fewer; the accounts that have a
    set in full are added after.
    """
    d = data_of(spark, source)
    folder = run_folder(spark, "baskets")
    rented = d.current_rentals.select("customer_id", "inventory_id").join(d.table("inventory").select("inventory_id", "film_id"), "inventory_id")
    # distinct films bound a customer's list by the catalog
    baskets = stored(rented.groupBy("customer_id").agg(F.collect_set("film_id").alias("items")), f"{folder}/all")
    customers = baskets.count()
    enough = max(least_customers, -(-customers * least_per_mille // 1000))
    # fewer than enough, so that every set still needs a customer of the others
    apart = stored(baskets.filter(F.size("items") > long_basket).orderBy(F.size("items").desc(), "customer_id").limit(enough // 2), f"{folder}/long")
    others = baskets.join(apart, "customer_id", "left_anti")
    n, needed = others.count(), enough - apart.count()
    if not n:
        return spark.createDataFrame([], "films array<bigint>, customers bigint")
    # half a customer less, since the share is multiplied out and rounded up again
    found = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / n).fit(others).freqItemsets
    sets = stored(found.filter(F.size("items") >= smallest).select(F.sort_array("items").alias("films"), F.col("freq").alias("customers")), f"{folder}/sets")
    also = (
        sets.select("films", F.explode("films").alias("film_id")).join(apart.select("customer_id", F.explode("items").alias("film_id")), "film_id")
        .groupBy("films", "customer_id").count().filter(F.col("count") == F.size("films")).groupBy("films").agg(F.count("*").alias("more"))
    )
    return sets.join(also, "films", "left").select("films", (F.col("customers") + F.coalesce("more", F.lit(0))).alias("customers")).filter(F.col("customers") >= enough)
