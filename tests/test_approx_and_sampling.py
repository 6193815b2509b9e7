"""Approximate and sampled queries against exact brute-force answers."""

import math

import pandas as pd
from pyspark.sql import functions as F

from daybook.functions import elapsed_whole_days
from daybook.plans import approx, feeds, trends
from daybook.plans.model import data_of


def test_distinct_estimates_within_five_percent(spark, sf01):
    est = approx.approx_daily_distinct_customers(spark, sf01)
    exact = trends.daily_distinct_customers(spark, sf01)
    j = est.join(exact, "rental_day", "full")
    assert j.filter(F.col("customers_est").isNull() | F.col("customers").isNull()).count() == 0
    bad = j.filter(
        (F.abs(F.col("customers_est") - F.col("customers")) > 0.05 * F.col("customers"))
        | (F.abs(F.col("films_est") - F.col("films")) > 0.05 * F.col("films"))
    )
    assert bad.count() == 0


def test_heavy_hitters_rules(spark, sf01):
    d = data_of(spark, sf01)
    exact = (d.current_rentals.join(d.table("inventory"), "inventory_id")
             .groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))).toPandas()
    n_total = exact["n"].sum()
    got = approx.approx_top_films(spark, sf01).toPandas().merge(exact, on="film_id", how="left")
    must = set(exact.loc[exact["n"] >= 0.002 * n_total, "film_id"])
    assert must <= set(got["film_id"])
    assert (got["n"] >= 0.001 * n_total).all()
    assert ((got["rentals_est"] - got["n"]).abs() <= 0.001 * n_total).all()


def _rank_ok(values: pd.Series, q: float, got: float) -> bool:
    v = values.sort_values().to_numpy()
    n = len(v)
    target = math.ceil(q * n)
    lo = (v < got).sum() + 1
    hi = (v <= got).sum()
    return (lo - n * 0.01) <= target <= (hi + n * 0.01)


def test_duration_quantiles_rank_error(spark, sf01):
    d = data_of(spark, sf01)
    rows = (d.current_rentals.withColumn("dur", elapsed_whole_days("rental_date", "return_date"))
            .filter(F.col("dur").isNotNull()).join(d.table("inventory"), "inventory_id")
            .join(d.film_categories, "film_id").select("category_name", "dur").toPandas())
    got = approx.approx_duration_quantiles(spark, sf01).toPandas()
    for _, r in got.iterrows():
        vals = rows.loc[rows["category_name"].isna() if r["category_name"] is None
                        else rows["category_name"] == r["category_name"], "dur"]
        assert len(vals) == r["returned"]
        assert _rank_ok(vals, 0.5, r["p50_days"]) and _rank_ok(vals, 0.9, r["p90_days"])


def test_payment_quantiles_rank_error(spark, sf01):
    pays = data_of(spark, sf01).payments.select(
        F.trunc(F.col("payment_date").cast("date"), "month").alias("month"), F.col("amount").cast("double")
    ).toPandas()
    got = approx.approx_payment_quantiles(spark, sf01).toPandas()
    for _, r in got.iterrows():
        vals = pays.loc[pays["month"] == r["month"], "amount"]
        assert len(vals) == r["payments"]
        for q, c in ((0.5, "p50_amount"), (0.9, "p90_amount"), (0.99, "p99_amount")):
            assert _rank_ok(vals, q, r[c])


def test_sample_sizes_and_determinism(spark, sf001):
    d = data_of(spark, sf001)
    sample = feeds.sample_rentals_per_day(spark, sf001)
    per_day = sample.groupBy("rental_day").agg(F.count(F.lit(1)).alias("k"))
    sizes = d.rentals.groupBy("rental_day").agg(F.count(F.lit(1)).alias("n"))
    j = sizes.join(per_day, "rental_day", "left").fillna(0, ["k"])
    assert j.filter(F.col("k") != F.least(F.col("n"), F.lit(5))).count() == 0
    assert sample.select("rental_id").distinct().count() == sample.count()
    assert sample.join(d.current_rentals, ["rental_id", "customer_id"], "left_anti").count() == 0
    assert sorted(feeds.sample_rentals_per_day(spark, sf001).collect()) == sorted(sample.collect())
    other = feeds.sample_rentals_per_day(spark, sf001, seed=8)
    assert sorted(other.collect()) != sorted(sample.collect())
