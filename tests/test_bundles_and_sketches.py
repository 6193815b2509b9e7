"""Film sets against all combinations, and range estimates against exact counts."""

import datetime as dt
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from daybook.plans.bundles import film_sets
from daybook.plans.model import data_of
from daybook.plans.sketches import distinct_customers_any_range, estimate_customers, write_daily_customers
from fixtures import build


def test_film_sets_of_a_small_chain(spark):
    # customer n rents the films below n, some of them twice; copy 99 is unknown
    rows = [(film, n) for n in range(1, 9) for film in range(n)] * 2 + [(99, 4), (99, 50)]
    rentals = [(i, "2024-01-01 10:00:00", None, film, customer, 1) for i, (film, customer) in enumerate(rows, 1)]
    chain = build(spark, rentals=rentals, inventory=[(film, film) for film in range(8)])
    films = defaultdict(set)
    for film, customer in rows:
        if film != 99:
            films[customer].add(film)
    want = []
    for size in range(3, 9):
        for chosen in combinations(range(8), size):
            count = sum(set(chosen) <= owned for owned in films.values())
            if count >= 3:
                want.append((list(chosen), count))
    for long_basket in (500, 6):  # with 6, one of the two largest accounts is counted apart
        found = film_sets(spark, chain, least_customers=3, long_basket=long_basket)
        assert sorted((r.films, r.customers) for r in found.collect()) == sorted(want)
    assert film_sets(spark, build(spark, rentals=[])).collect() == []


def test_estimates_of_ranges(spark, sf001):
    exact = data_of(spark, sf001).rentals.select("rental_day", "customer_id").distinct().collect()
    found = distinct_customers_any_range(spark, sf001).collect()
    assert len(found) == 300
    for row in found:
        count = len({r.customer_id for r in exact if row.first_day <= r.rental_day <= row.last_day})
        assert abs(row.customers_est - count) <= 0.05 * count


def test_ranges_within_months(spark, sf001, scratch):
    write_daily_customers(spark, sf001, f"{scratch}/days")
    day = dt.date.fromisoformat
    asked = [(day("2024-03-05"), day("2024-06-02")), (day("2024-02-01"), day("2024-02-29")), (day("2030-01-01"), day("2030-01-02"))]
    found = estimate_customers(spark.read.parquet(f"{scratch}/days"), spark.createDataFrame(asked, "first_day date, last_day date")).collect()
    rentals = data_of(spark, sf001).rentals
    for row in found:
        count = rentals.filter(F.col("rental_day").between(row.first_day, row.last_day)).select("customer_id").distinct().count()
        assert abs(row.customers_est - count) <= 0.05 * count
    assert len(found) == 3
