"""Operators against brute-force versions on small made-up inputs."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daybook.operators import label_extremes, latest_version
from daybook.operators.pairs import co_occurrence_counts
from daybook.operators.ranking import global_positions, ntile_of_position


@pytest.mark.parametrize("chunk", [1, 2, 3, 50])
def test_co_occurrence_matches_brute_force(spark, chunk):
    rng = random.Random(5)
    rows = set()
    for g in range(6):
        size = rng.choice([0, 1, 2, 7, 13])  # includes a group larger than several chunks
        for item in rng.sample(range(30), size):
            rows.add((g, item))
    df = spark.createDataFrame(sorted(rows), "g int, item int")
    got = {(r.item_a, r.item_b): r.groups for r in co_occurrence_counts(df, ["g"], "item", chunk=chunk).collect()}
    want = Counter()
    for g in range(6):
        items = sorted(i for gg, i in rows if gg == g)
        for a, b in itertools.combinations(items, 2):
            want[(a, b)] += 1
    assert got == dict(want)


def test_global_positions_and_ntile(spark):
    rng = random.Random(3)
    vals = [(i, rng.randint(0, 5)) for i in range(103)]
    df = spark.createDataFrame(vals, "id int, v int")
    pos = global_positions(df, [F.col("v"), F.col("id")], out="p", partitions=7)
    got = {r.id: r.p for r in pos.collect()}
    want = {id_: k + 1 for k, (id_, _) in enumerate(sorted(vals, key=lambda x: (x[1], x[0])))}
    assert got == want
    n = len(vals)
    tiles = spark.createDataFrame([(p,) for p in range(1, n + 1)], "p long").select(
        ntile_of_position(F.col("p"), F.lit(n), 5).alias("t")).collect()
    sizes = Counter(r.t for r in tiles)
    assert [sizes[k] for k in range(1, 6)] == [21, 21, 21, 20, 20]


def test_label_extremes_tie_break_and_null_label(spark):
    counts = spark.createDataFrame(
        [(1, "b", 2), (1, "a", 2), (1, None, 2), (1, "c", 1), (2, None, 5), (2, "z", 1)], "g int, l string, n long")
    got = {r.g: tuple(r)[1:] for r in label_extremes(counts, ["g"], "l", "n", top=("t", "tn"), bottom=("b", "bn")).collect()}
    assert got == {1: ("a", 2, "c", 1), 2: (None, 5, "z", 1)}


def test_latest_version_keeps_null_of_newest(spark):
    rows = [(1, 10, None, 3), (1, 10, 5, 1), (2, 7, 1, 1), (2, 7, 1, 1)]
    df = spark.createDataFrame(rows, "k int, a int, b int, v int")
    got = sorted(tuple(r) for r in latest_version(df, "k", "v").collect())
    assert got == [(1, 10, None, 3), (2, 7, 1, 1)]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_aware_lookup_equals_plain_join(spark, how):
    from daybook.operators import skew_aware_lookup

    # made-up facts where key 1 holds most rows, plus NULL and unknown keys
    facts = spark.createDataFrame([(1, i) for i in range(60)] + [(2, 100), (3, 101), (None, 102), (9, 103)],
                                  "k int, v int")
    lookup = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k int, name string")
    def rows(df):
        return sorted((tuple(r) for r in df.select("k", "v", "name").collect()), key=repr)

    got = rows(skew_aware_lookup(facts, lookup, "k", how))
    want = rows(facts.join(lookup, "k", how))
    assert got == want


def test_rental_gaps_when_one_customer_spans_many_partitions(spark):
    import datetime as dt

    import fixtures
    from daybook.plans import customers

    rng = random.Random(11)
    # made-up rentals: customer 1 holds most of them, so range partitions split it
    rows = []
    for i in range(1, 400):
        cust = 1 if i % 5 else rng.choice([2, 3])
        start = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randint(0, 600_000))
        rows.append((i, start.isoformat(sep=" "), None, 10, cust, 1))
    src = fixtures.build(spark, rentals=rows)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {r["customer_id"]: (r["rentals"], round(r["mean_gap_days"], 9), round(r["max_gap_days"], 9))
               for r in customers.customer_rental_intervals(spark, src).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    want = {}
    for cust in {r[4] for r in rows}:
        times = sorted((dt.datetime.fromisoformat(r[1]), r[0]) for r in rows if r[4] == cust)
        gaps = [(b[0] - a[0]).total_seconds() / 86400 for a, b in zip(times, times[1:])]
        if len(times) >= 2:
            want[cust] = (len(times), round(sum(gaps) / len(gaps), 9), round(max(gaps), 9))
    assert got == want


def test_global_positions_of_many_rows(spark):
    rows = spark.range(400_000).select((F.col("id") * 7919 % 400_009).alias("v"), "id")
    pos = global_positions(rows, [F.col("v"), F.col("id")], out="p", partitions=7)
    by_value = rows.orderBy("v", "id").toPandas()
    got = pos.orderBy("p").toPandas()
    assert got["p"].tolist() == list(range(1, 400_001))
    assert got["id"].tolist() == by_value["id"].tolist()
