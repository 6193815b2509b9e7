"""Interval sweeps, double bookings and the as-of join on invented rows, against plain loops."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from daybook.operators.asof import as_of_join
from daybook.plans.copies import double_booked_copies, film_stockouts
from fixtures import build

START = dt.datetime(2024, 1, 30)


def hours(n):
    return None if n is None else START + dt.timedelta(hours=n)


def invented(seed, copies, rentals):
    """Made-up rentals in whole hours: many share a start, some are open, some return early or at once."""
    rng = random.Random(seed)
    rows = []
    for n in range(1, rentals + 1):
        start = rng.randrange(0, 1500)
        rows.append((n, start, rng.choice([None, start, start - 5, *(start + rng.randrange(1, 400) for _ in range(9))]), rng.choice(copies)))
    return rows


def chain(spark, rows, inventory):
    text = lambda n: None if n is None else hours(n).isoformat(" ")
    return build(spark, rentals=[(i, text(s), text(e), copy, 1, 1) for i, s, e, copy in rows], inventory=inventory)


@pytest.mark.parametrize("seed", [1, 2])
def test_double_bookings(spark, seed):
    rows = invented(seed, [10, 11, 12, 99], 300) + [(900 + n, 700, None, 13) for n in range(5)]
    want = []
    for i, start, _, copy in rows:
        blockers = [(s, j) for j, s, e, c in rows if c == copy and (s, j) < (start, i) and (e is None or e > start)]
        if blockers:
            want.append((i, copy, hours(start), len(blockers), max(blockers)[1]))
    assert sorted(tuple(r) for r in double_booked_copies(spark, chain(spark, rows, [(10, 1)])).collect()) == sorted(want)


def test_no_rentals_no_double_bookings(spark):
    assert double_booked_copies(spark, build(spark, rentals=[])).collect() == []


@pytest.mark.parametrize("seed", [3, 4])
def test_stockouts(spark, seed):
    inventory = [(10, 1), (11, 1), (12, 2), (13, 3), (14, 3), (15, 4)]
    rows = invented(seed, [10, 11, 12, 13, 99], 120)
    copies = defaultdict(list)
    for copy, film in inventory:
        copies[film].append(copy)
    end = int((dt.datetime(2024, 4, 1) - START) / dt.timedelta(hours=1))
    want = []
    for film, owned in copies.items():
        gone = [all(any(c == copy and s <= t < (end if e is None else e) for _, s, e, c in rows) for copy in owned) for t in range(end)]
        want.append((1, film, len(owned), sum(now and not before for before, now in zip([False, *gone], gone)), float(sum(gone))))
    found = film_stockouts(spark, chain(spark, rows, inventory), "2024-01-01", "2024-04-01").collect()
    assert sorted(tuple(r) for r in found) == sorted(want)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_as_of_join_with_a_hot_key(spark, partitions):
    rng = random.Random(partitions)
    key = lambda: rng.choice([1, 1, 1, 2, 3, None])
    versions = sorted({(key(), rng.randrange(200)) for _ in range(150)}, key=str)
    versions = [(k, hours(t), None if t % 3 == 0 else f"v{k}-{t}") for k, t in versions]
    asks = [(n, key(), None if n % 50 == 0 else hours(rng.randrange(-20, 220))) for n in range(400)] + [(1000, 9, hours(1))]
    left = spark.createDataFrame(asks, "id long, key long, at timestamp_ntz")
    right = spark.createDataFrame([*versions, *versions[:20]], "key long, since timestamp_ntz, value string")  # some come twice
    want = {}
    for n, k, at in asks:
        held = [(since, value) for vk, since, value in versions if k is not None and vk == k and at is not None and since <= at]
        want[n] = max(held, key=lambda v: v[0]) if held else None
    found = {r.id: None if r.as_of is None else tuple(r.as_of) for r in as_of_join(left, right, "key", "at", "since", partitions).collect()}
    assert found == want
