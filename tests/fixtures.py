"""A tiny rental chain built in the test, with a hand-worked expected report.

All names, amounts and dates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from daybook.sources import SCHEMAS, FrameSources

T0 = dt.datetime(2024, 1, 1)


def ts(s: str | None):
    return None if s is None else dt.datetime.fromisoformat(s)


# rental_id, rental_date, return_date, inventory_id, customer_id, staff_id
RENTALS = [
    (1, "2024-01-01 10:00:00", "2024-01-05 09:00:00", 10, 1, 1),
    (2, "2024-01-01 11:00:00", "2024-01-02 11:00:00", 11, 1, 1),
    (3, "2024-01-01 23:59:59", "2024-01-05 00:00:00", 20, 2, 2),
    (4, "2024-01-02 00:00:00", None, 21, 2, 2),
    (5, "2024-01-02 09:00:00", None, 12, 2, 2),
    (6, "2024-01-05 12:00:00", "2024-01-12 12:00:00", 30, 3, 1),
    (7, "2024-01-06 08:00:00", "2024-01-08 08:00:00", 10, 1, 1),
    (8, "2024-01-06 09:00:00", "2024-01-10 09:00:00", 11, 2, 1),
    (9, "2024-01-06 10:00:00", None, 20, 3, 2),
]
# rental_id, amount
PAYMENTS = [(1, "2.99"), (1, "1.00"), (2, "0.99"), (6, "4.99"), (7, "2.99"), (8, "2.99"), (9, "0.99"),
            (99, "9.99")]
INVENTORY = [(10, 1), (11, 1), (12, 1), (20, 2), (21, 2), (30, 3)]
FILMS = [(1, "ALPHA", "PG", 3), (2, "BETA", "R", 2), (3, "GAMMA", "G", 5)]
FILM_CATEGORY = [(1, 1), (2, 2)]
CATEGORY = [(1, "Action"), (2, "Comedy"), (3, "Drama")]
CUSTOMERS = [(1, 1, 1), (2, 2, 0), (3, 3, 1)]
ADDRESSES = [(1, 1), (2, 2), (3, 3)]
CITIES = [(1, "Ayr"), (2, "Bath"), (3, "Bath")]
STAFF = [(1, "Ann", "Lee"), (2, "Bo", None), (3, "Cy", "Fox")]


def rows(spark, name: str, values: list[dict]):
    schema = SCHEMAS[name]
    full = [tuple(v.get(f.name) for f in schema.fields) for v in values]
    return spark.createDataFrame(full, schema)


def build(spark, rentals=None, payments=None, inventory=None, films=None, film_category=None,
          category=None, customers=None, addresses=None, cities=None, staff=None,
          rental_versions=None) -> FrameSources:
    """The fixture as source frames; any table can be replaced to make a variation."""
    rentals = RENTALS if rentals is None else rentals
    payments = PAYMENTS if payments is None else payments
    rental_rows = [
        dict(rental_id=r[0], rental_date=ts(r[1]), return_date=ts(r[2]), inventory_id=r[3],
             customer_id=r[4], staff_id=r[5], last_update=T0)
        for r in rentals
    ] + list(rental_versions or [])
    frames = {
        "rental": rows(spark, "rental", rental_rows),
        "payment": rows(spark, "payment", [
            dict(payment_id=i + 1, customer_id=1, staff_id=1, rental_id=p[0], amount=Decimal(p[1]),
                 payment_date=T0)
            for i, p in enumerate(payments)
        ]),
        "inventory": rows(spark, "inventory", [
            dict(inventory_id=i, film_id=f, store_id=1, last_update=T0)
            for i, f in (INVENTORY if inventory is None else inventory)
        ]),
        "film": rows(spark, "film", [
            dict(film_id=f, title=t, rating=r, rental_duration=d, release_year=2000,
                 rental_rate=Decimal("2.99"), replacement_cost=Decimal("9.99"), special_features=[],
                 last_update=T0)
            for f, t, r, d in (FILMS if films is None else films)
        ]),
        "film_category": rows(spark, "film_category", [
            dict(film_id=f, category_id=c, last_update=T0)
            for f, c in (FILM_CATEGORY if film_category is None else film_category)
        ]),
        "category": rows(spark, "category", [
            dict(category_id=c, name=n, last_update=T0) for c, n in (CATEGORY if category is None else category)
        ]),
        "renter": rows(spark, "renter", [
            dict(customer_id=c, address_id=a, active=act, store_id=1, first_name="x", last_name="y",
                 email=f"c{c}@example.invalid", create_date=T0, last_update=T0)
            for c, a, act in (CUSTOMERS if customers is None else customers)
        ]),
        "address": rows(spark, "address", [
            dict(address_id=a, city_id=c, address="1 Test Road", district="d", postal_code="0",
                 phone="0", last_update=T0)
            for a, c in (ADDRESSES if addresses is None else addresses)
        ]),
        "city": rows(spark, "city", [
            dict(city_id=c, city=n, country="Testland", last_update=T0)
            for c, n in (CITIES if cities is None else cities)
        ]),
        "staff": rows(spark, "staff", [
            dict(staff_id=s, first_name=f, last_name=l, address_id=1, email="s@example.invalid",
                 store_id=1, active=True, username=f"s{s}", last_update=T0)
            for s, f, l in (STAFF if staff is None else staff)
        ]),
    }
    return FrameSources(frames)


D = Decimal
# The expected report, worked out by hand: one tuple per day in report column order.
EXPECTED_REPORT = [
    (dt.date(2024, 1, 1), 4, 0, D("4.98"), D("2.99"), D("0.99"), D("2.33"), 1, 1, 33,
     "Action", 2, "Comedy", 1, "ALPHA", "Ayr", "PG", 2, 3, 2, D("66.67"), 0, "Ann Lee", 2),
    (dt.date(2024, 1, 2), 2, -2, D("0.00"), D("0.00"), D("0.00"), None, 0, 0, 0,
     "Action", 1, "Action", 1, "ALPHA", "Bath", "PG", 1, 2, 0, D("0.00"), 1, "Bo ", 2),
    (dt.date(2024, 1, 5), 1, -1, D("4.99"), D("4.99"), D("4.99"), D("7.00"), 0, 1, 100,
     None, None, None, None, None, None, None, None, None, None, None, 0, None, None),
    (dt.date(2024, 1, 6), 3, 2, D("6.97"), D("2.99"), D("0.99"), D("3.00"), 0, 1, 33,
     "Action", 2, "Comedy", 1, "ALPHA", "Bath", "PG", 2, 3, 2, D("66.67"), 0, "Ann Lee", 2),
]
