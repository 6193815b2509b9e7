"""Declared schemas of the ten source tables of the rental chain.

Every column is nullable; keys are expected but never trusted.  Timestamps are
zone-less (``TIMESTAMP_NTZ``): a rental's day is the calendar date written in
the feed, whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RENTAL = _schema(
    ("rental_id", _L), ("rental_date", _TS), ("inventory_id", _L), ("customer_id", _L),
    ("return_date", _TS), ("staff_id", _L), ("last_update", _TS),
)
PAYMENT = _schema(
    ("payment_id", _L), ("customer_id", _L), ("staff_id", _L), ("rental_id", _L),
    ("amount", T.DecimalType(12, 2)), ("payment_date", _TS),
)
INVENTORY = _schema(("inventory_id", _L), ("film_id", _L), ("store_id", _L), ("last_update", _TS))
RENTER = _schema(
    ("customer_id", _L), ("store_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
    ("address_id", _L), ("active", _I), ("create_date", _TS), ("last_update", _TS),
)
ADDRESS = _schema(
    ("address_id", _L), ("address", _S), ("address2", _S), ("district", _S), ("city_id", _L),
    ("postal_code", _S), ("phone", _S), ("last_update", _TS),
)
STAFF = _schema(
    ("staff_id", _L), ("first_name", _S), ("last_name", _S), ("address_id", _L), ("email", _S),
    ("store_id", _L), ("active", T.BooleanType()), ("username", _S), ("last_update", _TS),
)
CATEGORY = _schema(("category_id", _L), ("name", _S), ("last_update", _TS))
FILM = _schema(
    ("film_id", _L), ("title", _S), ("description", _S), ("release_year", _I),
    ("rental_duration", _I), ("rental_rate", T.DecimalType(4, 2)), ("length", _I),
    ("replacement_cost", T.DecimalType(5, 2)), ("rating", _S),
    ("special_features", T.ArrayType(_S, True)), ("last_update", _TS),
)
FILM_CATEGORY = _schema(("film_id", _L), ("category_id", _L), ("last_update", _TS))
CITY = _schema(("city_id", _L), ("city", _S), ("country", _S), ("last_update", _TS))

SCHEMAS: dict[str, T.StructType] = {
    "rental": RENTAL,
    "payment": PAYMENT,
    "inventory": INVENTORY,
    "renter": RENTER,
    "address": ADDRESS,
    "staff": STAFF,
    "category": CATEGORY,
    "film": FILM,
    "film_category": FILM_CATEGORY,
    "city": CITY,
}
