"""Unpaid rentals and visits: small batches in any order, with a stop and a restart, give the whole answer once."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from daybook.sources import load_table
from daybook.streaming import rentals as streams
from oracle import assert_same, spark_rows


def arrive(source, folder, table, parts, backwards):
    """``table`` in ``parts`` files, the last rows first if ``backwards``."""
    rows = pq.read_table(f"{source}/{table}.parquet")
    size = -(-rows.num_rows // parts)
    for n in range(parts):
        pq.write_table(rows.slice((parts - 1 - n if backwards else n) * size, size), f"{folder}/{table}-{n:02}.parquet")


@pytest.mark.parametrize("backwards", [False, True])
def test_unpaid_rentals(spark, sf001, tmp_path, backwards):
    out, mark = str(tmp_path / "out"), str(tmp_path / "mark")
    arrive(sf001, tmp_path, "rental", 4, backwards)
    streams.run_unpaid_rentals(spark, str(tmp_path), out, mark, max_files=2).awaitTermination()
    arrive(sf001, tmp_path, "payment", 3, not backwards)  # all payments come after a stop
    streams.run_unpaid_rentals(spark, str(tmp_path), out, mark, max_files=2).awaitTermination()
    assert_same(streams.read_unpaid_rentals(spark, out), sf001, streams.STREAM_UNPAID_RENTALS_SQL)


@pytest.mark.parametrize("backwards", [False, True])
def test_customer_visits(spark, sf001, tmp_path, backwards):
    out, mark = str(tmp_path / "out"), str(tmp_path / "mark")
    arrive(sf001, tmp_path, "rental", 5, backwards)
    for _ in range(2):  # the second run has nothing new
        streams.run_customer_visits(spark, str(tmp_path), out, mark, max_files=2).awaitTermination()
    assert_same(streams.read_customer_visits(spark, out, load_table(spark, sf001, "inventory")), sf001, streams.STREAM_CUSTOMER_VISITS_SQL)


def test_an_hour_apart_is_one_visit(spark):
    at = lambda *x: dt.datetime(2024, 5, 1, *x)
    rows = [(1, 1, at(9, 59)), (1, 1, at(10, 59)), (1, 1, at(11, 59, 0, 1)), (1, None, at(10)), (1, None, at(10)), (2, 1, at(10))]
    found = streams.visits(spark.createDataFrame(rows, "customer_id long, store_id long, rental_date timestamp_ntz"))
    assert spark_rows(found) == spark_rows(spark.createDataFrame([
        (1, 1, at(9, 59), at(10, 59), 2), (1, 1, at(11, 59, 0, 1), at(11, 59, 0, 1), 1), (1, None, at(10), at(10), 2), (2, 1, at(10), at(10), 1),
    ], found.schema))


def test_nothing_seen_yet(spark, tmp_path):
    assert streams.read_unpaid_rentals(spark, str(tmp_path / "none")).collect() == []
