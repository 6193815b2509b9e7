"""Streaming jobs: many small batches, stops and restarts give the batch answer exactly once."""

import pyarrow.parquet as pq
import pytest

from daybook.plans import model
from daybook.sources import load_table
from daybook.streaming import feeds as streams
from daybook.streaming.state import compact_states
from oracle import spark_rows


def split_feed(src_dir: str, table: str, out_dir: str, parts: int) -> list[str]:
    """Split ``table`` into ``parts`` files in arrival order, named so that file order is arrival order."""
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    n = t.num_rows
    files = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = f"{out_dir}/{table}-{i:04d}.parquet"
        pq.write_table(t.slice(lo, hi - lo), path)
        files.append(path)
    return files


@pytest.fixture()
def feed(sf001, tmp_path):
    d = tmp_path / "feed"
    d.mkdir()
    split_feed(sf001, "rental", str(d), 6)
    split_feed(sf001, "payment", str(d), 4)
    return str(d)


def run_twice(run, spark, feed, out, ck, **kw):
    # first run sees two files per trigger and stops; the restart picks up the rest
    run(spark, feed, out, ck, max_files=2, **kw).awaitTermination()
    run(spark, feed, out, ck, max_files=1, **kw).awaitTermination()


def test_daily_rentals_stream_matches_batch(spark, sf001, feed, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_twice(streams.run_daily_rentals, spark, feed, out, ck)
    got = spark_rows(streams.read_daily_rentals(spark, out))
    d = model.data_of(spark, sf001)
    from pyspark.sql import functions as F
    want = spark_rows(d.rentals.groupBy("rental_day").agg(
        F.count(F.lit(1)).alias("rentals"), F.count("return_date").alias("returned")))
    assert got == want


def test_restart_after_all_input_changes_nothing(spark, feed, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    streams.run_daily_rentals(spark, feed, out, ck).awaitTermination()
    first = spark_rows(streams.read_daily_rentals(spark, out))
    streams.run_daily_rentals(spark, feed, out, ck).awaitTermination()
    assert spark_rows(streams.read_daily_rentals(spark, out)) == first


def test_daily_payments_stream_ignores_redeliveries(spark, sf001, feed, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_twice(streams.run_daily_payments, spark, feed, out, ck)
    got = spark_rows(streams.read_daily_payments(spark, out))
    d = model.data_of(spark, sf001)
    from pyspark.sql import functions as F
    want = spark_rows(d.payments.groupBy(F.col("payment_date").cast("date").alias("pay_day")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(22,2)").alias("amount_total")))
    assert got == want


def test_dedup_stream_keeps_each_distinct_row_once(spark, sf001, feed, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_twice(streams.run_rental_dedup, spark, feed, out, ck)
    got = spark_rows(spark.read.parquet(out))
    assert got == spark_rows(load_table(spark, sf001, "rental").distinct())


def test_feed_merge_stream_equals_current_state(spark, sf001, feed, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_twice(streams.run_rental_feed_merge, spark, feed, out, ck)
    got = spark_rows(streams.read_current_state(spark, out))
    assert got == spark_rows(model.data_of(spark, sf001).current_rentals)


def test_open_rentals_by_store_stream(spark, sf001, feed, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    inv = load_table(spark, sf001, "inventory")
    streams.run_open_rentals_by_store(spark, feed, out, ck, max_files=3).awaitTermination()
    streams.run_open_rentals_by_store(spark, feed, out, ck, max_files=1).awaitTermination()
    got = spark_rows(streams.read_open_rentals_by_store(spark, out, inv))
    from pyspark.sql import functions as F
    d = model.data_of(spark, sf001)
    want = spark_rows(d.current_rentals.join(inv.select("inventory_id", "store_id"), "inventory_id")
                      .groupBy("store_id").agg(F.count(F.lit(1)).alias("rentals"),
                                               F.count_if(F.col("return_date").isNull()).alias("open_rentals")))
    assert got == want


def test_windowed_counts_drop_only_late_rows(spark, feed, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    streams.run_windowed_rentals(spark, feed, out, ck, max_files=1).awaitTermination()
    rows = spark.read.parquet(out).collect()
    days = [r["window_day"] for r in rows]
    assert len(days) == len(set(days))
    assert all(r["rentals"] > 0 for r in rows)


def test_windowed_counts_single_batch_equal_closed_days(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    feed = tmp_path / "one"
    feed.mkdir()
    split_feed(sf001, "rental", str(feed), 1)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    streams.run_windowed_rentals(spark, str(feed), out, ck, delay="2 days").awaitTermination()
    got = {r["window_day"]: r["rentals"] for r in spark.read.parquet(out).collect()}
    rental = load_table(spark, sf001, "rental")
    latest = rental.agg(F.max("rental_date")).first()[0]
    import datetime as dt
    watermark = latest - dt.timedelta(days=2)
    per_day = rental.groupBy(F.col("rental_date").cast("date").alias("d")).agg(
        F.count_distinct("rental_id").alias("n")).collect()
    # nothing is late within one batch; a day's window is emitted once the watermark passes its end
    want = {r["d"]: r["n"] for r in per_day
            if dt.datetime.combine(r["d"] + dt.timedelta(days=1), dt.time()) <= watermark}
    assert got == want


def test_compaction_keeps_totals_and_later_batches_add_on(spark, sf001, tmp_path):
    feed = tmp_path / "f"
    feed.mkdir()
    staged = split_feed(sf001, "rental", str(tmp_path), 4)
    import shutil
    for f in staged[:2]:
        shutil.copyfile(f, feed / f.split("/")[-1])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    streams.run_daily_rentals(spark, str(feed), out, ck, max_files=1).awaitTermination()
    before = spark_rows(streams.read_daily_rentals(spark, out))
    new = str(tmp_path / "new")
    compact_states(spark, out, streams.DAILY_STATES, new)
    out = new
    assert spark_rows(streams.read_daily_rentals(spark, out)) == before
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("rental_id").distinct().count()
    for f in staged[2:]:
        shutil.copyfile(f, feed / f.split("/")[-1])
    streams.run_daily_rentals(spark, str(feed), out, ck, max_files=1).awaitTermination()
    from pyspark.sql import functions as F
    d = model.data_of(spark, sf001)
    want = spark_rows(d.rentals.groupBy("rental_day").agg(
        F.count(F.lit(1)).alias("rentals"), F.count("return_date").alias("returned")))
    assert spark_rows(streams.read_daily_rentals(spark, out)) == want


def test_a_table_stored_as_a_folder_of_part_files(spark, sf001, tmp_path):
    source = tmp_path / "parts"
    load_table(spark, sf001, "rental").repartition(3).write.parquet(str(source / "rental.parquet"))
    got = spark_rows(streams.stream_daily_rentals(spark, str(source)))
    assert got and got == spark_rows(streams.stream_daily_rentals(spark, sf001))
