"""Storing the report: validated full refresh, repeatability, key violations, current-state merge."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fixtures
from daybook.plans import feeds, refresh, report
from daybook.plans.store import KeyViolation, SnapshotTable
from daybook.sources import SCHEMAS


def stored(spark, root):
    return sorted(tuple(r) for r in refresh.read_report(spark, root).collect())


def test_refresh_stores_the_report_and_is_repeatable(spark, scratch):
    src = fixtures.build(spark)
    first = sorted(tuple(r) for r in refresh.refresh_report(spark, src, scratch).collect())
    assert first == sorted(fixtures.EXPECTED_REPORT)
    second = sorted(tuple(r) for r in refresh.refresh_report(spark, src, scratch).collect())
    assert second == first
    assert refresh.read_report(spark, scratch).columns == report.daily_report(spark, src).columns


def test_null_day_fails_and_keeps_the_stored_report(spark, scratch):
    refresh.refresh_report(spark, fixtures.build(spark), scratch)
    before = stored(spark, scratch)
    bad = dict(rental_id=50, rental_date=None, return_date=None, inventory_id=10, customer_id=1, staff_id=1,
               last_update=fixtures.T0)
    with pytest.raises(KeyViolation):
        refresh.refresh_report(spark, fixtures.build(spark, rental_versions=[bad]), scratch)
    assert stored(spark, scratch) == before


def test_key_check_lists_null_day(spark):
    bad = dict(rental_id=50, rental_date=None, return_date=None, inventory_id=10, customer_id=1, staff_id=1,
               last_update=fixtures.T0)
    rows = report.report_key_check(spark, fixtures.build(spark, rental_versions=[bad])).collect()
    assert [(r["rental_day"], r["rows"]) for r in rows] == [(None, 1)]


def test_uncommitted_snapshot_is_invisible(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    table.replace(spark.createDataFrame([(1,)], "x int"), 1)
    # a snapshot written without its manifest entry (a run that died before committing)
    spark.createDataFrame([(2,)], "x int").write.parquet(table.snapshot_path(2))
    assert [r.x for r in table.read().collect()] == [1]


def test_current_state_merge_keeps_newest_version(spark, scratch):
    t1, t2 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 3, 10)
    open_v = (1, t1, 10, 5, None, 1, t1)
    closed_v = (1, t1, 10, 5, t2, 1, t2)
    other = (2, t1, 11, 6, None, None, t1)
    far = (35, t1, 12, 7, None, 2, t1)
    table = f"{scratch}/state"

    def merge(rows, batch):
        feeds.merge_versions(spark.createDataFrame(rows, SCHEMAS["rental"]), table, batch)
        return sorted(tuple(r) for r in feeds.current_versions(spark, table).collect())

    assert merge([closed_v, other, far, open_v], 0) == [closed_v, other, far]
    assert merge([open_v, other], 1) == [closed_v, other, far]  # an older version arrives late
    newer = (35, t1, 12, 7, t2, 2, t2)
    for _ in range(2):  # as a batch that is repeated after a stop
        assert merge([newer], 2) == [closed_v, other, newer]
    feeds.rewrite_versions(spark, table, f"{scratch}/new")
    table = f"{scratch}/new"
    assert spark.read.parquet(table).count() == 3
    assert merge([far], 3) == [closed_v, other, newer]


def test_an_uncommitted_snapshot_does_not_block_the_next_run(spark, scratch):
    table = SnapshotTable(spark, scratch)
    table.replace(spark.range(3), 3)
    spark.range(9).write.parquet(table.snapshot_path(2))  # as a run leaves it that dies before its commit
    table.replace(spark.range(5), 5)
    assert table.read().count() == 5


def test_report_diff_lists_what_a_late_correction_changed(spark):
    t = "2024-01-01 10:00:00"
    rentals = [(1, t, None, 10, 1, 1), (2, "2024-01-02 10:00:00", None, 10, 2, 1)]
    src = fixtures.build(spark, rentals=rentals)
    same = refresh.daily_report_diff(spark, src, earlier="2100-01-01 00:00:00")
    assert same.count() == 0
    none_before = refresh.daily_report_diff(spark, src, earlier="2000-01-01 00:00:00")
    found = {(str(r.rental_day), r.column_name, r.old_value, r.new_value) for r in none_before.collect() if r.rental_day}
    assert found == {(day, "rental_day", None, day) for day in ("2024-01-01", "2024-01-02")}
    old = report.daily_report(spark, src)
    new = old.withColumn("total_revenue", (F.col("total_revenue") + 5).cast("decimal(22,2)"))
    changes = refresh.changed_values(old, new).where("rental_day is not null").collect()
    assert {r.column_name for r in changes} == {"total_revenue"} and len(changes) == 2
