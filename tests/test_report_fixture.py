"""The report and its stages on a hand-worked nine-rental chain, and its variations."""

import datetime as dt
from decimal import Decimal

import pytest

import fixtures
from daybook.plans import report, stages
from daybook.plans.report import REPORT_SCHEMA


def report_rows(spark, src):
    return sorted([tuple(r) for r in report.daily_report(spark, src).collect()], key=lambda r: r[0])


def by_day(rows):
    return {r[0]: r for r in rows}


def test_golden_report(spark):
    got = report_rows(spark, fixtures.build(spark))
    assert got == fixtures.EXPECTED_REPORT


def test_report_schema(spark):
    df = report.daily_report(spark, fixtures.build(spark))
    assert df.schema == REPORT_SCHEMA or [f.dataType for f in df.schema] == [f.dataType for f in REPORT_SCHEMA]
    assert df.columns == [f.name for f in REPORT_SCHEMA]


def test_idle_staff_row(spark):
    rows = stages.daily_top_staff(spark, fixtures.build(spark)).collect()
    idle = [tuple(r) for r in rows if r["rental_day"] is None]
    assert idle == [(None, "Cy Fox", 0)]


def test_missing_inventory_blanks_duration_columns(spark):
    inv = [x for x in fixtures.INVENTORY if x[0] != 30]
    day = by_day(report_rows(spark, fixtures.build(spark, inventory=inv)))[dt.date(2024, 1, 5)]
    assert day[6:10] == (None, None, None, None)
    assert day[21] == 0


def test_missing_address_blanks_city_and_later(spark):
    addr = [x for x in fixtures.ADDRESSES if x[0] != 2]
    day = by_day(report_rows(spark, fixtures.build(spark, addresses=addr)))[dt.date(2024, 1, 2)]
    assert day[10:15] == ("Action", 1, "Action", 1, "ALPHA")
    assert all(v is None for v in day[15:21]) and day[21] == 0 and day[22:] == (None, None)


def test_missing_staff_blanks_staff_and_multi(spark):
    staff = [x for x in fixtures.STAFF if x[0] != 2]
    day = by_day(report_rows(spark, fixtures.build(spark, staff=staff)))[dt.date(2024, 1, 2)]
    assert day[22:] == (None, None) and day[21] == 0
    assert day[18:21] == (2, 0, Decimal("0.00"))


def test_two_categories_count_twice(spark):
    fc = fixtures.FILM_CATEGORY + [(2, 1)]
    day = by_day(report_rows(spark, fixtures.build(spark, film_category=fc)))[dt.date(2024, 1, 1)]
    assert day[10:14] == ("Action", 3, "Comedy", 1)


def test_null_rating_is_a_label(spark):
    films = [(1, "ALPHA", None, 3), (2, "BETA", "R", 2), (3, "GAMMA", "G", 5)]
    days = by_day(report_rows(spark, fixtures.build(spark, films=films)))
    assert days[dt.date(2024, 1, 1)][16:18] == (None, 2)
    assert days[dt.date(2024, 1, 2)][16:18] == ("R", 1)


def test_empty_rental_gives_no_rows_and_full_schema(spark):
    df = report.daily_report(spark, fixtures.build(spark, rentals=[]))
    assert df.count() == 0
    assert df.columns == [f.name for f in REPORT_SCHEMA]


def test_later_version_replaces_earlier(spark):
    # rental 5 is delivered again, now returned after 4 days (late for ALPHA's 3 days)
    newer = dict(rental_id=5, rental_date=dt.datetime(2024, 1, 2, 9), return_date=dt.datetime(2024, 1, 6, 9),
                 inventory_id=12, customer_id=2, staff_id=2, last_update=dt.datetime(2024, 1, 6, 9))
    older_copy = dict(rental_id=4, rental_date=dt.datetime(2024, 1, 2), return_date=None, inventory_id=21,
                      customer_id=2, staff_id=2, last_update=fixtures.T0)
    day = by_day(report_rows(spark, fixtures.build(spark, rental_versions=[newer, older_copy])))[dt.date(2024, 1, 2)]
    assert day[1] == 2  # the copy of rental 4 and the old version of rental 5 add nothing
    assert day[6:10] == (Decimal("4.00"), 0, 1, 50)


def test_report_key_check_is_empty(spark):
    assert report.report_key_check(spark, fixtures.build(spark)).count() == 0


@pytest.mark.parametrize("first,last,days", [("2024-01-02", "2024-01-05", 2), ("2030-01-01", "2030-01-31", 0)])
def test_range_matches_full_report(spark, first, last, days):
    src = fixtures.build(spark)
    got = [tuple(r) for r in report.daily_report_range(spark, src, first, last).collect()]
    full = [r for r in fixtures.EXPECTED_REPORT if first <= r[0].isoformat() <= last]
    assert sorted(got) == sorted(full) and len(got) == days


def test_stage_coverage_names_the_first_missing_stage(spark):
    rows = {r["rental_day"]: r for r in report.stage_coverage(spark, fixtures.build(spark)).collect()}
    assert rows[dt.date(2024, 1, 5)]["first_missing_stage"] == "top_category"
    assert rows[dt.date(2024, 1, 5)]["has_duration_stats"] is True
    assert rows[dt.date(2024, 1, 2)]["first_missing_stage"] is None
    assert rows[dt.date(2024, 1, 1)]["first_missing_stage"] == "multi_film_customers"
