"""Report invariants on generated rental chains (made-up data), and independence from partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import fixtures
from daybook.plans import report, stages

START = dt.datetime(2024, 1, 1)

rental = st.tuples(
    st.integers(0, 20),           # day offset
    st.integers(0, 23),           # hour
    st.one_of(st.none(), st.integers(-40, 200)),  # hours until return (None: still out)
    st.sampled_from([10, 11, 12, 20, 21, 30, 99]),  # copy (99 is unknown)
    st.sampled_from([1, 2, 3, 7]),  # customer (7 is unknown)
    st.sampled_from([1, 2, 3, None]),  # staff
)


def build_rentals(rows):
    out = []
    for i, (day, hour, back, inv, cust, staff) in enumerate(rows, start=1):
        start = START + dt.timedelta(days=day, hours=hour)
        ret = None if back is None else start + dt.timedelta(hours=back)
        out.append((i, start.isoformat(sep=" "), None if ret is None else ret.isoformat(sep=" "), inv, cust, staff))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rental, min_size=1, max_size=25))
def test_report_invariants(spark, rows):
    src = fixtures.build(spark, rentals=build_rentals(rows))
    got = sorted(report.daily_report(spark, src).collect(), key=lambda r: r["rental_day"])
    days = [r["rental_day"] for r in got]
    assert len(days) == len(set(days))
    assert sum(r["rental_difference"] for r in got) == got[-1]["total_rentals"] - got[0]["total_rentals"]
    for r in stages.daily_duration_stats(spark, src).collect():
        assert r["returned_on_time"] + r["late_returns"] <= r["total_rentals"]
    for r in got:
        if r["percentage_late_returns"] is not None:
            assert 0 <= r["percentage_late_returns"] <= 100
        if r["total_rentals_per_least_cat"] is not None:
            assert r["total_rentals_per_least_cat"] <= r["total_rentals_per_cat"]
        assert r["total_customers_renting_more_than_one_movie_per_day"] >= 0


def test_report_ignores_row_order_and_partitioning(spark, sf001):
    from daybook.sources import FrameSources, SCHEMAS, load_table

    frames = {n: load_table(spark, sf001, n) for n in SCHEMAS}
    base = sorted(tuple(r) for r in report.daily_report(spark, FrameSources(frames)).collect())
    shuffled = dict(frames)
    shuffled["rental"] = frames["rental"].repartition(13).orderBy("customer_id")
    shuffled["payment"] = frames["payment"].repartition(3)
    again = sorted(tuple(r) for r in report.daily_report(spark, FrameSources(shuffled)).collect())
    assert again == base
