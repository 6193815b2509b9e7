"""Plan shape: no Python in the report's plan, no cartesian products, pushed-down scans."""

from itertools import count

import pytest

import fixtures
from daybook import session
from daybook.plans import report, stages, trends
from daybook.plans.model import data_of


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [report.daily_report, stages.daily_revenue, stages.daily_customer_activity,
                                   trends.daily_store_report])
def test_no_python_and_no_cartesian(spark, sf001, build):
    text = plan_text(build(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_version_reduction_is_a_hash_aggregate(spark, sf001):
    text = plan_text(data_of(spark, sf001).current_rentals)
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(stages.daily_revenue(spark, sf001))
    rental_scan = [line for line in text.splitlines() if "rental.parquet" in line and "ReadSchema" in line]
    assert rental_scan and all("customer_id" not in line for line in rental_scan)


def test_a_range_of_the_report_writes_only_its_days(spark, tmp_path, monkeypatch):
    folders, numbers = [], count()

    def folder(_, job):
        folders.append(str(tmp_path / f"{job}-{next(numbers)}"))
        return folders[-1]

    monkeypatch.setattr(session, "run_folder", folder)
    whole = {r.rental_day: r for r in report.daily_report(spark, fixtures.build(spark)).collect()}
    folders.clear()
    found = report.daily_report_range(spark, fixtures.build(spark), "2024-01-02", "2024-01-05").collect()
    assert len(found) == 2 and all(whole[r.rental_day] == r for r in found)
    (written,) = folders
    assert {str(r.rental_day) for r in spark.read.parquet(written).select("rental_day").collect()} == {"2024-01-02", "2024-01-05"}
