"""The incremental report equals the full report however the feeds are batched and restarted."""

import shutil

from pyspark.sql import functions as F

import pyarrow.parquet as pq
import pytest

from daybook.plans import incremental, report
from oracle import spark_rows


def split(src_dir, table, out_dir, parts):
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    n = t.num_rows
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        pq.write_table(t.slice(lo, hi - lo), f"{out_dir}/{table}-{i:04d}.parquet")


@pytest.mark.parametrize("parts", [3])
def test_incremental_report_equals_full_report(spark, sf001, tmp_path, parts):
    feed = tmp_path / "feed"
    feed.mkdir()
    split(sf001, "rental", str(feed), parts)
    split(sf001, "payment", str(feed), parts)
    root, ck = str(tmp_path / "store"), str(tmp_path / "ck")
    # a first run processes one file of each feed per batch, then stops after the first trigger set
    incremental.run_incremental_report(spark, str(feed), sf001, root, ck, max_files=1).awaitTermination()
    got = spark_rows(incremental.read_report(spark, root))
    want = spark_rows(report.daily_report(spark, sf001))
    assert got == want
    # a restart with nothing new changes nothing
    incremental.run_incremental_report(spark, str(feed), sf001, root, ck, max_files=2).awaitTermination()
    assert spark_rows(incremental.read_report(spark, root)) == want


def test_incremental_report_with_a_stop_between_files(spark, sf001, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    staging = tmp_path / "staging"
    staging.mkdir()
    split(sf001, "rental", str(staging), 4)
    split(sf001, "payment", str(staging), 4)
    root, ck = str(tmp_path / "store"), str(tmp_path / "ck")
    files = sorted(staging.iterdir())
    first = [f for f in files if f.name.endswith(("0000.parquet", "0001.parquet"))]
    for f in first:
        shutil.copyfile(f, feed / f.name)
    incremental.run_incremental_report(spark, str(feed), sf001, root, ck, max_files=1).awaitTermination()
    for f in files:
        if f not in first:
            shutil.copyfile(f, feed / f.name)
    incremental.run_incremental_report(spark, str(feed), sf001, root, ck, max_files=3).awaitTermination()
    assert spark_rows(incremental.read_report(spark, root)) == spark_rows(report.daily_report(spark, sf001))


def test_replaying_a_batch_changes_nothing(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from daybook.sources import load_table

    rental = load_table(spark, sf001, "rental")
    payment = load_table(spark, sf001, "payment")
    tagged = rental.select(F.lit("rental").alias("feed"), *[F.col(c).alias(f"r_{c}") for c in rental.columns]) \
        .unionByName(payment.select(F.lit("payment").alias("feed"),
                                    *[F.col(c).alias(f"p_{c}") for c in payment.columns]), allowMissingColumns=True)
    job = incremental.IncrementalReport(spark, str(tmp_path / "store"), sf001)
    job.apply(tagged, 0)
    job.apply(tagged, 0)  # the same micro-batch again, as after a failure before its commit was recorded
    want = spark_rows(report.daily_report(spark, sf001))
    assert spark_rows(incremental.read_report(spark, str(tmp_path / "store"))) == want


def test_report_differences_names_changed_columns(spark):
    import fixtures

    full = report.daily_report(spark, fixtures.build(spark))
    changed = full.withColumn(
        "late_returns",
        F.when(F.col("rental_day") == F.lit("2024-01-06").cast("date"), F.lit(9)).otherwise(F.col("late_returns")),
    ).filter(F.col("rental_day") != F.lit("2024-01-02").cast("date"))
    rows = {r["rental_day"].isoformat(): (r["presence"], list(r["changed_columns"]))
            for r in incremental.report_differences(changed, full).collect()}
    assert rows == {"2024-01-06": ("both", ["late_returns"]), "2024-01-02": ("rebuilt_only", [])}
    assert incremental.report_differences(full, full).count() == 0
