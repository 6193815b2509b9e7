"""Learned jobs: held-out accuracy against their stated bars, determinism and output rules."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from daybook.models import customers, demand, late_returns
from daybook.models.features import labelled_returns
from daybook.plans.model import data_of
from oracle import spark_rows


def test_late_return_classifier_ranks_late_returns(spark, sf01):
    scored = late_returns.late_return_classifier(spark, sf01)
    truth = labelled_returns(data_of(spark, sf01)).filter(F.col("rental_date") >= "2025-07-01").select(
        "rental_id", F.col("late").cast("double").alias("label"))
    joined = scored.join(truth, "rental_id")
    assert joined.count() == truth.count() == scored.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="label").evaluate(joined)
    assert auc >= 0.57
    assert scored.filter((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    assert spark_rows(late_returns.late_return_classifier(spark, sf01)) == spark_rows(scored)


def test_demand_forecast_beats_last_week(spark, sf01):
    fc = demand.daily_demand_forecast(spark, sf01)
    actual = demand.daily_rentals(spark, sf01)
    naive = actual.select(F.date_add("day", 7).alias("day"), F.col("actual").alias("naive"))
    j = fc.join(actual, "day", "left").join(naive, "day", "left").fillna(0.0, ["actual", "naive"])
    r = j.agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
              F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"),
              F.count(F.lit(1)).alias("n"), F.min("forecast").alias("low")).first()
    assert r["n"] == 28 and r["low"] >= 0
    assert r["mae"] <= r["naive_mae"]
    assert spark_rows(demand.daily_demand_forecast(spark, sf01)) == spark_rows(fc)


def test_segments_cover_known_renting_customers(spark, sf001):
    seg = customers.customer_segments(spark, sf001)
    d = data_of(spark, sf001)
    expected = d.facts.select("customer_id").distinct().join(d.table("renter"), "customer_id", "left_semi")
    assert seg.count() == expected.count() == seg.select("customer_id").distinct().count()
    assert seg.filter((F.col("segment") < 0) | (F.col("segment") >= customers.SEGMENTS)).count() == 0


@pytest.mark.parametrize("cutoff", ["2025-10-03 00:00:00"])
def test_churn_scores_active_customers_only(spark, sf001, cutoff):
    churn = customers.customer_churn_model(spark, sf001, cutoff)
    inactive = data_of(spark, sf001).table("renter").filter(F.coalesce(F.col("active"), F.lit(0)) != 1)
    assert churn.join(inactive, "customer_id", "left_semi").count() == 0
    assert churn.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
