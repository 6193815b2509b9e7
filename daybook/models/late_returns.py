"""Late-return risk: learn from past returns, score recent rentals.

A logistic regression (Spark ML, trained in the cluster) on features known
when a rental starts: the customer's late share over returns completed before
the rental's day (smoothed toward the overall share), the number of those
returns, the film's allowance, and the weekday and hour of the rental.
Training uses labelled rentals before the cutoff; scoring covers labelled
rentals from the cutoff on.  The same input gives the same output.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.models.features import labelled_returns, prior_late_by_day
from daybook.plans.model import data_of

CUTOFF = "2025-07-01 00:00:00"
SMOOTHING = 5.0  # pseudo-returns pulling a short history toward the overall late share


def late_return_features(spark: SparkSession, source, cutoff: str = CUTOFF) -> DataFrame:
    """Labelled rentals with their features; ``train`` marks rentals before ``cutoff``."""
    d = data_of(spark, source).materialized()  # the facts are read three times below
    returns = labelled_returns(d)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    # overall late share of returns completed before the cutoff: one number
    base_rate = returns.filter(F.col("return_date") < cut).agg(F.avg("late").alias("r")).first()["r"] or 0.0
    history = prior_late_by_day(returns, returns)
    rows = (
        returns.join(history, ["customer_id", "rental_day"], "left")
        .select(
            "rental_id", "late",
            (F.col("rental_date") < cut).alias("train"),
            ((F.coalesce("prior_late", F.lit(0)) + SMOOTHING * F.lit(base_rate))
             / (F.coalesce("prior_returns", F.lit(0)) + SMOOTHING)).alias("prior_rate"),
            F.log1p(F.coalesce("prior_returns", F.lit(0))).alias("log_prior_returns"),
            F.col("rental_duration").cast("double").alias("allowance"),
            F.weekday("rental_date").alias("weekday"),
            F.hour("rental_date").cast("double").alias("hour"),
        )
    )
    return rows


def late_return_classifier(spark: SparkSession, source, cutoff: str = CUTOFF) -> DataFrame:
    """Probability of a late return for each labelled rental from ``cutoff`` on."""
    rows = late_return_features(spark, source, cutoff)
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], dropLast=True),
        VectorAssembler(inputCols=["prior_rate", "log_prior_returns", "allowance", "hour", "weekday_vec"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])
    data = rows.withColumn("label", F.col("late").cast("double"))
    model = pipeline.fit(data.filter("train"))
    scored = model.transform(data.filter(~F.col("train")))
    return scored.select("rental_id", vector_to_array("probability")[1].alias("p_late"))
