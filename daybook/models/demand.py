"""Daily demand forecast: rentals per day for a horizon after a cutoff.

A linear regression (Spark ML) of the daily count of current rentals on the
weekday (one-hot) and a linear trend, fitted on the days before the cutoff
within a trailing training window.  The training set is one row per day, so
the fit is small whatever the volume of rentals; the counts come from a
distributed aggregation of the rental feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import calendar
from daybook.plans.model import data_of

CUTOFF = "2025-12-04"
LAST_DAY = "2025-12-31"
EPOCH = "2024-01-01"


def daily_rentals(spark: SparkSession, source) -> DataFrame:
    """Current rentals per rental day."""
    d = data_of(spark, source)
    return d.rentals.groupBy(F.col("rental_day").alias("day")).agg(F.count(F.lit(1)).cast("double").alias("actual"))


def _design(days: DataFrame) -> DataFrame:
    return days.select(
        "*",
        F.weekday("day").alias("weekday"),
        F.datediff("day", F.to_date(F.lit(EPOCH))).cast("double").alias("t"),
    )


def daily_demand_forecast(spark: SparkSession, source, cutoff: str = CUTOFF, last_day: str = LAST_DAY) -> DataFrame:
    """Forecast of current rentals for each day from ``cutoff`` to ``last_day``, never below 0.

    It learns from every day between the first rental and the cutoff.
    """
    history = daily_rentals(spark, source)
    before = dt.date.fromisoformat(cutoff) - dt.timedelta(days=1)
    first = history.agg(F.min("day")).first()[0] or before
    # calendar days of the training window, zero-filled: a day without rentals counts 0
    train = (
        calendar(spark, first.isoformat(), before.isoformat(), "day")
        .join(history, "day", "left")
        .withColumn("actual", F.coalesce("actual", F.lit(0.0)))
    )
    horizon = calendar(spark, cutoff, last_day, "day")
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], dropLast=False),
        VectorAssembler(inputCols=["weekday_vec", "t"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="actual", regParam=0.0, fitIntercept=False),
    ])
    model = pipeline.fit(_design(train))
    return model.transform(_design(horizon)).select(
        "day", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast")
    )
