"""Customer models: behaviour segments and churn risk.

Both start from per-customer aggregates of the rental history (one row per
customer after a map-side combined aggregation), so the hot walk-in account
is one row like any other before any model sees it.  Models are Spark ML
estimators fitted in the cluster with fixed seeds: the same input gives the
same output.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import elapsed_whole_days
from daybook.models.features import labelled_returns
from daybook.plans.model import RentalData, data_of

SEGMENTS = 5
SEED = 11
CHURN_CUTOFF = "2025-10-03 00:00:00"  # 90 days before the end of the span
CHURN_HORIZON_DAYS = 90


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def customer_behaviour(d: RentalData) -> DataFrame:
    """Per known customer with rentals: frequency, spend, late share and genre shares.

    Genre shares are one column per category name of the (fixed) catalog,
    pivoted over the distinct names, each the share of the customer's rental
    links in that category.
    """
    known = d.table("renter").select("customer_id")
    base = (
        d.facts.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rentals"), F.coalesce(F.sum("paid_total"), F.lit(0)).alias("spend"))
        .join(known, "customer_id", "left_semi")
    )
    late = labelled_returns(d).groupBy("customer_id").agg(F.avg("late").alias("late_share"))
    per_film = d.facts.filter(F.col("film_id").isNotNull()).groupBy("customer_id", "film_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    links = per_film.join(d.film_categories.filter(F.col("category_name").isNotNull()), "film_id")
    names = sorted(r["category_name"] for r in d.film_categories.select("category_name").distinct()
                   .filter(F.col("category_name").isNotNull()).collect())  # the catalog's genres
    # pivot on the name's position: names differing only in case stay separate columns
    position = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("category_name")).cast("int")
    genre = (
        links.withColumn("_genre", position).groupBy("customer_id")
        .pivot("_genre", list(range(1, len(names) + 1))).agg(F.sum("n")).fillna(0)
    )
    genre_cols = [F.col(f"`{i}`") for i in range(1, len(names) + 1)]
    total = sum(genre_cols[1:], genre_cols[0]) if genre_cols else F.lit(1)
    shares = genre.select(
        "customer_id",
        *[F.when(total > 0, c / total).otherwise(0.0).alias(f"genre_{i}") for i, c in enumerate(genre_cols)],
    )
    out = base.join(late, "customer_id", "left").join(shares, "customer_id", "left").fillna(0.0)
    return out


def customer_segments(spark: SparkSession, source, k: int = SEGMENTS) -> DataFrame:
    """Cluster known renting customers into ``k`` behaviour segments (k-means on scaled features)."""
    d = data_of(spark, source).materialized()  # the facts are read three times below
    feats = customer_behaviour(d).withColumn("log_rentals", F.log1p("rentals")).withColumn(
        "log_spend", F.log1p(F.greatest(F.col("spend").cast("double"), F.lit(0.0)))
    )
    genre_cols = [c for c in feats.columns if c.startswith("genre_")]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["log_rentals", "log_spend", "late_share", *genre_cols], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED, maxIter=40),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "customer_id", F.col("segment").cast("int"), F.col("rentals").cast("bigint"),
        F.col("spend").cast("decimal(22,2)"), F.col("late_share").cast("double"),
    )


def _churn_frame(d: RentalData, at: str, horizon_days: int) -> DataFrame:
    """Customers flagged active with a rental before ``at``: history features and the churn label.

    Churned: no rental in the ``horizon_days`` after ``at``.
    """
    t = _ts(at)
    end = t + F.make_dt_interval(F.lit(horizon_days))
    # only what was paid by then is known at ``at``
    paid = (
        d.payments.filter((F.col("payment_date") < t) & F.col("rental_id").isNotNull())
        .groupBy("rental_id").agg(F.sum("amount").alias("paid_total"))
    )
    r = d.rentals.join(paid, "rental_id", "left").select("customer_id", "rental_date", "paid_total")
    before = r.filter(F.col("rental_date") < t).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.max("rental_date").alias("last_rental"),
        F.min("rental_date").alias("first_rental"),
        F.coalesce(F.sum("paid_total"), F.lit(0)).cast("double").alias("spend"),
        F.count_if(F.col("rental_date") >= t - F.make_dt_interval(F.lit(90))).alias("recent_rentals"),
    )
    after = r.filter((F.col("rental_date") >= t) & (F.col("rental_date") < end)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("next_rentals")
    )
    active = d.table("renter").filter(F.col("active") == 1).select("customer_id")
    return (
        before.join(active, "customer_id", "left_semi")
        .join(after, "customer_id", "left")
        .select(
            "customer_id", "last_rental",
            elapsed_whole_days("last_rental", t).cast("double").alias("recency_days"),
            elapsed_whole_days("first_rental", t).cast("double").alias("tenure_days"),
            F.log1p("rentals").alias("log_rentals"),
            F.log1p("recent_rentals").alias("log_recent"),
            F.log1p(F.greatest(F.col("spend"), F.lit(0.0))).alias("log_spend"),
            F.when(F.coalesce("next_rentals", F.lit(0)) == 0, 1.0).otherwise(0.0).alias("label"),
        )
    )


def customer_churn_model(spark: SparkSession, source, cutoff: str = CHURN_CUTOFF,
                         horizon_days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """Churn probability within ``horizon_days`` after ``cutoff`` for each active customer.

    The model learns from the same question asked one horizon earlier (its
    outcome is known by ``cutoff``) and is applied to the history up to
    ``cutoff``.
    """
    import datetime as dt

    d = data_of(spark, source).materialized()  # the facts are read four times below
    earlier = (dt.datetime.fromisoformat(cutoff) - dt.timedelta(days=horizon_days)).isoformat(sep=" ")
    train = _churn_frame(d, earlier, horizon_days)
    now = _churn_frame(d, cutoff, horizon_days)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["recency_days", "tenure_days", "log_rentals", "log_recent", "log_spend"],
                        outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(train)
    p = vector_to_array("probability")[1]
    return model.transform(now).select(
        "customer_id", "last_rental", p.alias("churn_probability"), (p >= 0.5).alias("likely_to_churn")
    )
