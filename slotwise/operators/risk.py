"""No-show risk: learn from past appointments which bookings are likely to be missed.

Features are point-in-time: for a booking on date d they use only the booking's own columns
(lead time, weekday, start hour, price) and the outcomes of bookings dated before d, for the
same customer and the same company. History is first reduced to one row per (company,
customer, date) and (company, date), and the running totals are windows over those daily
rows, so a busy company or customer never puts its raw bookings into one window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.operators.reports import customer_key

# Pseudo-count that pulls a short history toward the company's (or overall) no-show rate.
PRIOR_WEIGHT = 5.0
NUMERIC_FEATURES = [
    "lead_days", "lead_missing", "cust_rate", "cust_seen", "company_rate", "log_price",
]


def _running(daily: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Totals of no-shows and attended visits strictly before each date, per key."""
    before = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        *keys,
        "date",
        F.coalesce(F.sum("ns").over(before), F.lit(0)).alias(f"{prefix}_ns"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{prefix}_n"),
    )


def booking_features(bookings: DataFrame) -> DataFrame:
    """Point-in-time features for every readable booking, plus its label when known."""
    rows = bookings.filter(F.col("date").isNotNull()).select(
        F.col("id").alias("booking_id"),
        "company_id",
        customer_key(F.col("customer")).alias("ckey"),
        "date",
        "start_min",
        "total_price",
        "created_at",
        F.when(F.col("status") == "no_show", F.lit(1.0))
        .when(F.col("status") == "completed", F.lit(0.0))
        .alias("label"),
    )
    outcomes = rows.filter(F.col("label").isNotNull())
    cust_daily = (
        outcomes.filter(F.col("ckey").isNotNull())
        .groupBy("company_id", "ckey", "date")
        .agg(F.sum("label").alias("ns"), F.count(F.lit(1)).alias("n"))
    )
    comp_daily = outcomes.groupBy("company_id", "date").agg(
        F.sum("label").alias("ns"), F.count(F.lit(1)).alias("n")
    )
    # All dates a booking can be scored on need a running total, also dates without outcomes.
    cust_dates = rows.filter(F.col("ckey").isNotNull()).select("company_id", "ckey", "date").distinct()
    comp_dates = rows.select("company_id", "date").distinct()
    cust_hist = _running(
        cust_dates.join(cust_daily, ["company_id", "ckey", "date"], "left").fillna(0, ["ns", "n"]),
        ["company_id", "ckey"],
        "cust",
    )
    comp_hist = _running(
        comp_dates.join(comp_daily, ["company_id", "date"], "left").fillna(0, ["ns", "n"]),
        ["company_id"],
        "comp",
    )
    lead = F.datediff(F.col("date"), F.to_date("created_at"))
    overall = F.lit(0.1)
    company_rate = (F.col("comp_ns") + PRIOR_WEIGHT * overall) / (F.col("comp_n") + PRIOR_WEIGHT)
    return (
        rows.join(cust_hist, ["company_id", "ckey", "date"], "left")
        .join(comp_hist, ["company_id", "date"], "left")
        .fillna(0, ["cust_ns", "cust_n", "comp_ns", "comp_n"])
        .withColumn("company_rate", company_rate)
        .withColumn(
            "cust_rate",
            (F.col("cust_ns") + PRIOR_WEIGHT * F.col("company_rate")) / (F.col("cust_n") + PRIOR_WEIGHT),
        )
        .withColumn("cust_seen", F.log1p(F.col("cust_n").cast("double")))
        .withColumn("lead_missing", lead.isNull().cast("double"))
        .withColumn("lead_days", F.least(F.greatest(F.coalesce(lead, F.lit(0)), F.lit(-1)), F.lit(120)).cast("double"))
        .withColumn("log_price", F.log1p(F.greatest(F.col("total_price").cast("double"), F.lit(0.0))))
        .withColumn("weekday", F.weekday("date").cast("double"))
        .withColumn("hour", F.coalesce(F.floor(F.col("start_min") / 60), F.lit(24)).cast("double"))
    )


def no_show_risk_model(bookings: DataFrame, cutoff: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Train on outcomes dated before ``cutoff``; score every booking on or after it.

    A logistic regression over the point-in-time features, weekday and start hour. Returns
    (booking_id, company_id, risk) with risk the predicted no-show probability.
    """
    # Materialise the features once in the checkpoint folder: training and scoring read them.
    feats = booking_features(bookings).select(
        "booking_id", "company_id", "date", "label", "weekday", "hour", *NUMERIC_FEATURES
    ).checkpoint(eager=True)
    cut = F.lit(cutoff).cast("date")
    train = feats.filter((F.col("date") < cut) & F.col("label").isNotNull())
    scored = feats.filter(F.col("date") >= cut)
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["weekday", "hour"], outputCols=["weekday_vec", "hour_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=NUMERIC_FEATURES + ["weekday_vec", "hour_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.001),
        ]
    )
    model = pipeline.fit(train)
    return model.transform(scored).select(
        "booking_id",
        "company_id",
        vector_to_array("probability")[1].alias("risk"),
    )
