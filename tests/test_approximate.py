"""Approximate answers stay within their stated error; the risk model beats chance on held-out data."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from slotwise.plans import reports
from tests.conftest import data_dir


def _bookings(folder):
    return pq.read_table(f"{folder}/bookings.parquet", columns=["id", "company_id", "customer", "total_price", "status"]).to_pylist()


def test_distinct_customers_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = defaultdict(set)
    for b in _bookings(folder):
        key = (b["customer"] or "").strip(" ")
        exact[b["company_id"]]
        if b["customer"] is not None and key:
            exact[b["company_id"]].add(key)
    got = {r.company_id: r.approx_customers for r in reports.approx_distinct_customers(spark, folder).collect()}
    assert set(got) == set(exact)
    for cid, keys in exact.items():
        assert abs(got[cid] - len(keys)) <= 0.05 * len(keys), (cid, got[cid], len(keys))


def test_price_quantiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    prices = defaultdict(list)
    for b in _bookings(folder):
        prices[b["company_id"]].append(round(float(f"{b['total_price']}") + 1e-9, 2))
    for row in reports.approx_price_quantiles(spark, folder).collect():
        values = sorted(prices[row.company_id])
        n = len(values)
        assert row.n == n and row.p50 <= row.p90
        for q, got in ((0.5, float(row.p50)), (0.9, float(row.p90))):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert ranks and min(ranks) - 0.01 * n <= target + 0.01 * n and max(ranks) + 0.01 * n >= target - 0.01 * n


def test_risk_model_beats_chance_on_later_bookings(spark):
    folder = data_dir("sf0.01")
    scores = reports.no_show_risk_model(spark, folder)
    outcomes = spark.read.parquet(f"{folder}/bookings.parquet").select(F.col("id").alias("booking_id"), "status", "date")
    labelled = scores.join(outcomes, "booking_id").filter(F.col("status").isin("completed", "no_show"))
    assert labelled.filter(F.col("date") < "2025-01-01").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(
        labelled.withColumn("label", (F.col("status") == "no_show").cast("double"))
    )
    assert auc >= 0.60
    assert scores.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
