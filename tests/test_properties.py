"""Properties: merges are idempotent, credit is conserved, results do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from slotwise.operators import changes
from slotwise.plans.context import Tables
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_category_requests_applied_twice_create_nothing_new(spark):
    services = Tables(spark, data_dir("sf0.01")).raw("services")
    requests = services.filter(F.col("category").isNotNull()).select(
        F.col("id").alias("seq"), "company_id", F.col("category").alias("name"), "description"
    )
    empty = spark.createDataFrame([], "id BIGINT, company_id BIGINT, name STRING, description STRING")
    first, snapshot = changes.merge_categories(empty, requests)
    again, snapshot2 = changes.merge_categories(snapshot, requests)
    assert again.filter("created").count() == 0
    assert spark_rows(snapshot) == spark_rows(snapshot2)
    ids_first = {r.seq: r.category_id for r in first.collect()}
    assert {r.seq: r.category_id for r in again.collect()} == ids_first
