"""Settings of the session that bound what one task holds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slotwise.operators import keys
from slotwise.plans.context import Tables
from slotwise.session import prepare


def test_a_shuffle_of_tens_of_megabytes_keeps_several_tasks(spark):
    # Made-up numbers that don't compress: about 30 MB, which Spark's own default puts into one task.
    rows = prepare(spark).range(3_000_000).select(F.xxhash64("id").alias("key")).repartition("key")
    assert rows.rdd.getNumPartitions() > 1


@pytest.fixture
def large_bookings(spark, tmp_path):
    """A stored table of several splits, and tasks that aim at 1 MB."""
    # Made-up bookings: about 18 MB in Parquet.
    made = spark.range(0, 1_000_000, 1, 6).select("id", F.lit(1).cast("long").alias("company_id"), F.sha2(F.col("id").cast("string"), 256).substr(1, 20).alias("customer"))
    made.write.parquet(f"{tmp_path}/bookings.parquet")
    rows = Tables(spark, str(tmp_path)).raw("bookings").select("id", "company_id", "customer")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == 4
    yield rows
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)


def test_shuffles_of_a_large_table_take_more_tasks_than_the_session_setting(large_bookings):
    assert large_bookings.repartition("customer").rdd.getNumPartitions() > 4


def test_ranks_in_a_large_table_take_more_tasks_than_the_session_setting(large_bookings):
    ranked = keys.rank_within(large_bookings, ["company_id"], [F.col("customer"), F.col("id")])
    numbered = keys.assign_ids(large_bookings, ["customer", "id"], id_col="number")
    for found in (ranked, numbered):
        assert found.rdd.getNumPartitions() > 4
    assert ranked.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first() == (1_000_000, 1, 1_000_000)
