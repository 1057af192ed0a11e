"""The nightly load of all exports and the booking feed, against plain passes."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from collections import Counter

from slotwise.plans import ingest
from slotwise.sources import loading
from tests.conftest import data_dir

TABLES = ["companies", "categories", "services", "availability", "bookings", "booking_items", "reminder_settings", "message_balances"]
UNIQUE = {"companies": [("email",), ("slug",)], "reminder_settings": [("company_id",)], "categories": [("company_id", "name")]}
TIME = re.compile(r"([01]?[0-9]|2[0-3]):[0-5][0-9]")


def readable(table: str, row) -> bool:
    if table not in ("availability", "bookings"):
        return True
    try:
        date = table == "availability" or re.fullmatch(r"\d{4}-\d\d-\d\d", row["date"]) and dt.date.fromisoformat(row["date"])
    except (ValueError, TypeError):
        return False
    return bool(date) and all(row[c] and TIME.fullmatch(row[c]) for c in ("start_time", "end_time"))


def test_every_exported_row_is_loaded_or_refused(spark):
    for scale in ("sf0.001", "odd"):
        loaded, expected = {}, {}
        for table in TABLES:
            rows = [r.asDict() for r in spark.read.parquet(f"{data_dir(scale)}/{table}.parquet").collect()]
            key = "company_id" if table == "message_balances" else "id"
            lowest = {}
            for r in rows:
                for columns in UNIQUE.get(table, []):
                    value = (columns, *(r[c] for c in columns))
                    if None not in value and r[key] is not None:
                        lowest[value] = min(r[key], lowest.get(value, r[key]))
            result, owner = Counter(), "booking_id" if table == "booking_items" else "company_id"
            loaded[table] = set()
            for r in rows:
                known = table == "companies" or r[owner] in loaded["bookings" if table == "booking_items" else "companies"]
                repeated = r[key] is not None and any(r[key] > lowest.get((columns, *(r[c] for c in columns)), r[key]) for columns in UNIQUE.get(table, []))
                reason = "unparseable" if not readable(table, r) else "duplicates" if repeated else "rows_loaded" if known else "orphans"
                result[reason] += 1
                if reason == "rows_loaded" and r[key] is not None:
                    loaded[table].add(r[key])
            expected[table] = (len(rows), *(result[c] for c in ("unparseable", "duplicates", "orphans", "rows_loaded")))
        found = ingest.load_store_export(spark, data_dir(scale))
        assert {r.table_name: tuple(r)[1:] for r in found.collect()} == expected


def test_bookings_of_one_very_busy_company_are_checked_in_several_tasks(spark):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    before = {key: spark.conf.get(key) for key in small}
    times = ["'2025-01-01' AS date", "'10:00' AS start_time", "'11:00' AS end_time"]
    bookings = spark.range(0, 200_000, 1, 8).selectExpr("id", "IF(id % 10 > 0, 1, id) AS company_id", *times)
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        companies = spark.range(0, 198_999).selectExpr("id + 1 AS id")
        refused = loading.refusals(bookings, "bookings", companies).where("refused IS NOT NULL")
        assert sorted((r.id, r.refused) for r in refused.collect()) == [(0, "orphan"), *((i, "orphan") for i in range(199_000, 200_000, 10))]
        assert "skew=true" in refused._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
