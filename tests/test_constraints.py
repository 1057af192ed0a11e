"""Constraint checks against a plain pass over made-up rows with every kind of fault."""

from __future__ import annotations

from collections import Counter

from slotwise.plans import ingest
from slotwise.sources.exports import FOREIGN_KEYS, NOT_NULL, UNIQUE
from slotwise.sources.tables import raw_schema
from tests.tables import company, write_tables

TABLES = list(UNIQUE)


def expected(tables: dict[str, list[dict]]) -> list[tuple]:
    found = []
    for table, rows in tables.items():
        first = raw_schema(table).fields[0].name
        for c in NOT_NULL.get(table, []):
            found += [(table, "not_null", c, r[first]) for r in rows if r.get(c) is None]
        for c in UNIQUE[table]:
            times = Counter(r.get(c) for r in rows)
            found += [(table, "unique", c, r[first]) for r in rows if r.get(c) is not None and times[r[c]] > 1]
    for table, c, parent, key in FOREIGN_KEYS:
        first, owners = raw_schema(table).fields[0].name, {r.get(key) for r in tables[parent]}
        found += [(table, "foreign_key", c, r[first]) for r in tables[table] if r.get(c) is not None and r[c] not in owners]
    return sorted(found)


def checked(spark, tables):
    return sorted(map(tuple, ingest.check_constraints(spark, write_tables(spark, tables)).collect()))


def test_every_violation_is_listed_once(spark):
    # Made up for the test: company 9 doesn't exist and has most of the bookings; ids and emails repeat.
    booking = {"date": "2024-05-01", "start_time": "09:00", "end_time": "10:00", "total_price": 1.0, "status": "scheduled"}
    tables = {
        "companies": [company(1, email="a@example.com"), company(2, email="a@example.com", name=None), company(3, email="A@example.com"), company(3, email=None), company(4, email=None)],
        "services": [{"id": 1, "company_id": None, "name": "Knippen", "price": 1.0, "duration": 30, "is_active": 1}, {"id": 1, "company_id": 3}],
        "availability": [{"id": 1, "company_id": 1, "day": "Maandag", "start_time": None, "end_time": None}],
        "bookings": [{"id": i, "company_id": 9 if i % 4 else 1, **booking} for i in range(1, 200)] + [{"id": 7, "company_id": 1, **booking, "status": None}],
        "booking_items": [{"id": 1, "booking_id": 7}, {"id": 2, "booking_id": 500}, {"id": 3, "booking_id": None}],
        "reminder_settings": [{"id": 1, "company_id": 1}, {"id": 2, "company_id": 1}, {"id": 3, "company_id": 8}],
        "message_balances": [{"company_id": 8}, {"company_id": 8}, {"company_id": 2}],
    }
    assert checked(spark, tables) == expected(tables)


def test_clean_and_empty_tables_have_no_violations(spark):
    assert checked(spark, {t: [] for t in TABLES}) == []
    assert checked(spark, {t: [] for t in TABLES} | {"companies": [company(1), company(2)], "message_balances": [{"company_id": 2}]}) == []
