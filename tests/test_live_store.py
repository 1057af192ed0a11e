"""Jobs that extend the live store, bills and linked accounts, against plain passes."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from slotwise.operators import changes as merges
from slotwise.operators.running import floored_balance
from slotwise.plans import  catalog, changes, tenants
from slotwise.plans.context import read_run
from slotwise.sources.tables import read_export, write_export
from tests.tables import company, write_tables


def test_balance_never_falls_below_zero(spark):
    rng = random.Random(1)
    events = [(rng.choice([1, 1, 1, 1, 2, 3]), i, rng.choice([5, 0, -3, -1, 20, -40])) for i in range(3000)]
    rows = spark.createDataFrame(events, "company LONG, at LONG, change LONG").withColumn("opening", F.col("company") * 7)
    expected, balance = {}, {c: c * 7 for c in (1, 2, 3)}
    for c, at, change in events:
        expected[at] = (max(balance[c] + change, 0), max(-balance[c] - change, 0))
        balance[c] = expected[at][0]
    found = floored_balance(rows, "company", ["at"], "opening", "change")
    assert {r["at"]: (r.balance, r.short) for r in found.collect()} == expected


SIGNUPS = [
    ("Salon A", "a@x.be"), (" Salon A ", "b@x.be"), ("Salon A 2", "c@x.be"), ("Salon A", " a@x.be"), ("", "d@x.be"), ("???", "d@x.be"),
    ("Kapper", "TAKEN@x.be"), ("Kapper", "taken@x.be"), (None, "e@x.be"), ("Kapper", None), ("kapper", "f@x.be"), ("Kapper 3", "g@x.be"), ("KAPPER", "h@x.be"),
]


def test_signups_join_the_registry_as_if_one_by_one(spark):
    stored = [company(4, slug="salon-a", email="taken@x.be"), company(9, slug="kapper-2", email=" a@x.be"), company(7)]
    signups = [{"seq": i * 3, "name": n, "email": e, "created_at": dt.datetime(2025, 7, 1)} for i, (n, e) in enumerate(SIGNUPS)]
    folder = write_tables(spark, {"companies": stored, "signups": signups, "message_balances": []})
    emails, slugs, next_id, expected = {c["email"] for c in stored}, {c["slug"] for c in stored}, 10, {}
    for s in signups:
        name, email = (s["name"] or "").strip(), (s["email"] or "").strip()
        reason = "empty" if not name or not email else "duplicate_email" if email in emails else None
        if reason:
            expected[s["seq"]] = (reason, None, None)
            continue
        base = "-".join("".join(c if c in "abcdefghijklmnopqrstuvwxyz0123456789" else " " for c in name.lower()).split()) or "bedrijf"
        slug = next(x for x in [base, *(f"{base}-{k}" for k in range(2, 99))] if x not in slugs)
        expected[s["seq"]] = (None, next_id, slug)
        emails.add(email), slugs.add(slug)
        next_id += 1
    found = changes.onboard_signups(spark, folder)
    assert {r.seq: (r.reason, r.company_id, r.slug) for r in found.collect()} == expected
    run = found.inputFiles()[0].rsplit("/", 2)[0]
    after = read_run(spark, run, "companies")
    assert after.count() == next_id - 10 + len(stored) and "password" not in after.columns
    assert {(r.company_id, r.email_limit) for r in read_run(spark, run, "message_balances").collect()} == {(i, 1000) for i in range(10, next_id)}

    # Two batches, the second against the registry that the first left, give the same rows.
    requests = spark.createDataFrame([(s["seq"], s["name"], s["email"], s["created_at"]) for s in signups], "seq LONG, name STRING, email STRING, created_at TIMESTAMP")
    registry = spark.read.parquet(f"{folder}/companies.parquet").select("id", "email", "slug")
    rows = {}
    for part in ("seq < 18", "seq >= 18"):
        made = merges.register_companies(requests.where(part), registry).rows
        rows |= {r.seq: (None, r.company_id, r.slug) for r in made.collect()}
        registry = registry.unionByName(made.select(F.col("company_id").alias("id"), "email", "slug"))
    assert rows == {seq: row for seq, row in expected.items() if row[0] is None}


def test_category_requests_extend_the_stored_categories(spark):
    stored = [(5, 1, "Haar", "old"), (3, 1, "Haar", "lowest"), (8, 2, "", None), (9, 77, "Haar", "x")]
    requests = [(1, 1, "Haar", "new"), (2, 1, "haar", None), (3, 1, "haar", "later"), (4, 2, "", "x"), (5, 77, "Haar", "x"), (6, 2, None, "x"), (7, 2, "Haar", "y"), (8, 2, "Haar ", "z")]
    folder = write_tables(spark, {
        "companies": [company(1), company(2)],
        "categories": [dict(zip(("id", "company_id", "name", "description"), r)) for r in stored],
        "category_requests": [dict(zip(("seq", "company_id", "name", "description"), r)) for r in requests],
    })
    found = changes.apply_category_requests(spark, folder)
    assert {r.seq: (r.outcome, r.category_id, r.description) for r in found.collect()} == {
        1: ("existing", 3, "lowest"), 2: ("created", 10, None), 3: ("existing", 10, None), 4: ("existing", 8, None),
        5: ("unknown_company", None, None), 6: ("no_name", None, None), 7: ("created", 11, "y"), 8: ("created", 12, "z"),
    }
    after = read_run(spark, found.inputFiles()[0].rsplit("/", 2)[0], "categories")
    asked = spark.createDataFrame(requests, "seq LONG, company_id LONG, name STRING, description STRING")
    again, created = merges.apply_category_requests(after, asked, spark.createDataFrame([(1,), (2,)], "id LONG"))
    assert created.count() == 0 and again.where("outcome = 'created'").count() == 0


def test_accounts_are_linked_over_chains_of_emails_and_numbers(spark):
    chain = [company(i, email=f"m{i // 2}@x.be" if i % 2 else f" M{i // 2}@x.be", ai_phone_number=f"+32 {(i + 1) // 2}0") for i in range(1, 40)]
    alone = [company(50, email=None), company(51, email=" "), company(52, email="É@x.be"), company(53, email="é@x.be")]
    shared = [company(i, email=None, ai_phone_number="0800 1") for i in range(60, 100)]
    folder = write_tables(spark, {"companies": chain + alone + shared})
    found = {r.company_id: (r.group_id, r.group_size) for r in tenants.linked_accounts(spark, folder).collect()}
    assert found == {**{i: (1, 39) for i in range(1, 40)}, **{i: (i, 1) for i in range(50, 54)}, **{i: (60, 40) for i in range(60, 100)}}


def test_every_booking_link_has_a_page(spark):
    service = lambda i, c, category: {"id": i, "company_id": c, "name": "Knippen", "price": 10.0, "duration": 30, "category": category, "is_active": 1}
    folder = write_tables(spark, {
        "companies": [company(1, slug="only-uncategorised"), company(2, slug="shared"), company(3, slug="shared"), company(4, slug="empty")],
        "services": [service(1, 1, None), service(2, 2, "Haar"), service(3, 3, "Baard")],
    })
    found = {(r.slug, r.company_id, r.section, r.services) for r in catalog.public_catalog_pages(spark, folder).collect()}
    assert found == {("only-uncategorised", 1, None, 0), ("shared", 2, "Haar", 1), ("empty", 4, None, 0)}


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_texts_survive_an_export(spark, tmp_path, fmt):
    texts = ["two\nlines", 'a "quoted", word', "back\\slash\\", " edges ", "", None, "\r\n", "\\\"", "é;,'"]
    rows = spark.createDataFrame([(i, 1, t, t) for i, t in enumerate(texts)], "id LONG, company_id LONG, name STRING, description STRING")
    write_export(rows, f"{tmp_path}/categories.{fmt}", fmt)
    back = read_export(spark, f"{tmp_path}/categories.{fmt}", "categories", fmt)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
