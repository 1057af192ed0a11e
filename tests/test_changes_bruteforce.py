"""Change merges equal a plain-Python pass over sf0.01, applying changes one at a time."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from slotwise.plans import changes
from tests.conftest import data_dir

HHMM = re.compile(r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$")


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _cents(x):
    return Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _slug_base(name):
    base = re.sub(r"[^a-z0-9]+", "-", (name or "").strip().lower()).strip("-")
    return base or "bedrijf"


def test_booking_requests(spark):
    folder = data_dir("sf0.01")
    companies = {c["id"] for c in _table(folder, "companies")}
    next_id = max(b["id"] for b in _table(folder, "bookings"))
    want = {}
    for r in sorted(_table(folder, "booking_requests"), key=lambda r: r["seq"]):
        try:
            date = dt.date.fromisoformat(r["date"]) if re.match(r"^\d{4}-\d{2}-\d{2}$", r["date"]) else None
        except ValueError:
            date = None
        if r["company_id"] not in companies or date is None or not HHMM.match(r["start_time"]):
            continue
        h, m = r["start_time"].split(":")
        start = int(h) * 60 + int(m)
        minutes = sum(i["duration"] or 0 for i in r["items"])
        total = sum((_cents(i["price"]) for i in r["items"] if i["price"] is not None), Decimal("0.00"))
        next_id += 1
        want[r["seq"]] = (next_id, (start + minutes) % 1440, total, start + minutes >= 1440)
    got = {b.seq: (b.id, b.end_min, b.total_price, b.crosses_midnight) for b in changes.create_bookings(spark, folder).collect()}
    assert got == want


def test_status_changes(spark):
    folder = data_dir("sf0.01")
    owner = {b["id"]: b["company_id"] for b in _table(folder, "bookings")}
    latest = {}
    for c in sorted(_table(folder, "status_changes"), key=lambda c: c["seq"]):
        status = (c["status"] or "").strip().lower() if c["status"] is not None else None
        if status in ("scheduled", "completed", "no_show", "cancelled") and owner.get(c["booking_id"]) == c["company_id"]:
            latest[c["booking_id"]] = (status, c["seq"])
    got = {r.id: (r.status, r.last_seq) for r in changes.apply_status_changes(spark, folder).collect() if r.changed}
    assert got == latest


def test_registrations_and_backfill(spark):
    folder = data_dir("sf0.01")
    rows = sorted(_table(folder, "companies"), key=lambda c: c["id"])
    taken, emails, want, next_id = set(), set(), {}, 0
    for c in rows:
        name, email = (c["name"] or "").strip(), (c["email"] or "").strip()
        if not name or not email or email in emails:
            continue
        emails.add(email)
        base, k = _slug_base(name), 1
        while (base if k == 1 else f"{base}-{k}") in taken:
            k += 1
        slug = base if k == 1 else f"{base}-{k}"
        taken.add(slug)
        next_id += 1
        want[c["id"]] = (next_id, name, email, slug)
    from pyspark.sql import functions as F

    signups = spark.read.parquet(f"{folder}/companies.parquet").select(
        F.col("id").alias("seq"), "name", "email", F.try_to_timestamp(F.col("created_at")).alias("created_at"))
    got = {r.seq: (r.company_id, r.name, r.email, r.slug) for r in changes.register_companies(signups).collect()}
    assert got == want

    taken = {c["slug"] for c in rows if c["slug"]}
    filled = {}
    for c in rows:
        if c["slug"]:
            filled[c["id"]] = c["slug"]
            continue
        base, k = _slug_base(c["name"]), 1
        while (base if k == 1 else f"{base}-{k}") in taken:
            k += 1
        filled[c["id"]] = base if k == 1 else f"{base}-{k}"
        taken.add(filled[c["id"]])
    assert {r.id: r.slug for r in changes.backfill_slugs(spark, folder).collect()} == filled


def test_payment_verdicts(spark):
    folder = data_dir("sf0.01")
    companies = {c["id"] for c in _table(folder, "companies")}
    want = {}
    for s in _table(folder, "payment_sessions"):
        try:
            meta = json.loads(s["metadata"]) if s["metadata"] is not None else None
        except ValueError:
            meta = None
        ref = meta.get("company_id") if isinstance(meta, dict) else None
        ref_text = None if ref is None else str(ref)
        ref_id = int(ref_text.strip()) if ref_text is not None and re.match(r"^[+-]?[0-9]+$", ref_text.strip()) else None
        verdict = s["payment_status"] == "paid" and not (ref_text not in (None, "") and ref_id is None)
        want[s["session_id"]] = (verdict, ref_id, verdict and ref_id in companies)
    got = {r.session_id: (r.verdict, r.ref_id, r.marks_company) for r in changes.reconcile_payments(spark, folder).collect()}
    assert got == want
