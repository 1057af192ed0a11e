"""Reminder schedule, messages and outbox equal a plain-Python pass over sf0.01."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from slotwise.operators import reminders as operators
from slotwise.operators.tenants import DEFAULT_REMINDER_SETTINGS
from slotwise.plans import reminders
from tests.conftest import data_dir

FLAGS = ["active", "rem1_sms", "rem1_whatsapp", "rem1_email", "rem2_sms", "rem2_whatsapp", "rem2_email"]
HHMM = re.compile(r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$")


def _minutes(t):
    if t is None or not HHMM.match(t):
        return None
    h, m = t.split(":")
    return int(h) * 60 + int(m)


def _date(d):
    if d is None or not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", d):
        return None
    try:
        return dt.date.fromisoformat(d)
    except ValueError:
        return None


def _lenient(t):
    parts = (t or "").split(":")
    try:
        h, m = int(parts[0]), int(parts[1])
    except (ValueError, IndexError):
        return 540
    return h * 60 + m if len(parts) == 2 and 0 <= h <= 23 and 0 <= m <= 59 else 540


def _expected(folder):
    companies = {c["id"]: c for c in pq.read_table(f"{folder}/companies.parquet").to_pylist()}
    stored = {s["company_id"]: s for s in pq.read_table(f"{folder}/reminder_settings.parquet").to_pylist()}
    settings = {}
    for cid in companies:
        s = stored.get(cid)
        if s is None:
            settings[cid] = dict(DEFAULT_REMINDER_SETTINGS)
        else:
            settings[cid] = {k: ("" if v is None and "_message_" in k else v) for k, v in s.items()}
            for flag in FLAGS:
                settings[cid][flag] = s[flag] == 1
    rows = {}
    for b in pq.read_table(f"{folder}/bookings.parquet").to_pylist():
        date, start = _date(b["date"]), _minutes(b["start_time"])
        s = settings.get(b["company_id"])
        if b["status"] != "scheduled" or date is None or start is None or s is None or not s["active"]:
            continue
        begin = dt.datetime.combine(date, dt.time()) + dt.timedelta(minutes=start)
        due = {1: dt.datetime.combine(date - dt.timedelta(days=s["rem1_days_before"]), dt.time()) + dt.timedelta(minutes=_lenient(s["rem1_time"])),
               2: begin - dt.timedelta(minutes=s["rem2_minutes_before"])}
        for r in (1, 2):
            for ch in ("sms", "whatsapp", "email"):
                if not s[f"rem{r}_{ch}"] or due[r] > begin:
                    continue
                template = s[f"rem{r}_message_{ch}"] or DEFAULT_REMINDER_SETTINGS[f"rem{r}_message_{ch}"]
                msg = template.replace("{datum}", date.isoformat()).replace("{tijd}", f"{start // 60:02d}:{start % 60:02d}")
                msg = msg.replace("{bedrijfsnaam}", companies[b["company_id"]]["name"] or "").replace("{klantnaam}", b["customer"] or "")
                rows[(b["id"], r, ch)] = (b["company_id"], due[r], msg)
    return rows


def test_schedule_and_messages_equal_python(spark):
    folder = data_dir("sf0.01")
    want = _expected(folder)
    got = {(r.booking_id, r.reminder, r.channel): r.message for r in reminders.render_reminder_messages(spark, folder).collect()}
    assert got == {k: v[2] for k, v in want.items()}
    due = {(r.booking_id, r.reminder, r.channel): r.due_at for r in reminders.reminder_schedule(spark, folder).collect()}
    assert due == {k: v[1] for k, v in want.items()}


def test_outbox_spends_credit_like_python(spark):
    folder = data_dir("sf0.01")
    want = _expected(folder)
    balances = {b["company_id"]: b for b in pq.read_table(f"{folder}/message_balances.parquet").to_pylist()}
    room = defaultdict(dict)
    per_company = defaultdict(list)
    for (bid, r, ch), (cid, due, _) in want.items():
        per_company[cid].append((due, bid, r, ch))
    expected = {}
    for cid, items in per_company.items():
        b = balances.get(cid, {"whatsapp_credits": 0, "sms_credits": 0, "email_limit": 1000, "email_used": 0})
        left = {"sms": b["sms_credits"], "whatsapp": b["whatsapp_credits"], "email": b["email_limit"] - b["email_used"]}
        for position, (due, bid, r, ch) in enumerate(sorted(items), start=1):
            ok = left[ch] >= 1
            if ok:
                left[ch] -= 1
            expected[(bid, r, ch)] = (ok, position)
    got = {(o.booking_id, o.reminder, o.channel): (o.sendable, o.position) for o in reminders.reminder_outbox(spark, folder).collect()}
    assert got == expected


def test_reminder_effect_compares_reminded_with_unreminded(spark):
    """Made-up past appointments of one company whose credit covers the first two text messages."""
    day = dt.date(2024, 3, 4)
    past = [(1, "completed"), (2, "no_show"), (3, "no_show"), (4, "no_show"), (5, "completed"), (6, "scheduled")]
    bookings = spark.createDataFrame(
        [(i, 1, day + dt.timedelta(days=i), 600, "A", status) for i, status in past],
        "id long, company_id long, date date, start_min int, customer string, status string",
    )
    flags = ", ".join(f"rem{r}_{c} boolean, rem{r}_message_{c} string" for r in (1, 2) for c in ("sms", "whatsapp", "email"))
    off = [False, None] * 5
    settings = spark.createDataFrame(
        [(1, True, 1, "09:00", 60, True, None, *off)],
        f"company_id long, active boolean, rem1_days_before long, rem1_time string, rem2_minutes_before long, {flags}",
    )
    balances = spark.createDataFrame([(1, 2, 0, 0, 0)], "company_id long, sms_credits long, whatsapp_credits long, email_limit long, email_used long")
    schedule = operators.reminder_schedule(bookings, settings, ("completed", "no_show")).withColumn("message", F.lit(None).cast("string"))
    effect = operators.reminder_effect(operators.reminder_outbox(schedule, balances), bookings)
    got = {r.reminded: (r.bookings, r.no_shows, round(r.no_show_rate, 3)) for r in effect.collect()}
    assert got == {True: (2, 1, 0.5), False: (3, 2, 0.667)}


def test_reminder_effect_has_reminded_appointments(spark):
    rows = reminders.reminder_effect(spark, data_dir("sf0.01")).collect()
    assert {r.reminded for r in rows} == {True, False}
    outcomes = [b for b in pq.read_table(f"{data_dir('sf0.01')}/bookings.parquet").to_pylist() if b["status"] in ("completed", "no_show")]
    assert sum(r.bookings for r in rows) == len(outcomes)
