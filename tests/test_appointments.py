"""Online booking and the search for the next free time, against plain passes over small tables."""

from __future__ import annotations

import datetime as dt
import random

from slotwise.plans import changes
from slotwise.plans.context import read_run
from slotwise.session import checkpoint_root
from tests.tables import company, write_tables

DAYS = ["Maandag", "Dinsdag", "Woensdag", "Donderdag", "Vrijdag", "Zaterdag", "Zondag"]
MONDAY = dt.date(2025, 5, 5)


def clock(minute: int) -> str:
    return f"{minute // 60:02d}:{minute % 60:02d}"


def booking(id_, company_id, date, start, end):
    return {"id": id_, "company_id": company_id, "date": str(date), "start_time": clock(start), "end_time": clock(end), "total_price": 1.0, "status": "cancelled"}


def made_up(seed: int, busy_days: int, bookings_a_day: int):
    """Random windows and bookings of three companies, some without length or past midnight."""
    rng = random.Random(seed)
    windows, bookings = [], []
    for c in (1, 2, 3):
        for _ in range(rng.randint(1, 5)):
            start = rng.randrange(480, 900, 5)
            windows.append({"id": len(windows), "company_id": c, "day": rng.choice([*DAYS, "Feestdag"]), "start_time": clock(start), "end_time": clock(start + rng.randrange(-30, 200, 10))})
        for d in range(busy_days):
            for _ in range(rng.randint(0, bookings_a_day)):
                start = rng.randrange(460, 1000, 5)
                bookings.append(booking(len(bookings), c, MONDAY + dt.timedelta(d), start, rng.choice([start, start + 30, start + 95, 20])))
    return rng, windows, bookings


def minutes(text: str) -> int:
    return int(text[:2]) * 60 + int(text[3:])


def day_of(rows, company_id, date):
    return [(minutes(b["start_time"]), minutes(b["end_time"])) for b in rows if b["company_id"] == company_id and b["date"] == str(date)]


def opening(windows, company_id, date):
    return [(minutes(w["start_time"]), minutes(w["end_time"])) for w in windows if w["company_id"] == company_id and w["day"] == DAYS[date.weekday()]]


def test_requests_are_booked_in_order_while_their_time_is_free(spark):
    for seed in range(3):
        rng, windows, bookings = made_up(seed, 2, 1)
        requests = []
        for seq in range(900):
            items = [{"service_id": 1, "name": "x", "price": 2.5, "duration": d} for d in rng.choice([[], [0], [15], [30, None], [5], [45, 15], [-20]])]
            date = rng.choice([str(MONDAY), str(MONDAY), str(MONDAY + dt.timedelta(1)), "2025-02-30"])
            requests.append({"seq": seq * 2, "company_id": rng.choice([1, 2, 2, 3, 9]), "date": date, "start_time": rng.choice([clock(rng.randrange(480, 1000, 5)), "9:10", "25:00"]), "items": items, "created_at": dt.datetime(2025, 1, 1)})
        companies = [company(c) for c in (1, 2, 3)]
        folder = write_tables(spark, {"companies": companies, "availability": windows, "bookings": bookings, "booking_items": [], "booking_requests": requests})

        taken = {(c, d): day_of(bookings, c, d) for c in (1, 2, 3) for d in (MONDAY, MONDAY + dt.timedelta(1))}
        expected = {}
        for r in requests:
            total = sum(i["duration"] or 0 for i in r["items"])
            if r["company_id"] == 9 or r["date"] == "2025-02-30" or r["start_time"] == "25:00" or total < 0:
                expected[r["seq"]] = (None, None, None, "invalid")
                continue
            date, start = dt.date.fromisoformat(r["date"]), minutes(r["start_time"].rjust(5, "0"))
            end, day = start + total, taken[r["company_id"], date]
            if not any(a <= start and end <= b for a, b in opening(windows, r["company_id"], date)):
                outcome = "closed"
            elif any(a < end and start < b for a, b in day):
                outcome = "taken"
            else:
                outcome = "booked"
                day.append((start, end))
            expected[r["seq"]] = (date, start, end, outcome)
        found = changes.book_online_requests(spark, folder)
        rows = {r.seq: (r.date, r.start_min, r.end_min, r.outcome) for r in found.collect()}
        assert rows == expected
        run = found.inputFiles()[0].rsplit("/", 2)[0]
        assert run.startswith("file:") and checkpoint_root(spark) in run
        made = {r.seq: r.id for r in read_run(spark, run, "bookings").collect()}
        assert made.keys() == {seq for seq, row in expected.items() if row[3] == "booked"}
        assert min(made.values()) > max((b["id"] for b in bookings), default=0)
        items = read_run(spark, run, "booking_items").groupBy("booking_id").count().collect()
        assert {r.booking_id: r["count"] for r in items} == {made[r["seq"]]: len(r["items"]) for r in requests if r["seq"] in made and r["items"]}
        assert read_run(spark, run, "refused").count() == len(requests) - len(made)
