"""Staff rotas, booking forecasts and customer codes, each against a plain version."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from slotwise.operators.forecast import forecast_bookings
from slotwise.operators.rota import plan_rota
from slotwise.plans import reports
from slotwise.plans.context import Tables
from tests.conftest import data_dir


def _plain_rota(bookings):
    """One pass over each company's appointments, trying workers from the first."""
    def moment(b, minutes):
        return dt.datetime.combine(b.date, dt.time()) + dt.timedelta(minutes=minutes)

    companies = defaultdict(list)
    for b in bookings:
        if b.status == "scheduled":
            end = b.end_min + (1440 if b.end_min < b.start_min else 0)
            companies[b.company_id].append((moment(b, b.start_min), moment(b, end), b.id))
    given, highest = {}, Counter()
    for company, appointments in companies.items():
        over = []
        for start, end, number in sorted(appointments):
            worker = next((i for i, last in enumerate(over) if last <= start), len(over))
            over[worker : worker + 1] = [end]
            given[number] = (company, start, end, worker + 1)
            highest[company, start.date()] = max(highest[company, start.date()], worker + 1)
    return {n: (*row, highest[row[0], row[1].date()]) for n, row in given.items()}


def _rota_rows(df):
    return {r.booking_id: (r.company_id, r.starts_at, r.ends_at, r.worker, r.workers_needed) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_rota_equals_plain_pass(spark, folder):
    bookings = Tables(spark, data_dir(folder)).bookings()
    assert _rota_rows(reports.plan_staff_rota(spark, data_dir(folder))) == _plain_rota(bookings.collect())


def test_rota_across_midnight_and_without_length(spark):
    """Rows are made up: nights that overlap into the next day, and appointments of no length."""
    day = lambda n: dt.date(2024, 5, n)
    rows = [
        (1, 7, day(1), 1380, 60), (2, 7, day(2), 30, 90), (3, 7, day(2), 60, 60), (4, 7, day(2), 60, 120), (5, 7, day(2), 600, 600),
        (6, 7, day(2), 600, 660), (7, 7, day(3), 0, 1430), (8, 8, day(2), 30, 90), (9, 7, day(4), 0, 10), (10, 7, day(2), 1400, 5),
    ]
    schema = "id long, company_id long, date date, start_min int, end_min int, status string"
    bookings = spark.createDataFrame([(*r, "scheduled") for r in rows] + [(11, 7, day(2), 30, 90, "cancelled")], schema)
    found = _rota_rows(plan_rota(bookings))
    assert found == _plain_rota(bookings.collect())
    assert found[2][3] == 2 and found[7][3] == 2 and found[8][3] == 1
    assert plan_rota(bookings.limit(0)).count() == 0


def test_forecast_beats_a_flat_one_and_uses_known_bookings_only(spark):
    cutoff = dt.date(2025, 5, 1)
    bookings = Tables(spark, data_dir("sf0.1")).bookings_typed()
    rows = bookings.where("date IS NOT NULL").select("company_id", "date", "created_at").collect()
    made = [r for r in rows if r.created_at and r.created_at < dt.datetime.combine(cutoff, dt.time())]
    true, booked = (Counter((r.company_id, r.date) for r in part) for part in (rows, made))
    recent = Counter(r.company_id for r in made if cutoff - dt.timedelta(days=56) <= r.date < cutoff)
    found = forecast_bookings(bookings, cutoff).collect()
    companies = {r.company_id for r in made if r.date < cutoff}
    assert Counter((r.company_id, r.date) for r in found) == Counter((c, cutoff + dt.timedelta(days=n)) for c in companies for n in range(28))
    assert all(r.booked == booked[r.company_id, r.date] <= r.expected < 1e9 for r in found)
    error = sum((r.expected - true[r.company_id, r.date]) ** 2 for r in found)
    flat = sum((recent[r.company_id] / 56 - true[r.company_id, r.date]) ** 2 for r in found)
    assert error <= 0.7 * flat

    known = bookings.where("created_at < '2025-05-01'").withColumn("status", bookings["status"].substr(1, 1))
    assert sorted(forecast_bookings(known, cutoff).collect()) == sorted(found)


def test_customers_have_one_code_per_secret(spark):
    folder = data_dir("sf0.01")
    bookings = Tables(spark, folder).raw("bookings").collect()
    customers = {b.id: (b.company_id, b.customer.strip(" ")) if (b.customer or "").strip(" ") else None for b in bookings}
    times = Counter(customers.values())
    first, again, other = (reports.pseudonymize_customers(spark, folder, secret).collect() for secret in ("made-up", "made-up", "another"))
    codes = {r.booking_id: r.customer_code for r in first}
    assert codes == {r.booking_id: r.customer_code for r in again}
    assert not set(codes.values()) & {r.customer_code for r in other} - {None}
    assert len(first) == len(bookings) and len(set(zip(codes.values(), map(customers.get, codes)))) == len(times) == len(set(codes.values()))
    for r in first:
        customer = customers[r.booking_id]
        assert (r.customer_code, r.customer_bookings) == (None, None) if customer is None else r.customer_bookings == times[customer]
