"""Reminder schedule, messages and outbox; ingest, export round trip and constraint checks."""

from __future__ import annotations

import datetime as dt

from slotwise.plans import ingest, reminders
from slotwise.sources import ingest as ingest_ops
from slotwise.sources.tables import read_export
from tests.tables import company, write_tables


def _settings(company_id, **kw):
    row = {"id": company_id, "company_id": company_id, "active": 1, "rem1_days_before": 1, "rem1_time": "9:5",
           "rem1_sms": 1, "rem1_whatsapp": 0, "rem1_email": 0, "rem2_minutes_before": 600, "rem2_sms": 0,
           "rem2_whatsapp": 1, "rem2_email": 1, "rem1_message_sms": "{klantnaam}: {datum} {tijd} {onbekend}",
           "rem2_message_whatsapp": "", "rem2_message_email": "{tijd} bij {bedrijfsnaam}"}
    row.update(kw)
    return row


def _booking(id_, start="08:00", status="scheduled", customer="Jan {datum}"):
    return {"id": id_, "company_id": 1, "customer": customer, "date": "2024-03-10", "start_time": start,
            "end_time": "09:00", "total_price": 10.0, "status": status}


def test_schedule_and_messages(spark):
    folder = write_tables(spark, {
        "companies": [company(1, name="Salon")], "reminder_settings": [_settings(1)],
        "bookings": [_booking(1), _booking(2, status="completed"), _booking(3, start="7:00")],
    })
    sched = {(r.booking_id, r.reminder, r.channel): r.due_at for r in reminders.reminder_schedule(spark, folder).collect()}
    assert sched[(1, 1, "sms")] == dt.datetime(2024, 3, 9, 9, 5)
    assert sched[(1, 2, "whatsapp")] == dt.datetime(2024, 3, 9, 22, 0)
    assert (2, 1, "sms") not in sched
    msgs = {(r.booking_id, r.reminder, r.channel): r.message for r in reminders.render_reminder_messages(spark, folder).collect()}
    assert msgs[(1, 1, "sms")] == "Jan {datum}: 2024-03-10 08:00 {onbekend}"
    assert msgs[(1, 2, "email")] == "08:00 bij Salon"
    assert msgs[(1, 2, "whatsapp")].startswith("Hi Jan {datum}, uw afspraak begint om 08:00")


def test_outbox_spends_credit_in_order(spark):
    folder = write_tables(spark, {
        "companies": [company(1)], "reminder_settings": [_settings(1, rem2_whatsapp=0, rem2_email=0)],
        "bookings": [_booking(i) for i in range(1, 5)],
        "message_balances": [{"company_id": 1, "whatsapp_credits": 0, "sms_credits": 2, "email_limit": 1000, "email_used": 0}],
    })
    out = reminders.reminder_outbox(spark, folder, dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)).orderBy("position").collect()
    assert [(r.booking_id, r.sendable) for r in out] == [(1, True), (2, True), (3, False), (4, False)]


def test_ingest_quarantines_and_round_trips(spark):
    rows = [_booking(1, start="9:30"), _booking(2, start="25:00"), dict(_booking(3), date="2024-02-30"),
            dict(_booking(4, start="23:30"), end_time="23:10", created_at="2024-01-02T03:04:05.123456"),
            dict(_booking(5), created_at="not a time")]
    folder = write_tables(spark, {"bookings": rows})
    typed = {r.id: r for r in ingest.ingest_bookings(spark, folder).collect()}
    assert set(typed) == {1, 4, 5}
    assert typed[1].start_min == 570 and typed[4].crosses_midnight and typed[5].created_at is None
    assert typed[4].created_at == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    exported = ingest.export_bookings_text(spark, folder)
    assert {r.id: r.start_time for r in exported.collect()}[1] == "09:30"
    folder_written = exported.inputFiles()[0].rsplit("/month=", 1)[0]
    back = read_export(spark, folder_written, "bookings")
    again = {r.id: r for r in ingest_ops.ingest_bookings(back).rows.collect()}
    assert again == typed


def test_amounts_that_do_not_fit_are_reported(spark):
    """The row stays without its amount; a missing amount is nothing to report."""
    prices = [(1, 1e11), (2, float("nan")), (3, None), (4, 12.345), (5, -1e10), (6, 9999999999.0)]
    bookings = spark.createDataFrame(
        [(i, 1, "2024-01-01", "9:00\n" if i == 5 else "9:00", "10:00", p) for i, p in prices],
        "id BIGINT, company_id BIGINT, date STRING, start_time STRING, end_time STRING, total_price DOUBLE",
    ).selectExpr("*", "'x' AS customer", "'scheduled' AS status", "'' AS created_at")
    typed = ingest_ops.ingest_bookings(bookings)
    assert {r.id: r.reason for r in typed.rejects.collect()} == {1: "bad_total_price", 2: "bad_total_price", 5: "bad_start_time"}
    assert {r.id: r.total_price and str(r.total_price) for r in typed.rows.collect()} == {1: None, 2: None, 3: None, 4: "12.35", 6: "9999999999.00"}

    items = spark.createDataFrame(prices, "id BIGINT, price DOUBLE").selectExpr("*", "1L AS booking_id", "1L AS service_id", "'x' AS name", "5 AS duration")
    typed = ingest_ops.ingest_booking_items(items)
    assert {r.id: r.reason for r in typed.rejects.collect()} == {1: "bad_price", 2: "bad_price", 5: "bad_price"}
    assert typed.rows.count() == 6

    services = items.selectExpr("id", "price", "1L AS company_id", "name", "duration", "'' AS category", "'' AS description", "1L AS is_active")
    typed = ingest_ops.ingest_services(services)
    assert {r.id for r in typed.rejects.collect()} == {1, 2, 5}
    assert typed.rows.count() == 6


def test_constraint_violations(spark):
    folder = write_tables(spark, {
        "companies": [company(1, email="a@x", slug="s"), company(2, email="a@x", slug="s"), company(3, email=None)],
        "services": [{"id": 1, "company_id": 9, "name": None, "price": 1.0, "duration": 1, "is_active": 1}],
        "availability": [], "bookings": [], "booking_items": [{"id": 1, "booking_id": 5}],
        "reminder_settings": [], "message_balances": [],
    })
    got = {(r.table_name, r.constraint_kind, r.column_name, r.row_key) for r in ingest.check_constraints(spark, folder).collect()}
    assert got == {("companies", "unique", "email", 1), ("companies", "unique", "email", 2),
                   ("companies", "unique", "slug", 1), ("companies", "unique", "slug", 2),
                   ("services", "not_null", "name", 1), ("services", "foreign_key", "company_id", 1),
                   ("booking_items", "foreign_key", "booking_id", 1)}


def test_old_exports_get_declared_defaults(spark):
    from slotwise.sources import exports

    old = spark.createDataFrame([(1, 2, 5, 7)], "company_id BIGINT, whatsapp_credits BIGINT, extra BIGINT, sms_credits BIGINT")
    (row,) = exports.evolve_schema(old, "message_balances").collect()
    assert (row.company_id, row.whatsapp_credits, row.sms_credits, row.email_limit, row.email_used) == (1, 2, 7, 1000, 0)
    bookings = spark.createDataFrame([(1, 1, "2024-01-01")], "id BIGINT, company_id BIGINT, date STRING")
    assert exports.evolve_schema(bookings, "bookings").first().status == "scheduled"


def test_csv_and_json_exports_read_with_fixed_schema(spark):
    import tempfile

    from slotwise.sources.tables import write_export

    rows = spark.createDataFrame(
        [(1, 2, "Maandag", "9:00", "12:00"), (2, 2, "Dinsdag", "x", "12:00")],
        "id BIGINT, company_id BIGINT, day STRING, start_time STRING, end_time STRING",
    )
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for fmt in ("csv", "json"):
        write_export(rows, f"{base}/availability.{fmt}", fmt)
        back = read_export(spark, f"{base}/availability.{fmt}", "availability", fmt)
        assert back.schema == rows.schema
        typed = ingest_ops.ingest_availability(back)
        assert [(r.id, r.start_min) for r in typed.rows.collect()] == [(1, 540)]
        assert [(r.id, r.reason) for r in typed.rejects.collect()] == [(2, "bad_start_time")]
