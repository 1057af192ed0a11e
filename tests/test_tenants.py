"""Per-company lookups and settings.

All emails and phone numbers below are made up for the tests.
"""

from __future__ import annotations

from slotwise.operators import tenants as tenant_ops
from slotwise.plans import tenants
from tests.tables import company, write_tables


def test_email_directory_folds_ascii_case_and_lowest_id_wins(spark):
    folder = write_tables(spark, {"companies": [company(1, email="A@example.com"), company(2, email="a@example.com"),
                                                company(3, email="É@example.com")]})
    rows = {r.email_key: (r.company_id, r.claimants) for r in tenants.email_directory(spark, folder).collect()}
    assert rows == {"a@example.com": (1, 2), "É@example.com": (3, 1)}


def test_phone_directory_ignores_only_spaces(spark):
    folder = write_tables(spark, {"companies": [company(1, ai_phone_number="+32 2 1"), company(2, ai_phone_number=""),
                                                company(3, ai_phone_number="+32-2-1")]})
    rows = {r.number_key: r.company_id for r in tenants.phone_directory(spark, folder).collect()}
    assert rows == {"+3221": 1, "+32-2-1": 3}


def test_stored_zeros_versus_screen_defaults(spark):
    folder = write_tables(spark, {"companies": [company(1, ai_guard_max_minutes=0, ai_guard_hangup_after_booking=0,
                                                        ai_phone_number=" 0800 123 ", ai_line_type="")]})
    (stored,) = tenants.assistant_settings(spark, folder).collect()
    (applied,) = tenants.effective_assistant_settings(spark, folder).collect()
    assert (stored.max_minutes, stored.hangup_after_booking, stored.line_type) == (0, False, "standard")
    assert (applied.max_minutes, applied.hangup_after_booking, applied.phone_number) == (8, True, "")


def test_reminder_settings_two_tiers(spark):
    row = {"id": 5, "company_id": 2, "active": 1, "rem1_days_before": 2, "rem1_time": "10:00", "rem1_sms": 0,
           "rem1_whatsapp": 0, "rem1_email": 0, "rem2_minutes_before": 30, "rem2_sms": 0, "rem2_whatsapp": 0,
           "rem2_email": 0}
    folder = write_tables(spark, {"companies": [company(1), company(2)], "reminder_settings": [row]})
    rows = {r.company_id: r for r in tenants.resolve_reminder_settings(spark, folder).collect()}
    assert rows[1].has_row is False and rows[1].rem1_email is True
    assert rows[1].rem1_message_sms.startswith("Beste {klantnaam}")
    assert rows[2].rem1_email is False and rows[2].rem1_message_sms == "" and rows[2].rem1_days_before == 2


def test_refs_prefer_slug_over_id(spark):
    companies = spark.createDataFrame([(1, "7"), (7, "zeven")], "id BIGINT, slug STRING")
    refs = spark.createDataFrame([("7",), ("zeven",), ("1",), ("+1",), ("x",)], "ref STRING")
    got = {r.ref: (r.company_id, r.matched_by) for r in tenant_ops.resolve_company_refs(refs, companies).collect()}
    assert got == {"7": (1, "slug"), "zeven": (7, "slug"), "1": (1, "id"), "+1": (None, None), "x": (None, None)}


def test_bundle_offers_follow_effective_number(spark):
    folder = write_tables(spark, {"companies": [company(1, ai_phone_number=" +32 9 1"), company(2, ai_phone_number="+1 5"),
                                                company(3, ai_phone_number="+31 85 1")]})
    offers = tenants.minute_bundle_offers(spark, folder).collect()
    assert sorted((r.company_id, r.country, r.minutes) for r in offers) == [
        (1, "BE", 100), (1, "BE", 250), (1, "BE", 500), (3, "NL", 100), (3, "NL", 250), (3, "NL", 500)]
    assert {round(r.price_per_minute, 2) for r in offers if r.minutes == 250} == {0.08}


def test_request_lookups(spark):
    companies = spark.createDataFrame(
        [(1, "A@example.com", "+32 2 1"), (2, "a@example.com", "+3221")], "id BIGINT, email STRING, ai_phone_number STRING"
    )
    requests = spark.createDataFrame([(1, " a@EXAMPLE.com "), (2, "b@example.com")], "request_id BIGINT, value STRING")
    by_mail = {r.request_id: r.company_id for r in tenant_ops.lookup_by_email(requests, companies).collect()}
    assert by_mail == {1: 1, 2: None}
    calls = spark.createDataFrame([(1, "+32 2 1"), (2, "+32-2-1"), (3, ""), (4, None)], "request_id BIGINT, value STRING")
    by_phone = {r.request_id: r.company_id for r in tenant_ops.lookup_by_phone(calls, companies).collect()}
    assert by_phone == {1: 1, 2: None, 3: None, 4: None}
