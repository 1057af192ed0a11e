"""Worked examples of rules that decide single rows: number plans, intents, refused inserts."""

from __future__ import annotations

import datetime as dt

from slotwise.operators import changes, tenants

IDS = "id BIGINT"


def test_numbers_are_kept_or_bought(spark):
    stored = [(1, " +3212345 "), (2, "0800 123"), (3, None), (4, "  ")]
    companies = spark.createDataFrame(stored, "id BIGINT, ai_phone_number STRING")
    requests = spark.createDataFrame([(i, c) for i in (1, 2, 3, 4, 9) for c in ("BE", "NL", "US")], "company_id BIGINT, country STRING")
    plan, rejects = tenants.number_provisioning_plan(requests, companies)
    provider = {"BE": "zadarma", "NL": "zadarma", "US": "twilio"}
    kept = [(1, c, "keep", "+3212345", None, None, None) for c in provider]
    bought = [(i, c, "buy", None, p, "standard", None) for i in (2, 3, 4) for c, p in provider.items()]
    assert sorted(map(tuple, plan.collect())) == kept + bought
    assert sorted(map(tuple, rejects.collect())) == [(9, c, "unknown_company") for c in provider]


def test_refused_services_name_their_first_fault(spark):
    stored = spark.createDataFrame([(7,)], IDS)
    requests = [
        (1, 1, "Knippen", 12.5, 30), (2, 9, "", -1.0, 30), (3, 1, " \t", -1.0, 30), (4, 1, None, 1.0, 30),
        (5, 1, "Wassen", -0.01, 30), (6, 1, "Wassen", 1.0, -1), (7, 1, "Knippen", 12.5, 30), (8, None, "Wassen", 1.0, 5),
    ]
    asked = spark.createDataFrame(
        [(*r, None, None, 1) for r in requests],
        "seq BIGINT, company_id BIGINT, name STRING, price DOUBLE, duration BIGINT, category STRING, description STRING, is_active BIGINT",
    )
    rows, rejects = changes.append_services(stored, asked, spark.createDataFrame([(1,)], IDS))
    assert sorted((r.seq, r.id, r.name) for r in rows.collect()) == [(1, 8, "Knippen"), (7, 9, "Knippen")]
    assert sorted(map(tuple, rejects.collect())) == [
        (2, "unknown_company"), (3, "empty_name"), (4, "empty_name"), (5, "negative"), (6, "negative"), (8, "unknown_company"),
    ]


def test_refused_windows_name_their_first_fault(spark):
    requests = [(1, 1, "Maandag", "9:00", "17:00"), (2, 9, "Maandag", "x", "17:00"), (3, 1, "Maandag", "09:00", None), (4, 1, "Feestdag", "17:00", "09:00"), (5, 1, "Maandag", "09:00", "17:00:30")]
    asked = spark.createDataFrame(requests, "seq BIGINT, company_id BIGINT, day STRING, start_time STRING, end_time STRING")
    rows, rejects = changes.append_availability(spark.createDataFrame([], IDS), asked, spark.createDataFrame([(1,)], IDS))
    assert sorted(map(tuple, rows.collect())) == [(1, 1, 1, "Maandag", "09:00", "17:00"), (4, 2, 1, "Feestdag", "17:00", "09:00")]
    assert sorted(map(tuple, rejects.collect())) == [(2, "unknown_company"), (3, "bad_time"), (5, "bad_time")]
