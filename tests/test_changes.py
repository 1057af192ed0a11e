"""Change merges: ids, slugs, status changes, patches, profiles, payments, bookings.

Names, emails, checkout sessions and requests below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slotwise.operators import changes, keys
from slotwise.plans import changes as change_jobs
from tests.tables import company, write_tables


def _signups(spark, names, emails=None):
    emails = emails or [f"m{i}@example.com" for i in range(len(names))]
    rows = [(i + 1, n, e, None) for i, (n, e) in enumerate(zip(names, emails))]
    return spark.createDataFrame(rows, "seq BIGINT, name STRING, email STRING, created_at TIMESTAMP")


def _slugs(spark, names):
    rows = change_jobs.register_companies(_signups(spark, names)).orderBy("seq").collect()
    return [r.slug for r in rows]


def test_slugs_take_first_free_suffix(spark):
    assert _slugs(spark, ["A", "A", "A 2"]) == ["a", "a-2", "a-2-2"]
    assert _slugs(spark, ["A 2", "A", "A"]) == ["a-2", "a", "a-3"]
    assert _slugs(spark, ["Café Zoë", "!!!", "???"]) == ["caf-zo", "bedrijf", "bedrijf-2"]
    assert _slugs(spark, ["Studio", "Studio", "Studio", "Other"]) == ["studio", "studio-2", "studio-3", "other"]


def test_signups_reject_empty_and_repeated_emails(spark):
    signups = _signups(spark, ["A", " ", "B", "C", "D"], ["x@e", "y@e", " x@e ", "X@e", None])
    rows = changes.register_companies(signups)
    assert sorted((r.seq, r.company_id) for r in rows.rows.collect()) == [(1, 1), (4, 2)]
    assert sorted((r.seq, r.reason) for r in rows.rejects.collect()) == [(2, "empty"), (3, "duplicate_email"), (5, "empty")]


def test_backfill_respects_taken_slugs(spark):
    folder = write_tables(spark, {"companies": [company(1, name="A", slug="a"), company(2, name="A", slug=None),
                                                company(3, name="A", slug=""), company(4, name="B", slug="a-2")]})
    got = {r.id: (r.slug, r.backfilled) for r in change_jobs.backfill_slugs(spark, folder).collect()}
    assert got == {1: ("a", False), 2: ("a-3", True), 3: ("a-4", True), 4: ("a-2", False)}


def test_assign_ids_is_consecutive_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("seq"))
    numbered = keys.assign_ids(df.repartition(13), ["seq"], high_water=100, partitions=9)
    rows = sorted((r.seq, r.id) for r in numbered.collect())
    assert [i for _, i in rows] == list(range(101, 5101))


def test_status_changes_validate_then_latest_wins(spark):
    bookings = [{"id": 1, "company_id": 1, "date": "2024-01-01", "start_time": "09:00", "end_time": "09:30",
                 "total_price": 1.0, "status": "scheduled"}]
    ts = dt.datetime(2024, 1, 1)
    changes_rows = [{"seq": 1, "ts": ts, "company_id": 1, "booking_id": 1, "status": " Completed "},
                    {"seq": 2, "ts": ts, "company_id": 1, "booking_id": 1, "status": "done"},
                    {"seq": 3, "ts": ts, "company_id": 2, "booking_id": 1, "status": "cancelled"},
                    {"seq": 4, "ts": ts, "company_id": 1, "booking_id": 9, "status": "cancelled"}]
    folder = write_tables(spark, {"bookings": bookings, "status_changes": changes_rows})
    (row,) = change_jobs.apply_status_changes(spark, folder).collect()
    assert (row.status, row.changed, row.last_seq) == ("completed", True, 1)


def test_patches_null_means_unchanged(spark):
    services = spark.createDataFrame(
        [(1, 1, "Knip", 10.0, 30, "Haar", None, True)],
        "id BIGINT, company_id BIGINT, name STRING, price DOUBLE, duration INT, category STRING, description STRING, is_active BOOLEAN",
    ).withColumn("price", F.col("price").cast("decimal(12,2)"))
    patches = spark.createDataFrame(
        [(2, 1, None, None, None, None, None, False), (3, 1, None, None, None, None, None, None), (5, 7, "X", None, None, None, None, None)],
        "seq BIGINT, id BIGINT, name STRING, price DECIMAL(12,2), duration INT, category STRING, description STRING, is_active BOOLEAN",
    )
    (row,) = changes.patch_services(services, patches).collect()
    assert (row.name, row.category, row.is_active) == ("Knip", "Haar", False)


def test_email_changes_first_claimant_wins(spark):
    companies = spark.createDataFrame(
        [(1, "A", "a@x", "a"), (2, "B", "B@x", "b"), (3, "C", "c@x", "c"), (4, "D", "C@X", "d")],
        "id BIGINT, name STRING, email STRING, slug STRING",
    )
    requests = companies.select(F.col("id").alias("seq"), "id", "name", F.lower("email").alias("email"))
    rows = {r.id: (r.email, r.changed, r.rejected) for r in changes.update_profiles(companies, requests).rows.collect()}
    assert rows == {1: ("a@x", False, False), 2: ("b@x", True, False), 3: ("c@x", False, False), 4: ("C@X", False, True)}


def test_payment_verdicts(spark):
    sessions = spark.createDataFrame(
        [("s1", "paid", '{"company_id":"7"}'), ("s2", "paid", "{}"), ("s3", "paid", '{"company_id":"x"}'),
         ("s4", "unpaid", '{"company_id":"8"}'), ("s5", "Paid", '{"company_id":7}'), ("s6", "paid", '{"company_id": 8}'),
         ("s1", "paid", '{"company_id":"7"}')],
        "session_id STRING, payment_status STRING, metadata STRING",
    )
    ids = spark.createDataFrame([(7,), (8,)], "id BIGINT")
    got = {r.session_id: (r.verdict, r.marks_company, r.ref_id) for r in changes.reconcile_payments(sessions, ids).collect()}
    assert got == {"s1": (True, True, 7), "s2": (True, False, None), "s3": (False, False, None),
                   "s4": (False, False, 8), "s5": (False, False, 7), "s6": (True, True, 8)}


def test_booking_requests_totals_and_ids(spark):
    item = "STRUCT<service_id: BIGINT, name: STRING, price: DOUBLE, duration: INT>"
    requests = spark.createDataFrame(
        [(1, 1, "A", "2024-05-01", "9:00", [], dt.datetime(2024, 4, 1)),
         (2, 1, "B", "2024-05-01", "9:00", [(1, "x", 20.0, 45), (2, "y", None, 15)], dt.datetime(2024, 4, 1)),
         (3, 1, "C", "2024-05-01", "23:30", [(1, "x", 20.0, 45), (2, "y", None, 15)], dt.datetime(2024, 4, 1)),
         (4, 1, "D", "2025-02-30", "9:00", [], dt.datetime(2024, 4, 1)),
         (5, 2, "E", "2024-05-01", "9:00", [], dt.datetime(2024, 4, 1))],
        f"seq BIGINT, company_id BIGINT, customer STRING, date STRING, start_time STRING, items ARRAY<{item}>, created_at TIMESTAMP",
    )
    ids = spark.createDataFrame([(1,)], "id BIGINT")
    made = changes.create_bookings(requests, ids, 100, 500)
    rows = {r.seq: r for r in made.bookings.collect()}
    assert {s: (r.id, r.start_min, r.end_min, float(r.total_price), r.crosses_midnight) for s, r in rows.items()} == {
        1: (101, 540, 540, 0.0, False), 2: (102, 540, 600, 20.0, False), 3: (103, 1410, 30, 20.0, True)}
    items = sorted((r.id, r.booking_id, r.price) for r in made.items.collect())
    assert [(i, b) for i, b, _ in items] == [(501, 102), (502, 102), (503, 103), (504, 103)]
    assert items[1][2] is None
    assert sorted((r.seq, r.reason) for r in made.rejects.collect()) == [(4, "bad_date"), (5, "unknown_company")]


def test_category_upsert_never_updates(spark):
    requests = spark.createDataFrame([(1, 1, "Haar", "a"), (2, 1, "Haar", "b"), (3, 1, "haar", None)],
                                     "seq BIGINT, company_id BIGINT, name STRING, description STRING")
    empty = spark.createDataFrame([], "id BIGINT, company_id BIGINT, name STRING, description STRING")
    rows, snapshot = changes.merge_categories(empty, requests)
    assert sorted((r.seq, r.category_id, r.created) for r in rows.collect()) == [(1, 1, True), (2, 1, False), (3, 2, True)]
    assert sorted((r.id, r.description) for r in snapshot.collect()) == [(1, "a"), (2, None)]


def test_cascade_removes_dormant_companies(spark):
    folder = write_tables(spark, {
        "companies": [company(1, paid=0), company(2, paid=1), company(3, paid=None)],
        "services": [{"id": 1, "company_id": 1, "name": "s", "price": 1.0, "duration": 1, "is_active": 1}],
        "availability": [], "reminder_settings": [], "message_balances": [{"company_id": 3, "whatsapp_credits": 0,
                                                                          "sms_credits": 0, "email_limit": 1000, "email_used": 0}],
        "bookings": [{"id": 1, "company_id": 3, "date": "2024-01-01", "start_time": "9:00", "end_time": "9:30",
                      "total_price": 1.0, "status": "scheduled"}],
        "booking_items": [{"id": 1, "booking_id": 1}],
    })
    got = {r.table_name: (r.rows_before, r.rows_removed) for r in change_jobs.cascade_delete_companies(spark, folder).collect()}
    assert got["companies"] == (3, 1) and got["services"] == (1, 1) and got["message_balances"] == (1, 0)
    assert got["bookings"] == (1, 0) and got["booking_items"] == (1, 0)


def test_company_settings_last_write_per_group(spark):
    companies = spark.createDataFrame(
        [(1, "+32 1", "standard", 10, None, "logo.png", 0), (2, "+32 2", "premium", 30, 5, None, 1)],
        "id BIGINT, ai_phone_number STRING, ai_line_type STRING, ai_premium_rate_cents INT, ai_guard_max_minutes INT, "
        "logo_path STRING, paid BIGINT",
    )
    schema = ("seq BIGINT, company_id BIGINT, setting STRING, ai_phone_number STRING, ai_line_type STRING, "
              "ai_premium_rate_cents INT, ai_guard_max_minutes INT, ai_guard_idle_seconds INT, "
              "ai_guard_hangup_after_booking BIGINT, ai_tariff_announce BIGINT, logo_path STRING, ai_instructions STRING, "
              "ai_assistant_enabled BIGINT, paid BIGINT")
    rows = [
        (1, 1, "number", None, None, None, None, None, None, None, None, None, None, None),
        (2, 1, "line", None, "Premium", 25, None, None, None, None, None, None, None, None),
        (3, 2, "paid", None, None, None, None, None, None, None, None, None, None, 0),
        (4, 2, "line", None, "premium", 40, None, None, None, None, None, None, None, None),
        (5, 2, "line", None, "premium", None, None, None, None, None, None, None, None, None),
    ]
    changes_df = spark.createDataFrame(rows, schema)
    full = companies.withColumn("ai_instructions", F.lit(None).cast("string")).withColumn(
        "ai_assistant_enabled", F.lit(0).cast("long")).withColumn("ai_guard_idle_seconds", F.lit(None).cast("int")).withColumn(
        "ai_guard_hangup_after_booking", F.lit(None).cast("long")).withColumn("ai_tariff_announce", F.lit(None).cast("long"))
    got = {r.id: r for r in changes.update_company_settings(full, changes_df).collect()}
    assert got[1].ai_phone_number is None and got[1].ai_line_type == "standard" and got[1].ai_premium_rate_cents == 25
    assert got[1].logo_path == "logo.png"
    assert got[2].paid == 0 and got[2].ai_premium_rate_cents is None and got[2].ai_guard_max_minutes == 5


def test_delete_services_keeps_items(spark):
    services = spark.createDataFrame([(1,), (2,), (3,)], "id BIGINT")
    assert sorted(r.id for r in changes.delete_services(services, spark.createDataFrame([(2,), (2,)], "id BIGINT")).collect()) == [1, 3]


def test_distributed_rank_equals_row_number_on_skewed_groups(spark):
    from pyspark.sql import Window

    # One group holds most rows; ties in the first sort key are broken by the id.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 50).alias("company_id"),
        (F.col("id") % 37).alias("score"),
        F.col("id"),
    )
    order = [F.col("score").desc(), F.col("id").asc()]
    got = keys.rank_within(df, ["company_id"], order, partitions=11)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("company_id").orderBy(*order)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_single_stem_slugs_fill_gaps_between_taken_ones(spark):
    folder = write_tables(spark, {"companies": [
        company(1, name="Studio", slug="studio"), company(2, name="Studio", slug="studio-3"),
        company(3, name="Studio", slug="studio-02"), company(4, name="Studio", slug=None),
        company(5, name="Studio", slug=None), company(6, name="Studio", slug=""), company(7, name="Studio", slug=None),
        company(8, name="X", slug="studio-5"),
    ]})
    got = {r.id: r.slug for r in change_jobs.backfill_slugs(spark, folder).collect()}
    assert [got[i] for i in (4, 5, 6, 7)] == ["studio-2", "studio-4", "studio-6", "studio-7"]


def test_slugs_match_sequential_rule_on_random_names(spark):
    import random

    rng = random.Random(3)
    names = [rng.choice(["A", "A 2", "B", "B", "Café", "!!", "A-2 2", "C 3"]) for _ in range(60)]
    taken = set()
    want = []
    for n in names:
        import re as _re
        base = _re.sub(r"-+", "-", _re.sub(r"[^a-z0-9]+", "-", n.strip().lower())).strip("-") or "bedrijf"
        k = 1
        while (base if k == 1 else f"{base}-{k}") in taken:
            k += 1
        slug = base if k == 1 else f"{base}-{k}"
        taken.add(slug)
        want.append(slug)
    assert _slugs(spark, names) == want


def test_dormant_companies_meet_one_row_per_company_with_bookings(spark):
    # A company may have very many bookings, which must not all be gathered for the comparison.
    companies = spark.createDataFrame([(1, 0), (2, None), (3, 1), (4, 0)], "id BIGINT, paid BIGINT")
    bookings = spark.range(1000).select(F.lit(1).cast("long").alias("company_id"), F.col("id"))
    dormant = changes.dormant_companies(companies, bookings)
    assert sorted(r.id for r in dormant.collect()) == [2, 4]
    plan = dormant._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftAnti") < plan.index("Aggregate")
