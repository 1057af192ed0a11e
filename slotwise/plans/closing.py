"""The end-of-day run: everything logged since the last one, applied to the store in one go."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import appointments, billing, changes, keys
from slotwise.operators.tenants import DEFAULT_BALANCE
from slotwise.plans.changes import mark_paid, stored_companies
from slotwise.plans.context import Run, Tables
from slotwise.sources import exports


def _refused(log: str, rows: DataFrame, key: str, reason) -> DataFrame:
    return rows.select(F.lit(log).alias("log"), F.col(key).cast("string").alias("key"), reason.alias("reason"))


def _close_bookings(t: Tables, run: Run) -> tuple[DataFrame, list[DataFrame]]:
    """Apply status changes, then book requests into free time; the new bookings table, and what was refused."""
    stored, requests = t.raw("bookings"), t.raw("booking_requests")
    statuses = changes.apply_status_changes(stored, t.raw("status_changes"))
    outcomes = run.save(appointments.book_online(requests, t.company_ids(), t.availability(), t.bookings()), "booking_outcomes")
    accepted = requests.join(outcomes.where("outcome = 'booked'").select("seq"), "seq", "left_semi")
    created = changes.create_bookings(accepted, t.company_ids(), keys.max_id(stored), keys.max_id(t.raw("booking_items")))
    changed = stored.drop("status").join(statuses.rows.select("id", "status"), "id")
    bookings = run.save(changed.unionByName(exports.evolve_schema(exports.bookings_text(created.bookings), "bookings")), "bookings")
    run.save(t.raw("booking_items").unionByName(exports.evolve_schema(created.items, "booking_items")), "booking_items")
    return bookings, [
        _refused("status_changes", statuses.rejects, "seq", F.col("reason")),
        _refused("booking_requests", outcomes.where("outcome <> 'booked'"), "seq", F.col("outcome")),
    ]


def _close_credit(t: Tables, run: Run) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Apply the credit log; call minutes and message balances after it, and the events refused."""
    raw, ids = t.raw("credit_events"), t.company_ids()
    events = billing.dedupe_events(raw)
    grants, bad_purchases = billing.expand_bundle_purchases(events, ids)
    minutes = billing.apply_minute_topups(t.raw("companies"), events, grants).select("company_id", F.col("minutes_after").alias("minutes_balance"))
    folded = run.save(billing.fold_ledger(billing.metering_ledger(t.message_balances(), raw, ids)), "message_ledger")
    _, unknown = billing.split_known(events, ids)
    return minutes, billing.closing_balances(folded, t.message_balances()), [
        _refused("credit_events", unknown.unionByName(bad_purchases).distinct(), "event_id", F.col("reason")),
        _refused("credit_events", billing.verdicts_of(folded).where("NOT accepted"), "event_id", F.lit("usage_refused")),
    ]


def close_business_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all logs of the day to the store, and report where each company then stands.

    Payments come first, then category requests, status changes, online bookings, call minutes, message usage
    and at last sign-ups, so nothing logged for an id that no company had before reaches a new company that
    gets it. The new store tables and every refused request (log, key, reason) are written to one folder,
    which counts only once it is complete. The store itself is only read: a run repeated after a crash starts
    from the same rows and gives the same ids.
    """
    t, run = Tables(spark, tables_dir), Run(spark, "close_business_day")
    ids = t.company_ids()
    payments = changes.reconcile_payments(t.raw("payment_sessions"), ids)
    asked, new_categories = changes.apply_category_requests(t.raw("categories"), t.raw("category_requests"), ids)
    categories = run.save(t.raw("categories").unionByName(new_categories), "categories")
    bookings, refused_bookings = _close_bookings(t, run)
    minutes, balances, refused_events = _close_credit(t, run)

    companies = t.raw("companies").drop("password")
    signups = changes.register_companies(t.raw("signups"), companies)
    added = run.save(signups.rows, "added_companies")
    charged = minutes.select(F.col("company_id").alias("id"), F.col("minutes_balance").alias("ai_local_minutes_balance"))
    known = mark_paid(companies, payments).drop("ai_local_minutes_balance").join(charged, "id")
    known = run.save(known.select(*companies.columns), "known_companies")
    run.save(known.unionByName(stored_companies(added)), "companies")

    new_ids = added.select("company_id")
    kept = balances.join(new_ids, "company_id", "left_anti").unionByName(changes.default_balances(new_ids))
    balances = run.save(billing.ensure_balances(ids, kept).drop("added"), "message_balances")
    refused = [
        _refused("payment_sessions", payments.where("NOT marks_company"), "session_id", F.when(F.col("verdict"), "unknown_company").otherwise("not_paid")),
        _refused("category_requests", asked.where("outcome IN ('unknown_company', 'no_name')"), "seq", F.col("outcome")),
        _refused("signups", signups.rejects, "seq", F.col("reason")),
    ]
    run.save(reduce(DataFrame.unionByName, refused + refused_bookings + refused_events), "refused")
    run.finish()

    per_company = categories.groupBy("company_id").agg(F.count("*").alias("categories"))
    booked = bookings.groupBy("company_id").agg(F.count("*").alias("bookings"), F.count_if(F.col("status") == "scheduled").alias("scheduled"))
    counts = ["categories", "bookings", "scheduled"]
    none = F.lit(0).cast("long")
    standing = known.select(F.col("id").alias("company_id"), F.lit(False).alias("is_new"), F.coalesce(F.col("paid") == 1, F.lit(False)).alias("paid"), F.col("ai_local_minutes_balance").alias("minutes_balance"))
    standing = standing.join(per_company, "company_id", "left").join(booked, "company_id", "left")
    fresh = added.select("company_id", F.lit(True).alias("is_new"), F.lit(False).alias("paid"), none.alias("minutes_balance"), *(none.alias(c) for c in counts))
    return standing.unionByName(fresh).join(balances, "company_id").select(
        "company_id", "is_new", "paid", "minutes_balance", *DEFAULT_BALANCE, *(F.coalesce(c, none).alias(c) for c in counts)
    )
