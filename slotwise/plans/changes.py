"""Ready-to-run change jobs: apply a batch of changes and write the next snapshots.

Jobs whose changes come from a logged table (booking requests, status changes, checkout
sessions) read them from the folder of exports. Jobs whose changes arrive from elsewhere take
the change table as a DataFrame. Every snapshot and reject table goes to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions import clock
from slotwise.operators import appointments, billing, changes, keys
from slotwise.plans.context import Run, Tables, save
from slotwise.sources import exports


def register_companies(signups: DataFrame) -> DataFrame:
    """Register sign-ups (seq, name, email, created_at) as new companies in an empty registry.

    Writes the new companies, their default message balances and the rejected sign-ups.
    """
    merged = changes.register_companies(signups)
    rows = save(merged.rows, "register_companies", "companies")
    save(changes.default_balances(rows.select("company_id")), "register_companies", "message_balances")
    save(merged.rejects, "register_companies", "rejects")
    return rows.drop("created_at")


def stored_companies(added: DataFrame) -> DataFrame:
    """Newly registered companies in the form of the stored table."""
    created = clock.format_instant(F.col("created_at").cast("timestamp")).alias("created_at")
    new = added.select(F.col("company_id").alias("id"), "name", "email", F.col("paid").cast("long").alias("paid"), created, "slug")
    return exports.evolve_schema(new, "companies")


def onboard_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the logged sign-ups to the live registry; stored companies stay as they are.

    Writes the companies and message balances with the new ones added, and the rejected sign-ups, together.
    """
    t, run = Tables(spark, tables_dir), Run(spark, "onboard_signups")
    companies = t.raw("companies").drop("password")
    merged = changes.register_companies(t.raw("signups"), companies)
    added = run.save(merged.rows, "added")
    rejects = run.save(merged.rejects, "rejects")
    run.save(companies.unionByName(stored_companies(added)), "companies")
    run.save(t.message_balances().unionByName(changes.default_balances(added.select("company_id"))), "message_balances")
    run.finish()
    none = lambda kind: F.lit(None).cast(kind)
    return added.select("seq", none("string").alias("reason"), "company_id", "name", "email", "slug").unionByName(
        rejects.select("seq", "reason", none("long").alias("company_id"), "name", "email", none("string").alias("slug"))
    )


def apply_category_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add requested categories to the stored ones; written with the refused requests."""
    t, run = Tables(spark, tables_dir), Run(spark, "apply_category_requests")
    rows, created = changes.apply_category_requests(t.raw("categories"), t.raw("category_requests"), t.company_ids())
    rows = run.save(rows, "requests")
    run.save(t.raw("categories").unionByName(created), "categories")
    run.save(rows.where("outcome IN ('unknown_company', 'no_name')"), "refused")
    run.finish()
    return rows


def backfill_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing slugs; writes the companies snapshot with the filled slugs."""
    companies = Tables(spark, tables_dir).raw("companies")
    result = save(changes.backfill_slugs(companies), "backfill_slugs", "slugs")
    snapshot = companies.drop("password", "slug").join(result.select("id", "slug"), "id", "left")
    save(snapshot, "backfill_slugs", "companies")
    return result


def merge_categories(categories: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply category requests (seq, company_id, name, description); writes the snapshot."""
    rows, snapshot = changes.merge_categories(categories, requests)
    save(snapshot, "merge_categories", "categories")
    return rows


def append_services(spark: SparkSession, tables_dir: str, requests: DataFrame, services: DataFrame | None = None) -> DataFrame:
    """Append service requests to ``services`` (default: the stored table); writes the snapshot."""
    t = Tables(spark, tables_dir)
    current = services if services is not None else t.services()
    merged = changes.append_services(current, requests, t.company_ids())
    rows = save(merged.rows, "append_services", "added")
    save(merged.rejects, "append_services", "rejects")
    cols = ["id", "company_id", "name", "price", "duration", "category", "description", "is_active"]
    save(current.select(*cols).unionByName(rows.select(*cols)), "append_services", "services")
    return rows.drop("description")


def append_availability(
    spark: SparkSession, tables_dir: str, requests: DataFrame, availability: DataFrame | None = None
) -> DataFrame:
    """Append window requests to ``availability`` (default: stored); writes the snapshot."""
    t = Tables(spark, tables_dir)
    current = availability if availability is not None else t.raw("availability")
    merged = changes.append_availability(current, requests, t.company_ids())
    rows = save(merged.rows, "append_availability", "added")
    save(merged.rejects, "append_availability", "rejects")
    cols = ["id", "company_id", "day", "start_time", "end_time"]
    save(current.select(*cols).unionByName(rows.select(*cols)), "append_availability", "availability")
    return rows


def _write_bookings(t: Tables, run: Run, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Create bookings from requests and write them with their items; the new bookings, and the rejects."""
    created = changes.create_bookings(requests, t.company_ids(), keys.max_id(t.raw("bookings")), keys.max_id(t.raw("booking_items")))
    rows = run.save(created.bookings, "bookings")
    run.save(created.items, "booking_items")
    return rows, created.rejects


def create_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the logged booking requests; writes new bookings, their items and rejects together.

    Ids continue above the stored maxima, so rerunning on the same inputs gives the same ids.
    """
    t, run = Tables(spark, tables_dir), Run(spark, "create_bookings")
    rows, rejects = _write_bookings(t, run, t.raw("booking_requests"))
    run.save(rejects, "rejects")
    run.finish()
    return rows


def book_online_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept each logged request only if its time lies in opening hours and is still free.

    Writes the accepted bookings, their items and the refused requests with their outcome together.
    """
    t, run = Tables(spark, tables_dir), Run(spark, "book_online_requests")
    requests = t.raw("booking_requests")
    outcomes = run.save(appointments.book_online(requests, t.company_ids(), t.availability(), t.bookings()), "outcomes")
    _write_bookings(t, run, requests.join(outcomes.where("outcome = 'booked'").select("seq"), "seq", "left_semi"))
    run.save(requests.join(outcomes.where("outcome <> 'booked'").select("seq", "outcome"), "seq"), "refused")
    run.finish()
    return outcomes


def apply_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the logged status changes; writes the new bookings snapshot and rejects."""
    t = Tables(spark, tables_dir)
    bookings = t.raw("bookings")
    merged = changes.apply_status_changes(bookings, t.raw("status_changes"))
    rows = save(merged.rows, "apply_status_changes", "status")
    save(merged.rejects, "apply_status_changes", "rejects")
    snapshot = bookings.drop("status").join(rows.select("id", "status"), "id", "left")
    save(snapshot, "apply_status_changes", "bookings")
    return rows


def patch_services(services: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply partial service patches (seq, id, six fields); writes the services snapshot."""
    return save(changes.patch_services(services, patches), "patch_services", "services")


def normalize_company_emails(companies: DataFrame, profile_changes: DataFrame) -> DataFrame:
    """Apply email changes (seq, id, name, email); writes the companies snapshot and rejects."""
    merged = changes.update_profiles(companies, profile_changes)
    rows = save(merged.rows, "normalize_company_emails", "profiles")
    save(merged.rejects, "normalize_company_emails", "rejects")
    snapshot = companies.drop("password", "name", "email").join(
        rows.select("id", "name", "email"), "id", "left"
    )
    save(snapshot, "normalize_company_emails", "companies")
    return rows.select("id", "email", "changed", "rejected")


def upsert_reminder_settings(spark: SparkSession, tables_dir: str, setting_changes: DataFrame) -> DataFrame:
    """Insert or replace reminder settings (seq, company_id, 16 fields); writes the snapshot."""
    t = Tables(spark, tables_dir)
    merged = changes.upsert_reminder_settings(t.raw("reminder_settings"), setting_changes, t.company_ids())
    rows = save(merged.rows, "upsert_reminder_settings", "reminder_settings")
    save(merged.rejects, "upsert_reminder_settings", "rejects")
    return rows.select(
        "company_id", "id", F.col("active").cast("boolean").alias("active"), "rem1_days_before", "rem1_time",
        F.col("rem1_email").cast("boolean").alias("rem1_email"), "rem2_minutes_before", "inserted",
    )


def update_company_settings(spark: SparkSession, tables_dir: str, setting_changes: DataFrame) -> DataFrame:
    """Apply grouped setting changes (seq, company_id, setting, columns); writes the snapshot.

    Returns the companies after the changes (without passwords).
    """
    companies = Tables(spark, tables_dir).raw("companies").drop("password")
    return save(changes.update_company_settings(companies, setting_changes), "update_company_settings", "companies")


CASCADE_TABLES = [
    "companies", "services", "availability", "bookings", "booking_items", "reminder_settings", "message_balances",
]


def cascade_delete_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove dormant companies (not paid, no bookings) with all their rows.

    Writes the ids of the removed companies, found once for all tables, and new snapshots of the seven
    tables. Returns per-table before/removed/after counts.
    """
    t = Tables(spark, tables_dir)
    tables = {name: t.raw(name) for name in CASCADE_TABLES}
    tables["companies"] = tables["companies"].drop("password")
    removed = save(changes.dormant_companies(tables["companies"], tables["bookings"]), "cascade_delete_companies", "removed_ids")
    remaining = changes.cascade_delete_companies(tables, removed)
    counts = []
    for name in CASCADE_TABLES:
        after = save(remaining[name], "cascade_delete_companies", name)
        counts.append(
            tables[name].agg(F.count(F.lit(1)).alias("rows_before")).select(
                F.lit(name).alias("table_name"), "rows_before"
            ).join(
                after.agg(F.count(F.lit(1)).alias("rows_after")).select(F.lit(name).alias("table_name"), "rows_after"),
                "table_name",
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select(
        "table_name",
        "rows_before",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        "rows_after",
    )


def mark_paid(companies: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Companies with ``paid`` set where a checkout session pays for them."""
    marked = verdicts.filter("marks_company").select(F.col("ref_id").alias("id")).distinct().withColumn("_mark", F.lit(True))
    paid = F.when(F.col("_mark"), F.lit(1).cast("long")).otherwise(F.col("paid"))
    return companies.join(marked, "id", "left").withColumn("paid", paid).drop("_mark")


def reconcile_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of exported checkout sessions; writes companies with ``paid`` set."""
    t = Tables(spark, tables_dir)
    verdicts = save(
        changes.reconcile_payments(t.raw("payment_sessions"), t.company_ids()), "reconcile_payments", "sessions"
    )
    companies = mark_paid(t.raw("companies").drop("password"), verdicts)
    save(companies, "reconcile_payments", "companies")
    return verdicts


def ensure_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company with a message balance row; writes the balances snapshot."""
    t = Tables(spark, tables_dir)
    return save(billing.ensure_balances(t.company_ids(), t.message_balances()), "ensure_balances", "message_balances")
