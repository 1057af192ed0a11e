"""Ready-to-run booking reports over a folder of exports."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import forecast, privacy, reports, risk, rota
from slotwise.plans import duckdb_sql as sql
from slotwise.plans.context import Run, Tables, as_date, save
from slotwise.sources import ingest


def daily_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings and revenue per company and date; written as a report table."""
    out = reports.daily_overview(Tables(spark, tables_dir).bookings_typed())
    return save(out, "daily_overview")


def status_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per company and status; written as a report table."""
    out = reports.status_overview(Tables(spark, tables_dir).raw("bookings"))
    return save(out, "status_overview")


def customer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, revenue and last date per customer; written as a report table."""
    out = reports.customer_stats(Tables(spark, tables_dir).bookings_typed())
    return save(out, "customer_stats")


def list_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable booking, latest first."""
    return reports.list_bookings(Tables(spark, tables_dir).bookings_typed())


def admin_booking_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the four admin booking reports for all companies; return a per-company summary.

    The bookings export is typed once and written; unreadable bookings go to a quarantine
    table. The four reports and the summary are computed from the written typed table, each
    written to its own new folder.
    """
    t = Tables(spark, tables_dir)
    raw = t.raw("bookings")
    typed = save(ingest.type_bookings(raw), "admin_booking_reports", "bookings_typed")
    save(ingest.ingest_bookings(raw).rejects, "admin_booking_reports", "bookings_rejects")
    save(reports.daily_overview(typed), "admin_booking_reports", "daily_overview")
    save(reports.status_overview(typed), "admin_booking_reports", "status_overview")
    stats = save(reports.customer_stats(typed), "admin_booking_reports", "customer_stats")
    save(reports.list_bookings(typed), "admin_booking_reports", "list_bookings")
    return save(reports.company_summary(typed, stats), "admin_booking_reports", "summary")


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings and revenue per company and month, with company and grand totals."""
    return reports.monthly_revenue(Tables(spark, tables_dir).bookings_typed())


def top_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k highest-revenue customers of each company."""
    return reports.top_customers(Tables(spark, tables_dir).bookings_typed(), k)


def no_show_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No-show rate per company and customer over completed and missed appointments."""
    return reports.no_show_rates(Tables(spark, tables_dir).bookings_typed())


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New customers per company and first-visit month, and how many returned within 90 days."""
    return reports.customer_retention(Tables(spark, tables_dir).bookings_typed())


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per company."""
    return reports.approx_distinct_customers(Tables(spark, tables_dir).bookings_typed())


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile booking price per company."""
    return reports.approx_price_quantiles(Tables(spark, tables_dir).bookings_typed())


def service_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, bookings, revenue and minutes per company and booked service."""
    t = Tables(spark, tables_dir)
    return reports.service_popularity(t.booking_items(), t.raw("bookings"), t.raw("services"))


def booking_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose stored total or length disagrees with their items."""
    t = Tables(spark, tables_dir)
    return reports.booking_total_mismatch(t.bookings_typed(), t.booking_items())


def dangling_booking_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items pointing to a missing booking or a removed service."""
    t = Tables(spark, tables_dir)
    return reports.dangling_booking_items(t.raw("booking_items"), t.raw("bookings"), t.raw("services"))


def no_show_risk_model(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Train a no-show model on bookings before the cutoff and write the scored later bookings."""
    bookings = Tables(spark, tables_dir).bookings_typed()
    scores = risk.no_show_risk_model(bookings) if cutoff is None else risk.no_show_risk_model(bookings, as_date(cutoff))
    return save(scores, "no_show_risk_model", "scores")


def forecast_bookings(spark: SparkSession, tables_dir: str, cutoff="2025-05-01") -> DataFrame:
    """Expected appointments per company for the 28 days from ``cutoff``, written as a report table."""
    typed = Tables(spark, tables_dir).bookings_typed()
    return save(forecast.forecast_bookings(typed, as_date(cutoff)), "forecast_bookings")


def plan_staff_rota(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A worker for every open appointment; written with the bookings whose date or time can't be read."""
    t, run = Tables(spark, tables_dir), Run(spark, "plan_staff_rota")
    typed = ingest.ingest_bookings(t.raw("bookings"))
    planned = run.save(rota.plan_rota(typed.rows), "rota")
    run.save(typed.rejects, "rejects")
    run.finish()
    return planned


def pseudonymize_customers(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Copies of all bookings and booking requests for analysts, with codes in place of customer names.

    The same secret gives the same codes in every run. Without one a new secret is drawn and forgotten, so
    the copies of this run match each other but no others.
    """
    t, run = Tables(spark, tables_dir), Run(spark, "pseudonymize_customers")
    secret = secret or secrets.token_hex(32)
    copies = {name: run.save(privacy.pseudonymize(t.raw(name), secret), name) for name in ("bookings", "booking_requests", "booking_feed")}
    run.finish()
    return privacy.bookings_per_code(copies["bookings"])


_TYPED = f"""
  SELECT id, company_id, customer, {sql.iso_date('date')} AS date, {sql.hhmm('start_time')} AS start_min,
         {sql.hhmm('end_time')} AS end_min, {sql.cents('total_price')} AS total_price, status,
         nullif({sql.trim_spaces('customer')}, '') AS customer_key
  FROM bookings
"""
_CUSTOMERS = f"""
  SELECT company_id, customer_key, count(*) AS total_bookings,
         CAST(sum(total_price) AS DECIMAL(18,2)) AS total_revenue, max(date) AS last_date
  FROM ({_TYPED}) b WHERE customer_key IS NOT NULL GROUP BY company_id, customer_key
"""

# Bookings and revenue per company and valid date, newest first.
DAILY_OVERVIEW_SQL = f"""
SELECT company_id, date, count(*) AS total_bookings, CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue,
       CAST(row_number() OVER (PARTITION BY company_id ORDER BY date DESC) AS INTEGER) AS position
FROM ({_TYPED}) b WHERE date IS NOT NULL GROUP BY company_id, date
"""

# Bookings per company and exact status.
STATUS_OVERVIEW_SQL = "SELECT company_id, status, count(*) AS count FROM bookings GROUP BY company_id, status"

# Per company and customer key: bookings, revenue, last date and rank.
CUSTOMER_STATS_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY company_id
          ORDER BY total_bookings DESC, last_date DESC NULLS LAST, customer_key) AS INTEGER) AS position
FROM ({_CUSTOMERS}) c
"""

# Readable bookings with zero-padded times, latest first.
LIST_BOOKINGS_SQL = f"""
SELECT company_id, id, customer, date, {sql.fmt_hhmm('start_min')} AS start_time, {sql.fmt_hhmm('end_min')} AS end_time,
       total_price, status,
       CAST(row_number() OVER (PARTITION BY company_id ORDER BY date DESC, start_min DESC, id) AS INTEGER) AS position
FROM ({_TYPED}) b WHERE date IS NOT NULL AND start_min IS NOT NULL AND end_min IS NOT NULL
"""

# Per company and month, per company and overall: bookings, revenue, lost appointments.
MONTHLY_REVENUE_SQL = f"""
SELECT company_id, strftime(date, '%Y-%m') AS month, count(*) AS bookings,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue,
       count(*) FILTER (WHERE status IN ('cancelled', 'no_show')) AS cancelled_or_no_show
FROM ({_TYPED}) b WHERE date IS NOT NULL
GROUP BY ROLLUP (company_id, strftime(date, '%Y-%m'))
"""

# The ten highest-revenue customers per company.
TOP_CUSTOMERS_SQL = f"""
SELECT company_id, rank, customer_key, total_revenue, total_bookings FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY company_id ORDER BY total_revenue DESC, customer_key) AS INTEGER) AS rank
  FROM ({_CUSTOMERS}) c) r WHERE rank <= 10
"""

# Completed visits and no-shows per customer.
NO_SHOW_RATES_SQL = f"""
SELECT company_id, customer_key, count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'no_show') AS no_shows,
       count(*) FILTER (WHERE status = 'no_show') / count(*) AS no_show_rate
FROM ({_TYPED}) b WHERE status IN ('completed', 'no_show') AND customer_key IS NOT NULL
GROUP BY company_id, customer_key
"""

# Per company summary of the admin reports.
ADMIN_BOOKING_REPORTS_SQL = f"""
SELECT b.company_id, count(*) AS total_bookings, CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue,
       coalesce(max(c.n), 0) AS customers, count(*) FILTER (WHERE status = 'scheduled') AS scheduled,
       max(date) AS last_date
FROM ({_TYPED}) b LEFT JOIN (SELECT company_id, count(*) AS n FROM ({_CUSTOMERS}) x GROUP BY company_id) c
  ON b.company_id = c.company_id
GROUP BY b.company_id
"""

# Items, bookings, revenue and minutes per company and booked service.
SERVICE_POPULARITY_SQL = f"""
SELECT b.company_id, i.service_id, max(s.name) AS current_name, count(*) AS items,
       count(DISTINCT i.booking_id) AS bookings,
       CAST(sum(coalesce({sql.cents('i.price')}, 0)) AS DECIMAL(18,2)) AS item_revenue,
       CAST(sum(coalesce(i.duration, 0)) AS BIGINT) AS item_minutes
FROM booking_items i JOIN bookings b ON i.booking_id = b.id LEFT JOIN services s ON s.id = i.service_id
WHERE i.service_id IS NOT NULL
GROUP BY b.company_id, i.service_id
"""

# Bookings whose stored total or length disagrees with their items.
BOOKING_TOTAL_MISMATCH_SQL = f"""
WITH it AS (SELECT booking_id, CAST(sum(coalesce({sql.cents('price')}, 0)) AS DECIMAL(18,2)) AS items_total,
                   CAST(sum(coalesce(duration, 0)) AS BIGINT) AS items_minutes
            FROM booking_items GROUP BY booking_id),
     b AS (SELECT id AS booking_id, company_id, CAST(total_price AS DECIMAL(18,2)) AS stored_total,
                  CAST(((end_min - start_min) % 1440 + 1440) % 1440 AS INTEGER) AS stored_minutes
           FROM ({_TYPED}) x WHERE start_min IS NOT NULL AND end_min IS NOT NULL)
SELECT * FROM (
  SELECT b.booking_id, b.company_id, b.stored_total, it.items_total, b.stored_minutes, it.items_minutes,
         it.items_total <> b.stored_total AS price_mismatch,
         ((it.items_minutes % 1440) + 1440) % 1440 <> b.stored_minutes AS minutes_mismatch
  FROM b JOIN it USING (booking_id)) m
WHERE price_mismatch OR minutes_mismatch
"""

# Items pointing to a missing booking or a removed service.
DANGLING_BOOKING_ITEMS_SQL = """
SELECT id AS item_id, booking_id, service_id, name, 'missing_booking' AS reason FROM booking_items
WHERE booking_id NOT IN (SELECT id FROM bookings)
UNION ALL
SELECT id, booking_id, service_id, name, 'missing_service' FROM booking_items
WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT id FROM services)
"""

# Cohorts by first non-cancelled visit month and returns within 90 days.
CUSTOMER_RETENTION_SQL = f"""
WITH v AS (SELECT company_id, customer_key, date FROM ({_TYPED}) b
           WHERE date IS NOT NULL AND status <> 'cancelled' AND customer_key IS NOT NULL),
     f AS (SELECT company_id, customer_key, min(date) AS first_date FROM v GROUP BY ALL),
     n AS (SELECT v.company_id, v.customer_key, min(v.date) AS next_date FROM v JOIN f USING (company_id, customer_key)
           WHERE v.date > f.first_date GROUP BY ALL)
SELECT f.company_id, strftime(f.first_date, '%Y-%m') AS cohort_month, count(*) AS customers,
       count(*) FILTER (WHERE n.next_date - f.first_date <= 90) AS returned_90d,
       count(*) FILTER (WHERE n.next_date - f.first_date <= 90) / count(*) AS retention_rate
FROM f LEFT JOIN n USING (company_id, customer_key)
GROUP BY ALL
"""
