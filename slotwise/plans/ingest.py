"""Ready-to-run ingest jobs: read each raw export with its fixed schema and write it typed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.plans.context import Run, Tables, save
from slotwise.sources import exports, ingest, loading


def ingest_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed companies without the password column."""
    return save(ingest.ingest_companies(Tables(spark, tables_dir).raw("companies")).rows, "ingest_companies")


def ingest_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed services with prices in exact cents; prices that do not fit are reported."""
    result = ingest.ingest_services(Tables(spark, tables_dir).raw("services"))
    save(result.rejects, "ingest_services", "rejects")
    return save(result.rows, "ingest_services")


def ingest_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed opening windows; unreadable times quarantined."""
    result = ingest.ingest_availability(Tables(spark, tables_dir).raw("availability"))
    save(result.rejects, "ingest_availability", "rejects")
    return save(result.rows, "ingest_availability")


def ingest_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bookings written by month of date; unreadable rows quarantined."""
    result = ingest.ingest_bookings(Tables(spark, tables_dir).raw("bookings"))
    save(result.rejects, "ingest_bookings", "rejects")
    # Range-partitioned on (month, company): balanced tasks (a big month spans many of them)
    # and files clustered by company, so month filters prune folders and company filters skip
    # row groups by their min/max statistics.
    by_month = (
        result.rows.withColumn("month", F.date_format("date", "yyyy-MM"))
        .repartitionByRange("month", "company_id")
        .sortWithinPartitions("month", "company_id", "date", "id")
    )
    return save(by_month, "ingest_bookings", partition_by=["month"]).drop("month")


def ingest_booking_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed booking item snapshots; prices that do not fit are reported."""
    result = ingest.ingest_booking_items(Tables(spark, tables_dir).raw("booking_items"))
    save(result.rejects, "ingest_booking_items", "rejects")
    return save(result.rows, "ingest_booking_items")


def ingest_credit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credit log, one row per event; unusable events quarantined."""
    t = Tables(spark, tables_dir)
    result = ingest.ingest_credit_events(t.raw("credit_events"), t.company_ids())
    save(result.rejects, "ingest_credit_events", "rejects")
    return save(result.rows, "ingest_credit_events")


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every NOT NULL, unique and foreign-key violation across the seven exported tables."""
    t = Tables(spark, tables_dir)
    names = ["companies", "services", "availability", "bookings", "booking_items", "reminder_settings", "message_balances"]
    entries = save(exports.constraint_entries({n: t.raw(n) for n in names}), "check_constraints", "entries")
    return exports.constraint_violations(entries)


def load_store_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all eight exports; refuse rows that break a constraint, and all that belongs to them.

    Writes the typed tables and the refused rows together, and returns what became of each table's rows.
    """
    t, run = Tables(spark, tables_dir), Run(spark, "load_store_export")
    loaded: dict[str, DataFrame] = {}
    owners: dict[str, DataFrame] = {}
    refused, counts = [], []
    for table in loading.LOAD_ORDER:
        raw, parent = t.raw(table), loading.parent_of(table)
        if parent and parent[1] not in owners:
            owners[parent[1]] = save(loaded[parent[1]].select("id").distinct(), "load_store_export", f"{parent[1]}_ids")
        checked = loading.refusals(raw, table, owners[parent[1]] if parent else None)
        loaded[table] = run.save(loading.typed(checked.where("refused IS NULL").select(*raw.columns), table), table)
        bad = checked.where("refused IS NOT NULL").select(F.lit(table).alias("table_name"), F.col(raw.columns[0]).alias("row_key"), F.col("refused").alias("reason"))
        refused.append(bad)
        counts.append(raw.agg(F.lit(table).alias("table_name"), F.count("*").alias("rows_read")).join(loaded[table].agg(F.count("*").alias("rows_loaded"))))
    rejects = run.save(reduce(DataFrame.unionByName, refused), "refused")
    run.finish()
    by_reason = rejects.groupBy("table_name").agg(*(F.count_if(F.col("reason") == r).alias(c) for r, c in (("unparseable", "unparseable"), ("duplicate", "duplicates"), ("orphan", "orphans"))))
    none = F.lit(0).cast("long")
    return reduce(DataFrame.unionByName, counts).join(by_reason, "table_name", "left").select(
        "table_name", "rows_read", *(F.coalesce(c, none).alias(c) for c in ("unparseable", "duplicates", "orphans")), "rows_loaded"
    )


def evolve_companies(old_export: DataFrame) -> DataFrame:
    """An older companies export brought to the current schema with declared defaults."""
    return exports.evolve_schema(old_export, "companies")


def export_bookings_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write readable bookings back in text form, partitioned by month, to a new folder.

    Reading the written folder with the bookings ingest gives back the same typed rows.
    """
    valid = ingest.ingest_bookings(Tables(spark, tables_dir).raw("bookings")).rows
    text_rows = exports.bookings_text(valid).repartitionByRange("month", "company_id")
    written = save(text_rows, "export_bookings_text", partition_by=["month"])
    return written.drop("created_at").withColumn("total_price", F.col("total_price").cast("decimal(12,2)"))
