"""Loading all exports of the store at once, with its constraints enforced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions import clock
from slotwise.sources import ingest

# Values that only one row of a table may have; rows without a value never collide.
UNIQUE_VALUES = {
    "companies": [["email"], ["slug"]],
    "reminder_settings": [["company_id"]],
    "categories": [["company_id", "name"]],
}
# Texts that must be readable, and how they are read.
READABLE = {
    "availability": {"start_time": clock.parse_hhmm, "end_time": clock.parse_hhmm},
    "bookings": {"date": clock.parse_iso_date, "start_time": clock.parse_hhmm, "end_time": clock.parse_hhmm},
}
TYPED = {
    "companies": ingest.ingest_companies,
    "services": ingest.ingest_services,
    "availability": ingest.ingest_availability,
    "bookings": ingest.ingest_bookings,
    "booking_items": ingest.ingest_booking_items,
    "reminder_settings": ingest.ingest_reminder_settings,
}
# Parents come before the tables that point to them.
LOAD_ORDER = ["companies", "categories", "services", "availability", "bookings", "booking_items", "reminder_settings", "message_balances"]


def parent_of(table: str) -> tuple[str, str] | None:
    """The column that names a row's owner, and the table of owners."""
    if table == "companies":
        return None
    return ("booking_id", "bookings") if table == "booking_items" else ("company_id", "companies")


def refusals(rows: DataFrame, table: str, owners: DataFrame | None) -> DataFrame:
    """The rows of an export with a ``refused`` column: the first reason not to load them, or null.

    ``unparseable``: a date or time can't be read. ``duplicate``: a row with a lower first column, refused
    or not, has the same unique value. ``orphan``: the owner is not among ``owners``, the keys of the loaded
    rows of the table it points to, each once. These are best read from a written table: grouped right before
    the join, they would keep Spark from splitting a company with very many rows over several tasks.
    """
    key = rows.columns[0]
    bad: Column = F.lit(False)
    for column, read in READABLE.get(table, {}).items():
        bad = bad | read(F.col(column)).isNull()
    repeated: Column = F.lit(False)
    for i, columns in enumerate(UNIQUE_VALUES.get(table, [])):
        lowest = rows.dropna(subset=columns).groupBy(*columns).agg(F.min(key).alias(f"_lowest_{i}"))
        rows = rows.join(lowest, columns, "left")
        repeated = repeated | F.coalesce(F.col(key) > F.col(f"_lowest_{i}"), F.lit(False))
    orphan: Column = F.lit(False)
    if owners is not None:
        column, _ = parent_of(table)
        rows = rows.join(owners.select(F.col(owners.columns[0]).alias("_owner")), F.col(column) == F.col("_owner"), "left")
        orphan = F.col("_owner").isNull()
    return rows.withColumn("refused", F.when(bad, "unparseable").when(repeated, "duplicate").when(orphan, "orphan"))


def typed(rows: DataFrame, table: str) -> DataFrame:
    """Raw rows in typed form, without passwords."""
    return TYPED[table](rows).rows if table in TYPED else rows
