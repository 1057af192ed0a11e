"""Export-level jobs: evolving old exports, checking constraints, writing the text encoding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from slotwise.functions import clock
from slotwise.sources.tables import raw_schema

# Columns added to companies after the first release, with their declared defaults
# (None means the column is nullable without a default).
COMPANY_ADDED_DEFAULTS = {
    "slug": None,
    "logo_path": None,
    "ai_assistant_enabled": 0,
    "ai_phone_number": None,
    "ai_line_type": "standard",
    "ai_premium_rate_cents": None,
    "ai_guard_max_minutes": None,
    "ai_guard_idle_seconds": None,
    "ai_guard_hangup_after_booking": None,
    "ai_tariff_announce": None,
    "ai_local_minutes_balance": 0,
    "ai_instructions": None,
}

# Columns added to the other tables by later releases, with their declared defaults.
BOOKING_ADDED_DEFAULTS = {"status": "scheduled"}
REMINDER_ADDED_DEFAULTS = {
    "rem1_days_before": 1, "rem1_time": "09:00", "rem1_sms": 0, "rem1_whatsapp": 0, "rem1_email": 0,
    "rem1_message_sms": None, "rem1_message_whatsapp": None, "rem1_message_email": None,
    "rem2_minutes_before": 60, "rem2_sms": 0, "rem2_whatsapp": 0, "rem2_email": 0,
    "rem2_message_sms": None, "rem2_message_whatsapp": None, "rem2_message_email": None,
}
BALANCE_ADDED_DEFAULTS = {"whatsapp_credits": 0, "sms_credits": 0, "email_limit": 1000, "email_used": 0}

ADDED_DEFAULTS = {
    "companies": COMPANY_ADDED_DEFAULTS,
    "bookings": BOOKING_ADDED_DEFAULTS,
    "reminder_settings": REMINDER_ADDED_DEFAULTS,
    "message_balances": BALANCE_ADDED_DEFAULTS,
}


def evolve_schema(df: DataFrame, table: str, drop: tuple[str, ...] = ("password",)) -> DataFrame:
    """Bring an older export to the current raw schema of ``table``.

    Missing columns are added with their declared default (or NULL); present columns keep
    their stored values, NULLs included. The result unions cleanly with a current export.
    """
    defaults = ADDED_DEFAULTS.get(table, {})
    cols = []
    for field in raw_schema(table).fields:
        if field.name in drop:
            continue
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


NOT_NULL = {
    "companies": ["name"],
    "services": ["company_id", "name", "price", "duration", "is_active"],
    "availability": ["company_id", "day", "start_time", "end_time"],
    "bookings": ["company_id", "date", "start_time", "end_time", "total_price", "status"],
    "booking_items": ["booking_id"],
}
UNIQUE = {
    "companies": ["id", "email", "slug"],
    "services": ["id"],
    "availability": ["id"],
    "bookings": ["id"],
    "booking_items": ["id"],
    "reminder_settings": ["id", "company_id"],
    "message_balances": ["company_id"],
}
FOREIGN_KEYS = [
    ("services", "company_id", "companies", "id"),
    ("availability", "company_id", "companies", "id"),
    ("bookings", "company_id", "companies", "id"),
    ("reminder_settings", "company_id", "companies", "id"),
    ("message_balances", "company_id", "companies", "id"),
    ("booking_items", "booking_id", "bookings", "id"),
]


# Every declared constraint: table, kind, column, and the key whose values it is about.
CONSTRAINTS = (
    [(table, "not_null", c, None) for table, columns in NOT_NULL.items() for c in columns]
    + [(table, "unique", c, f"{table}.{c}") for table, columns in UNIQUE.items() for c in columns]
    + [(table, "foreign_key", c, f"{parent}.{key}") for table, c, parent, key in FOREIGN_KEYS]
)
KEYS = [key for _, kind, _, key in CONSTRAINTS if kind == "unique"]


def constraint_entries(tables: dict[str, DataFrame]) -> DataFrame:
    """What each row has to do with the declared constraints, from one pass over every table.

    A missing value that must not be null is an entry of its own. A value that must be unique, or must
    be another table's key, is an entry with the key's place in ``KEYS`` and its ``number`` or ``text``.
    ``rule`` is the constraint's place in ``CONSTRAINTS``.
    """
    parts = []
    for table, df in tables.items():
        entries = []
        for rule, (of, kind, column, key) in enumerate(CONSTRAINTS):
            if of != table:
                continue
            is_text = isinstance(df.schema[column].dataType, StringType)
            fields = {
                "rule": F.lit(rule),
                "key": F.lit(None if key is None else KEYS.index(key)).cast("int"),
                "owns": F.lit(kind == "unique"),
                "number": F.lit(None).cast("long") if is_text else F.col(column).cast("long"),
                "text": F.col(column) if is_text else F.lit(None).cast("string"),
            }
            applies = F.col(column).isNull() if kind == "not_null" else F.col(column).isNotNull()
            entries.append(F.when(applies, F.struct(*(c.alias(name) for name, c in fields.items()))))
        rows = df.select(F.col(df.columns[0]).cast("long").alias("row_key"), F.explode(F.array(*entries)).alias("entry"))
        parts.append(rows.where("entry IS NOT NULL").select("row_key", "entry.*"))
    return reduce(DataFrame.unionByName, parts)


def constraint_violations(entries: DataFrame) -> DataFrame:
    """One row per violating row and constraint, from written ``constraint_entries``.

    Values are counted before they move, so a company with most of the bookings is no burden. Only
    values that are repeated or have no owner are then looked up among the entries.
    """
    value = ["key", "number", "text"]
    counted = entries.where("key IS NOT NULL").groupBy(*value).agg(F.count_if("owns").alias("owners"))
    wrong = counted.where("owners <> 1").select(*(F.col(c).alias(f"wrong_{c}") for c in value), "owners")
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"wrong_{c}")) for c in value))
    found = entries.where("key IS NOT NULL").join(wrong, same).where("owns OR owners = 0")
    names = F.array(*(F.struct(*(F.lit(name).alias(c) for c, name in zip(("table_name", "constraint_kind", "column_name"), rule))) for rule in CONSTRAINTS))
    rows = entries.where("key IS NULL").select("rule", "row_key").unionByName(found.select("rule", "row_key"))
    return rows.select(F.get(names, F.col("rule")).alias("of"), "row_key").select("of.*", "row_key")


def bookings_text(bookings: DataFrame) -> DataFrame:
    """Typed bookings back in the store's encoding (text dates and times, euro doubles), by month."""
    return bookings.select(
        "id",
        "company_id",
        "customer",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        clock.format_hhmm(F.col("start_min")).alias("start_time"),
        clock.format_hhmm(F.col("end_min")).alias("end_time"),
        F.col("total_price").cast("double").alias("total_price"),
        "status",
        clock.format_instant(F.col("created_at")).alias("created_at"),
        F.date_format("date", "yyyy-MM").alias("month"),
    )
