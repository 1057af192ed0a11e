"""Ingest jobs: raw exports to typed tables, with unreadable rows quarantined.

Each job returns an :class:`Ingested` pair. ``rows`` holds the typed table and ``rejects`` one
row per refused input row with its key and a reason, so nothing disappears silently. A row whose
amount does not fit is kept without it, and listed in ``rejects`` too.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions import clock, money
from slotwise.sources.tables import as_instant


class Ingested(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def _flag(col: Column) -> Column:
    """0/1 integer flag to boolean; NULL stays NULL."""
    return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(col == 1)


def _first_reason(key: str, df: DataFrame, checks: list[tuple[Column, str]]) -> DataFrame:
    """Attach the first failing check's reason (NULL when every check passes)."""
    reason = F.lit(None).cast("string")
    for failed, label in reversed(checks):
        reason = F.when(failed, F.lit(label)).otherwise(reason)
    return df.withColumn("_reason", reason)


def _split(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    rows = df.filter(F.col("_reason").isNull()).drop("_reason")
    rejects = df.filter(F.col("_reason").isNotNull()).select(
        F.col(key).alias(key), F.col("_reason").alias("reason")
    )
    return rows, rejects


def ingest_companies(raw: DataFrame) -> Ingested:
    """Typed companies: flags as booleans, creation instant parsed, password dropped.

    Text columns stay byte for byte; no row is dropped.
    """
    rows = raw.select(
        "id",
        "name",
        "email",
        _flag(F.col("paid")).alias("paid"),
        clock.parse_instant(F.col("created_at")).alias("created_at"),
        "slug",
        "logo_path",
        _flag(F.col("ai_assistant_enabled")).alias("ai_assistant_enabled"),
        "ai_phone_number",
        "ai_line_type",
        F.col("ai_premium_rate_cents").cast("int").alias("ai_premium_rate_cents"),
        F.col("ai_guard_max_minutes").cast("int").alias("ai_guard_max_minutes"),
        F.col("ai_guard_idle_seconds").cast("int").alias("ai_guard_idle_seconds"),
        _flag(F.col("ai_guard_hangup_after_booking")).alias("ai_guard_hangup_after_booking"),
        _flag(F.col("ai_tariff_announce")).alias("ai_tariff_announce"),
        F.col("ai_local_minutes_balance").cast("long").alias("ai_local_minutes_balance"),
        "ai_instructions",
    )
    empty = rows.sparkSession.createDataFrame([], "id BIGINT, reason STRING")
    return Ingested(rows, empty)


def _report_prices(typed: DataFrame) -> Ingested:
    rejects = typed.where("_unfit").select("id", F.lit("bad_price").alias("reason"))
    return Ingested(typed.drop("_unfit"), rejects)


def ingest_services(raw: DataFrame) -> Ingested:
    """Typed services: price in exact cents, active flag as boolean; text byte for byte."""
    rows = raw.select(
        "id",
        "company_id",
        "name",
        money.to_cents(F.col("price")).alias("price"),
        F.col("duration").cast("int").alias("duration"),
        "category",
        "description",
        _flag(F.col("is_active")).alias("is_active"),
        money.unfit(F.col("price")).alias("_unfit"),
    )
    return _report_prices(rows)


def ingest_availability(raw: DataFrame) -> Ingested:
    """Weekly windows with times in minutes; rows with an unreadable time are quarantined.

    The day text is kept byte for byte; inverted and overlapping windows are kept.
    """
    typed = raw.select(
        "id",
        "company_id",
        "day",
        clock.parse_hhmm(F.col("start_time")).alias("start_min"),
        clock.parse_hhmm(F.col("end_time")).alias("end_min"),
    )
    checked = _first_reason(
        "id",
        typed,
        [
            (F.col("start_min").isNull(), "bad_start_time"),
            (F.col("end_min").isNull(), "bad_end_time"),
        ],
    )
    rows, rejects = _split(checked, "id")
    return Ingested(rows, rejects)


def type_bookings(raw: DataFrame, *more: Column) -> DataFrame:
    """Every booking typed; a date, time or amount that cannot be read becomes NULL."""
    return raw.select(
        "id",
        "company_id",
        "customer",
        clock.parse_iso_date(F.col("date")).alias("date"),
        clock.parse_hhmm(F.col("start_time")).alias("start_min"),
        clock.parse_hhmm(F.col("end_time")).alias("end_min"),
        money.to_cents(F.col("total_price")).alias("total_price"),
        "status",
        clock.parse_instant(F.col("created_at")).alias("created_at"),
        *more,
    ).withColumn("crosses_midnight", F.col("end_min") < F.col("start_min"))


def ingest_bookings(raw: DataFrame) -> Ingested:
    """Typed bookings: real dates, minute times, exact cents and UTC creation instants.

    A booking whose date or either time cannot be read is quarantined. An unreadable creation
    instant only becomes NULL. ``crosses_midnight`` marks stored ends before the start.
    """
    checked = _first_reason(
        "id",
        type_bookings(raw, money.unfit(F.col("total_price")).alias("_unfit")),
        [
            (F.col("date").isNull(), "bad_date"),
            (F.col("start_min").isNull(), "bad_start_time"),
            (F.col("end_min").isNull(), "bad_end_time"),
        ],
    )
    rejects = checked.where("_reason IS NOT NULL OR _unfit")
    rejects = rejects.select("id", F.coalesce("_reason", F.lit("bad_total_price")).alias("reason"))
    return Ingested(checked.where("_reason IS NULL").drop("_reason", "_unfit"), rejects)


def ingest_booking_items(raw: DataFrame) -> Ingested:
    """Typed item snapshots with exact cents; references are not checked here."""
    rows = raw.select(
        "id",
        "booking_id",
        "service_id",
        "name",
        money.to_cents(F.col("price")).alias("price"),
        F.col("duration").cast("int").alias("duration"),
        money.unfit(F.col("price")).alias("_unfit"),
    )
    return _report_prices(rows)


MESSAGE_CHANNELS = ["sms", "whatsapp", "email"]
TOPUP_CHANNELS = ["sms", "whatsapp", "email", "minutes"]


def ingest_credit_events(raw: DataFrame, company_ids: DataFrame) -> Ingested:
    """The credit log with redelivered events dropped and unusable events quarantined.

    Repeated rows of one ``event_id`` are copies, so one is kept. The channel is lower-cased
    without trimming (' sms' stays unknown). Events of unknown companies, usage or top-ups on an
    unknown channel or without an amount, and purchases without a bundle are rejected.
    """
    events = raw.dropDuplicates(["event_id"]).select(
        "event_id",
        as_instant(F.col("ts")).alias("ts"),
        "company_id",
        "kind",
        F.lower(F.col("channel")).alias("channel"),
        "amount",
        "bundle",
    )
    known = company_ids.select(F.col("id").alias("company_id")).distinct()
    flagged = events.join(
        known.withColumn("_known", F.lit(True)), "company_id", "left"
    )
    kind, channel, amount = F.col("kind"), F.col("channel"), F.col("amount")
    checked = _first_reason(
        "event_id",
        flagged,
        [
            (F.col("_known").isNull(), "unknown_company"),
            ((kind == "usage") & ~F.coalesce(channel.isin(MESSAGE_CHANNELS), F.lit(False)), "bad_channel"),
            ((kind == "topup") & ~F.coalesce(channel.isin(TOPUP_CHANNELS), F.lit(False)), "bad_channel"),
            (kind.isin("usage", "topup") & amount.isNull(), "missing_amount"),
            ((kind == "purchase") & F.col("bundle").isNull(), "missing_bundle"),
        ],
    ).drop("_known")
    rows, rejects = _split(checked, "event_id")
    rows = rows.select("event_id", "ts", "company_id", "kind", "channel", "amount", "bundle")
    return Ingested(rows, rejects)


REMINDER_FLAGS = ["active", "rem1_sms", "rem1_whatsapp", "rem1_email", "rem2_sms", "rem2_whatsapp", "rem2_email"]


def ingest_reminder_settings(raw: DataFrame) -> Ingested:
    """Typed reminder settings: 0/1 flags as booleans, numbers and texts as stored."""
    cols = [
        _flag(F.col(c)).alias(c) if c in REMINDER_FLAGS else F.col(c)
        for c in raw.columns
    ]
    rows = raw.select(*cols)
    empty = rows.sparkSession.createDataFrame([], "id BIGINT, reason STRING")
    return Ingested(rows, empty)
