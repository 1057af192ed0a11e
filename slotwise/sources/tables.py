"""Fixed schemas of the raw exports and readers that never infer.

The eight row-store tables arrive as exports with integer keys and 0/1 flags, floating euro
amounts and text dates, times and instants. The four log and request tables carry real
timestamps written without a zone; they are read as wall-clock values and turned into UTC
instants by :func:`as_instant`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    "companies": (
        "id BIGINT, name STRING, email STRING, password STRING, paid BIGINT, created_at STRING, "
        "slug STRING, logo_path STRING, ai_assistant_enabled BIGINT, ai_phone_number STRING, "
        "ai_line_type STRING, ai_premium_rate_cents INT, ai_guard_max_minutes INT, "
        "ai_guard_idle_seconds INT, ai_guard_hangup_after_booking BIGINT, ai_tariff_announce BIGINT, "
        "ai_local_minutes_balance BIGINT, ai_instructions STRING"
    ),
    "services": (
        "id BIGINT, company_id BIGINT, name STRING, price DOUBLE, duration INT, category STRING, "
        "description STRING, is_active BIGINT"
    ),
    "availability": "id BIGINT, company_id BIGINT, day STRING, start_time STRING, end_time STRING",
    "bookings": (
        "id BIGINT, company_id BIGINT, customer STRING, date STRING, start_time STRING, "
        "end_time STRING, total_price DOUBLE, status STRING, created_at STRING"
    ),
    "booking_items": (
        "id BIGINT, booking_id BIGINT, service_id BIGINT, name STRING, price DOUBLE, duration INT"
    ),
    "reminder_settings": (
        "id BIGINT, company_id BIGINT, active BIGINT, rem1_days_before BIGINT, rem1_time STRING, "
        "rem1_sms BIGINT, rem1_whatsapp BIGINT, rem1_email BIGINT, rem1_message_sms STRING, "
        "rem1_message_whatsapp STRING, rem1_message_email STRING, rem2_minutes_before BIGINT, "
        "rem2_sms BIGINT, rem2_whatsapp BIGINT, rem2_email BIGINT, rem2_message_sms STRING, "
        "rem2_message_whatsapp STRING, rem2_message_email STRING"
    ),
    "message_balances": (
        "company_id BIGINT, whatsapp_credits BIGINT, sms_credits BIGINT, email_limit BIGINT, "
        "email_used BIGINT"
    ),
    "credit_events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, company_id BIGINT, kind STRING, channel STRING, "
        "amount BIGINT, bundle STRING"
    ),
    "call_webhooks": "seq BIGINT, ts TIMESTAMP_NTZ, provider STRING, body STRING",
    "payment_sessions": (
        "session_id STRING, created TIMESTAMP_NTZ, payment_status STRING, amount_total BIGINT, "
        "currency STRING, metadata STRING"
    ),
    "booking_requests": (
        "seq BIGINT, company_id BIGINT, customer STRING, date STRING, start_time STRING, "
        "items ARRAY<STRUCT<service_id: BIGINT, name: STRING, price: DOUBLE, duration: INT>>, "
        "created_at TIMESTAMP_NTZ"
    ),
    "status_changes": (
        "seq BIGINT, ts TIMESTAMP_NTZ, company_id BIGINT, booking_id BIGINT, status STRING"
    ),
    "signups": "seq BIGINT, name STRING, email STRING, created_at TIMESTAMP_NTZ",
    "categories": "id BIGINT, company_id BIGINT, name STRING, description STRING",
    "category_requests": "seq BIGINT, company_id BIGINT, name STRING, description STRING",
}
# The feed's requests have a stable id in place of a sequence number.
RAW_SCHEMAS["booking_feed"] = RAW_SCHEMAS["booking_requests"].replace("seq BIGINT", "request_id BIGINT", 1)

# Texts may hold line breaks, quotes and backslashes. A missing value is \N or nothing at all, an empty text "".
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def raw_schema(name: str) -> StructType:
    """The fixed schema of one raw export."""
    return StructType.fromDDL(RAW_SCHEMAS[name])


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    """Where an export of ``name`` lives inside a folder of exports."""
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw export ``<tables_dir>/<name>.<fmt>`` with its fixed schema."""
    return read_export(spark, table_path(tables_dir, name, fmt), name, fmt)


def read_export(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read an export of table ``name`` at any path (Parquet, CSV with header, or JSON lines)."""
    reader = spark.read.schema(raw_schema(name))
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS, mode="PERMISSIVE").csv(path)
    return reader.format(fmt).load(path)


def write_export(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None
) -> None:
    """Write a table or report to a new folder (Parquet, CSV with header, or JSON lines).

    The write fails if the folder exists, so an input being read is never overwritten.
    """
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def as_instant(ts: Column) -> Column:
    """A zone-less logged timestamp as a UTC instant (the session zone is UTC)."""
    return ts.cast("timestamp")
