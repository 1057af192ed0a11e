"""Ready-to-run per-company lookup and settings jobs over a folder of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import tenants
from slotwise.plans.context import Tables

# Placeholder domain of public booking links; pass the real one as ``domain``.
DEFAULT_DOMAIN = "example.com"


def company_profiles(spark: SparkSession, tables_dir: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Profile and public booking link per company."""
    return tenants.company_profiles(Tables(spark, tables_dir).companies(), domain)


def assistant_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored phone-assistant settings with defaults."""
    return tenants.assistant_settings(Tables(spark, tables_dir).companies())


def effective_assistant_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone-assistant settings as applied by the admin screen."""
    return tenants.effective_assistant_settings(Tables(spark, tables_dir).companies())


def email_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login lookup table by case-folded email."""
    return tenants.email_directory(Tables(spark, tables_dir).raw("companies"))


def phone_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call routing table by dialled number without spaces."""
    return tenants.phone_directory(Tables(spark, tables_dir).raw("companies")).drop("company_name")


def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company accounts that belong together by a shared email or assistant number."""
    return tenants.linked_accounts(Tables(spark, tables_dir).raw("companies"))


def resolve_reminder_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One complete reminder settings row per company."""
    t = Tables(spark, tables_dir)
    return tenants.resolve_reminder_settings(t.raw("companies"), t.reminder_settings())


def usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message credits, e-mail allowance left and call minutes per company."""
    t = Tables(spark, tables_dir)
    return tenants.usage_summary(t.raw("companies"), t.message_balances())


def minute_bundle_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute bundles offered for each company's assistant number country."""
    return tenants.minute_bundle_offers(Tables(spark, tables_dir).raw("companies"))


# Profiles with the public link under the default domain.
COMPANY_PROFILES_SQL = f"""
SELECT id AS company_id, name, email, nullif(slug, '') AS slug, nullif(logo_path, '') AS logo_path,
       coalesce(paid = 1, false) AS paid, coalesce(ai_local_minutes_balance, 0) AS minutes_balance,
       'https://' || nullif(slug, '') || '.{DEFAULT_DOMAIN}' AS public_url
FROM companies
"""

# Login directory by ASCII-lower-cased email.
EMAIL_DIRECTORY_SQL = """
SELECT translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key,
       min(id) AS company_id, count(*) AS claimants
FROM companies WHERE email IS NOT NULL GROUP BY 1
"""

# Routing directory by dialled number without spaces.
PHONE_DIRECTORY_SQL = """
SELECT replace(ai_phone_number, ' ', '') AS number_key, min(id) AS company_id, count(*) AS claimants
FROM companies WHERE replace(ai_phone_number, ' ', '') <> '' GROUP BY 1
"""

# Counters with defaults for companies without a balance row.
USAGE_SUMMARY_SQL = """
SELECT c.id AS company_id, coalesce(b.whatsapp_credits, 0) AS whatsapp_credits, coalesce(b.sms_credits, 0) AS sms_credits,
       coalesce(b.email_limit, 1000) AS email_limit, coalesce(b.email_used, 0) AS email_used,
       greatest(coalesce(b.email_limit, 1000) - coalesce(b.email_used, 0), 0) AS email_left,
       coalesce(c.ai_local_minutes_balance, 0) AS ai_minutes
FROM companies c LEFT JOIN message_balances b ON b.company_id = c.id
"""

# Stored assistant settings with the data layer's defaults.
ASSISTANT_SETTINGS_SQL = """
SELECT id AS company_id, coalesce(ai_assistant_enabled = 1, false) AS enabled, ai_phone_number AS phone_number,
       CASE WHEN ai_line_type IS NULL OR ai_line_type = '' THEN 'standard' ELSE ai_line_type END AS line_type,
       CAST(coalesce(ai_premium_rate_cents, 10) AS INTEGER) AS premium_rate_cents,
       CAST(coalesce(ai_guard_max_minutes, 8) AS INTEGER) AS max_minutes,
       CAST(coalesce(ai_guard_idle_seconds, 25) AS INTEGER) AS idle_seconds,
       coalesce(ai_guard_hangup_after_booking = 1, true) AS hangup_after_booking,
       coalesce(ai_tariff_announce = 1, true) AS tariff_announce, coalesce(ai_instructions, '') AS instructions
FROM companies
"""
