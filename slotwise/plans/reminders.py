"""Ready-to-run reminder jobs over bookings and reminder settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import reminders, tenants
from slotwise.plans.context import Tables, save


def _schedule(t: Tables, statuses: tuple[str, ...] = ("scheduled",)) -> DataFrame:
    settings = tenants.resolve_reminder_settings(t.raw("companies"), t.reminder_settings())
    return reminders.reminder_schedule(t.bookings_typed(), settings, statuses)


def reminder_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Due time per upcoming booking, reminder and enabled channel."""
    return _schedule(Tables(spark, tables_dir)).select("booking_id", "company_id", "reminder", "channel", "due_at")


def render_reminder_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scheduled reminder with its filled-in message."""
    t = Tables(spark, tables_dir)
    return reminders.render_reminder_messages(_schedule(t), t.raw("companies")).drop("company_id")


def reminder_outbox(
    spark: SparkSession,
    tables_dir: str,
    window_start=None,
    window_end=None,
    sent: DataFrame | None = None,
) -> DataFrame:
    """Reminders due in the window, marked sendable while credit lasts.

    Without a window every scheduled reminder is taken. Writes the outbox and the balances
    after the sendable messages consumed their credit.
    """
    t = Tables(spark, tables_dir)
    messages = reminders.render_reminder_messages(_schedule(t), t.raw("companies"))
    balances = tenants.usage_summary(t.raw("companies"), t.message_balances())
    outbox = save(reminders.reminder_outbox(messages, balances, window_start, window_end, sent), "reminder_outbox", "outbox")
    save(reminders.balances_after_outbox(outbox, balances), "reminder_outbox", "message_balances")
    return outbox


def reminder_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: no-show rate of past appointments with and without a sendable reminder.

    Past appointments get the reminders that today's settings and credit would have given them,
    earliest first. Their texts don't matter, so none are written.
    """
    t = Tables(spark, tables_dir)
    messages = _schedule(t, ("completed", "no_show")).withColumn("message", F.lit(None).cast("string"))
    balances = tenants.usage_summary(t.raw("companies"), t.message_balances())
    outbox = reminders.reminder_outbox(messages, balances)
    return reminders.reminder_effect(outbox, t.raw("bookings"))
