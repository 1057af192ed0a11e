"""Appointment reminders: when they are due, what they say, and which can be sent.

Reminder 1 goes out a number of days before the appointment at a set time of day; reminder 2
a number of minutes before the start. Times are wall-clock values without zone, like the
appointments themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import clock
from slotwise.operators import keys
from slotwise.operators.tenants import DEFAULT_REMINDER_SETTINGS

CHANNELS = ["sms", "whatsapp", "email"]


def reminder_schedule(
    bookings: DataFrame, resolved_settings: DataFrame, statuses: tuple[str, ...] = ("scheduled",)
) -> DataFrame:
    """Due time per booking with one of the ``statuses``, reminder and enabled channel of active settings.

    ``bookings`` is typed (see ``ingest.type_bookings``); ``resolved_settings`` comes from
    ``tenants.resolve_reminder_settings``. Rows due after the booking start are dropped.
    """
    active = resolved_settings.filter(F.col("active"))
    booked = bookings.filter(
        F.col("status").isin(*statuses) & F.col("date").isNotNull() & F.col("start_min").isNotNull()
    ).select(F.col("id").alias("booking_id"), "company_id", "date", "start_min", "customer")
    joined = booked.join(active, "company_id", "inner")
    rem1_at = clock.at_minute(
        F.date_sub(F.col("date"), F.col("rem1_days_before").try_cast("int")),
        clock.parse_hhmm_lenient(F.col("rem1_time")),
    )
    rem2_at = clock.at_minute(F.col("date"), F.col("start_min") - F.col("rem2_minutes_before"))
    entries = F.array(
        *[
            F.struct(
                F.lit(r).alias("reminder"),
                F.lit(ch).alias("channel"),
                F.col(f"rem{r}_{ch}").alias("on"),
                (rem1_at if r == 1 else rem2_at).alias("due_at"),
                F.col(f"rem{r}_message_{ch}").alias("template"),
            )
            for r in (1, 2)
            for ch in CHANNELS
        ]
    )
    starts = clock.at_minute(F.col("date"), F.col("start_min"))
    return (
        joined.select("booking_id", "company_id", "date", "start_min", "customer", starts.alias("_start"), F.explode(entries).alias("e"))
        .filter(F.col("e.on") & (F.col("e.due_at") <= F.col("_start")))
        .select(
            "booking_id",
            "company_id",
            F.col("e.reminder").cast("int").alias("reminder"),
            F.col("e.channel").alias("channel"),
            F.col("e.due_at").alias("due_at"),
            F.col("e.template").alias("template"),
            "date",
            "start_min",
            "customer",
        )
    )


def _default_template():
    pairs = []
    for r in (1, 2):
        for ch in CHANNELS:
            pairs += [F.lit(f"{r}:{ch}"), F.lit(DEFAULT_REMINDER_SETTINGS[f"rem{r}_message_{ch}"])]
    return F.create_map(*pairs)


def render_reminder_messages(schedule: DataFrame, companies: DataFrame) -> DataFrame:
    """Fill each scheduled reminder's template; an empty template uses the default text.

    {datum}, {tijd} and {bedrijfsnaam} are replaced first and {klantnaam} last, so text inside
    a customer name is never substituted. Unknown placeholders stay; NULL values become ''.
    """
    names = companies.select(F.col("id").alias("company_id"), F.col("name").alias("_company"))
    key = F.concat(F.col("reminder").cast("string"), F.lit(":"), F.col("channel"))
    template = F.when(
        F.coalesce(F.col("template"), F.lit("")) == "", F.element_at(_default_template(), key)
    ).otherwise(F.col("template"))
    msg = F.replace(template, F.lit("{datum}"), F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit("")))
    msg = F.replace(msg, F.lit("{tijd}"), F.coalesce(clock.format_hhmm(F.col("start_min")), F.lit("")))
    msg = F.replace(msg, F.lit("{bedrijfsnaam}"), F.coalesce(F.col("_company"), F.lit("")))
    msg = F.replace(msg, F.lit("{klantnaam}"), F.coalesce(F.col("customer"), F.lit("")))
    return schedule.join(names, "company_id", "left").select(
        "booking_id", "reminder", "channel", "due_at", msg.alias("message"), "company_id"
    )


def reminder_outbox(
    messages: DataFrame,
    balances: DataFrame,
    window_start=None,
    window_end=None,
    sent: DataFrame | None = None,
) -> DataFrame:
    """Messages due in ``[window_start, window_end)`` (open when None), sendable while credit lasts.

    Each message costs one credit of its channel (e-mail: one of the allowance), taken in order
    of due time, booking, reminder and channel; a refusal consumes nothing. As every message
    costs exactly one, the first ``available`` messages of a company and channel are sendable,
    so a rank replaces the sequential fold. ``balances`` is ``tenants.usage_summary``.
    """
    due = messages
    if window_start is not None:
        due = due.filter(F.col("due_at") >= F.lit(window_start).cast("timestamp_ntz"))
    if window_end is not None:
        due = due.filter(F.col("due_at") < F.lit(window_end).cast("timestamp_ntz"))
    if sent is not None:
        due = due.join(sent.select("booking_id", "reminder", "channel"), ["booking_id", "reminder", "channel"], "left_anti")
    order = [F.col("due_at"), F.col("booking_id"), F.col("reminder"), F.col("channel")]
    # Distributed ranks: a company with a third of all reminders is numbered across many tasks.
    ranked = keys.rank_within(keys.rank_within(due, ["company_id", "channel"], order, "_rank"), ["company_id"], order)
    credit = balances.select(
        "company_id",
        F.col("sms_credits").alias("_sms"),
        F.col("whatsapp_credits").alias("_whatsapp"),
        (F.col("email_limit") - F.col("email_used")).alias("_email"),
    )
    available = (
        F.when(F.col("channel") == "sms", F.col("_sms"))
        .when(F.col("channel") == "whatsapp", F.col("_whatsapp"))
        .otherwise(F.col("_email"))
    )
    return ranked.join(credit, "company_id", "left").select(
        "booking_id",
        "reminder",
        "channel",
        "company_id",
        "due_at",
        "message",
        F.coalesce(F.col("_rank") <= available, F.lit(False)).alias("sendable"),
        "position",
    )


def balances_after_outbox(outbox: DataFrame, balances: DataFrame) -> DataFrame:
    """Opening balances minus the credits the sendable messages consume."""
    used = outbox.filter("sendable").groupBy("company_id").agg(
        *[F.count(F.when(F.col("channel") == c, F.lit(1))).alias(f"_used_{c}") for c in CHANNELS]
    )
    return balances.join(used, "company_id", "left").select(
        "company_id",
        (F.col("whatsapp_credits") - F.coalesce("_used_whatsapp", F.lit(0))).alias("whatsapp_credits"),
        (F.col("sms_credits") - F.coalesce("_used_sms", F.lit(0))).alias("sms_credits"),
        "email_limit",
        (F.col("email_used") + F.coalesce("_used_email", F.lit(0))).alias("email_used"),
    )


def reminder_effect(outbox: DataFrame, bookings: DataFrame) -> DataFrame:
    """No-show rate of appointments with a sendable reminder against those without one.

    Per company, over bookings with status completed or no_show: ``reminded`` is true when the
    outbox holds at least one sendable message for the booking. The outbox is reduced to one
    row per booking before the join, so the join is one-to-one.
    """
    reminded = outbox.filter("sendable").select("booking_id").distinct().withColumn("reminded", F.lit(True))
    outcomes = bookings.filter(F.col("status").isin("completed", "no_show")).select(
        F.col("id").alias("booking_id"), "company_id", (F.col("status") == "no_show").alias("_missed")
    )
    return (
        outcomes.join(reminded, "booking_id", "left")
        .withColumn("reminded", F.coalesce("reminded", F.lit(False)))
        .groupBy("company_id", "reminded")
        .agg(F.count(F.lit(1)).alias("bookings"), F.count(F.when(F.col("_missed"), F.lit(1))).alias("no_shows"))
        .withColumn("no_show_rate", F.col("no_shows") / F.col("bookings"))
    )
