"""Per-company lookups and settings: profiles, assistant settings, directories, balances.

Lookups that the service answers one request at a time (by email, dialled number or public
reference) become directory tables: one row per normalised key with the company a lookup
returns (the lowest id) and how many companies claim the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import money, text
from slotwise.operators.components import connected_components

# Phone-assistant defaults of the data layer: line type, premium rate (cents), maximum call
# minutes and silence seconds.
DEFAULT_LINE_TYPE = "standard"
DEFAULT_PREMIUM_RATE_CENTS = 10
DEFAULT_MAX_MINUTES = 8
DEFAULT_IDLE_SECONDS = 25

# Message balance of a company without a balance row: WhatsApp credits, SMS credits,
# e-mail limit, e-mails used.
DEFAULT_BALANCE = {"whatsapp_credits": 0, "sms_credits": 0, "email_limit": 1000, "email_used": 0}

# Call-minute bundles offered per country of the assistant number: (minutes, price in euro).
MINUTE_BUNDLE_PLANS = {
    "BE": [(100, "10.00"), (250, "20.00"), (500, "30.00")],
    "NL": [(100, "10.00"), (250, "20.00"), (500, "30.00")],
}

# Provider that supplies new assistant numbers per country; any other country uses "twilio".
NUMBER_PROVIDERS = {"BE": "zadarma", "NL": "zadarma"}
FALLBACK_NUMBER_PROVIDER = "twilio"

# Reminder settings of a company without a stored row (the data layer's template).
# The texts are Dutch; {klantnaam}, {datum}, {tijd} and {bedrijfsnaam} are the customer
# name, date, time and company name.
DEFAULT_REMINDER_SETTINGS = {
    "active": False,
    "rem1_days_before": 1,
    "rem1_time": "09:00",
    "rem1_sms": False,
    "rem1_whatsapp": False,
    "rem1_email": True,
    "rem1_message_sms": "Beste {klantnaam}, dit is een herinnering voor uw afspraak op {datum} om {tijd}.",
    "rem1_message_whatsapp": "Beste {klantnaam}, we zien u graag op {datum} om {tijd}.",
    "rem1_message_email": (
        "Beste {klantnaam},\n\n"
        "Dit is een herinnering voor uw afspraak op {datum} om {tijd}.\n\n"
        "Met vriendelijke groeten,\n{bedrijfsnaam}"
    ),
    "rem2_minutes_before": 60,
    "rem2_sms": False,
    "rem2_whatsapp": False,
    "rem2_email": False,
    "rem2_message_sms": "Beste {klantnaam}, uw afspraak start om {tijd}. Tot zo!",
    "rem2_message_whatsapp": "Hi {klantnaam}, uw afspraak begint om {tijd}. Tot zo!",
    "rem2_message_email": (
        "Beste {klantnaam},\n\n"
        "Uw afspraak start bijna, om {tijd}.\n\n"
        "Met vriendelijke groeten,\n{bedrijfsnaam}"
    ),
}

REMINDER_FIELDS = list(DEFAULT_REMINDER_SETTINGS)
REMINDER_TEXTS = [f for f in REMINDER_FIELDS if "_message_" in f]


def company_profiles(companies: DataFrame, domain: str) -> DataFrame:
    """Profile per company with its public booking link ``https://{slug}.{domain}``."""
    slug = text.blank_to_null(F.col("slug"))
    return companies.select(
        F.col("id").alias("company_id"),
        "name",
        "email",
        slug.alias("slug"),
        text.blank_to_null(F.col("logo_path")).alias("logo_path"),
        F.coalesce(F.col("paid"), F.lit(False)).alias("paid"),
        F.coalesce(F.col("ai_local_minutes_balance"), F.lit(0)).cast("long").alias("minutes_balance"),
        F.concat(F.lit("https://"), slug, F.lit("."), F.lit(domain)).alias("public_url"),
    )


def _line_type():
    lt = F.col("ai_line_type")
    return F.when(lt.isNull() | (lt == ""), F.lit(DEFAULT_LINE_TYPE)).otherwise(lt)


def assistant_settings(companies: DataFrame) -> DataFrame:
    """Stored assistant settings with the data layer's defaults; stored zeros are kept."""
    return companies.select(
        F.col("id").alias("company_id"),
        F.coalesce("ai_assistant_enabled", F.lit(False)).alias("enabled"),
        F.col("ai_phone_number").alias("phone_number"),
        _line_type().alias("line_type"),
        F.coalesce("ai_premium_rate_cents", F.lit(DEFAULT_PREMIUM_RATE_CENTS)).cast("int").alias("premium_rate_cents"),
        F.coalesce("ai_guard_max_minutes", F.lit(DEFAULT_MAX_MINUTES)).cast("int").alias("max_minutes"),
        F.coalesce("ai_guard_idle_seconds", F.lit(DEFAULT_IDLE_SECONDS)).cast("int").alias("idle_seconds"),
        F.coalesce("ai_guard_hangup_after_booking", F.lit(True)).alias("hangup_after_booking"),
        F.coalesce("ai_tariff_announce", F.lit(True)).alias("tariff_announce"),
        F.coalesce("ai_instructions", F.lit("")).alias("instructions"),
    )


def effective_number(phone: F.Column) -> F.Column:
    """The number the admin screen works with: stripped, '' for none or an old 0800 number."""
    stripped = text.strip_ws(F.coalesce(phone, F.lit("")))
    return F.when(stripped.startswith("0800"), F.lit("")).otherwise(stripped)


def _nonzero_or(col: str, default: int) -> F.Column:
    c = F.col(col)
    return F.when(c.isNull() | (c == 0), F.lit(default)).otherwise(c).cast("int")


def effective_assistant_settings(companies: DataFrame) -> DataFrame:
    """Assistant settings as the admin screen applies them.

    Text is stripped, old 0800 numbers are blanked, zero limits get the defaults, hang-up after
    booking is always on and the country follows the number's prefix.
    """
    number = effective_number(F.col("ai_phone_number"))
    return companies.select(
        F.col("id").alias("company_id"),
        F.coalesce("ai_assistant_enabled", F.lit(False)).alias("enabled"),
        number.alias("phone_number"),
        _line_type().alias("line_type"),
        _nonzero_or("ai_guard_max_minutes", DEFAULT_MAX_MINUTES).alias("max_minutes"),
        _nonzero_or("ai_guard_idle_seconds", DEFAULT_IDLE_SECONDS).alias("idle_seconds"),
        F.lit(True).alias("hangup_after_booking"),
        F.coalesce("ai_tariff_announce", F.lit(True)).alias("tariff_announce"),
        text.strip_ws(F.coalesce("ai_instructions", F.lit(""))).alias("instructions"),
        text.country_of_number(number).alias("country"),
    )


def email_directory(companies: DataFrame) -> DataFrame:
    """For each email folded to ASCII lower case: the company a login lookup returns."""
    return (
        companies.filter(F.col("email").isNotNull())
        .groupBy(text.ascii_lower(F.col("email")).alias("email_key"))
        .agg(F.min("id").alias("company_id"), F.count(F.lit(1)).alias("claimants"))
    )


def email_lookup_key(request_email: F.Column) -> F.Column:
    """The directory key a login request matches: stripped, ASCII lower-cased."""
    return text.ascii_lower(text.strip_ws(request_email))


def lookup_by_email(requests: DataFrame, companies: DataFrame) -> DataFrame:
    """The company a login lookup returns for each request (request_id, value), or NULL.

    The request is stripped and ASCII lower-cased and matched against the email directory, so
    the lowest id among companies whose email differs only in A-Z case wins.
    """
    directory = email_directory(companies).select("email_key", "company_id")
    keyed = requests.withColumn("email_key", email_lookup_key(F.col("value")))
    return keyed.join(directory, "email_key", "left").select("request_id", "value", "company_id")


def lookup_by_phone(requests: DataFrame, companies: DataFrame) -> DataFrame:
    """The company that answers each dialled number (request_id, value), or NULL.

    Spaces are ignored on both sides; a NULL or empty request matches nothing.
    """
    directory = phone_directory(companies).select("number_key", "company_id")
    keyed = requests.withColumn("number_key", text.remove_spaces(F.col("value")))
    return keyed.join(directory, "number_key", "left").select("request_id", "value", "company_id")


def linked_accounts(companies: DataFrame) -> DataFrame:
    """Groups of companies that share an email or assistant number, directly or through others.

    Every company is linked to the lowest id that has the same value, never to all of them, so a value
    that many companies share costs one link each. ``group_id`` is the lowest id of a group.
    """
    values = F.array(
        F.struct(F.lit("email").alias("kind"), email_lookup_key(F.col("email")).alias("value")),
        F.struct(F.lit("phone").alias("kind"), text.remove_spaces(F.col("ai_phone_number")).alias("value")),
    )
    used = companies.select("id", F.explode(values).alias("v")).select("id", "v.kind", "v.value").where("value <> ''")
    lowest = used.groupBy("kind", "value").agg(F.min("id").alias("_lowest"))
    links = connected_components(used.join(lowest, ["kind", "value"]).where("id <> _lowest").select("id", "_lowest"))
    groups = companies.select(F.col("id").alias("node")).join(links, "node", "left").select(F.col("node").alias("company_id"), F.coalesce("component", "node").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select("company_id", "group_id", "group_size")


def phone_directory(companies: DataFrame) -> DataFrame:
    """For each dialled number with spaces removed: the company that answers (lowest id)."""
    key = text.remove_spaces(F.col("ai_phone_number"))
    name = F.col("name") if "name" in companies.columns else F.lit(None).cast("string")
    return (
        companies.select(key.alias("number_key"), "id", name.alias("name"))
        .filter(F.col("number_key").isNotNull() & (F.col("number_key") != ""))
        .groupBy("number_key")
        .agg(
            F.min("id").alias("company_id"),
            F.count(F.lit(1)).alias("claimants"),
            F.min_by("name", "id").alias("company_name"),
        )
    )


def resolve_company_refs(refs: DataFrame, companies: DataFrame) -> DataFrame:
    """Resolve references by exact slug first, then an all-digit reference as an id."""
    by_slug = companies.filter(F.col("slug").isNotNull()).groupBy(F.col("slug").alias("ref")).agg(
        F.min("id").alias("_slug_id")
    )
    ids = companies.select(F.col("id").alias("_id_id"))
    digits = F.col("ref").rlike("^[0-9]+\\z")
    keyed = refs.select("ref").withColumn(
        "_as_id", F.when(digits, F.col("ref").try_cast("long"))
    )
    joined = keyed.join(by_slug, "ref", "left").join(ids, F.col("_as_id") == F.col("_id_id"), "left")
    return joined.select(
        "ref",
        F.coalesce("_slug_id", "_id_id").alias("company_id"),
        F.when(F.col("_slug_id").isNotNull(), F.lit("slug"))
        .when(F.col("_id_id").isNotNull(), F.lit("id"))
        .alias("matched_by"),
    )


def resolve_reminder_settings(companies: DataFrame, settings: DataFrame) -> DataFrame:
    """One complete reminder settings row per company, stored or the default template."""
    stored = settings.select(
        "company_id", *[F.col(c).alias(f"_s_{c}") for c in REMINDER_FIELDS]
    ).withColumn("_has", F.lit(True))
    joined = companies.select(F.col("id").alias("company_id")).join(stored, "company_id", "left")
    has = F.coalesce(F.col("_has"), F.lit(False))
    cols = [F.col("company_id"), has.alias("has_row")]
    for field in REMINDER_FIELDS:
        default = DEFAULT_REMINDER_SETTINGS[field]
        value = F.col(f"_s_{field}")
        if field in REMINDER_TEXTS:
            value = F.coalesce(value, F.lit(""))
        elif field in ("rem1_days_before", "rem2_minutes_before"):
            value = value.cast("long")
        cols.append(F.when(has, value).otherwise(F.lit(default)).alias(field))
    return joined.select(*cols)


def usage_summary(companies: DataFrame, balances: DataFrame) -> DataFrame:
    """Message counters, e-mail allowance left and call minutes per company."""
    joined = companies.select(
        F.col("id").alias("company_id"), "ai_local_minutes_balance"
    ).join(balances, "company_id", "left")
    counters = [
        F.coalesce(F.col(c), F.lit(v)).cast("long").alias(c) for c, v in DEFAULT_BALANCE.items()
    ]
    return joined.select("company_id", *counters, "ai_local_minutes_balance").select(
        "company_id",
        *DEFAULT_BALANCE,
        F.greatest(F.col("email_limit") - F.col("email_used"), F.lit(0)).alias("email_left"),
        F.coalesce("ai_local_minutes_balance", F.lit(0)).cast("long").alias("ai_minutes"),
    )


def _plans_column() -> F.Column:
    entries = [
        F.struct(
            F.lit(country).alias("country"),
            F.lit(minutes).cast("int").alias("minutes"),
            F.lit(price).cast(money.CENTS).alias("price"),
        )
        for country, plans in MINUTE_BUNDLE_PLANS.items()
        for minutes, price in plans
    ]
    return F.array(*entries)


def minute_bundle_offers(companies: DataFrame) -> DataFrame:
    """Minute bundles for the country of each company's effective assistant number."""
    country = text.country_of_number(effective_number(F.col("ai_phone_number")))
    offers = companies.select(F.col("id").alias("company_id"), country.alias("_country")).select(
        "company_id",
        F.explode(F.filter(_plans_column(), lambda p: p["country"] == F.col("_country"))).alias("p"),
    )
    return offers.select(
        "company_id",
        F.col("p.country").alias("country"),
        F.col("p.minutes").alias("minutes"),
        F.col("p.price").alias("price"),
        (F.col("p.price").cast("double") / F.col("p.minutes")).alias("price_per_minute"),
    )


def number_provisioning_plan(requests: DataFrame, companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (company, country) request: keep the current number or buy one, and from whom.

    Returns the plan and the rejected requests (unknown company).
    """
    existing = companies.select(
        F.col("id").alias("company_id"),
        text.strip_ws(F.coalesce("ai_phone_number", F.lit(""))).alias("_existing"),
    )
    joined = requests.join(existing, "company_id", "left")
    known = F.col("_existing").isNotNull()
    keep = (F.col("_existing") != "") & ~F.col("_existing").startswith("0800")
    providers = F.create_map(*[F.lit(x) for kv in NUMBER_PROVIDERS.items() for x in kv])
    provider = F.coalesce(F.try_element_at(providers, F.col("country")), F.lit(FALLBACK_NUMBER_PROVIDER))
    plan = joined.filter(known).select(
        "company_id",
        "country",
        F.when(keep, F.lit("keep")).otherwise(F.lit("buy")).alias("action"),
        F.when(keep, F.col("_existing")).alias("number"),
        F.when(~keep, provider).alias("provider"),
        F.when(~keep, F.lit(DEFAULT_LINE_TYPE)).alias("line_type"),
        F.lit(None).cast("int").alias("premium_rate_cents"),
    )
    rejects = joined.filter(~known).select("company_id", "country", F.lit("unknown_company").alias("reason"))
    return plan, rejects
