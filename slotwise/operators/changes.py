"""Change merges: batches of inserts, updates and deletes applied to table snapshots.

A change table carries a unique ``seq`` that stands for call order. Each merge returns the
result rows and, where a change can be refused, ``rejects`` (key, reason) instead of failing.
Snapshots are never updated in place: callers write the next snapshot to a new folder.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import clock, money, text
from slotwise.operators import keys
from slotwise.operators.reports import STATUSES
from slotwise.operators.tenants import DEFAULT_BALANCE, REMINDER_FIELDS


class Merged(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def _first_reason(df: DataFrame, checks) -> DataFrame:
    reason = F.lit(None).cast("string")
    for failed, label in reversed(checks):
        reason = F.when(failed, F.lit(label)).otherwise(reason)
    return df.withColumn("_reason", reason)


def _known(df: DataFrame, company_ids: DataFrame) -> DataFrame:
    ids = company_ids.select(F.col("id").alias("_cid")).distinct().withColumn("_known", F.lit(True))
    return df.join(ids, df["company_id"] == ids["_cid"], "left").drop("_cid")


def register_companies(signups: DataFrame, companies: DataFrame | None = None) -> Merged:
    """New unpaid companies from sign-ups (seq, name, email, created_at), in seq order.

    Name and email are stripped; an empty one is rejected ('empty'), and an email equal (case-sensitive)
    to a stored one or one accepted earlier is rejected ('duplicate_email'). Accepted sign-ups get ids
    above those of the stored ``companies`` (by default none) and the first free slug of their name.
    """
    cleaned = signups.select(
        "seq",
        text.strip_ws(F.col("name")).alias("name"),
        text.strip_ws(F.col("email")).alias("email"),
        F.col("created_at"),
    )
    if companies is None:
        companies = signups.sparkSession.createDataFrame([], "id BIGINT, email STRING, slug STRING")
    empty = F.coalesce(F.col("name"), F.lit("")).eqNullSafe("") | F.coalesce(F.col("email"), F.lit("")).eqNullSafe("")
    firsts = cleaned.filter(~empty).groupBy("email").agg(F.min("seq").alias("_first"))
    stored = companies.select("email").distinct().withColumn("_stored", F.lit(True))
    checked = _first_reason(
        cleaned.join(firsts.join(stored, "email", "left"), "email", "left"),
        [(empty, "empty"), (F.col("_stored") | (F.col("seq") != F.col("_first")), "duplicate_email")],
    )
    accepted = checked.filter(F.col("_reason").isNull()).drop("_reason", "_first", "_stored")
    rejects = checked.filter(F.col("_reason").isNotNull()).select("seq", "name", "email", F.col("_reason").alias("reason"))
    with_ids = keys.assign_ids(accepted, ["seq"], keys.max_id(companies), "company_id")
    slugs = keys.assign_slugs(with_ids.select(F.col("seq").alias("_row"), F.col("seq").alias("_order"), "name"), companies.select("slug"))
    rows = with_ids.join(slugs.withColumnRenamed("_row", "seq"), "seq").select(
        "seq",
        "company_id",
        "name",
        "email",
        "slug",
        F.lit(False).alias("paid"),
        F.lit(0).cast("long").alias("ai_local_minutes_balance"),
        "created_at",
    )
    return Merged(rows, rejects)


def default_balances(company_ids: DataFrame) -> DataFrame:
    """A default message balance row per company id."""
    return company_ids.select(
        F.col("company_id"), *[F.lit(v).cast("long").alias(c) for c, v in DEFAULT_BALANCE.items()]
    )


def backfill_slugs(companies: DataFrame) -> DataFrame:
    """Give companies without a slug the first free one, in ascending id order.

    Returns (id, slug, backfilled) for every company; stored slugs are untouched.
    """
    missing = F.col("slug").isNull() | (F.col("slug") == "")
    needing = companies.filter(missing).select(
        F.col("id").alias("_row"), F.col("id").alias("_order"), "name"
    )
    taken = companies.filter(~missing).select("slug")
    assigned = keys.assign_slugs(needing, taken)
    return companies.select("id", "slug").join(
        assigned.select(F.col("_row").alias("id"), F.col("slug").alias("_new")), "id", "left"
    ).select(
        "id",
        F.coalesce("_new", "slug").alias("slug"),
        F.col("_new").isNotNull().alias("backfilled"),
    )


def merge_categories(categories: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert missing (company, name) pairs in seq order; return the id for every request.

    The first request of a new pair creates it and fixes its description; existing pairs never
    change. New ids continue above the highest stored id in order of creation. Returns
    (per-request rows, new categories snapshot).
    """
    firsts = requests.groupBy("company_id", "name").agg(
        F.min("seq").alias("_first_seq"),
        F.min_by("description", "seq").alias("description"),
    )
    existing = categories.select("company_id", "name", F.col("id").alias("_existing_id"))
    new_pairs = firsts.join(existing, ["company_id", "name"], "left_anti")
    created = keys.assign_ids(new_pairs, ["_first_seq"], keys.max_id(categories), "id")
    all_pairs = existing.select("company_id", "name", F.col("_existing_id").alias("category_id"), F.lit(None).cast("long").alias("_first_seq")).unionByName(
        created.select("company_id", "name", F.col("id").alias("category_id"), "_first_seq")
    )
    rows = requests.join(all_pairs, ["company_id", "name"], "left").select(
        "seq",
        "company_id",
        "name",
        "category_id",
        F.coalesce(F.col("seq") == F.col("_first_seq"), F.lit(False)).alias("created"),
    )
    snapshot = categories.select("id", "company_id", "name", "description").unionByName(
        created.select("id", "company_id", "name", "description")
    )
    return rows, snapshot


def apply_category_requests(categories: DataFrame, requests: DataFrame, company_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add requested categories to the stored ones, in ``seq`` order.

    Each request gets the category of its company with exactly its name: a stored one ('existing', the
    lowest id if several), or one created by the first request for it ('created', later 'existing').
    Requests of unknown companies ('unknown_company') or without a name ('no_name') get none. Existing
    categories never change, and new ids follow the highest stored one without gaps. Returns the requests
    with their outcome, and the new categories alone.
    """
    pair = ["company_id", "name"]
    outcome = F.when(F.col("_known").isNull(), "unknown_company").when(F.col("name").isNull(), "no_name")
    checked = _known(requests, company_ids).withColumn("_refused", outcome).drop("_known")
    stored = categories.groupBy(*pair).agg(F.min(F.struct("id", "description")).alias("_kept"))
    first = checked.where("_refused IS NULL").groupBy(*pair).agg(F.min(F.struct("seq", "description")).alias("_first"))
    fresh = first.join(stored, pair, "left_anti").select(*pair, F.col("_first.seq").alias("_seq"), "_first.description")
    created = keys.assign_ids(fresh, ["_seq"], keys.max_id(categories), "id")
    listed = stored.select(*pair, F.lit(None).cast("long").alias("_seq"), "_kept.description", "_kept.id").unionByName(created)
    listed = listed.select(*pair, "_seq", F.col("description").alias("_description"), F.col("id").alias("_id"))
    use = F.col("_refused").isNull()
    rows = checked.join(listed, pair, "left").select(
        "seq",
        *pair,
        F.coalesce("_refused", F.when(F.col("seq") == F.col("_seq"), "created").otherwise("existing")).alias("outcome"),
        F.when(use, F.col("_id")).alias("category_id"),
        F.when(use, F.col("_description")).alias("description"),
    )
    return rows, created.select("id", *pair, "description")


def append_services(services: DataFrame, requests: DataFrame, company_ids: DataFrame) -> Merged:
    """Validated service inserts with ids above the highest stored id; duplicates allowed."""
    checked = _first_reason(
        _known(requests, company_ids),
        [
            (F.col("_known").isNull(), "unknown_company"),
            (text.is_blank(F.col("name")), "empty_name"),
            ((F.col("price") < 0) | (F.col("duration") < 0), "negative"),
        ],
    ).drop("_known")
    accepted = checked.filter(F.col("_reason").isNull()).drop("_reason")
    rejects = checked.filter(F.col("_reason").isNotNull()).select("seq", F.col("_reason").alias("reason"))
    rows = keys.assign_ids(accepted, ["seq"], keys.max_id(services), "id").select(
        "seq",
        "id",
        "company_id",
        "name",
        money.to_cents(F.col("price")).alias("price"),
        F.col("duration").cast("int").alias("duration"),
        "category",
        "description",
        F.col("is_active").cast("boolean").alias("is_active"),
    )
    return Merged(rows, rejects)


def append_availability(availability: DataFrame, requests: DataFrame, company_ids: DataFrame) -> Merged:
    """Validated weekly windows stored to the minute; day, order and overlap unchecked."""
    typed = requests.withColumn("_s", clock.parse_hhmm(F.col("start_time"))).withColumn(
        "_e", clock.parse_hhmm(F.col("end_time"))
    )
    checked = _first_reason(
        _known(typed, company_ids),
        [
            (F.col("_known").isNull(), "unknown_company"),
            (F.col("_s").isNull() | F.col("_e").isNull(), "bad_time"),
        ],
    ).drop("_known")
    accepted = checked.filter(F.col("_reason").isNull()).drop("_reason")
    rejects = checked.filter(F.col("_reason").isNotNull()).select("seq", F.col("_reason").alias("reason"))
    rows = keys.assign_ids(accepted, ["seq"], keys.max_id(availability), "id").select(
        "seq",
        "id",
        "company_id",
        "day",
        clock.format_hhmm(F.col("_s")).alias("start_time"),
        clock.format_hhmm(F.col("_e")).alias("end_time"),
    )
    return Merged(rows, rejects)


class CreatedBookings(NamedTuple):
    bookings: DataFrame
    items: DataFrame
    rejects: DataFrame


def booking_totals(items_col: str = "items"):
    """Total minutes and exact total price of an item list; NULL fields count as 0."""
    minutes = F.aggregate(
        F.col(items_col), F.lit(0).cast("long"), lambda acc, it: acc + F.coalesce(it["duration"], F.lit(0)).cast("long")
    )
    price = F.aggregate(
        F.col(items_col),
        F.lit(0).cast(money.TOTAL),
        lambda acc, it: (acc + F.coalesce(money.to_cents(it["price"]), F.lit(0).cast(money.CENTS))).cast(money.TOTAL),
    )
    return minutes, price


def check_requests(requests: DataFrame, company_ids: DataFrame, key: str = "seq") -> Merged:
    """Typed booking requests with their totals, and those refused.

    Requests are refused for an unknown company, a date that is not a real YYYY-MM-DD date or a start
    that is not H:MM/HH:MM. Overlap and opening hours are not checked.
    """
    minutes, price = booking_totals()
    typed = requests.select(
        key,
        "company_id",
        "customer",
        clock.parse_iso_date(F.col("date")).alias("date"),
        clock.parse_hhmm(F.col("start_time")).alias("start_min"),
        "items",
        F.col("created_at").cast("timestamp").alias("created_at"),
    )
    checked = _first_reason(
        _known(typed, company_ids),
        [
            (F.col("_known").isNull(), "unknown_company"),
            (F.col("date").isNull(), "bad_date"),
            (F.col("start_min").isNull(), "bad_start_time"),
        ],
    ).drop("_known")
    rejects = checked.filter(F.col("_reason").isNotNull()).select(key, F.col("_reason").alias("reason"))
    accepted = checked.filter(F.col("_reason").isNull()).withColumn("_minutes", minutes)
    return Merged(
        accepted.select(
            key,
            "company_id",
            "customer",
            "date",
            "start_min",
            F.pmod(F.col("start_min") + F.col("_minutes"), F.lit(1440)).cast("int").alias("end_min"),
            price.cast(money.CENTS).alias("total_price"),
            F.col("_minutes").cast("int").alias("total_minutes"),
            F.lit("scheduled").alias("status"),
            "created_at",
            (F.col("start_min") + F.col("_minutes") >= 1440).alias("crosses_midnight"),
            "items",
        ),
        rejects,
    )


def item_columns(item: str) -> list:
    """The columns of a stored booking item, from an item of a request."""
    return [
        F.col(f"{item}.service_id").alias("service_id"),
        F.col(f"{item}.name").alias("name"),
        money.to_cents(F.col(f"{item}.price")).alias("price"),
        F.col(f"{item}.duration").cast("int").alias("duration"),
    ]


def create_bookings(
    requests: DataFrame, company_ids: DataFrame, bookings_high_water: int, items_high_water: int
) -> CreatedBookings:
    """One scheduled booking per valid request (see ``check_requests``), and one row per item.

    Booking ids continue above ``bookings_high_water`` in seq order and item ids above
    ``items_high_water`` in (seq, position) order, so a rerun gives the same ids.
    """
    checked = check_requests(requests, company_ids)
    numbered = keys.assign_ids(checked.rows, ["seq"], bookings_high_water, "id")
    bookings = numbered.select("seq", "id", *(c for c in checked.rows.columns if c != "seq"))
    exploded = bookings.select("seq", F.col("id").alias("booking_id"), F.posexplode("items").alias("pos", "it"))
    items = keys.assign_ids(exploded, ["seq", "pos"], items_high_water, "id").select("id", "booking_id", *item_columns("it"))
    return CreatedBookings(bookings.drop("items"), items, checked.rejects)


def normalized_status(status):
    """A requested status stripped and lower-cased."""
    return F.lower(text.strip_ws(status))


def apply_status_changes(bookings: DataFrame, changes: DataFrame) -> Merged:
    """Apply the latest valid status change per booking; invalid changes are rejected.

    A change is valid when its normalised status is one of the four statuses and the booking
    exists with the change's company. Invalid changes never hide earlier valid ones.
    """
    status = normalized_status(F.col("status"))
    owners = bookings.select(F.col("id").alias("booking_id"), F.col("company_id").alias("_owner"))
    typed = changes.select("seq", "company_id", "booking_id", status.alias("_status")).join(
        owners, "booking_id", "left"
    )
    checked = _first_reason(
        typed,
        [
            (~F.coalesce(F.col("_status").isin(STATUSES), F.lit(False)), "invalid_status"),
            (F.col("_owner").isNull() | (F.col("_owner") != F.col("company_id")), "no_such_booking"),
        ],
    )
    valid = checked.filter(F.col("_reason").isNull())
    rejects = checked.filter(F.col("_reason").isNotNull()).select("seq", F.col("_reason").alias("reason"))
    latest = valid.groupBy("booking_id").agg(
        F.max_by("_status", "seq").alias("_new"), F.max("seq").alias("last_seq")
    )
    rows = bookings.join(latest, bookings["id"] == latest["booking_id"], "left").select(
        "id",
        "company_id",
        F.coalesce("_new", "status").alias("status"),
        F.col("last_seq").isNotNull().alias("changed"),
        "last_seq",
    )
    return Merged(rows, rejects)


SERVICE_FIELDS = ["name", "price", "duration", "category", "description", "is_active"]


def patch_services(services: DataFrame, patches: DataFrame) -> DataFrame:
    """Partial service updates: per field, the non-NULL value with the highest seq wins.

    Patches carry (seq, id, six fields); NULL means unchanged. No tenant check; patches for
    unknown ids change nothing.
    """
    latest = patches.groupBy("id").agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"_p_{f}") for f in SERVICE_FIELDS]
    )
    joined = services.join(latest, "id", "left")
    return joined.select(
        "id",
        "company_id",
        *[F.coalesce(F.col(f"_p_{f}").cast(services.schema[f].dataType), F.col(f)).alias(f) for f in SERVICE_FIELDS],
    )


def delete_services(services: DataFrame, ids: DataFrame) -> DataFrame:
    """Services left after deleting ``ids`` (one column ``id``); booking items are not touched."""
    return services.join(ids.select("id").distinct(), "id", "left_anti")


# Company settings written together by one setter, and the columns each group replaces.
SETTING_GROUPS = {
    "logo": ["logo_path"],
    "instructions": ["ai_instructions"],
    "enabled": ["ai_assistant_enabled"],
    "number": ["ai_phone_number"],
    "line": ["ai_line_type", "ai_premium_rate_cents"],
    "safeguards": [
        "ai_guard_max_minutes", "ai_guard_idle_seconds", "ai_guard_hangup_after_booking", "ai_tariff_announce",
    ],
    "paid": ["paid"],
}
LINE_TYPES = ["standard", "premium"]


def update_company_settings(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply setting changes (seq, company_id, setting, the group's columns); last write wins.

    Each group is replaced as a whole by its latest change, NULL values included (a NULL
    number clears the number); untouched groups keep their stored values. A line type other
    than 'standard' or 'premium' is stored as 'standard'.
    """
    latest = changes.groupBy("company_id").agg(
        *[
            F.max_by(F.struct(*cols), F.when(F.col("setting") == group, F.col("seq"))).alias(f"_g_{group}")
            for group, cols in SETTING_GROUPS.items()
        ],
        *[F.max(F.when(F.col("setting") == group, F.lit(True))).alias(f"_has_{group}") for group in SETTING_GROUPS],
    )
    joined = companies.join(latest.withColumnRenamed("company_id", "id"), "id", "left")
    replaced = {}
    for group, cols in SETTING_GROUPS.items():
        for c in cols:
            value = F.col(f"_g_{group}.{c}")
            if c == "ai_line_type":
                value = F.when(value.isin(LINE_TYPES), value).otherwise(F.lit("standard"))
            replaced[c] = F.when(F.coalesce(F.col(f"_has_{group}"), F.lit(False)), value.cast(companies.schema[c].dataType)).otherwise(F.col(c))
    return joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in companies.columns])


def update_profiles(companies: DataFrame, changes: DataFrame) -> Merged:
    """Replace name and email per change (seq, id, name, email); slugs stay.

    A change is refused ('email_taken') when another company holds the email in the snapshot
    before the batch, or an earlier accepted change in the batch claimed it.
    """
    holders = companies.filter(F.col("email").isNotNull()).select(
        F.col("id").alias("_holder"), F.col("email").alias("_held")
    )
    clash = changes.join(
        holders, (changes["email"] == holders["_held"]) & (changes["id"] != holders["_holder"]), "left_semi"
    ).select("seq").withColumn("_clash", F.lit(True))
    flagged = changes.join(clash, "seq", "left")
    firsts = flagged.filter(F.col("_clash").isNull()).groupBy("email").agg(F.min("seq").alias("_first"))
    decided = flagged.join(firsts, "email", "left").withColumn(
        "_accepted", F.coalesce(F.col("_clash").isNull() & (F.col("seq") == F.col("_first")), F.lit(False))
    )
    last = decided.groupBy("id").agg(
        F.max_by(F.struct("name", "email", "_accepted"), F.when(F.col("_accepted"), F.col("seq"))).alias("_win"),
        F.max(F.when(~F.col("_accepted"), F.lit(True))).alias("_any_rejected"),
    )
    rejects = decided.filter(~F.col("_accepted")).select("seq", F.lit("email_taken").alias("reason"))
    won = F.col("_win._accepted") == F.lit(True)
    rows = companies.join(last, "id", "left").select(
        "id",
        F.when(won, F.col("_win.name")).otherwise(F.col("name")).alias("name"),
        F.when(won, F.col("_win.email")).otherwise(F.col("email")).alias("email"),
        "slug",
        F.coalesce(won & ~F.col("_win.email").eqNullSafe(F.col("email")), F.lit(False)).alias("changed"),
        F.coalesce(F.col("_any_rejected"), F.lit(False)).alias("rejected"),
    )
    return Merged(rows, rejects)


def upsert_reminder_settings(settings: DataFrame, changes: DataFrame, company_ids: DataFrame) -> Merged:
    """Insert or fully replace each company's 16 reminder fields; the latest seq wins.

    Existing rows keep their id; new rows get ids above the highest stored id in seq order.
    Changes for unknown companies are rejected.
    """
    known = _known(changes, company_ids)
    rejects = known.filter(F.col("_known").isNull()).select("seq", F.lit("unknown_company").alias("reason"))
    latest = (
        known.filter(F.col("_known"))
        .groupBy("company_id")
        .agg(F.max_by(F.struct("seq", *REMINDER_FIELDS), F.col("seq")).alias("_c"))
        .select("company_id", "_c.*")
    )
    stored = settings.select("id", "company_id", *REMINDER_FIELDS)
    ids = stored.select("company_id", "id")
    replaced = latest.join(ids, "company_id", "inner").withColumn("inserted", F.lit(False))
    fresh = latest.join(ids, "company_id", "left_anti")
    inserted = keys.assign_ids(fresh, ["seq"], keys.max_id(settings), "id").withColumn(
        "inserted", F.lit(True)
    )
    untouched = stored.join(latest.select("company_id"), "company_id", "left_anti").withColumn(
        "inserted", F.lit(False)
    )
    cols = ["company_id", "id", *REMINDER_FIELDS, "inserted"]
    rows = replaced.select(*cols).unionByName(inserted.select(*cols)).unionByName(untouched.select(*cols))
    return Merged(rows, rejects)


def cascade_delete_companies(tables: dict[str, DataFrame], removed_ids: DataFrame) -> dict[str, DataFrame]:
    """Remaining rows of the given tables after removing companies and everything under them.

    ``removed_ids`` has one column ``id``. Services, availability, bookings, reminder settings,
    balances and, if given, categories of removed companies go, and items of removed bookings.
    """
    gone = removed_ids.select(F.col("id").alias("company_id")).distinct()
    out = {"companies": tables["companies"].join(gone.withColumnRenamed("company_id", "id"), "id", "left_anti")}
    for name in tables.keys() - {"companies", "booking_items"}:
        out[name] = tables[name].join(gone, "company_id", "left_anti")
    removed_bookings = tables["bookings"].join(gone, "company_id", "left_semi").select(F.col("id").alias("booking_id"))
    out["booking_items"] = tables["booking_items"].join(removed_bookings, "booking_id", "left_anti")
    return out


def dormant_companies(companies: DataFrame, bookings: DataFrame) -> DataFrame:
    """Companies whose paid flag is not 1 and that have no bookings."""
    unpaid = companies.filter(~F.coalesce(F.col("paid") == 1, F.lit(False)))
    # One row per company with bookings, as a company may have very many of them.
    booked = bookings.select(F.col("company_id").alias("id")).distinct()
    return unpaid.join(booked, "id", "left_anti").select("id")


def reconcile_payments(sessions: DataFrame, company_ids: DataFrame) -> DataFrame:
    """Verdict and company per checkout session.

    The company reference is metadata's ``company_id`` (a JSON string or number). Only the
    exact status 'paid' can be true; a present, non-empty reference that is not an integer
    makes it false. A true verdict with an existing company id marks that company as paid.
    """
    unique = sessions.dropDuplicates(["session_id"])
    ref = F.get_json_object(F.col("metadata"), "$.company_id")
    stripped = text.strip_ws(ref)
    ref_id = F.when(stripped.rlike("^[+-]?[0-9]+\\z"), stripped.try_cast("long"))
    typed = unique.select("session_id", "payment_status", ref.alias("_ref"), ref_id.alias("ref_id"))
    bad_ref = F.col("_ref").isNotNull() & (F.col("_ref") != "") & F.col("ref_id").isNull()
    verdict = (F.col("payment_status") == "paid") & ~bad_ref
    ids = company_ids.select(F.col("id").alias("_cid")).withColumn("_exists", F.lit(True))
    return typed.withColumn("verdict", F.coalesce(verdict, F.lit(False))).join(
        ids, F.col("ref_id") == F.col("_cid"), "left"
    ).select(
        "session_id",
        "payment_status",
        "ref_id",
        "verdict",
        (F.col("verdict") & F.coalesce(F.col("_exists"), F.lit(False))).alias("marks_company"),
    )
