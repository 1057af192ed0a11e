"""Booking reports for every company at once: the admin bookings page and its analyses.

Input is the typed bookings table (see ``sources.ingest.type_bookings``); each report applies
its own validity rule, since a booking with an unreadable time still counts in revenue.
Revenue always sums amounts rounded to cents first. Ranked reports carry a per-company
``position`` instead of relying on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import clock, money, text
from slotwise.operators import keys

STATUSES = ["scheduled", "completed", "no_show", "cancelled"]


def customer_key(customer: Column) -> Column:
    """Customer identity: edge ASCII spaces removed, case kept; NULL when nothing is left."""
    return F.nullif(text.trim_spaces(customer), F.lit(""))


def daily_overview(bookings: DataFrame) -> DataFrame:
    """Bookings and revenue per company and date, newest date first; every status counts."""
    per_day = (
        bookings.filter(F.col("date").isNotNull())
        .groupBy("company_id", "date")
        .agg(
            F.count(F.lit(1)).alias("total_bookings"),
            F.sum("total_price").cast(money.TOTAL).alias("revenue"),
        )
    )
    order = Window.partitionBy("company_id").orderBy(F.col("date").desc())
    return per_day.withColumn("position", F.row_number().over(order))


def status_overview(bookings: DataFrame) -> DataFrame:
    """Number of bookings per company and exact stored status text."""
    return bookings.groupBy("company_id", "status").agg(F.count(F.lit(1)).alias("count"))


def _customer_totals(bookings: DataFrame) -> DataFrame:
    return (
        bookings.select("company_id", customer_key(F.col("customer")).alias("customer_key"), "date", "total_price")
        .filter(F.col("customer_key").isNotNull())
        .groupBy("company_id", "customer_key")
        .agg(
            F.count(F.lit(1)).alias("total_bookings"),
            F.sum("total_price").cast(money.TOTAL).alias("total_revenue"),
            F.max("date").alias("last_date"),
        )
    )


def customer_stats(bookings: DataFrame) -> DataFrame:
    """Bookings, revenue and last date per company and customer, busiest customers first.

    The position is a distributed rank (``keys.rank_within``): a company with millions of
    customers is ranked across many tasks.
    """
    order = [F.col("total_bookings").desc(), F.col("last_date").desc_nulls_last(), F.col("customer_key").asc()]
    return keys.rank_within(_customer_totals(bookings), ["company_id"], order)


def list_bookings(bookings: DataFrame) -> DataFrame:
    """Readable bookings, latest date and start first, with zero-padded times.

    The position is a distributed rank (``keys.rank_within``), so the largest company's
    bookings are numbered across many tasks rather than sorted in one.
    """
    readable = bookings.filter(
        F.col("date").isNotNull() & F.col("start_min").isNotNull() & F.col("end_min").isNotNull()
    ).select(
        "company_id",
        "id",
        "customer",
        "date",
        clock.format_hhmm(F.col("start_min")).alias("start_time"),
        clock.format_hhmm(F.col("end_min")).alias("end_time"),
        F.col("total_price").cast(money.CENTS).alias("total_price"),
        "status",
        "start_min",
    )
    order = [F.col("date").desc(), F.col("start_min").desc(), F.col("id").asc()]
    return keys.rank_within(readable, ["company_id"], order).drop("start_min")


def company_summary(bookings: DataFrame, customer_stats_df: DataFrame) -> DataFrame:
    """One row per company: bookings, revenue, customers, scheduled count and latest date."""
    totals = bookings.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.sum("total_price").cast(money.TOTAL).alias("revenue"),
        F.count(F.when(F.col("status") == "scheduled", F.lit(1))).alias("scheduled"),
        F.max("date").alias("last_date"),
    )
    customers = customer_stats_df.groupBy("company_id").agg(F.count(F.lit(1)).alias("customers"))
    return totals.join(customers, "company_id", "left").select(
        "company_id",
        "total_bookings",
        "revenue",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        "scheduled",
        "last_date",
    )


def monthly_revenue(bookings: DataFrame) -> DataFrame:
    """Bookings and revenue per company and month, plus per-company and overall totals.

    A rollup over (company, month): the per-company total has month NULL, the grand total has
    both NULL. Partial aggregation happens before the shuffle, so a hot company costs little.
    """
    rows = bookings.filter(F.col("date").isNotNull()).select(
        "company_id",
        F.date_format("date", "yyyy-MM").alias("month"),
        "total_price",
        F.col("status").isin("cancelled", "no_show").alias("_lost"),
    )
    return rows.rollup("company_id", "month").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("total_price").cast("decimal(20,2)").alias("revenue"),
        F.count(F.when(F.col("_lost"), F.lit(1))).alias("cancelled_or_no_show"),
    )


def top_customers(bookings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue per company, ties by customer key.

    The rank filter over the window lets Spark keep only ``k`` rows per company in each
    partition before the shuffle (window group limit), so a huge company ships k rows.
    """
    order = Window.partitionBy("company_id").orderBy(F.col("total_revenue").desc(), F.col("customer_key").asc())
    return (
        _customer_totals(bookings)
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("company_id", "rank", "customer_key", "total_revenue", "total_bookings")
    )


def no_show_rates(bookings: DataFrame) -> DataFrame:
    """Per company and customer: completed visits, no-shows and the no-show rate."""
    return (
        bookings.filter(F.col("status").isin("completed", "no_show"))
        .select("company_id", customer_key(F.col("customer")).alias("customer_key"), "status")
        .filter(F.col("customer_key").isNotNull())
        .groupBy("company_id", "customer_key")
        .agg(
            F.count(F.when(F.col("status") == "completed", F.lit(1))).alias("completed"),
            F.count(F.when(F.col("status") == "no_show", F.lit(1))).alias("no_shows"),
        )
        .withColumn(
            "no_show_rate", F.col("no_shows") / (F.col("completed") + F.col("no_shows"))
        )
    )


def customer_retention(bookings: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Per company and cohort month: new customers and those who came back within the horizon.

    A customer's cohort is the month of their first dated, non-cancelled booking; they count
    as returned when another such booking lies 1 to ``horizon_days`` days after it. Two
    aggregations (first date, then first later date) replace any per-customer list, so a
    customer with very many bookings costs no more than a partial aggregate.
    """
    visits = bookings.filter(F.col("date").isNotNull() & (F.col("status") != "cancelled")).select(
        "company_id", customer_key(F.col("customer")).alias("customer_key"), "date"
    ).filter(F.col("customer_key").isNotNull())
    firsts = visits.groupBy("company_id", "customer_key").agg(F.min("date").alias("first_date"))
    returns = (
        visits.join(firsts, ["company_id", "customer_key"])
        .filter(F.col("date") > F.col("first_date"))
        .groupBy("company_id", "customer_key")
        .agg(F.min("date").alias("next_date"))
    )
    cohorts = firsts.join(returns, ["company_id", "customer_key"], "left").select(
        "company_id",
        F.date_format("first_date", "yyyy-MM").alias("cohort_month"),
        (F.datediff("next_date", "first_date") <= horizon_days).alias("_back"),
    )
    return cohorts.groupBy("company_id", "cohort_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("_back"), F.lit(1))).alias("returned_90d"),
    ).withColumn("retention_rate", F.col("returned_90d") / F.col("customers"))


def approx_distinct_customers(bookings: DataFrame) -> DataFrame:
    """Distinct customers per company, counted exactly.

    The count runs as a two-stage distinct aggregation: (company, customer) pairs are
    de-duplicated map-side, shuffled on both keys (so a huge company spreads over many tasks)
    and counted per company. For typical tenants the de-duplicated pairs are far smaller than
    the dense HyperLogLog++ sketch each company would carry per partition (about 13 KB at 1%
    error), and small companies are where sketches miss by more than a few percent.
    """
    return bookings.groupBy("company_id").agg(
        F.countDistinct(customer_key(F.col("customer"))).cast("double").alias("approx_customers")
    )


def approx_price_quantiles(bookings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile booking price per company.

    ``percentile_approx`` keeps a mergeable summary per company, so the shuffle carries one
    small sketch per company and partition instead of the prices. An accuracy of 1000 keeps
    the rank error within 0.1% of the company's bookings (small companies are exact).
    """
    q = F.percentile_approx("total_price", [0.5, 0.9], accuracy)
    return bookings.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "company_id",
        "n",
        F.col("_q")[0].cast(money.CENTS).alias("p50"),
        F.col("_q")[1].cast(money.CENTS).alias("p90"),
    )


def service_popularity(items: DataFrame, bookings: DataFrame, services: DataFrame) -> DataFrame:
    """Per company and service: items, distinct bookings, item revenue and minutes."""
    joined = items.filter(F.col("service_id").isNotNull()).join(
        bookings.select(F.col("id").alias("booking_id"), "company_id"), "booking_id", "inner"
    )
    stats = joined.groupBy("company_id", "service_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("booking_id").alias("bookings"),
        F.sum(F.coalesce("price", F.lit(0).cast(money.CENTS))).cast(money.TOTAL).alias("item_revenue"),
        F.sum(F.coalesce("duration", F.lit(0))).cast("long").alias("item_minutes"),
    )
    names = services.select(F.col("id").alias("service_id"), F.col("name").alias("current_name"))
    return stats.join(names, "service_id", "left").select(
        "company_id", "service_id", "current_name", "items", "bookings", "item_revenue", "item_minutes"
    )


def booking_total_mismatch(bookings: DataFrame, items: DataFrame) -> DataFrame:
    """Bookings whose stored total or length disagrees with the sum of their item snapshots.

    Items are summed per booking before the join, so only one row per booking is shuffled.
    """
    per_booking = items.groupBy("booking_id").agg(
        F.sum(F.coalesce("price", F.lit(0).cast(money.CENTS))).cast(money.TOTAL).alias("items_total"),
        F.sum(F.coalesce("duration", F.lit(0))).cast("long").alias("items_minutes"),
    )
    stored = bookings.filter(F.col("start_min").isNotNull() & F.col("end_min").isNotNull()).select(
        F.col("id").alias("booking_id"),
        "company_id",
        F.col("total_price").cast(money.TOTAL).alias("stored_total"),
        F.pmod(F.col("end_min") - F.col("start_min"), F.lit(1440)).cast("int").alias("stored_minutes"),
    )
    return (
        stored.join(per_booking, "booking_id", "inner")
        .withColumn("price_mismatch", F.col("items_total") != F.col("stored_total"))
        .withColumn(
            "minutes_mismatch",
            F.pmod(F.col("items_minutes"), F.lit(1440)) != F.col("stored_minutes"),
        )
        .filter(F.col("price_mismatch") | F.col("minutes_mismatch"))
        .select(
            "booking_id", "company_id", "stored_total", "items_total", "stored_minutes",
            "items_minutes", "price_mismatch", "minutes_mismatch",
        )
    )


def dangling_booking_items(items: DataFrame, bookings: DataFrame, services: DataFrame) -> DataFrame:
    """Items pointing to a missing booking, and items pointing to a removed service."""
    base = items.select(
        F.col("id").alias("item_id"), "booking_id", "service_id", "name"
    )
    no_booking = base.join(
        bookings.select(F.col("id").alias("booking_id")), "booking_id", "left_anti"
    ).withColumn("reason", F.lit("missing_booking"))
    no_service = (
        base.filter(F.col("service_id").isNotNull())
        .join(services.select(F.col("id").alias("service_id")), "service_id", "left_anti")
        .withColumn("reason", F.lit("missing_service"))
    )
    cols = ["item_id", "booking_id", "service_id", "name", "reason"]
    return no_booking.select(*cols).unionByName(no_service.select(*cols))
