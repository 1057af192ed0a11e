"""How many appointments to expect per company and day, from the past and from what is already booked."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A company's busyness is that of its last eight weeks.
RECENT_DAYS = 56
# Its weekdays count as equally busy until about this many bookings show otherwise.
EVEN_WEEKDAYS = 50


def _late_shares(past: DataFrame, days: int) -> list[float]:
    """For 0 to ``days`` - 1 days ahead, the share of a date's bookings that are made only from then on."""
    lead = F.datediff("date", F.to_date("created_at"))
    counts = past.agg(F.count("*").alias("all"), *(F.count_if(lead <= ahead).alias(str(ahead)) for ahead in range(days))).first()
    return [counts[str(ahead)] / max(counts["all"], 1) for ahead in range(days)]


def forecast_bookings(bookings: DataFrame, cutoff: dt.date, days: int = 28) -> DataFrame:
    """``booked`` and ``expected`` appointments of each company on each of ``days`` dates from the cutoff on.

    Only bookings made before the cutoff are used, and never their status. To those already booked for a date
    come the ones still to be made: the company's recent number for such a weekday, times the share of
    bookings that customers of all companies make so late. Companies without a booking dated before the
    cutoff are left out.
    """
    first = F.lit(cutoff).cast("date")
    known = bookings.where(F.col("date").isNotNull() & (F.col("created_at") < first.cast("timestamp"))).select("company_id", "date", "created_at")
    past = known.where(F.col("date") < first)
    late = F.array(*map(F.lit, _late_shares(past, days)))

    recent = F.col("date") >= F.date_sub(first, RECENT_DAYS)
    weekdays = [F.count_if(recent & (F.weekday("date") == day)) for day in range(7)]
    companies = past.groupBy("company_id").agg(F.count_if(recent).alias("_recent"), F.array(*weekdays).alias("_weekdays"))
    grid = companies.withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))).withColumn("date", F.date_add(first, F.col("_ahead")))
    share = (F.get("_weekdays", F.weekday("date")) + EVEN_WEEKDAYS / 7) / (F.col("_recent") + EVEN_WEEKDAYS)
    usual = F.col("_recent") * share / (RECENT_DAYS / 7)

    ahead = known.where(F.col("date").between(first, F.date_add(first, days - 1))).groupBy("company_id", "date").agg(F.count("*").alias("_booked"))
    booked = F.coalesce("_booked", F.lit(0))
    return grid.join(ahead, ["company_id", "date"], "left").select("company_id", "date", booked.alias("booked"), (booked + usual * F.get(late, F.col("_ahead"))).alias("expected"))
