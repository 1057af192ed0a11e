"""Online booking: which requests still find their time free, and when each service can next be booked.

Appointments are compared as stored: two of them conflict when each starts before the other
ends. Touching is no conflict, and one without length only conflicts with those around it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import clock
from slotwise.operators.changes import booking_totals

_TIME = ["company_id", "date", "start_min", "end_min"]


class _Day:
    """Accepted appointments of one company and date, as flags per minute."""

    def __init__(self) -> None:
        size = clock.MINUTES_PER_DAY + 1
        # Minutes in use, moments inside an appointment, and moments of appointments without length.
        self._used, self._inside, self._moments = bytearray(size), bytearray(size), bytearray(size)

    def book(self, start: int, end: int) -> bool:
        """Take the time if it is free."""
        if start == end:
            if self._inside[start]:
                return False
            self._moments[start] = 1
            return True
        if 1 in self._used[start:end] or 1 in self._moments[start + 1 : end]:
            return False
        self._used[start:end] = b"\1" * (end - start)
        self._inside[start + 1 : end] = b"\1" * (end - start - 1)
        return True


def _first_come(times: DataFrame) -> DataFrame:
    """Of distinct times within a day, those that are free when their first request comes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, day = None, _Day()
        for batch in batches:
            booked = []
            for company, date, start, end in zip(*(batch.column(c).to_pylist() for c in _TIME)):
                if (company, date) != current:
                    current, day = (company, date), _Day()
                booked.append(day.book(start, end))
            yield batch.filter(pa.array(booked, pa.bool_()))

    ordered = times.repartition("company_id", "date").sortWithinPartitions("company_id", "date", "first_seq")
    return ordered.mapInArrow(run, times.schema)


def book_online(requests: DataFrame, company_ids: DataFrame, availability: DataFrame, bookings: DataFrame) -> DataFrame:
    """Decide booking requests in ``seq`` order: ``invalid``, ``closed``, ``taken`` or ``booked``.

    A request is closed unless one opening window of its weekday contains it, and taken if it conflicts
    with a stored booking or with a request booked before it. Refused requests block nobody.

    Requests for the same time stand or fall with the first of them: if that is refused, so are all, and
    if it is booked, the others find the time taken (or free, when it has no length). So only distinct
    times are decided one after another, and a company's day has a bounded number of those, however
    many requests it gets.
    """
    minutes, _ = booking_totals()
    known = company_ids.select(F.col("id").alias("company_id")).distinct().withColumn("_known", F.lit(True))
    typed = requests.select(
        "seq", "company_id", clock.parse_iso_date(F.col("date")).alias("date"), clock.parse_hhmm(F.col("start_time")).alias("start_min"), minutes.alias("_minutes")
    ).join(known, "company_id", "left")
    valid = F.col("_known").isNotNull() & F.col("date").isNotNull() & F.col("start_min").isNotNull() & (F.coalesce("_minutes", F.lit(0)) >= 0)
    end = (F.col("start_min") + F.coalesce("_minutes", F.lit(0))).try_cast("int")
    typed = typed.withColumn("_valid", valid).select(
        "seq", "company_id", "_valid", *(F.when(F.col("_valid"), c).alias(n) for n, c in (("date", F.col("date")), ("start_min", F.col("start_min")), ("end_min", end)))
    )

    times = typed.where("_valid AND end_min IS NOT NULL").groupBy(*_TIME).agg(F.min("seq").alias("first_seq"))
    windows = availability.select(F.col("company_id").alias("_company"), clock.day_index_of_name(F.col("day")).alias("_day"), F.col("start_min").alias("_from"), F.col("end_min").alias("_to"))
    contained = (F.col("company_id") == F.col("_company")) & (F.weekday("date") == F.col("_day")) & (F.col("_from") <= F.col("start_min")) & (F.col("end_min") <= F.col("_to"))
    inside = times.join(windows, contained, "left_semi")
    stored = bookings.select(*(F.col(c).alias(f"_{c}") for c in _TIME)).distinct()
    conflict = (F.col("company_id") == F.col("_company_id")) & (F.col("date") == F.col("_date")) & (F.col("start_min") < F.col("_end_min")) & (F.col("_start_min") < F.col("end_min"))
    booked = _first_come(inside.join(stored, conflict, "left_anti"))
    decided = inside.select(*_TIME, F.lit(True).alias("_open")).join(booked.select(*_TIME, "first_seq"), _TIME, "left")
    outcome = (
        F.when(~F.col("_valid"), "invalid")
        .when(F.col("_open").isNull(), "closed")
        .when((F.col("seq") == F.col("first_seq")) | (F.col("first_seq").isNotNull() & (F.col("start_min") == F.col("end_min"))), "booked")
        .otherwise("taken")
    )
    return typed.join(decided, _TIME, "left").select("seq", *_TIME, outcome.alias("outcome"))


def _free_stretches(bookings: DataFrame) -> DataFrame:
    """Where on a booked day an appointment may start, and when it must be over.

    One starting from ``_after`` to ``_until`` comes after every booking that ends by then, and must end
    by ``_limit``, before all others start. Bookings that end at the same minute count as one, so a day
    has a bounded number of stretches.
    """
    ends = bookings.groupBy("company_id", "date", F.col("end_min").alias("_end")).agg(F.min("start_min").alias("_start"))
    start_of_day = bookings.select("company_id", "date", F.lit(-1).alias("_end"), F.lit(None).cast("int").alias("_start")).distinct()
    day = Window.partitionBy("company_id", "date").orderBy("_end")
    later = day.rowsBetween(1, Window.unboundedFollowing)
    last = F.lit(clock.MINUTES_PER_DAY)
    return ends.unionByName(start_of_day).select(
        "company_id",
        "date",
        F.greatest("_end", F.lit(0)).alias("_after"),
        F.coalesce(F.lead("_end").over(day) - 1, last).alias("_until"),
        F.coalesce(F.min("_start").over(later), last).alias("_limit"),
    )


def next_free_appointments(services: DataFrame, company_ids: DataFrame, availability: DataFrame, bookings: DataFrame, from_date, step: int = 15) -> DataFrame:
    """The first date and time from ``from_date`` on at which each active service can be booked.

    Starts lie every ``step`` minutes from the beginning of an opening window. There is no last date:
    beside the gaps on booked days, each weekday offers its first date without any booking, found by
    counting the booked ones. No slots are listed. ``date`` and ``slot_time`` are null if no window is
    ever long enough.

    Whether an appointment fits depends on its length alone, so the search first finds, per company, the
    earliest start for every amount of room, and services then pick the earliest with room enough.
    """
    first_day = F.lit(from_date).cast("date")
    windows = availability.select("company_id", clock.day_index_of_name(F.col("day")).alias("_day"), F.col("start_min").alias("_from"), F.col("end_min").alias("_to"))
    windows = windows.where("_day IS NOT NULL AND _from <= _to").join(company_ids.select(F.col("id").alias("company_id")), "company_id", "left_semi").distinct()
    booked = bookings.where(F.col("date") >= first_day).select("company_id", "date", "start_min", "end_min")

    gaps = _free_stretches(booked).where("_after <= _until AND _after <= _limit").withColumn("_day", F.weekday("date")).join(windows, ["company_id", "_day"])
    steps = F.ceil(F.greatest(F.col("_after") - F.col("_from"), F.lit(0)) / step).cast("int")
    gaps = gaps.withColumn("_at", F.col("_from") + steps * step).where("_at <= _until")
    in_gaps = gaps.select("company_id", "date", "_at", (F.least("_limit", "_to") - F.col("_at")).alias("room"))

    # The n-th booked date of a weekday is n - 1 weeks after its first one, until a week is free.
    weekday_start = F.date_add(first_day, F.pmod(F.col("_day") - F.weekday(first_day), F.lit(7)))
    dates = booked.select("company_id", "date", F.weekday("date").alias("_day")).distinct()
    place = F.row_number().over(Window.partitionBy("company_id", "_day").orderBy("date")) - 1
    dates = dates.withColumn("_full", F.datediff("date", weekday_start) == 7 * place)
    full = dates.groupBy("company_id", "_day").agg(F.count_if("_full").cast("int").alias("_weeks"))
    empty_days = windows.join(full, ["company_id", "_day"], "left").select(
        "company_id", F.date_add(weekday_start, 7 * F.coalesce("_weeks", F.lit(0))).alias("date"), F.col("_from").alias("_at"), (F.col("_to") - F.col("_from")).alias("room")
    )

    starts = in_gaps.unionByName(empty_days).where("room >= 0").groupBy("company_id", "room").agg(F.min(F.struct("date", "_at")).alias("_first"))
    active = services.where(F.col("is_active").cast("int") == 1).join(company_ids.select(F.col("id").alias("company_id")), "company_id", "left_semi")
    lengths = active.select("company_id", "duration").where("duration >= 0").distinct()
    found = lengths.join(starts, "company_id").where("duration <= room").groupBy("company_id", "duration").agg(F.min("_first").alias("_first"))
    return active.join(found, ["company_id", "duration"], "left").select(
        F.col("id").alias("service_id"), "company_id", F.col("name").alias("service_name"), "_first.date", clock.format_hhmm(F.col("_first._at")).alias("slot_time")
    )
