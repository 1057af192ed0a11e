"""Staff rotas: each company's appointments spread over as few workers as possible."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.functions import clock


def _stretches(times: DataFrame) -> DataFrame:
    """Per company and date, ``stretch``: the latest date so far that began with nobody at work.

    Nothing that ends before such a date matters after it, so stretches are planned independently.
    """
    days = times.groupBy("company_id", "date").agg(F.min("starts_at").alias("_first"), F.max("ends_at").alias("_last"))
    so_far = Window.partitionBy("company_id").orderBy("date")
    still_busy = F.max("_last").over(so_far.rowsBetween(Window.unboundedPreceding, -1)) > F.col("_first")
    begins = F.when(~F.coalesce(still_busy, F.lit(False)), F.col("date"))
    return days.withColumn("_begins", begins).select("company_id", "date", F.max("_begins").over(so_far).alias("stretch"))


def _give_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give sorted appointments to the lowest-numbered free worker, starting anew with each stretch."""
    current, busy, free, hired = None, [], [], 0
    for batch in batches:
        workers = []
        for company, stretch, start, end in zip(*(batch.column(c).to_pylist() for c in ("company_id", "stretch", "starts_at", "ends_at"))):
            if (company, stretch) != current:
                current, busy, free, hired = (company, stretch), [], [], 0
            while busy and busy[0][0] <= start:
                heappush(free, heappop(busy)[1])
            if not free:
                hired += 1
                free.append(hired)
            workers.append(heappop(free))
            heappush(busy, (end, workers[-1]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(workers, pa.int32())], [*batch.schema.names, "worker"])


def plan_rota(bookings: DataFrame) -> DataFrame:
    """Give every open appointment a worker of its company, numbered from 1.

    Appointments are typed bookings with the exact status ``scheduled``. In order of start, end and id each
    goes to the lowest-numbered worker whose earlier appointments are all over, which needs as many workers
    as appointments overlap at most. An end before the start lies on the next day. ``workers_needed`` is the
    highest number given on the company's date.

    Tasks get whole stretches of days between moments when a company has nobody at work, mostly single days,
    and read them in order, holding only the workers of the moment.
    """
    moment = lambda minutes: F.col("date").cast("timestamp_ntz") + F.make_dt_interval(mins=minutes)
    next_day = F.when(F.col("end_min") < F.col("start_min"), clock.MINUTES_PER_DAY).otherwise(0)
    times = bookings.where("status = 'scheduled'").select(
        F.col("id").alias("booking_id"), "company_id", "date", moment(F.col("start_min")).alias("starts_at"), moment(F.col("end_min") + next_day).alias("ends_at")
    )
    planned = times.join(_stretches(times), ["company_id", "date"], "left")
    ordered = planned.repartition("company_id", "stretch").sortWithinPartitions("company_id", "stretch", "starts_at", "ends_at", "booking_id")
    given = ordered.mapInArrow(_give_out, StructType(planned.schema.fields).add("worker", "integer"))
    needed = F.max("worker").over(Window.partitionBy("company_id", "date"))
    return given.select("booking_id", "company_id", "starts_at", "ends_at", "worker", needed.alias("workers_needed"))
