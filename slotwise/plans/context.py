"""Loading a folder of exports and saving job outputs.

:class:`Tables` reads each export once per job with its fixed schema and hands out the typed
views the operators expect. :func:`save` writes a result to a fresh folder under the shared
checkpoint root and returns the written table, which cuts the lineage, so a lost executor
re-reads files instead of recomputing the whole plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.session import allow_partitions, new_output_path, prepare
from slotwise.sources import ingest
from slotwise.sources.tables import read_raw

# A stored split of 16 MB can become four shuffled partitions of the advisory 8 MB, as when each booking
# gets several reminders.
PARTITIONS_PER_SPLIT = 4


class Tables:
    """The exports in one folder, read with fixed schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        self.spark = prepare(spark)
        self.tables_dir = tables_dir
        self.fmt = fmt
        self._splits: dict[str, int] = {}

    def raw(self, name: str) -> DataFrame:
        """One export as stored; shuffles may then have as many tasks as a table of its size needs."""
        rows = read_raw(self.spark, self.tables_dir, name, self.fmt)
        if name not in self._splits:
            self._splits[name] = rows.rdd.getNumPartitions()
        allow_partitions(self.spark, PARTITIONS_PER_SPLIT * self._splits[name])
        return rows

    def companies(self) -> DataFrame:
        return ingest.ingest_companies(self.raw("companies")).rows

    def company_ids(self) -> DataFrame:
        return self.raw("companies").select("id")

    def services(self) -> DataFrame:
        return ingest.ingest_services(self.raw("services")).rows

    def availability(self) -> DataFrame:
        """Opening windows whose times parse."""
        return ingest.ingest_availability(self.raw("availability")).rows

    def bookings_typed(self, date_range: tuple | None = None) -> DataFrame:
        """Every booking, typed; unreadable dates or times are NULL.

        ``date_range`` keeps dates in ``[from, to]``; the test runs on the stored text, so it
        reaches the Parquet scan (valid ``YYYY-MM-DD`` text sorts like the date).
        """
        raw = self.raw("bookings")
        if date_range is not None:
            lo, hi = (_iso(d) for d in date_range)
            raw = raw.filter((F.col("date") >= lo) & (F.col("date") <= hi))
        return ingest.type_bookings(raw)

    def bookings(self, date_range: tuple | None = None) -> DataFrame:
        """Bookings whose date and both times parse."""
        typed = self.bookings_typed(date_range)
        return typed.filter(
            F.col("date").isNotNull() & F.col("start_min").isNotNull() & F.col("end_min").isNotNull()
        )

    def booking_items(self) -> DataFrame:
        return ingest.ingest_booking_items(self.raw("booking_items")).rows

    def credit_events(self) -> DataFrame:
        """The cleaned credit log: one row per event, usable events only."""
        return ingest.ingest_credit_events(self.raw("credit_events"), self.company_ids()).rows

    def reminder_settings(self) -> DataFrame:
        return ingest.ingest_reminder_settings(self.raw("reminder_settings")).rows

    def message_balances(self) -> DataFrame:
        return self.raw("message_balances")


def _iso(d) -> str:
    if isinstance(d, (dt.date, dt.datetime)):
        return d.strftime("%Y-%m-%d")
    return str(d)


def as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def save(
    df: DataFrame,
    job: str,
    part: str = "result",
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Write ``df`` to a new folder for this job and return the written table."""
    spark = df.sparkSession
    path = new_output_path(spark, job, part)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    back = spark.read.format(fmt).load(path)
    if partition_by:
        back = back.select(*df.columns)
    return back


class Run:
    """The outputs of one run of a job, in one folder that counts only once all of them are written.

    ``finish`` writes a last table, ``complete``, with the names of the parts. A run that crashed before
    has none, so readers that go through ``read_run`` never see half of its results.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.parts = spark, []
        self.path = new_output_path(spark, job, "").rstrip("/")

    def save(self, df: DataFrame, part: str) -> DataFrame:
        """Write one part and return the written table."""
        df.write.mode("errorifexists").parquet(f"{self.path}/{part}")
        self.parts.append(part)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{part}")

    def finish(self) -> None:
        parts = self.spark.createDataFrame([(part,) for part in self.parts], "part STRING")
        parts.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/complete")


def read_run(spark: SparkSession, path: str, part: str) -> DataFrame:
    """One part of a finished run; fails if the run never finished."""
    spark.read.schema("part STRING").parquet(f"{path}/complete")
    return spark.read.parquet(f"{path}/{part}")
