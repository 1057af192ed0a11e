"""Streaming booking intake and status updates with exactly-once micro-batch outputs.

Both jobs keep their progress in the tables they write: booking ids continue above the highest
id committed by earlier micro-batches, and status changes are appended per micro-batch as
deltas with periodic compacted snapshots. A replayed micro-batch sees only earlier batches and
writes nothing if it was already committed, so ids and statuses come out the same however
often the job restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.operators import changes, keys
from slotwise.sources.tables import raw_schema
from slotwise.streaming.sinks import EpochTable

BOOKING_SCHEMA = (
    "seq BIGINT, id BIGINT, company_id BIGINT, customer STRING, date DATE, start_min INT, end_min INT, "
    "total_price DECIMAL(12,2), total_minutes INT, status STRING, created_at TIMESTAMP, crosses_midnight BOOLEAN"
)
ITEM_SCHEMA = "id BIGINT, booking_id BIGINT, service_id BIGINT, name STRING, price DECIMAL(12,2), duration INT"
REJECT_SCHEMA = "seq BIGINT, reason STRING"
STATUS_SCHEMA = "id BIGINT, company_id BIGINT, status STRING, last_seq BIGINT"


def _reader(spark: SparkSession, table: str, source: str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


PROGRESS_SCHEMA = "bookings_high_water BIGINT, items_high_water BIGINT"


def booking_intake_stream(
    spark: SparkSession,
    source: str,
    company_ids: DataFrame,
    bookings_high_water: int,
    items_high_water: int,
    bookings_out: EpochTable,
    items_out: EpochTable,
    rejects: EpochTable,
    progress: EpochTable,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Create bookings from booking requests as they arrive, with ids stable across restarts.

    Validation, totals and item snapshots are those of ``changes.create_bookings``; ids
    continue above the stored maxima and above every id committed by earlier batches. The
    highest ids so far are carried in ``progress`` (one row per batch, written last), so a
    batch reads a few small rows instead of every earlier booking. A batch replayed after a
    failure recomputes the same ids from the same marks and skips outputs already committed.
    """
    requests = _reader(spark, "booking_requests", source, max_files_per_trigger)

    def process(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        if progress.committed(session, epoch):
            return
        marks = progress.read(session, before_epoch=epoch).agg(
            F.max("bookings_high_water"), F.max("items_high_water")
        ).first()
        hw = max(bookings_high_water, marks[0] or 0)
        items_hw = max(items_high_water, marks[1] or 0)
        created = changes.create_bookings(batch, company_ids, hw, items_hw)
        items_out.write(created.items, epoch)
        rejects.write(created.rejects, epoch)
        bookings_out.write(created.bookings, epoch)
        written = bookings_out.read(session).filter(F.col("epoch") == epoch)
        written_items = items_out.read(session).filter(F.col("epoch") == epoch)
        new_hw = max(hw, keys.max_id(written))
        new_items_hw = max(items_hw, keys.max_id(written_items))
        progress.write(session.createDataFrame([(new_hw, new_items_hw)], PROGRESS_SCHEMA), epoch)

    writer = requests.writeStream.queryName("booking_intake_stream").option("checkpointLocation", checkpoint).foreachBatch(process)
    return _trigger(writer, available_now).start()


FEED_SCHEMA = (
    "request_id BIGINT, reason STRING, booking_id BIGINT, company_id BIGINT, customer STRING, date DATE, start_min INT, end_min INT, "
    "total_price DECIMAL(12,2), total_minutes INT, status STRING, created_at TIMESTAMP, crosses_midnight BOOLEAN, "
    "items ARRAY<STRUCT<service_id: BIGINT, name: STRING, price: DOUBLE, duration: INT>>"
)
# Ids of one booking's items follow each other; a booking has room for so many.
ITEM_IDS = 4096


def replay_booking_feed(
    spark: SparkSession,
    source: str,
    company_ids: DataFrame,
    bookings_high_water: int,
    out: EpochTable,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Create each appointment of a feed once, however often and in whatever order requests arrive.

    A booking's id follows from its request's stable id alone, so arrival order, micro-batches and restarts
    don't change it; ``bookings_high_water`` must be the same at every start. As a copy may come after any
    delay, the stream's state keeps every ``request_id``; for long feeds, hold it in the RocksDB state store.
    Each micro-batch is one write: bookings carry their items, refused requests their reason.
    """
    requests = _reader(spark, "booking_feed", source, max_files_per_trigger).dropDuplicates(["request_id"])

    def process(batch: DataFrame, epoch: int) -> None:
        if out.committed(batch.sparkSession, epoch):
            return
        checked = changes.check_requests(batch, company_ids, "request_id")
        # Even numbers stand for negative ids and odd ones for the others.
        place = F.when(F.col("request_id") < 0, -2 * F.col("request_id")).otherwise(2 * F.col("request_id") + 1)
        bookings = checked.rows.withColumn("booking_id", F.lit(bookings_high_water).cast("long") + place)
        both = bookings.unionByName(checked.rejects, allowMissingColumns=True)
        out.write(both.select(*(c for c in out.columns)), epoch)

    writer = requests.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def feed_items(feed: DataFrame, bookings_high_water: int, items_high_water: int) -> DataFrame:
    """The item rows of bookings from the feed, with ids as stable as theirs."""
    items = feed.where("reason IS NULL").select("booking_id", F.posexplode("items").alias("_place", "_item"))
    fits = F.assert_true(F.col("_place") < ITEM_IDS, F.lit(f"a booking has more than {ITEM_IDS} items"))
    number = F.lit(items_high_water).cast("long") + (F.col("booking_id") - bookings_high_water) * ITEM_IDS + F.col("_place")
    return items.select(F.coalesce(fits.cast("long"), number).alias("id"), "booking_id", *changes.item_columns("_item"))


def status_change_stream(
    spark: SparkSession,
    source: str,
    bookings: DataFrame,
    deltas: EpochTable,
    snapshots: EpochTable,
    rejects: EpochTable,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = 20,
) -> StreamingQuery:
    """Upsert the latest valid status per booking as status changes arrive.

    Each micro-batch validates its changes against the static bookings (as
    ``changes.apply_status_changes``) and appends only its bookings' latest valid change to
    ``deltas``, so a batch costs what it changes, not the table size. Every ``compact_every``
    batches the current table is also written whole to ``snapshots``; readers take the latest
    snapshot plus the later deltas and keep the highest seq per booking.
    """
    feed = _reader(spark, "status_changes", source, max_files_per_trigger)
    owners = bookings.select("id", "company_id")

    def process(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        if deltas.committed(session, epoch):
            return
        merged = changes.apply_status_changes(owners.withColumn("status", F.lit(None).cast("string")), batch)
        updates = merged.rows.filter("changed").select("id", "company_id", "status", "last_seq")
        rejects.write(merged.rejects, epoch)
        deltas.write(updates, epoch)
        if epoch % compact_every == compact_every - 1:
            snapshots.write(current_status(deltas, snapshots, session), epoch)

    writer = feed.writeStream.queryName("status_change_stream").option("checkpointLocation", checkpoint).foreachBatch(process)
    return _trigger(writer, available_now).start()


def current_status(deltas: EpochTable, snapshots: EpochTable, spark: SparkSession) -> DataFrame:
    """The current status per booking: latest snapshot plus later deltas, highest seq wins."""
    snaps = snapshots.read(spark)
    latest = snaps.agg(F.max("epoch")).first()[0]
    if latest is None:
        base, later = snaps.drop("epoch"), deltas.read(spark).drop("epoch")
    else:
        base = snaps.filter(F.col("epoch") == latest).drop("epoch")
        later = deltas.read(spark).filter(F.col("epoch") > latest).drop("epoch")
    return (
        base.unionByName(later)
        .groupBy("id")
        .agg(F.max_by(F.struct("company_id", "status", "last_seq"), "last_seq").alias("v"))
        .select("id", "v.company_id", "v.status", "v.last_seq")
    )
