"""Long passages that occur in several places, found without comparing texts with each other.

Windows that could be equal meet at their anchors (see ``anchors``). An anchor's context is the
stretch of text that its windows cover. Where all contexts of an anchor are equal, the answer is
the same for each; where they differ, a searcher decides window by window, on each distinct
context once. Only contexts that a searcher needs are ever shuffled as text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.anchors import anchors
from slotwise.llm.suffixes import hash_sums, stretch
from slotwise.llm.tables import written
from slotwise.llm.words import Texts, blocks, windows_inside

SHARD_BYTES = 1 << 20

# From contexts end to end, their bounds, how often each occurs and the least document with it: the
# windows (by first unit) that repeat, and the least document that has each.
Searcher = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Passages:
    """What counts as a passage: its units, their number, and the short run that anchors it."""

    units: Callable[[Texts], tuple[np.ndarray, np.ndarray]]
    length: int
    run: int
    search: Searcher
    first_stays: bool
    dtype: type = np.uint8


def _anchor_rows(docs: DataFrame, kind: Passages) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in blocks(batches):
            units, first = kind.units(texts)
            windows = windows_inside(first, kind.length)
            if not len(windows):
                continue
            sums, down = hash_sums(units)
            at = np.arange(len(units) - kind.run + 1)
            runs = stretch(sums, down, at, at + kind.run)
            place, low, high = anchors(runs, windows, kind.length - kind.run + 1)
            context = stretch(sums, down, low, high + kind.length) + (place - low).astype(np.uint64)
            of = np.searchsorted(first, low, "right") - 1
            rows = [texts.rows.column(c).take(pa.array(of)) for c in ("key", "doc_id")]
            numbers = [runs[place].view(np.int64), context.view(np.int64), (low - first[of]).astype(np.int32), (high - low + 1).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*rows, *map(pa.array, numbers)], ["key", "doc_id", "anchor", "context", "at", "windows"])

    # Documents without an id come after all others.
    numbered = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(np.iinfo(np.int64).max)))
    return numbered.mapInArrow(run, "key long, doc_id long, anchor long, context long, at int, windows int")


def _contexts(docs: DataFrame, wanted: DataFrame, kind: Passages) -> DataFrame:
    """The units of each wanted context, cut from one document that has it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in blocks(batches):
            units, first = kind.units(texts)
            wants = texts.rows.column("wanted")
            bounds = np.asarray(wants.offsets, np.int64)
            rows = pa.RecordBatch.from_struct_array(wants.flatten())
            start = np.repeat(first[:-1], np.diff(bounds)) + rows.column("at").to_numpy()
            end = start + rows.column("windows").to_numpy() + kind.length - 1
            cut = [units[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("anchor", "context", "times", "first_id")), pa.array(cut, pa.binary())],
                ["anchor", "context", "times", "first_id", "units"],
            )

    lists = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "context", "times", "first_id", "at", "windows")).alias("wanted"))
    # With the same columns as the last join, so that one shuffle of the texts serves both.
    return docs.join(lists, "key").select("doc_id", "text", "wanted").mapInArrow(
        run, "anchor long, context long, times long, first_id long, units binary"
    )


def _searched(contexts: DataFrame, kind: Passages) -> DataFrame:
    """Search contexts in shards of whole anchors; returns runs of windows with one answer."""

    def shard(rows: pa.Table) -> pa.RecordBatch:
        parts = [np.frombuffer(x, kind.dtype) for x in rows.column("units").to_pylist()]
        bounds = np.concatenate(([0], np.cumsum([len(x) for x in parts])))
        times, first_id = (rows.column(c).to_numpy() for c in ("times", "first_id"))
        at, owner = kind.search(np.concatenate(parts), bounds, times, first_id)
        of = np.searchsorted(bounds, at, "right") - 1
        new = np.concatenate(([True], (np.diff(at) != 1) | (np.diff(of) != 0) | (np.diff(owner) != 0)))[: len(at)]
        new = np.flatnonzero(new)
        size = np.diff(np.concatenate((new, [len(at)])))
        of, start = of[new], at[new] - bounds[of[new]]
        names = [rows.column(c).combine_chunks().take(pa.array(of)) for c in ("anchor", "context")]
        return pa.RecordBatch.from_arrays(
            [*names, pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(owner[new])],
            ["anchor", "context", "skip", "windows", "owner"],
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.column("units").nbytes for x in held) < SHARD_BYTES:
                continue
            rows = pa.Table.from_batches(held)
            anchor = rows.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
            if whole:
                yield shard(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
        if held:
            yield shard(pa.Table.from_batches(held))

    ordered = contexts.repartition("anchor").sortWithinPartitions("anchor", "context")
    return ordered.mapInArrow(run, "anchor long, context long, skip int, windows int, owner long")


def repeated_windows(docs: DataFrame, kind: Passages) -> DataFrame:
    """Runs of windows in each document that occur elsewhere: ``key``, ``start``, ``windows``.

    With ``first_stays``, only windows that a document with a smaller id has too.
    """
    rows = written(_anchor_rows(docs, kind), "anchors")
    groups = rows.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("context") != F.max("context")).alias("mixed"))
    met = written(rows.join(written(groups.where("n > 1").drop("n"), "groups"), "anchor"), "met")
    contexts = met.groupBy("anchor", "context", "mixed").agg(
        F.count("*").alias("times"), F.min("doc_id").alias("first_id"), F.min(F.struct("key", "at", "windows")).alias("place")
    )
    contexts = written(contexts.select("anchor", "context", "mixed", "times", "first_id", "place.*"), "contexts")
    alike = contexts.where("NOT mixed").select("anchor", "context", F.lit(0).alias("skip"), "windows", F.col("first_id").alias("owner"))
    runs = alike.unionByName(_searched(_contexts(docs, contexts.where("mixed"), kind), kind))
    found = met.drop("windows").join(runs, ["anchor", "context"])
    if kind.first_stays:
        found = found.where("doc_id > owner")
    return found.select("key", (F.col("at") + F.col("skip")).alias("start"), "windows")


def with_repeats(docs: DataFrame, kind: Passages) -> DataFrame:
    """Keyed documents with ``starts`` and ``sizes`` of their runs of repeated windows, or nulls."""
    found = repeated_windows(docs, kind).groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("found"))
    return docs.join(found, "key", "left").select("key", "doc_id", "text", F.col("found.start").alias("starts"), F.col("found.windows").alias("sizes"))


def removed_units(rows: pa.RecordBatch, first: np.ndarray, length: int) -> np.ndarray:
    """Which units of all texts lie in a repeated window."""
    starts, sizes = rows.column("starts"), rows.column("sizes")
    counts = np.diff(np.asarray(starts.offsets, np.int64))
    begin = np.repeat(first[:-1], counts) + starts.flatten().to_numpy()
    change = np.zeros(int(first[-1]) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + sizes.flatten().to_numpy() + length - 1, -1)
    return np.cumsum(change)[:-1] > 0
