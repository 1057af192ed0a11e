"""Removing lines that many documents share, with an index that documents can join and leave.

The index counts for every line how many documents have it, and keeps the common ones in cuckoo
filters, one per shard of the lines. When documents are added or deleted, only lines that become
common or stop being so change a filter. Texts are cleaned by asking the filters first and the
exact counts about what passes. Lines are told apart by 128 bits of a cryptographic hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.cuckoo import LOAD, CuckooFilter
from slotwise.llm.tables import keyed, read_documents, written

# So many tasks look up the lines of one shard, as a third of all documents may share a line.
READERS = 8
_EDGES = b" \t\n\x0b\x0c\r"
_KEY_BYTES = 16


@dataclass(frozen=True)
class LineIndex:
    """How many documents have each line: ``counts`` (shard, line, documents), and the shards' ``filters``."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    common: int
    least_chars: int


def empty_index(spark: SparkSession, common: int = 10, least_chars: int = 1, shards: int = 512) -> LineIndex:
    """An index of no documents.

    Lines of ``least_chars`` characters or more are common once ``common`` documents have them. A task
    must have memory for the filter of a shard, which takes 10 to 20 bytes for each of its common lines.
    """
    counts = spark.createDataFrame([], "shard int, line binary, documents long")
    return LineIndex(counts, spark.createDataFrame([], "shard int, cells binary, overflow binary"), shards, common, max(least_chars, 1))


def line_keys(text: bytes, least_chars: int) -> list[bytes]:
    """A key per line, equal for lines that differ only in outer white space or the case of A-Z.

    Lines too short to count have an empty key.
    """
    lines = [line.strip(_EDGES) for line in text.lower().split(b"\n")]
    long_enough = lambda x: len(x) >= least_chars and len(x.decode("utf-8", "replace")) >= least_chars
    return [hashlib.blake2b(x, digest_size=_KEY_BYTES).digest() if long_enough(x) else b"" for x in lines]


def _numbers(keys: pa.Array | list[bytes]) -> np.ndarray:
    """The two halves of every key as integers: one chooses the shard, one the place in its filter."""
    fixed = pa.array(keys, pa.binary(_KEY_BYTES)) if isinstance(keys, list) else keys.fill_null(bytes(_KEY_BYTES)).cast(pa.binary(_KEY_BYTES))
    return np.frombuffer(fixed.buffers()[1], np.int64, 2 * len(fixed), _KEY_BYTES * fixed.offset).reshape(-1, 2) if len(fixed) else np.zeros((0, 2), np.int64)


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows a few hundred at a time, with their texts in UTF-8."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = batch.slice(at, 500)
            yield rows, rows.column("text").cast(pa.large_binary()).to_pylist()


def _lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """A row for each document and distinct line."""
    least, shards = index.least_chars, index.shards

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _texts(batches):
            sets = [set(line_keys(text, least)) - {b""} for text in texts]
            of = pa.array(np.repeat(np.arange(len(sets)), list(map(len, sets))).astype(np.int64))
            lines = [line for found in sets for line in found]
            shard = (_numbers(lines)[:, 0] % shards).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("key").take(of), rows.column("doc_id").take(of), pa.array(shard), pa.array(lines, pa.binary())],
                ["key", "doc_id", "shard", "line"],
            )

    return docs.mapInArrow(run, "key long, doc_id long, shard int, line binary")


def _updated_filter(rows: pa.Table) -> pa.Table:
    """Apply one shard's steps to its filter, or fill a new one if the steps say so."""
    steps, stored = rows.filter(pc.is_null(rows["cells"])), rows.filter(pc.is_valid(rows["cells"])).to_pylist()
    if len(steps) and steps["anew"][0].as_py():
        held = CuckooFilter.for_keys(2 * steps["need"][0].as_py())
    else:
        held = CuckooFilter.read(stored[0]["cells"], stored[0]["overflow"])
    places = _numbers(steps["line"].combine_chunks())[:, 1]
    add = np.array(steps["add"].to_pylist(), bool)
    held.remove(places[~add])
    held.insert(places[add])
    return pa.table({"shard": rows["shard"][:1].to_pylist(), "cells": [held.cells.tobytes()], "overflow": [held.overflow.tobytes()]}, pa.schema([("shard", pa.int32()), ("cells", pa.binary()), ("overflow", pa.binary())]))


def _counted(index: LineIndex, lines: DataFrame, sign: int) -> LineIndex:
    """The index after counting documents in (1) or out (-1)."""
    none = F.lit(0).cast("long")
    old = index.counts.select("shard", "line", F.col("documents").alias("before"), none.alias("change"))
    # Copies of a common line are counted within each task before they travel.
    new = lines.groupBy("shard", "line").agg((sign * F.count("*")).alias("change")).select("shard", "line", none.alias("before"), "change")
    both = old.unionByName(new).groupBy("shard", "line").agg(F.sum("before").alias("before"), F.sum("change").alias("change"))
    both = written(both.withColumn("documents", F.col("before") + F.col("change")), "line_counts")

    common, was = F.col("documents") >= index.common, F.col("before") >= index.common
    need = both.groupBy("shard").agg(F.count_if(common).alias("need"))
    room = index.filters.select("shard", (F.octet_length("cells") / 4 * LOAD).alias("room"))
    plan = need.join(room, "shard", "left").withColumn("anew", F.coalesce("room", F.lit(0)) < F.col("need"))
    # A filter without room is filled anew from the exact counts; others take the changes alone.
    steps = both.join(plan, "shard").where(F.when(F.col("anew"), common).otherwise(was != common))
    change = [common.alias("add"), "anew", "need"]
    stored = F.lit(None).cast("binary")
    steps = steps.select("shard", "line", *change, stored.alias("cells"), stored.alias("overflow"))
    kept = index.filters.select("shard", stored.alias("line"), *(F.lit(None).cast(t).alias(c) for c, t in (("add", "boolean"), ("anew", "boolean"), ("need", "long"))), "cells", "overflow")
    filters = steps.unionByName(kept).groupBy("shard").applyInArrow(_updated_filter, index.filters.schema)
    counts = both.where("documents > 0").select("shard", "line", "documents")
    return LineIndex(counts, written(filters, "line_filters"), index.shards, index.common, index.least_chars)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with more documents counted in. A repeated row counts as one more document."""
    return _counted(index, _lines(keyed(docs), index), 1)


def delete_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index as if these documents, which it must hold, had never been added."""
    return _counted(index, _lines(keyed(docs), index), -1)


def _common_lines(lines: DataFrame, index: LineIndex) -> DataFrame:
    """Those of the documents' lines that are common."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = None, -1
        for batch in batches:
            group = batch.column("shard").to_numpy().astype(np.int64) * READERS + batch.column("reader").to_numpy()
            cells, places = batch.column("cells"), _numbers(batch.column("line"))[:, 1]
            keep = np.zeros(len(batch), bool)
            edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1)).tolist()
            for a, b in zip(edges[:-1], edges[1:]):
                if group[a] != current:
                    held, current = None, group[a]
                if cells[a].is_valid:  # a shard's filter comes before its lines
                    held = CuckooFilter.read(cells[a].as_py(), batch.column("overflow")[a].as_py())
                    a += 1
                if held is not None:
                    keep[a:b] = held.may_hold(places[a:b])
            yield batch.select(["key", "doc_id", "line"]).filter(pa.array(keep))

    none = lambda c, t: F.lit(None).cast(t).alias(c)
    asked = lines.select("key", "doc_id", "shard", "line", F.pmod("key", F.lit(READERS)).cast("int").alias("reader"), none("cells", "binary"), none("overflow", "binary"))
    every = F.explode(F.sequence(F.lit(0), F.lit(READERS - 1))).alias("reader")
    filters = index.filters.select(none("key", "long"), none("doc_id", "long"), "shard", none("line", "binary"), every, "cells", "overflow")
    ordered = asked.unionByName(filters).repartition("shard", "reader").sortWithinPartitions("shard", "reader", F.col("cells").isNull())
    perhaps = ordered.mapInArrow(run, "key long, doc_id long, line binary")
    return perhaps.join(index.counts.where(F.col("documents") >= index.common).select("line"), "line")


def drop_common_lines(docs: DataFrame, index: LineIndex, lines: DataFrame | None = None) -> DataFrame:
    """Every document without the lines that are common by the index.

    Returns ``doc_id``, ``n_lines`` (before), ``n_dropped`` and ``kept``, the other lines joined by line
    breaks. An empty or null text is one empty line, and empty lines always stay. One row per input row.
    """
    docs, least = keyed(docs), index.least_chars
    common = _common_lines(_lines(docs, index) if lines is None else lines, index)
    common = common.groupBy(F.col("key").alias("_key"), F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("common"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _texts(batches):
            before, left = [text.split(b"\n") for text in texts], []
            for text, lines, gone in zip(texts, before, rows.column("common").to_pylist()):
                known = set(gone or ())
                left.append([line for line, key in zip(lines, line_keys(text, least)) if key not in known] if known else lines)
            size, rest = (pa.array(list(map(len, x)), pa.int64()) for x in (before, left))
            kept = pa.array([b"\n".join(x) for x in left], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), size, pc.subtract(size, rest), kept], ["doc_id", "n_lines", "n_dropped", "kept"])

    same = (F.col("key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return docs.join(common, same, "left").select("doc_id", "text", "common").mapInArrow(run, "doc_id long, n_lines long, n_dropped long, kept string")


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once lines that ten or more documents share are gone, as a digest."""
    docs = read_documents(spark, tables_dir)
    index = empty_index(spark)
    lines = written(_lines(keyed(docs), index), "lines")
    left = drop_common_lines(docs, _counted(index, lines, 1), lines)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


DOCUMENTS_WITHOUT_COMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           unnest(range(len(string_split(coalesce(text, ''), chr(10))))) AS place
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(c.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE c.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common c USING (key) GROUP BY doc_id
"""
