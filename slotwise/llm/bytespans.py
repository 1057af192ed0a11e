"""Removing every long byte string that occurs more than once, by suffix arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.repeats import Passages, removed_units, with_repeats
from slotwise.llm.suffixes import shared_prefixes, suffix_array
from slotwise.llm.tables import keyed, read_documents
from slotwise.llm.words import Texts, blocks

SPAN_BYTES = 200
ANCHOR_BYTES = 40


def _bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return texts.data, texts.bounds


def repeated_starts(length: int):
    """A searcher: the windows of joined contexts that stand next to an equal one when sorted."""

    def search(data: np.ndarray, bounds: np.ndarray, times: np.ndarray, first_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        joined = np.insert(data.astype(np.uint16) + 1, bounds[1:], 0)
        begins = bounds + np.arange(len(bounds))  # of each context in the joined string
        repeated = shared_prefixes(joined, suffix_array(joined, length), length)
        # Windows lie within a context; all those of a context that occurs twice repeat.
        size = np.diff(bounds) - length + 1
        of = np.repeat(np.arange(len(size)), size)
        inside = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
        at = np.flatnonzero(repeated[begins[of] + inside] | (times[of] > 1))
        return bounds[of[at]] + inside[at], np.zeros(len(at), np.int64)

    return search


def remove_repeated_bytes(docs: DataFrame, length: int = SPAN_BYTES) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Returns ``key`` (see ``keyed``), ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed stretches) and ``kept``, the
    remaining bytes. Strings never reach from one document into the next, and are judged on the
    texts as given. A null text is empty. Every input row is a document, so of two equal rows both
    lose what they share.
    """
    kind = Passages(_bytes, length, min(ANCHOR_BYTES, length), repeated_starts(length), False)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in blocks(batches):
            removed = removed_units(texts.rows, texts.bounds, length)
            edge = np.zeros(len(removed), bool)
            edge[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
            begins = removed & (edge | ~np.concatenate(([False], removed[:-1]))[: len(removed)])
            gone = texts.per_text(removed)
            left = np.concatenate(([0], np.cumsum(np.diff(texts.bounds) - gone))).astype(np.int64)
            kept = pa.Array.from_buffers(
                pa.large_binary(), len(gone), [None, pa.py_buffer(left), pa.py_buffer(texts.data[~removed])]
            )
            numbers = map(pa.array, (np.diff(texts.bounds), gone, texts.per_text(begins)))
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("key"), texts.rows.column("doc_id"), *numbers, kept.cast(pa.binary())], ["key", "doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    return with_repeats(keyed(docs), kind).mapInArrow(run, "key long, doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_byte_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated strings of 200 bytes leaves of every document, as a digest."""
    removed = remove_repeated_bytes(read_documents(spark, tables_dir))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
