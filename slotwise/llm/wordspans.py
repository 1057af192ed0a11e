"""Removing passages that an earlier document has too, by searching compressed word indexes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.repeats import Passages, removed_units, with_repeats
from slotwise.llm.tables import keyed, read_documents
from slotwise.llm.wordindex import WordIndex
from slotwise.llm.words import Texts, blocks, split_words

PASSAGE_WORDS = 50
ANCHOR_WORDS = 10


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.hashes, words.first


def earliest_owners(length: int):
    """A searcher: for windows found in several contexts, the least document that has them."""

    def search(data: np.ndarray, bounds: np.ndarray, times: np.ndarray, first_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, numbers = np.unique(data, return_inverse=True)
        joined = np.insert(numbers.astype(np.int64) + 1, bounds[1:], 0)
        index = WordIndex(joined, length)
        size = np.diff(bounds) - length + 1
        of = np.repeat(np.arange(len(size)), size)
        at = bounds[of] + np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
        low, high = index.search(joined, at + of + length, length)
        owner = first_id[of]
        # Windows of one length match either the same suffixes or none in common.
        several = np.flatnonzero(high > low)
        begins, which = np.unique(low[several], return_inverse=True)
        if len(begins):
            ends = np.zeros(len(begins), np.int64)
            ends[which] = high[several]
            holder = first_id[np.minimum(np.searchsorted(bounds + np.arange(len(bounds)), index.order, "right") - 1, len(size) - 1)]
            edges = np.stack((begins, ends), 1).ravel()
            least = np.minimum.reduceat(np.append(holder, np.iinfo(np.int64).max), edges)[::2]
            owner[several] = least[which]
        return at, owner

    return search


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Remove each word in a run of ``length`` words that also starts in an earlier document.

    Earlier means a smaller ``doc_id``; rows without one come last. Returns ``key`` (see ``keyed``), ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the remaining words joined by single spaces. Runs are judged on the
    texts as given. A null text has no words. Rows that share an id never remove from each other.
    """
    kind = Passages(_words, length, min(ANCHOR_WORDS, length), earliest_owners(length), True, np.uint64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in blocks(batches):
            words = split_words(texts)
            removed = removed_units(texts.rows, words.first, length)
            counts = np.diff(np.concatenate(([0], np.cumsum(removed)))[words.first])
            kept = np.flatnonzero(~removed)
            of = words.text_of()[kept]
            # Every kept word but a text's last takes the byte after it along, made a space.
            follow = np.concatenate((of[1:] == of[:-1], [False]))[: len(kept)]
            starts, ends = words.starts[kept], words.ends[kept]
            change = np.zeros(len(texts.data) + 2, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, ends + follow, -1)
            data = texts.data.copy()
            data[ends[follow]] = 32
            size = np.bincount(of, ends - starts + follow, minlength=len(counts)).astype(np.int64)
            text = pa.Array.from_buffers(
                pa.large_string(),
                len(counts),
                [None, pa.py_buffer(np.concatenate(([0], np.cumsum(size)))), pa.py_buffer(data[np.cumsum(change)[: len(data)] > 0])],
            )
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("key"), texts.rows.column("doc_id"), pa.array(words.counts), pa.array(counts), text.cast(pa.string())],
                ["key", "doc_id", "n_words", "n_removed", "kept"],
            )

    return with_repeats(keyed(docs), kind).mapInArrow(run, "key long, doc_id long, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages of 50 words leaves of every document, as a digest."""
    removed = remove_repeated_passages(read_documents(spark, tables_dir))
    return removed.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
