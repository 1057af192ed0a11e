"""Packing tokenised documents into training sequences of one length with little padding."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.pieces import read_model
from slotwise.llm.tables import id_and_text, read_documents
from slotwise.llm.units import json_tokenizer
from slotwise.llm.words import blocks

MODEL = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
# Rests of documents are cut into parts of at most this many ids: small enough to balance.
PART_TOKENS = 512
# A task balances its documents in groups of about this many ids.
GROUP_TOKENS = 600_000


def balanced(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Spread items over windows by multiway differencing; returns each item's window.

    Every item starts as a partition with one filled window. The two partitions with the widest
    gap between their fullest and emptiest window are merged, fullest against emptiest, until
    one is left.
    """
    parent = [-1] * (2 * len(sizes))
    heap = []
    for i, size in enumerate(sizes.tolist()):
        loads, groups = np.zeros(windows, np.int64), np.full(windows, -1, np.int64)
        loads[0], groups[0] = size, i
        heap.append((-size, i, loads, groups))
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        _, _, loads, groups = heapq.heappop(heap)
        _, order, other, others = heap[0]
        loads, others = loads + other[::-1], others[::-1]
        merged = np.maximum(groups, others)
        for at in np.flatnonzero((groups >= 0) & (others >= 0)).tolist():
            parent[groups[at]] = parent[others[at]] = made
            merged[at] = made
            made += 1
        rank = np.argsort(-loads, kind="stable")
        loads = loads[rank]
        heapq.heapreplace(heap, (-int(loads[0] - loads[-1]), order, loads - loads[-1], merged[rank]))
    window = [-1] * made
    for at, group in enumerate(heap[0][3].tolist() if heap else []):
        if group >= 0:
            window[group] = at
    for group in range(made - 1, -1, -1):
        if parent[group] >= 0:
            window[group] = window[parent[group]]
    return np.array(window[: len(sizes)], np.int64)


def cut(lengths: np.ndarray, sequence: int, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents into full sequences and a rest in near-equal parts.

    Returns each piece's document, first id and length, in document order.
    """
    full, rest = lengths // sequence, lengths % sequence
    parts = -(-rest // part)
    pieces = full + parts
    doc = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    late = np.maximum(number - full[doc], 0)
    share = lambda k: full[doc] * sequence + k * rest[doc] // np.maximum(parts[doc], 1)
    whole = number < full[doc]
    start = np.where(whole, number * sequence, share(late))
    return doc, start, np.where(whole, sequence, share(late + 1) - start)


def packed(lengths: np.ndarray, sequence: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece; no sequence is longer than allowed.

    Full pieces stand alone. The others are balanced over as few sequences as could hold them,
    and over more for as long as one comes out too long.
    """
    place = np.empty(len(lengths), np.int64)
    whole = lengths == sequence
    place[whole] = np.arange(whole.sum())
    small = np.flatnonzero(~whole)
    windows = -(-int(lengths[small].sum()) // sequence)
    while len(small):
        window = balanced(lengths[small], windows)
        if np.bincount(window, lengths[small]).max() <= sequence:
            place[small] = whole.sum() + window
            break
        windows += 1
    order = np.argsort(place, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    offset = np.empty(len(lengths), np.int64)
    offset[order] = before - np.maximum.accumulate(np.where(np.diff(place[order], prepend=-1) > 0, before, 0))
    return place, offset


def pack_documents(
    docs: DataFrame, model: bytes, sequence: int = SEQUENCE_TOKENS, part: int = PART_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Tokenise all texts, each followed by ``end_id``, and pack them into sequences.

    Returns a row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the sequence) and ``tokens`` (the ids
    as little-endian 32-bit integers). A null or empty text is its end id alone; repeated rows are
    packed as documents of their own. Each task packs the rows it reads, a group at a time, so
    nothing is shuffled and memory doesn't grow with the table.
    """

    def group(held: list[tuple[pa.Array, np.ndarray, np.ndarray]], base: int) -> tuple[pa.RecordBatch, int]:
        ids = np.concatenate([x for _, x, _ in held])
        lengths = np.concatenate([x for _, _, x in held])
        doc, start, length = cut(lengths, sequence, part)
        place, offset = packed(length, sequence)
        edges = np.concatenate(([0], np.cumsum(length))).astype(np.int64) * 4
        tokens = pa.Array.from_buffers(
            pa.large_binary(), len(length), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4"))]
        )
        names = pa.concat_arrays([x for x, _, _ in held]).take(pa.array(doc))
        columns = [names, start, length, lengths[doc], base + place, offset, tokens.cast(pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], _COLUMNS), base + int(place.max()) + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = json_tokenizer(model)
        base = TaskContext.get().partitionId() << 36
        held, size = [], 0
        for texts in blocks(batches):
            ids, first = tokenizer.encode(texts.data, texts.bounds)
            held.append((texts.rows.column("doc_id"), np.insert(ids, first[1:], end_id), np.diff(first) + 1))
            size += len(held[-1][1])
            if size >= GROUP_TOKENS:
                batch, base = group(held, base)
                yield batch
                held, size = [], 0
        if held:
            yield group(held, base)[0]

    return id_and_text(docs).mapInArrow(
        run,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary",
    )


_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]


def packed_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Pieces with a checksum (CRC-32) in place of their ids."""
    return pack_documents(docs, model).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 ids."""
    return packed_pieces(read_documents(spark, tables_dir), read_model(MODEL))
