"""Token ids as Parquet files: documents in order, ids as lists, metadata readable on its own."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.llm.pieces import read_model
from slotwise.llm.tables import id_and_text, read_documents
from slotwise.llm.units import json_tokenizer
from slotwise.llm.words import blocks
from slotwise.session import new_output_path

MODEL = "byte_bpe_50k.json"
END_ID = 0
# Row groups of 32 MB hold enough documents for a dictionary of ids; small pages and the page
# index let a reader fetch the ids of a few documents alone.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(2 << 20),
    "parquet.writer.version": "PARQUET_2_0",
}


def write_token_files(docs: DataFrame, path: str, model: bytes, end_id: int = END_ID) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending ``doc_id`` order.

    Files hold ``doc_id``, ``file_start`` (ids before the document in its file), ``n_tokens`` and
    ``ids``. File names ascend with ``doc_id``. A null text counts as empty; rows that share a
    ``doc_id`` are ordered by text, and rows without one come first. The long columns are delta
    encoded, ids by a dictionary.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, total = json_tokenizer(model), 0
        for texts in blocks(batches):
            ids, first = tokenizer.encode(texts.data, texts.bounds)
            ids = np.insert(ids, first[1:], end_id)
            first = first + np.arange(len(first))
            yield pa.RecordBatch.from_arrays(
                [
                    texts.rows.column("doc_id"),
                    pa.array(first[:-1] + total),
                    pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(first.astype(np.int32), ids.astype(np.int32)),
                ],
                ["doc_id", "file_start", "n_tokens", "ids"],
            )
            total += int(first[-1])

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = ordered.mapInArrow(run, "doc_id long, file_start long, n_tokens long, ids array<int>")
    encoded.write.options(**FILE_OPTIONS).parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the whole corpus, without reading any ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it) and ``n_tokens``.
    """
    rows = spark.read.parquet(path).select("doc_id", "file_start", "n_tokens", F.col("_metadata.file_name").alias("file"))
    return _with_start(rows, path).select("doc_id", "start", "n_tokens")


def file_order() -> list[Column]:
    """Files in the order in which they were written: by their number, which has five digits or more."""
    number = F.regexp_extract("file", "^part-([0-9]+)", 1)
    return [F.length(number), number, F.col("file")]


def _with_start(rows: DataFrame, path: str) -> DataFrame:
    """Add each file's place in the corpus to places in the file; there is one row per file to sum."""
    files = (
        rows.sparkSession.read.parquet(path)
        .groupBy(F.col("_metadata.file_name").alias("file"))
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("before", F.sum("size").over(Window.orderBy(*file_order())) - F.col("size"))
    )
    return rows.join(F.broadcast(files), "file").withColumn("start", F.col("before") + F.col("file_start"))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: place, length and CRC-32 of each document's ids.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids")
            data = np.asarray(column.values, "<u4").tobytes()
            at = (np.asarray(column.offsets, np.int64) * 4).tolist()
            sums = [zlib.crc32(memoryview(data)[a:b]) for a, b in zip(at, at[1:])]
            lengths = pa.array(np.diff(np.asarray(column.offsets, np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "file_start", "file")), lengths, pa.array(sums, pa.int64())],
                ["doc_id", "file_start", "file", "n_tokens", "ids_crc32"],
            )

    stored = spark.read.parquet(path)
    rows = stored.select("doc_id", "file_start", F.col("_metadata.file_name").alias("file"), "ids")
    sums = rows.mapInArrow(run, "doc_id long, file_start long, file string, n_tokens long, ids_crc32 long")
    return _with_start(sums, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each lies, with its checksum."""
    docs = read_documents(spark, tables_dir)
    path = new_output_path(spark, "llm", "tokens")
    write_token_files(docs, path, read_model(MODEL))
    return token_checksums(spark, path)
