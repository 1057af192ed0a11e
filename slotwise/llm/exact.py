"""Exact duplicates found by naming blocks of text, then pairs of names, with integers.

Texts are cut into blocks of one size. Blocks that occur more than once are sorted and numbered.
Adjacent numbers are paired, repeated pairs numbered in turn, and so on until each document is
down to one number. Two documents have the same number at the same level only if they are equal,
whatever their hashes. A document with a block or pair that occurs nowhere else has no copy and
leaves early, so each level handles fewer documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.tables import keyed, read_documents, written

BLOCK_CHARS = 2048
_ROW = ["key", "doc_id"]


def _named(nodes: DataFrame, key: list[str], name: str) -> DataFrame:
    """Give nodes whose key occurs more than once that key's number; the rest are left out.

    Counts are combined before the shuffle, so a key that a third of all nodes share costs one
    row per task. The numbers ascend with the keys.
    """
    repeated = nodes.groupBy(*key).count().where(F.col("count") > 1).drop("count")
    ordered = repeated.repartitionByRange(*key).sortWithinPartitions(*key)
    names = written(ordered.withColumn("name", F.monotonically_increasing_id()), name)
    return nodes.join(names, key).drop(*key)


def _whole(nodes: DataFrame) -> DataFrame:
    """Keep the documents all of whose nodes were named, with the names in order."""
    return (
        nodes.groupBy(*_ROW, "size")
        .agg(F.array_sort(F.collect_set(F.struct("position", "name"))).alias("names"))
        .where(F.size("names") == F.col("size"))
        .select(*_ROW, F.transform("names", lambda n: n["name"]).alias("names"))
    )


def _pairs(docs: DataFrame) -> DataFrame:
    """Adjacent names of every document; a last name without a partner is paired with -1."""
    size = F.ceil(F.size("names") / 2).cast("int")
    pair: Column = F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda i: F.struct(F.get("names", i * 2).alias("left"), F.coalesce(F.get("names", i * 2 + 1), F.lit(-1)).alias("right")),
    )
    exploded = docs.select(*_ROW, size.alias("size"), F.posexplode(pair).alias("position", "pair"))
    return exploded.select(*_ROW, "size", "position", "pair.left", "pair.right")


def name_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One identity for every document that may have a copy: ``level`` and ``name``.

    Equal texts, and only those, share both. Documents without a copy are absent.
    """
    text = keyed(docs)
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    cut = text.select(
        *_ROW, F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(blocks).alias("blocks")
    )
    nodes = cut.select(*_ROW, F.size("blocks").alias("size"), F.posexplode("blocks").alias("position", "block"))
    level = written(_whole(_named(nodes, ["block"], "blocks")), "level")
    found, depth = [], 0
    while True:
        found.append(level.where(F.size("names") == 1).select(*_ROW, F.lit(depth).alias("level"), F.col("names")[0].alias("name")))
        longer = level.where(F.size("names") > 1)
        if longer.isEmpty():
            break
        depth += 1
        level = written(_whole(_named(_pairs(longer), ["left", "right"], "pairs")), "level")
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """For every document, which of its copies stays: the one with the largest ``doc_id``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``key``
    (see ``keyed``). Texts are equal when
    identical; a null text equals an empty one. Rows that repeat both id and text count as one
    document and give one row. An id with several texts gives a row for each. Rows without an id
    are compared too, and any id outranks none.
    """
    named = written(name_copies(docs, block_chars), "names")
    groups = named.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    copies = named.join(written(groups.where(F.col("group_size") > 1), "groups"), ["level", "name"])
    rows = keyed(docs).select(*_ROW, F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")).distinct()
    joined = rows.join(copies.select("key", "keep_id", "group_size"), "key", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
        "key",
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_duplicates(read_documents(spark, tables_dir))


EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
       count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
"""
