"""From raw documents to training sequences: clean, deduplicate, tokenise and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.bytespans import remove_repeated_bytes
from slotwise.llm.exact import exact_duplicates
from slotwise.llm.packing import MODEL as PACKING_MODEL
from slotwise.llm.packing import pack_documents
from slotwise.llm.pieces import MODEL as QUALITY_MODEL
from slotwise.llm.pieces import read_model
from slotwise.llm.quality import quality_verdicts
from slotwise.llm.similar import near_duplicates
from slotwise.llm.tables import read_documents, row_key, written


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Documents whose key is among the chosen ones, with all their columns."""
    keys = chosen.select(F.col("key").alias("_chosen"))
    return docs.join(keys, row_key(docs) == F.col("_chosen"), "left_semi")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike running text."""
    return _only(docs, quality_verdicts(docs, read_model(QUALITY_MODEL)).where("kept"))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the latest of equal documents, once even if its row is repeated."""
    kept = _only(docs, exact_duplicates(docs).where("kept"))
    return kept.withColumn("_key", row_key(kept)).dropDuplicates(["_key"]).drop("_key")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the smallest id, and one without only if none has any.

    Texts without words belong to no group and all stay.
    """
    alone = F.when(F.col("component").isNull(), F.col("key"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    return _only(docs, near_duplicates(docs).groupBy("component", alone.alias("alone")).agg(first.alias("first")).select("first.key"))


def without_repeated_spans(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur elsewhere out of every text.

    Characters that a cut leaves incomplete go too, and ``n_chars`` follows the new text.
    """
    cut = remove_repeated_bytes(docs).where("n_removed > 0").dropDuplicates(["key"])
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    cut = cut.select(F.col("key").alias("_cut"), left.alias("_left"))
    joined = docs.join(cut, row_key(docs) == F.col("_cut"), "left")
    text = F.when(F.col("_cut").isNull(), docs["text"]).otherwise(F.col("_left"))
    columns = {"text": text}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("_cut").isNull(), docs["n_chars"]).otherwise(F.length("_left"))
    return joined.select(*(columns.get(c, docs[c]).alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 ids."""
    return pack_documents(docs, read_model(PACKING_MODEL))


STAGES = [
    ("quality rules", good_quality),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("repeated spans", without_repeated_spans),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each reading what the one before it wrote."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
