"""Document columns and intermediate tables shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.session import new_output_path, prepare


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return prepare(spark).read.parquet(f"{tables_dir}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, so other columns can never clash; a null text is empty."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def row_key(docs: DataFrame) -> Column:
    """A 64-bit number for a document's id and text; a null text counts as empty."""
    return F.xxhash64(docs["doc_id"].cast("long"), F.coalesce(docs["text"].cast("string"), F.lit("")))


def keyed(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and ``text`` with a ``key`` that tells apart different texts under one id.

    A null text is empty. Other columns are left out unless named; those become strings.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    number = F.col("doc_id").cast("long")
    others = [F.col(c).cast("string").alias(c) for c in more]
    return docs.select(row_key(docs).alias("key"), number.alias("doc_id"), text.alias("text"), *others)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation and every reader
    sees the same rows.
    """
    spark = df.sparkSession
    path = new_output_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
