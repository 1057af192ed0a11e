"""Results that must not depend on the number of rows, files or letters."""

from __future__ import annotations

import numpy as np

from slotwise.llm.similar import near_duplicates
from slotwise.llm.token_files import file_order
from slotwise.llm.transcripts import turns
from slotwise.llm.words import span_hashes


def test_no_link_is_lost_in_large_batches(spark):
    """Made-up pairs of near copies, far more than a block has room for."""
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    words = "concat_ws(' ', transform(sequence(1, 12), i -> concat('w', CAST(id DIV 2 AS STRING), 'x', i)), IF(id % 2 = 0, 'end', NULL))"
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50_000)
    try:
        docs = spark.range(0, 40_000, 1, 1).selectExpr("id AS doc_id", f"{words} AS text")
        found = near_duplicates(docs)
        assert found.where("component_id <> doc_id - doc_id % 2").count() == 0
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_token_files_are_in_order_of_their_number(spark):
    names = ["part-00002-a", "part-99999-a", "part-100000-a", "part-123456-a"]
    rows = spark.createDataFrame([(n,) for n in reversed(names)], "file STRING")
    assert [r.file for r in rows.orderBy(*file_order()).collect()] == names


def test_long_words_with_equal_power_sums_differ():
    signs = np.array([bin(i).count("1") % 2 for i in range(2048)], np.uint8)
    data = np.concatenate((97 + signs, 98 - signs)).astype(np.uint8)
    assert len(set(span_hashes(data, np.array([0, 2048]), np.array([2048, 4096])).tolist())) == 2


def test_a_word_before_a_colon_is_text_unless_it_names_a_speaker():
    """A made-up chat, with a model that takes every marked line for a new turn of its speaker."""

    class ByMarker:
        def roles(self, traits: list[str]) -> list[int]:
            return [1, 2, 1, 2][: len(traits)]

    chat = "User: Hi\nNote: bring cash\nAnna: fine\nAnna: bye"
    assert [t["text"] for t in turns(chat, ByMarker())] == ["Hi", "Note: bring cash", "fine", "bye"]
