"""Removing common lines against a plain count, and an index that documents join and leave."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from slotwise.llm.cuckoo import CuckooFilter
from slotwise.llm.lines import (
    DOCUMENTS_WITHOUT_COMMON_LINES_SQL,
    add_documents,
    delete_documents,
    documents_without_common_lines,
    drop_common_lines,
    empty_index,
)
from tests.conftest import data_dir

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, line string, key long, shard int"


def made_up() -> list[tuple]:
    """Invented texts that share some lines, with case and white space changed here and there."""
    rng = random.Random(4)
    shared = [f"Shared line {i} É" for i in range(12)] + ["x", "", " "]
    change = [str.upper, str.strip, lambda s: f" \t{s}\r", lambda s: s]
    texts = []
    for i in range(60):
        lines = [rng.choice(change)(rng.choice(shared)) if rng.random() < 0.5 else f"own {i} {rng.random()}" for _ in range(rng.randint(1, 9))]
        texts.append("\n".join(lines))
    texts += [None, "", "\n", "\n\n", "shared line 0 É", "\n".join(f"long {i}" for i in range(5000))]
    return [(i, text, "clash", None, 1) for i, text in enumerate(texts)] + [(None, "x\nshared line 1 É", None, None, None)]


def key(line: str) -> str:
    return re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate(LOWER)


def plain(rows, indexed, common, least_chars):
    documents = Counter(k for row in indexed for k in {key(x) for x in (row[1] or "").split("\n")} if len(k) >= least_chars)
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if documents[key(x)] < common]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


def order(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize(("common", "least_chars"), [(10, 1), (2, 3)])
def test_common_lines_go_from_every_text(spark, common, least_chars):
    docs = spark.createDataFrame(made_up(), SCHEMA).repartition(3)
    index = add_documents(empty_index(spark, common, least_chars, shards=5), docs)
    assert order(drop_common_lines(docs, index).collect()) == order(plain(made_up(), made_up(), common, least_chars))


def test_documents_join_and_leave(spark):
    """Adding in parts and deleting again gives what an index of the remaining documents gives."""
    rows = made_up()
    part = lambda *places: spark.createDataFrame([rows[i] for i in range(len(rows)) if i % 3 in places], SCHEMA)
    index = add_documents(empty_index(spark, 4, shards=3), part(0))
    index = add_documents(index, part(1, 2))
    everything = part(0, 1, 2)
    assert order(drop_common_lines(everything, index).collect()) == order(plain(rows, rows, 4, 1))
    index = delete_documents(index, part(1))
    stay = [row for i, row in enumerate(rows) if i % 3 != 1]
    assert order(drop_common_lines(everything, index).collect()) == order(plain(rows, stay, 4, 1))
    index = delete_documents(index, part(0, 2))
    assert index.counts.count() == 0
    assert drop_common_lines(everything, index).where("n_dropped > 0").count() == 0


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_common_lines(empty, add_documents(empty_index(spark), empty)).count() == 0


def test_filter_keeps_every_key_until_it_is_removed():
    keys = np.random.default_rng(2).integers(-(1 << 63), (1 << 63) - 1, 20_000)
    held = CuckooFilter.for_keys(10_000)
    held.insert(keys[:10_000])
    held = CuckooFilter.read(held.cells.tobytes(), held.overflow.tobytes())
    assert held.may_hold(keys[:10_000]).all()
    assert held.may_hold(keys[10_000:]).mean() < 0.001
    held.remove(keys[:5000])
    assert held.may_hold(keys[5000:10_000]).all()
    assert held.may_hold(keys[:5000]).mean() < 0.001
    crowded = CuckooFilter.for_keys(8)
    crowded.insert(keys[:100])  # far more than fit
    crowded.remove(keys[:50])
    assert crowded.may_hold(keys[50:100]).all()


def test_documents_table_equals_its_sql(spark):
    tables = data_dir("sf0.001")
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{tables}/documents.parquet'")
        expected = db.execute(f"SELECT doc_id, n_lines, n_dropped, kept_sha256 FROM ({DOCUMENTS_WITHOUT_COMMON_LINES_SQL})").fetchall()
    found = list(map(tuple, documents_without_common_lines(spark, tables).collect()))
    assert sorted(found) == sorted(expected) and any(row[2] for row in found)
