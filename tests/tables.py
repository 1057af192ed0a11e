"""Tiny export folders built from rows, for edge-case tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from slotwise.sources.tables import raw_schema


def company(id_, **kw):
    """A made-up companies export row with neutral defaults; keyword arguments override columns."""
    row = {f.name: None for f in raw_schema("companies").fields}
    row.update(
        id=id_, name=f"Zaak {id_}", email=f"info{id_}@example.com", paid=0, ai_assistant_enabled=0,
        ai_line_type="standard", ai_local_minutes_balance=0,
    )
    row.update(kw)
    return row


def write_tables(spark: SparkSession, tables: dict[str, list[dict]]) -> str:
    """Write the given exports (a list of rows each, possibly empty) into a new folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        schema = raw_schema(name)
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
