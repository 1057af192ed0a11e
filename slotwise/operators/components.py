"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.session import new_output_path

# Edges of a task that are thinned out together.
BLOCK_EDGES = 1 << 20


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the edges a-b that reach a smaller node, and the smallest that each reaches."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while len(x):
        np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(further := least[least], least):
            least = further
        x, y = least[x], least[y]
        x, y = x[x != y], y[x != y]
    above = least != np.arange(len(nodes))
    return nodes[above], nodes[least[above]]


def _thinned(edges: DataFrame) -> DataFrame:
    """As many edges as nodes at most from each block, which connect the same nodes as before."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def thin() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            ends = smallest_reachable(*(c.to_numpy() for c in rows.columns))
            return pa.RecordBatch.from_arrays(list(map(pa.array, ends)), ["node", "component"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK_EDGES:
                yield thin()
                held.clear()
        if held:
            yield thin()

    return edges.mapInArrow(run, "node long, component long")


def _kept(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Write edges to the shared folder, with a fingerprint that tells whether they changed."""
    spark = edges.sparkSession
    path = new_output_path(spark, "components", "edges")
    edges.distinct().write.parquet(path)
    stored = spark.read.parquet(path)
    size = stored.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
    return stored, tuple(size)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: ``node``, ``component``.

    ``edges`` has two integer columns, in either direction and with repeats; edges that lack an end
    count for nothing. Nodes that are the smallest of their component are absent. Each round links
    every node's larger and then its smaller neighbours to the smallest one it knows, so paths
    shrink fast and no node's neighbours are ever gathered in one row. Dense groups are thinned out
    within each task first.
    """
    a, b = (F.col(c) for c in edges.columns)
    pairs = edges.where(a.isNotNull() & b.isNotNull() & (a != b)).select(a.cast("long"), b.cast("long"))
    pairs, before = _kept(_thinned(pairs))
    while True:
        both = pairs.unionByName(pairs.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("least"))
        larger = both.where("component > node").join(least, "node")
        larger = larger.select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node")
        linked = smaller.select(F.col("component").alias("node"), F.col("least").alias("component")).where("node <> component")
        pairs, after = _kept(linked.unionByName(least.withColumnRenamed("least", "component")))
        if after == before:
            return pairs
        before = after
