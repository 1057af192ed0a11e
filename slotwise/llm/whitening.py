"""Whitening: turning vectors so that their components are uncorrelated and vary equally.

Each task keeps the eigenvectors of its vectors' scatter up to date, tasks' results are joined in
a tree, and one more pass over all vectors refines the joint eigenvectors to double precision.
Vectors are held as whole numbers, so their sums are exact however the rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.spectra import Spectrum
from slotwise.llm.tables import written
from slotwise.session import prepare

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
COMPONENTS = 32
_JOINED = 16
_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Number and sums of the fitted vectors; per component its direction (a column) and variance; the total variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows minus the mean, from exact differences."""
        return (rows * self.n - self.sums) / self.n

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.directions / np.sqrt(self.variances)


def whole_numbers(rows: DataFrame, vector: str, steps: int = STEPS_PER_UNIT, offset: int = OFFSET) -> DataFrame:
    """Rows whose vector has one finite number or more and nothing else, with the vector as ``x``: ``floor(steps * entry) + offset``."""
    entries = F.col(vector).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(entries, lambda c: F.floor(c * steps).cast("long") + offset)
    return rows.where((F.size(vector) > 0) & usable).withColumn("x", whole)


def _matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Some thousand rows at a time with their vectors as a matrix."""
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            rows = batch.slice(at, _ROWS)
            sizes = pc.list_value_length(rows.column("x"))
            if pc.min(sizes) != pc.max(sizes):
                raise ValueError("vectors differ in length")
            yield rows, rows.column("x").flatten().to_numpy().reshape(len(rows), -1)


def _gathered(parts: DataFrame, join: Callable[[list[dict]], dict], name: str) -> dict | None:
    """Join the rows of all tasks, a few tasks' at a time, until one row is left; only that reaches the driver."""
    schema, names = parts.schema, parts.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined = None
        for batch in batches:
            for row in batch.to_pylist():
                joined = row if joined is None else join([joined, row])
        if joined is not None:
            yield pa.RecordBatch.from_arrays([pa.array([joined[c]], t) for c, t in zip(names, types)], names)

    types = [pa.int64() if f.dataType.simpleString() == "bigint" else pa.binary() for f in schema.fields]
    left = parts.rdd.getNumPartitions()
    parts = written(parts, name)
    while left > 1:
        left = -(-left // _JOINED)
        parts = written(parts.withColumn("_to", F.pmod(F.monotonically_increasing_id(), F.lit(left))).repartition(left, "_to").drop("_to").mapInArrow(run, schema), name)
    rows = parts.collect()
    return rows[0].asDict() if rows else None


def _floats(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.float64)


def _total(parts: DataFrame, name: str) -> np.ndarray:
    """The sum of the tasks' matrices."""
    add = lambda two: {"matrix": (_floats(two[0]["matrix"]) + _floats(two[1]["matrix"])).tobytes()}
    flat = _floats(_gathered(parts, add, name)["matrix"])
    return flat.reshape(round(len(flat) ** 0.5), -1)


def _products(rows: DataFrame, turned: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Each task's sum of products between all columns of its turned vectors."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches):
            y = turned(x)
            total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["matrix"])

    return rows.select("x").mapInArrow(run, "matrix binary")


def _spectrum(rows: DataFrame) -> Spectrum | None:
    """Eigenvectors of all rows' scatter, joined from those of every task."""
    pack = lambda s: {"n": s.n, "sums": s.sums.tobytes(), "eigenvalues": s.values.tobytes(), "vectors": s.vectors.tobytes()}

    def unpack(row: dict) -> Spectrum:
        values = _floats(row["eigenvalues"])
        return Spectrum(row["n"], np.frombuffer(row["sums"], np.int64), values, _floats(row["vectors"]).reshape(len(values), -1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for _, x in _matrices(batches):
            held = held or Spectrum.empty(x.shape[1])
            held.add(x)
        if held is not None:
            yield pa.RecordBatch.from_pylist([pack(held)], pa.schema([("n", pa.int64()), *((c, pa.binary()) for c in ("sums", "eigenvalues", "vectors"))]))

    def join(two: list[dict]) -> dict:
        first, second = map(unpack, two)
        first.join(second)
        return pack(first)

    found = _gathered(rows.select("x").mapInArrow(run, "n long, sums binary, eigenvalues binary, vectors binary"), join, "spectra")
    return found and unpack(found)


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all vectors ``x`` of whole numbers; none without vectors.

    Components come by falling variance. Those without variance, up to rounding, are left out, so there
    can be fewer than asked for. The driver and each task hold a matrix with a row and a column per
    dimension. Vectors of different lengths are an error.
    """
    found = _spectrum(rows)
    if found is None or not len(found.sums):
        return None
    basis = np.linalg.qr(found.vectors)[0]
    start = Whitening(found.n, found.sums, basis, np.ones(len(basis)), 0.0)
    inner = _total(_products(rows, start.apply), "refined") / found.n
    variances, turned = np.linalg.eigh(inner)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > len(basis) * np.finfo(float).eps * max(variances.max(), 0)]
    return Whitening(found.n, found.sums, basis @ turned[:, order], variances[order], float(np.trace(inner)))


def identity_error(rows: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of all whitened vectors is from the identity, at most, in any entry."""
    inner = _total(_products(rows, fitted.apply), "identity") / fitted.n
    return float(np.abs(inner - np.eye(len(inner))).max())


def squared_deviation(x: np.ndarray, fitted: Whitening) -> list[int]:
    """The exact sum of (n * x - sums) squared for every row."""
    away = x * fitted.n - fitted.sums
    if float(np.abs(away).max(initial=0)) ** 2 * max(x.shape[1], 1) >= 2.0**63:
        away = away.astype(object)
    return (away * away).sum(1).tolist()


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding's whitened components, with how much each explains and how well they fit."""
    table = prepare(spark).read.parquet(f"{tables_dir}/embeddings.parquet")
    rows = whole_numbers(table.select("vec_id", "embedding"), "embedding").select("vec_id", "x")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fitted = fit_whitening(rows)
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], schema)
    error = identity_error(rows, fitted)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fitted.variances)
        for batch, x in _matrices(batches):
            of = pa.array(np.repeat(np.arange(len(x)), k))
            numbers = np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(k * len(x), fitted.n)
            floats = fitted.apply(x).ravel(), np.tile(fitted.variances / fitted.total, len(x)), np.full(k * len(x), error)
            columns = [batch.column("vec_id").take(of), *map(pa.array, numbers), pa.array(squared_deviation(x, fitted), pa.int64()).take(of), *map(pa.array, floats)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)
