"""Whitening against a direct eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from slotwise.llm.spectra import Spectrum, rank_one_update
from slotwise.llm.whitening import fit_whitening, identity_error, squared_deviation, whole_numbers, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, x string"


def made_up(n: int = 400, size: int = 12) -> list[tuple]:
    """Random vectors with a repeated, a constant and a dependent column, copies and unusable rows."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=(n, size)) * np.linspace(3, 0.3, size)
    x[:, 4], x[:, 5] = x[:, 3], 0.25
    x[100:200] = x[0]
    rows = [(i, v.tolist(), None, "clash") for i, v in enumerate(x)]
    bad = [None, [None] * size, [float("nan")] * size, [1.0] * (size - 1) + [float("-inf")]]
    return rows + [(1000 + i, v, 1, None) for i, v in enumerate(bad)] + [(None, rows[3][1], 0, None)]


def test_whitened_vectors_equal_a_direct_decomposition(spark, tmp_path):
    spark.createDataFrame(made_up(), SCHEMA).repartition(20).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).toPandas()
    usable = [(i, v) for i, v, *_ in made_up() if i is None or i < 1000]
    x = np.floor(64 * np.array([v for _, v in usable], np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:10], vectors[:, ::-1][:, :10]  # two of twelve columns add nothing
    assert len(found) == 10 * n and set(found["n"]) == {n}
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9
    white = centred @ vectors / np.sqrt(values)
    deviation = ((n * x - sums) ** 2).sum(1)
    rows = {(None if np.isnan(r.vec_id) else int(r.vec_id), r.component): r for r in found.itertuples()}
    signs = {}
    for k in range(10):
        for j, (i, _) in enumerate(usable):
            row = rows[i, k + 1]
            sign = signs.setdefault(k, np.sign(row.whitened * white[j, k]))
            assert row.whitened * sign == pytest.approx(white[j, k], abs=1e-8)
            assert row.deviation == deviation[j]
            assert row.explained == pytest.approx(values[k] / (centred**2).sum() * n, rel=1e-9)


def test_no_vectors_and_no_variance(spark, tmp_path):
    rows = lambda data: whole_numbers(spark.createDataFrame(data, SCHEMA), "embedding")
    assert fit_whitening(rows([])) is None
    same = rows([(i, [1.0, 2.0], None, None) for i in range(5)])
    assert len(fit_whitening(same).variances) == 0
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0


def test_large_deviations_stay_exact(spark):
    rows = whole_numbers(spark.createDataFrame([(1, [1e6, 0.0], 0, ""), (2, [-1e6, 1.0], 0, "")], SCHEMA), "embedding")
    fitted = fit_whitening(rows)
    assert identity_error(rows, fitted) < 1e-9
    big = np.array([[1 << 40, 5]])
    assert squared_deviation(big, fitted) == [sum((2 * int(a) - int(s)) ** 2 for a, s in zip(big[0], fitted.sums))]


def test_updates_and_joins_keep_the_decomposition():
    rng = np.random.default_rng(3)
    x = rng.integers(-50, 50, (60, 9))
    x[20:40] = x[0]
    one, other = Spectrum.empty(9), Spectrum.empty(9)
    for row in x[:25]:
        one.add(row[None])
    other.add(x[25:])
    one.join(other)
    centred = x - x.mean(0)
    assert np.allclose(one.vectors * one.values @ one.vectors.T, centred.T @ centred)
    assert np.allclose(one.vectors.T @ one.vectors, np.eye(9), atol=1e-12)
    values, vectors = rank_one_update(one.values, one.vectors, np.zeros(9))
    assert np.allclose(values, one.values) and np.allclose(vectors, one.vectors)
