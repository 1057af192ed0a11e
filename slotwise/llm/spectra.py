"""Eigenvalues and eigenvectors kept up to date while rows arrive."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_STEPS = 60


def secular_roots(values: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(squares / (values - x)) for ascending, distinct values and positive squares.

    Each root lies between a value and the next, the last within the sum of squares above the largest.
    A root is returned as the nearer of its two neighbours (by index) and the distance from it, which
    keeps roots exact that lie very close to a value.
    """
    upper = np.append(values[1:], values[-1] + squares.sum())
    middle = (values + upper) / 2
    at_middle = 1 + (squares / (values - middle[:, None])).sum(1)
    near = np.arange(len(values)) + (at_middle < 0)
    near[-1] = len(values) - 1
    apart = values - values[near][:, None]
    low, high = values - values[near], upper - values[near]
    rising = at_middle < 0
    low, high = np.where(rising, middle - values[near], low), np.where(rising, high, middle - values[near])
    x = (low + high) / 2
    for _ in range(_STEPS):
        with np.errstate(divide="ignore", invalid="ignore"):
            parts = squares / (apart - x[:, None])
            value = 1 + parts.sum(1)
            slope = (parts / (apart - x[:, None])).sum(1)
            low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
            # Newton's step for x * f(x), which is smooth next to the neighbour; halving where it leaves the bracket.
            step = x - value * x / (value + slope * x)
        inside = (step >= low) & (step <= high)
        new = np.where(inside, step, (low + high) / 2)
        if np.all(np.abs(new - x) <= 1e-13 * np.abs(new)):
            break
        x = new
    return near, x


def _deflated(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, tolerance: float) -> None:
    """Turn the vectors of equal eigenvalues so that only the last of them meets the update, in place."""
    edges = np.flatnonzero(np.concatenate(([True], np.diff(values) > tolerance, [True])))
    for a, b in zip(edges[:-1], edges[1:]):
        length = np.sqrt(z[a:b] @ z[a:b])
        if b - a > 1 and length > 0:
            mirror = z[a:b] / length
            mirror[-1] += 1 if mirror[-1] >= 0 else -1
            vectors[:, a:b] -= np.outer(vectors[:, a:b] @ mirror, mirror) * (2 / (mirror @ mirror))
            z[b - 1] = -length if z[b - 1] >= 0 else length
            z[a : b - 1] = 0


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors of ``vectors @ diag(values) @ vectors.T + outer(added, added)``."""
    vectors, z = vectors.copy(), vectors.T @ added
    scale = max(float(values[-1]), 0.0) + float(added @ added)
    if scale == 0:
        return values, vectors
    tolerance = 8 * np.finfo(float).eps * scale
    _deflated(values, vectors, z, tolerance)
    moved = np.flatnonzero(z * z > tolerance * np.finfo(float).eps)
    if not len(moved):
        return values, vectors
    d = values[moved]
    near, x = secular_roots(d, z[moved] ** 2)
    gaps = (d - d[near][:, None]) - x[:, None]  # value minus root, a row per root
    # The update for which these roots are exact gives vectors that stay at right angles.
    with np.errstate(divide="ignore", invalid="ignore"):
        between = d[None, :] - d[:, None]
        ratio = -gaps[:-1] / np.where(np.arange(len(d))[None, :] > np.arange(len(d) - 1)[:, None], between[:-1], between[1:])
    exact = np.sqrt(np.abs(np.prod(np.abs(ratio), axis=0) * np.abs(gaps[-1])))
    turned = np.copysign(exact, z[moved]) / gaps
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    values = values.copy()
    values[moved] = d[near] + x
    vectors[:, moved] = vectors[:, moved] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and exact sums of whole-number rows, and the eigenvectors of their scatter around the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def _take_in(self, n: int, sums: np.ndarray, updates: np.ndarray) -> None:
        """Apply updates by rows around their own mean, and one for how far that lies from the mean so far."""
        if self.n:
            apart = (self.sums / self.n - sums / n) * np.sqrt(self.n * n / (self.n + n))
            updates = np.vstack((apart, updates))
        for added in updates:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, added)
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, rows: np.ndarray) -> None:
        """Take in rows of whole numbers. Many rows are first turned into as few as they have columns, with the same scatter."""
        sums = rows.sum(0)
        centred = (rows * len(rows) - sums) / len(rows)
        self._take_in(len(rows), sums, np.linalg.qr(centred, "r") if len(rows) > rows.shape[1] else centred)

    def join(self, other: Spectrum) -> None:
        """Take in all rows of another, non-empty spectrum, one update for each of its vectors."""
        self._take_in(other.n, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)
