"""Words, lines and rolling hashes of many texts at once, as numpy arrays over their bytes.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. Equality is decided by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 8192
LONG_BYTES = 512
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


@dataclass
class Texts:
    """Bytes of several texts end to end; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text are set in the mask."""
        return np.diff(np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))[self.bounds])


@dataclass
class Words:
    """Byte spans and hashes of words; text i has words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut record batches with a ``text`` column into runs of rows of bounded size and number.

    A text longer than the limit makes a block of its own.
    """
    for batch in batches:
        column = batch.column("text").cast(pa.large_string()).fill_null("")
        if not len(column):
            continue
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        start = 0
        while start < len(column):
            end = int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
            end = min(max(end, start + 1), start + BLOCK_ROWS, len(column))
            yield Texts(
                batch.slice(start, end - start),
                data[bounds[start] : bounds[end]],
                bounds[start : end + 1] - bounds[start],
            )
            start = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least n of each."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        made = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(n, factor, np.uint64)
            steps[:1] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        have = made[0], made[1]
        if n <= BLOCK_BYTES:
            _powers[base] = have
    return have


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ordered, disjoint byte spans, computed a bounded stretch at a time."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, "right")))
        high = ends[j - 1]
        up, down = powers(_BYTE_BASE, int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * up[: high - low], out=sums[1:])
        s = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[s]) * down[np.minimum(s, len(down) - 1)]
        i = j
    # Sums of powers modulo 2**64 are equal for some different long spans, whatever the base.
    for k in np.flatnonzero(ends - starts >= LONG_BYTES).tolist():
        digest = hashlib.blake2b(data[starts[k] : ends[k]].tobytes(), digest_size=8).digest()
        out[k] = int.from_bytes(digest, "little")
    return mixed(out)


def split_words(texts: Texts, lower: bool = False) -> Words:
    """Words of every text; with ``lower``, A-Z count as a-z."""
    data, bounds = texts.data, texts.bounds
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | edge[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = span_hashes(LOWER[data] if lower else data, starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes (runs may cross texts)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(_WORD_BASE, len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mixed((sums[size:] - sums[:n]) * down[:n])


def windows_inside(first: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a run of ``size`` items lies within one text."""
    n = int(first[-1]) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    change = np.zeros(int(first[-1]) + 1, np.int64)
    last = np.maximum(first[1:] - size + 1, first[:-1])
    np.add.at(change, first[:-1], 1)
    np.add.at(change, last, -1)
    return np.flatnonzero(np.cumsum(change)[:n] > 0)


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a run of ``size`` that begins at one of the starts."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, total), -1)
    return np.cumsum(change)[:total] > 0
