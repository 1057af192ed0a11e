"""Counting quotient filters: exact, compact counts of runs of two or three word numbers.

A run is packed into integers and mapped one-to-one onto others that look random. The leading
bits of the result, its quotient, are not stored but follow from the place of an entry; the full
remainder is, so different runs never mix and every entry can be turned back into its words.
Filters are sorted, so those of different tasks merge by adding up equal entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from slotwise.llm.words import mixed

SCHEMA = "segment long, sizes binary, remainders binary, thirds binary, counts binary, more binary"
# Segments take this many leading bits or more, and their places the next ones, so that remainders fit in six bytes.
LEAST_BITS = 6
PLACE_BITS = 10
_COLUMNS = ["segment", "sizes", "remainders", "thirds", "counts", "more"]
_LARGE = 255


def unmixed(h: np.ndarray) -> np.ndarray:
    """The values that ``mixed`` turns into the given ones."""
    for shift, factor in ((31, 0x94D049BB133111EB), (27, 0xBF58476D1CE4E5B9), (30, None)):
        h = h ^ (h >> np.uint64(shift)) ^ (h >> np.uint64(2 * shift))
        if factor:
            h = h * np.uint64(pow(factor, -1, 1 << 64))
    return h


def permuted(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The permuted pair of the first two words of every run, and its third word."""
    pair = (first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64)
    third = third.astype(np.uint32)
    return mixed(pair ^ mixed(third.astype(np.uint64))), third


@dataclass
class NgramCounts:
    """Distinct runs in the order of their permuted values, and how often each occurs.

    ``high`` is the permuted pair of the first two words, ``third`` the last word or 0.
    """

    high: np.ndarray
    third: np.ndarray
    count: np.ndarray

    @classmethod
    def merged(cls, high: np.ndarray, third: np.ndarray, count: np.ndarray | None = None) -> NgramCounts:
        """Sort entries and add up equal ones; without counts, each counts once."""
        order = np.argsort(high)
        h, t = high[order], third[order]
        if ((h[1:] == h[:-1]) & (t[1:] != t[:-1])).any():
            order = np.lexsort((third, high))
            h, t = high[order], third[order]
        new = np.flatnonzero(np.concatenate(([True], (h[1:] != h[:-1]) | (t[1:] != t[:-1])))[: len(h)])
        if count is None:
            total = np.diff(new, append=len(h))
        else:
            total = np.add.reduceat(count[order], new) if len(new) else count[:0]
        return cls(h[new], t[new], total)

    @classmethod
    def of_words(cls, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> NgramCounts:
        """Count runs given by word numbers between 1 and 2**32 - 1; a pair has 0 as its third word."""
        return cls.merged(*permuted(first, second, third))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word numbers of every entry."""
        pair = unmixed(self.high) ^ mixed(self.third.astype(np.uint64))
        return (pair >> np.uint64(32)).astype(np.int64), (pair & np.uint64(0xFFFFFFFF)).astype(np.int64), self.third.astype(np.int64)

    def segments(self, bits: int) -> pa.RecordBatch:
        """One row for each used value of the leading ``bits``, with compact columns.

        ``sizes`` tells how many entries each place has. Third words are stored byte by byte, as their high
        bytes are mostly 0. Counts take a byte, larger ones go on in ``more``.
        """
        place = self.high >> np.uint64(64 - bits - PLACE_BITS)
        segment = (place >> np.uint64(PLACE_BITS)).astype(np.int64)
        edges = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1], [True]))) if len(segment) else np.zeros(1, np.int64)
        rest = self.high.view(np.uint8).reshape(-1, 8)[:, :6]
        rows = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            sizes = np.bincount((place[a:b] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64), minlength=1 << PLACE_BITS)
            count = self.count[a:b]
            parts = sizes.astype(np.uint32), rest[a:b], self.third[a:b].view(np.uint8).reshape(-1, 4).T, np.minimum(count, _LARGE).astype(np.uint8), count[count >= _LARGE]
            rows.append((int(segment[a]), *(p.tobytes() for p in parts)))
        columns = list(zip(*rows)) or [()] * len(_COLUMNS)
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])], _COLUMNS)


def merged_in_parts(high: np.ndarray, third: np.ndarray, count: np.ndarray | None = None, skip: int = 0) -> Iterator[NgramCounts]:
    """Merge entries by the two bits after the first ``skip``: sorting a quarter at a time takes less memory."""
    quarter = (high >> np.uint64(62 - skip)).astype(np.uint8) & 3
    for i in range(4):
        chosen = quarter == i
        yield NgramCounts.merged(high[chosen], third[chosen], None if count is None else count[chosen])


def segment_entries(rows: pa.Table, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Permuted pairs, third words and counts of all filters' rows of one segment."""
    total = sum(len(x.as_buffer()) for x in rows.column("counts"))
    high, third, counts = np.zeros(total, np.uint64), np.empty(total, np.uint32), np.empty(total, np.int64)
    shift, end = np.uint64(64 - bits - PLACE_BITS), 0
    for segment, *columns in zip(*(rows.column(c) for c in _COLUMNS)):
        sizes, rest, thirds, count, more = (np.frombuffer(x.as_buffer(), kind) for x, kind in zip(columns, (np.uint32, np.uint8, np.uint8, np.uint8, np.int64)))
        here = slice(end, end := end + len(count))
        high[here].view(np.uint8).reshape(-1, 8)[:, :6] = rest.reshape(-1, 6)
        high[here] &= (np.uint64(1) << shift) - np.uint64(1)
        high[here] |= np.repeat(np.arange(1 << PLACE_BITS, dtype=np.uint64) | np.uint64(segment.as_py() << PLACE_BITS), sizes) << shift
        third[here].view(np.uint8).reshape(-1, 4)[:] = thirds.reshape(4, -1).T
        counts[here] = count
        counts[here][count == _LARGE] = more
    return high, third, counts


def read_segment(rows: pa.Table, bits: int) -> NgramCounts:
    """Merge all filters' rows of one segment."""
    return NgramCounts.merged(*segment_entries(rows, bits))
