"""Suffix arrays of joined strings, by induced sorting on numpy arrays.

Strings are joined with a 0 after each, so 0 must not occur in them.
"""

from __future__ import annotations

import numpy as np

from slotwise.llm.words import mixed, powers

_BASE = 0xC2B2AE3D27D4EB4F


def hash_sums(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any stretch follows, and the factors that align them."""
    up, down = powers(_BASE, len(s) + 1)
    sums = np.zeros(len(s) + 1, np.uint64)
    np.cumsum((s.astype(np.uint64) + np.uint64(1)) * up[: len(s)], out=sums[1:])
    return sums, down


def stretch(sums: np.ndarray, down: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[start]) * down[start])


def _ranks(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys, and each key's rank from 1, equal for equal keys."""
    order = np.argsort(key)
    ordered = key[order]
    rank = np.empty(len(key), np.int64)
    rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1]))[: len(key)])
    return order, rank


def order_by_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of all suffixes by at least their first ``depth`` names.

    Each round joins the ranks of neighbouring stretches, so the length compared triples (doubles
    when the ranks of three no longer fit one integer).
    """
    n, length = len(names), 1
    joined = 3 if n < (1 << 21) - 2 else 2
    order, rank = _ranks(names)
    while length < depth and rank[order[-1]] < n:
        key = rank
        for i in range(1, joined):
            after = np.zeros(n, np.int64)
            after[: max(n - i * length, 0)] = rank[i * length :]
            key = key * (n + 1) + after
        order, rank = _ranks(key)
        length *= joined
    return order


def _induce(s: np.ndarray, falling: np.ndarray, seeds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sort all suffixes, given the leftmost-smaller ones in order.

    Going up through the characters, each sorted suffix puts the one before it in place if that
    one falls; going down, if it rises. All suffixes found at one character are placed together.
    """
    n, ends = len(s), np.cumsum(sizes)
    heads = ends - sizes
    out = np.full(n, -1, np.int64)
    seed_sizes = np.bincount(s[seeds], minlength=len(sizes))
    seed_ends = np.cumsum(seed_sizes)

    def place(found: np.ndarray, at: np.ndarray, step: int) -> None:
        chars = s[found]
        order = np.argsort(chars, kind="stable")
        found, chars = found[order], chars[order]
        counts = np.bincount(chars, minlength=len(sizes))
        rank = np.arange(len(found)) - (np.cumsum(counts) - counts)[chars]
        out[at[chars] + step * rank - (step < 0)] = found
        at += step * counts

    free = heads.copy()
    place(np.array([n - 1]), free, 1)
    for c in range(len(sizes)):
        done = heads[c]
        while done < free[c]:
            batch = out[done : free[c]]
            done = free[c]
            batch = batch[batch > 0] - 1
            place(batch[falling[batch]], free, 1)
        batch = seeds[seed_ends[c] - seed_sizes[c] : seed_ends[c]]
        batch = batch[batch > 0] - 1
        place(batch[falling[batch]], free, 1)
    free = ends.copy()
    falls_end = heads + np.bincount(s[falling], minlength=len(sizes))
    for c in range(len(sizes) - 1, -1, -1):
        done = ends[c]
        while done > free[c]:
            batch = out[free[c] : done][::-1]
            done = free[c]
            batch = batch[batch > 0] - 1
            place(batch[~falling[batch]], free, -1)
        batch = out[heads[c] : falls_end[c]][::-1]
        batch = batch[batch > 0] - 1
        place(batch[~falling[batch]], free, -1)
    return out


def suffix_array(s: np.ndarray, depth: int) -> np.ndarray:
    """Start of every suffix of a byte-like string that ends in 0, ordered by ``depth`` characters.

    Suffixes that fall are larger than the next one, those that rise smaller. Where a rise
    begins, a leftmost-smaller suffix begins. The stretches between these are sorted by one
    induction and named; the suffixes of the much shorter string of names are sorted in turn; and
    a second induction puts every other suffix in place.
    """
    n = len(s)
    # A suffix is like the next one where characters are equal, so each takes the next change.
    change = np.flatnonzero(np.diff(s.astype(np.int16)) != 0)
    place = np.searchsorted(change, np.arange(n))
    falling = np.ones(n, bool)
    known = place < len(change)
    at = change[place[known]]
    falling[known] = s[at] > s[at + 1]
    smaller = np.flatnonzero(~falling[1:] & falling[:-1]) + 1
    sizes = np.bincount(s, minlength=int(s.max()) + 1)
    if len(smaller) > 1:
        rough = _induce(s, falling, smaller[np.argsort(s[smaller], kind="stable")], sizes)
        is_smaller = np.zeros(n, bool)
        is_smaller[smaller] = True
        rough = rough[is_smaller[rough]]
        ends = np.empty(n, np.int64)
        ends[smaller] = np.concatenate((smaller[1:] + 1, [n]))
        sums, down = hash_sums(s)
        text = stretch(sums, down, rough, ends[rough])
        differs = np.concatenate(([True], (text[1:] != text[:-1]) | (np.diff(ends[rough] - rough) != 0)))
        names = np.empty(n, np.int64)
        names[rough] = np.cumsum(differs)
        smaller = smaller[order_by_names(names[smaller], depth)]
    return _induce(s, falling, smaller, sizes)


def shared_prefixes(s: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Which positions begin a string of a given length that begins elsewhere too.

    Equal beginnings stand next to each other in the suffix array; the answers are put back in the
    order of the text (a permuted common-prefix table, cut off at the length).
    """
    long = order[order <= len(s) - length]
    sums, down = hash_sums(s)
    text = stretch(sums, down, long, long + length)
    same = text[1:] == text[:-1]
    out = np.zeros(len(s), bool)
    out[long[1:][same]] = True
    out[long[:-1][same]] = True
    return out
