"""Tokenising many texts by small independent units, each encoded once per Python worker.

A subword tokenizer never merges across certain places (before a space that follows a visible
character, for instance), so a text's ids are the ids of its units in order. Units repeat, and
looking one up is far cheaper than encoding it again. Equal units are recognised by a 64-bit
hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

from slotwise.llm.words import SPACE, span_hashes

KEPT_UNITS = 1_500_000
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_POINT = np.zeros(256, bool)
_POINT[[44, 46]] = True
_BETWEEN = " \x01\n"
_NONE = np.zeros(0, np.uint32)
_loaded: dict[tuple[str, str], object] = {}


def once_per_worker(kind: Callable[[bytes], object], model: bytes) -> object:
    """Load a model the first time a Python worker needs it and keep it until another one is needed."""
    key = kind.__name__, hashlib.sha256(model).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = kind(model)
    return _loaded[key]


class UnitIds:
    """Ids of known units: hashes in order, and where each unit's ids lie in one long array."""

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._at = np.zeros((0, 2), np.int64)
        self._ids = np.zeros(1 << 16, np.uint32)
        self._used = 0

    def encode(self, data: np.ndarray, bounds: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin and end.

        ``cuts`` marks, per byte position, where a unit may begin besides the text bounds.
        """
        cuts[bounds] = True
        edges = np.flatnonzero(cuts)
        starts, ends = edges[:-1], edges[1:]
        units, sample, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._keys) > KEPT_UNITS:
            self._forget()
        place = np.searchsorted(self._keys, units)
        known = place < len(self._keys)
        known[known] = self._keys[place[known]] == units[known]
        new = np.flatnonzero(~known)
        if len(new):
            whole = data.tobytes()
            s, e = starts[sample[new]].tolist(), ends[sample[new]].tolist()
            self._learn(units[new], place[new], [whole[a:b].decode("utf-8", "replace") for a, b in zip(s, e)])
            place = np.searchsorted(self._keys, units)
        at, length = (self._at[place, i][which] for i in (0, 1))
        after = np.concatenate(([0], np.cumsum(length)))
        picks = np.repeat(at - after[:-1], length) + np.arange(after[-1])
        return self._ids[picks], after[np.searchsorted(starts, bounds)]

    def _learn(self, units: np.ndarray, place: np.ndarray, texts: list[str]) -> None:
        found = self._encode(texts)
        length = np.fromiter(map(len, found), np.int64, len(found))
        end = self._used + np.cumsum(length)
        if len(end) and end[-1] > len(self._ids):
            self._ids = np.concatenate((self._ids[: self._used], np.zeros(int(end[-1]), np.uint32)))
        self._ids[self._used : end[-1]] = np.concatenate(found)
        self._used = int(end[-1])
        self._keys = np.insert(self._keys, place, units)
        self._at = np.insert(self._at, place, np.stack((end - length, length), 1), axis=0)


class JsonTokenizer:
    """A byte-pair tokenizer from a ``tokenizers`` JSON file; special tokens in a text are text.

    Texts are cut before white space that follows a visible character, and before a point or
    comma that follows a letter. The usual pre-tokenizers always cut there too.
    """

    def __init__(self, model: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(model.decode())
        self._tokenizer.encode_special_tokens = True
        between = self._ids(["a" + _BETWEEN + "b"])[0][1:-1].tolist()
        mark = [i for i in between if "\x01" in self._tokenizer.decode([i])]
        self._mark = mark[0] if len(mark) == 1 else None
        if self._mark is not None:
            self._before = between.index(self._mark)
            self._after = len(between) - self._before
        self._units = UnitIds(self._encode_units)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_units(self, units: list[str]) -> list[np.ndarray]:
        """Encode units thousands at a time, told apart by a control character between them.

        Units that hold the character, or begin with white space that could join the space
        around it, are encoded on their own.
        """
        alone = [
            i for i, u in enumerate(units) if self._mark is None or u[:2].isspace() and len(u) > 1 or u.isspace() or "\x01" in u
        ]
        out: list[np.ndarray] = [_NONE] * len(units)
        for i, ids in zip(alone, self._ids([units[i] for i in alone]), strict=True):
            out[i] = ids
        rest = sorted(set(range(len(units))).difference(alone))
        for i in range(0, len(rest), 5000):
            part = rest[i : i + 5000]
            ids = self._ids(["".join(units[j] + _BETWEEN for j in part) + "a"])[0]
            marks = np.flatnonzero(ids == self._mark)
            starts = np.concatenate(([0], marks[:-1] + self._after))
            for j, a, b in zip(part, starts.tolist(), (marks - self._before).tolist(), strict=True):
                out[j] = ids[a:b]
        return out

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the position of each text's first id and the end."""
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:-1] = SPACE[data[1:]] & ~SPACE[data[:-1]] | _POINT[data[1:]] & _LETTER[data[:-1]]
        return self._units.encode(data, bounds, cuts)


def json_tokenizer(model: bytes) -> JsonTokenizer:
    return once_per_worker(JsonTokenizer, model)
