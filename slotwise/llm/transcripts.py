"""Chat turns recovered from plain transcripts, and written in one format.

Each line is described by its speaker marker and a few traits. A hidden Markov model whose states
are the roles, each with a first line and further lines of a turn, gives every line its most
likely role given all the others (Viterbi), so unmarked lines and unknown names find their place.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
# First lines of the roles' turns, then their further lines.
STATES = [(role, begins) for begins in (True, False) for role in ROLES]
# Words that name a speaker before a colon.
SPEAKERS = {
    "system": ["system", "instructions", "instruction", "context"],
    "user": ["user", "human", "customer", "client", "question", "q", "you", "me"],
    "assistant": ["assistant", "ai", "bot", "agent", "model", "answer", "a", "response", "gpt"],
}
_OF_WORD = {word: role for role, words in SPEAKERS.items() for word in words}
_MARKER = re.compile(r"^\s*[#*<\[(|]*\s*([^\W\d_][\w .-]{0,30}?)\s*[*>\])|]*\s*:[*]*\s*")
_START, _END = "<|im_start|>", "<|im_end|>"


def marker(line: str) -> tuple[str, str]:
    """The kind of speaker marker that begins a line (a role, ``name`` or ``none``), and the rest."""
    found = _MARKER.match(line)
    if not found:
        return "none", line
    return _OF_WORD.get(found[1].lower(), "name"), line[found.end() :]


def traits(line: str, after_blank: bool) -> str:
    """A line's feature: its marker, whether it follows a blank line, and how it ends."""
    kind, rest = marker(line)
    rest = rest.rstrip()
    end = "blank" if not rest else "question" if rest.endswith("?") else "other"
    return f"{kind}/{'gap' if after_blank else 'run'}/{end}"


def line_traits(text: str) -> list[str]:
    lines = text.split("\n")
    return [traits(line, i > 0 and not lines[i - 1].strip()) for i, line in enumerate(lines)]


@dataclass(frozen=True)
class RoleModel:
    """Log-probabilities of first states, of moves between states, and of features by state."""

    first: np.ndarray
    moves: np.ndarray
    features: dict[str, np.ndarray]
    unseen: np.ndarray

    def roles(self, found: list[str]) -> list[int]:
        """The most likely sequence of states for a sequence of features."""
        score = self.first + self.features.get(found[0], self.unseen)
        back = np.zeros((len(found), len(STATES)), np.int8)
        for i, feature in enumerate(found[1:], 1):
            ways = score[:, None] + self.moves
            back[i] = ways.argmax(0)
            score = ways.max(0) + self.features.get(feature, self.unseen)
        path = [int(score.argmax())]
        for i in range(len(found) - 1, 0, -1):
            path.append(int(back[i, path[-1]]))
        return path[::-1]


def fit_roles(labelled: DataFrame) -> RoleModel:
    """Learn the model from transcripts whose lines have known roles.

    ``labelled`` has ``transcript`` and ``states``, each line's state as a number in ``STATES``. Rows that
    lack either, or whose lengths differ, are skipped. Counts are added up by Spark; there are as
    many as kinds of feature and of move.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, states in zip(batch.column("transcript").to_pylist(), batch.column("states").to_pylist()):
                found = line_traits(text)
                if len(found) == len(states):
                    rows += [(f"={feature}", state) for feature, state in zip(found, states)]
                    rows += [(str(before), state) for before, state in zip([-1, *states], states)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32())], ["what", "state"])

    usable = labelled.where("transcript IS NOT NULL AND states IS NOT NULL").select("transcript", "states")
    counts = usable.mapInArrow(run, "what string, state int").groupBy("what", "state").count().collect()
    size = len(STATES)
    moves, features = np.full((size + 1, size), 0.01), {}
    for what, state, n in counts:
        if what.startswith("="):
            features.setdefault(what[1:], np.full(size, 0.1))[state] += n
        else:
            moves[int(what)][state] += n
    total = sum(features.values(), np.full(size, 0.1))
    moves = np.log(moves / moves.sum(1, keepdims=True))
    return RoleModel(moves[-1], moves[:-1], {k: np.log(v / total) for k, v in features.items()}, np.log(0.1 / total))


def _name_of(line: str) -> str:
    """What a line begins with where ``marker`` finds a speaker."""
    return line[: len(line) - len(marker(line)[1])].strip().lower()


def turns(text: str, model: RoleModel) -> list[dict[str, str]]:
    """A transcript's turns in order, without markers; blank lines around a turn are dropped.

    A word before a colon that is no known speaker only counts as a name, and goes, if it begins several lines.
    """
    out: list[tuple[str, list[str]]] = []
    names = Counter(_name_of(line) for line in text.split("\n"))
    for line, state in zip(text.split("\n"), model.roles(line_traits(text))):
        role, begins = STATES[state]
        if begins or not out or out[-1][0] != role:
            spoken = begins and (marker(line)[0] != "name" or names[_name_of(line)] > 1)
            out.append((role, [marker(line)[1] if spoken else line]))
        else:
            out[-1][1].append(line)
    return [{"role": role, "text": body} for role, lines in out if (body := "\n".join(lines).strip())]


def render(found: list[dict[str, str]]) -> str:
    """Turns in one format, each between a start and an end marker.

    Markers within a text are broken up, so a reader always finds the turns that were written.
    """
    plain = lambda text: text.replace("<|", "< |")
    return "".join(f"{_START}{t['role']}\n{plain(t['text'])}{_END}\n" for t in found)


def format_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Recover the turns of every transcript and render them.

    Reads ``conv_id`` and ``transcript`` and returns ``conv_id``, ``turns`` (role and text) and ``rendered``.
    A null or blank transcript has no turns and renders as ''. One row per input row.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [turns(text or "", model) for text in part.column("transcript").to_pylist()]
                columns = [part.column("conv_id"), pa.array(found, kind), pa.array(map(render, found), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turns", "rendered"])

    return transcripts.select("conv_id", F.col("transcript").cast("string")).mapInArrow(
        run, f"conv_id {dict(transcripts.dtypes)['conv_id']}, turns array<struct<role: string, text: string>>, rendered string"
    )
