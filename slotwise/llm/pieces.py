"""SentencePiece encoding that keeps, for every piece, the bytes of the text it came from.

Text is normalised here: at each place the longest entry of the model's compiled character map
is replaced, and every byte of the result remembers where it came from. The pieces of the
normalised text are then projected back through that record.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.tables import id_and_text, read_documents
from slotwise.llm.units import _LETTER, _POINT, UnitIds, once_per_worker
from slotwise.llm.words import blocks

MODEL = "piece_bpe_32k.model"
_MARK = "▁"


class CharacterMap:
    """A compiled character map: a double-array trie of byte strings and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self._nodes = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self._values = compiled[4 + size :]

    @staticmethod
    def _children(unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that begins at a byte, if any."""
        if not self._nodes:
            return None
        found, node = None, self._children(self._nodes[0])
        for i in range(start, len(data)):
            node ^= data[i]
            if node >= len(self._nodes) or self._nodes[node] & 0x800000FF != data[i]:
                break
            unit = self._nodes[node]
            node ^= self._children(unit)
            if unit & 256:
                value = self._nodes[node] & 0x7FFFFFFF
                found = i + 1 - start, self._values[value : self._values.index(b"\0", value)]
        return found


class PieceTokenizer:
    """A SentencePiece BPE model with byte fallback.

    Texts are encoded unit by unit: no piece holds a space after another character, a newline,
    or a point or comma after a letter unless the vocabulary says so, and then the text isn't
    cut there.
    """

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if not proto.trainer_spec.byte_fallback or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model must have byte fallback and mark spaces before words")
        self._map = CharacterMap(spec.precompiled_charsmap)
        self._mapped = bool(spec.precompiled_charsmap)
        self._squeeze = spec.remove_extra_whitespaces
        self._prefix = b" " if spec.add_dummy_prefix else b""
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec.Clear()
        spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces = "identity", False, False
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        plain = [p.piece.replace(_MARK, " ") for p in proto.pieces if p.type == p.NORMAL or p.type == p.USER_DEFINED]
        self._cut_space = not any(" " in p.lstrip(" ") for p in plain)
        self._cut_line = not any("\n" in p for p in plain)
        self._cut_point = not any(a.isascii() and a.isalpha() and b in ".," for p in plain for a, b in zip(p, p[1:]))
        self.bytes_of = np.array([1 if p.type == p.BYTE else len(p.piece.replace(_MARK, " ").encode()) for p in proto.pieces])
        self.is_byte = np.array([p.type == p.BYTE for p in proto.pieces])
        self._units = UnitIds(lambda units: [np.array(x, np.uint32) for x in self._processor.encode(units, num_threads=1)])

    def normalised(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text as the model sees it, and for each of its bytes and its end the source byte."""
        out, source, at, spaced = bytearray(), [], 0, self._squeeze
        while at < len(text):
            match = self._map.longest(text, at)
            if match:
                length, new = match
            else:
                lead = text[at]
                length = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                new = text[at : at + length]
            new = new.replace(_MARK.encode(), b" ")
            if spaced:
                new = new.lstrip(b" ")
            if new:
                out += new
                source += [at] * len(new)
                spaced = self._squeeze and new.endswith(b" ")
            at += length
        end = at
        while self._squeeze and out.endswith(b" "):
            end = source.pop()
            out.pop()
        if out:
            source[:0] = [source[0] if self._squeeze else 0] * len(self._prefix)
            out[:0] = self._prefix
        return bytes(out), np.array([*source, end])

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each id's first byte and end in its text, text bounds."""
        lengths = np.diff(bounds)
        if self._mapped or self._squeeze or _MARK.encode() in data.tobytes():
            whole = data.tobytes()
            done = [self.normalised(whole[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            data = np.frombuffer(b"".join(x for x, _ in done), np.uint8)
            source = np.concatenate([x for _, x in done]) if done else np.zeros(0, np.int64)
            bounds = np.concatenate(([0], np.cumsum([len(x) for x, _ in done], dtype=np.int64)))
        else:  # nothing changes but the space put before each text
            added = np.where(lengths > 0, len(self._prefix), 0)
            data = np.insert(data, np.repeat(bounds[:-1], added), 32)
            bounds = bounds + np.concatenate(([0], np.cumsum(added)))
            source = None
        cuts = np.zeros(len(data) + 1, bool)
        before, after = data[:-1], data[1:]
        if self._cut_space:
            cuts[1:-1] |= (after == 32) & (before != 32)
            if self._cut_line:
                cuts[1:-1] |= (after == 10) | (before == 10)
            if self._cut_point:
                cuts[1:-1] |= _POINT[after] & _LETTER[before]
        ids, first = self._units.encode(data, bounds, cuts)
        size = self.bytes_of[ids]
        ends = np.cumsum(size)
        counts = np.diff(first)
        if source is None:
            shift = np.repeat(bounds[:-1] + np.where(lengths > 0, len(self._prefix), 0), counts)
            return ids, np.maximum(ends - size - shift, 0), ends - shift, first
        step = np.repeat(np.arange(len(counts)), counts)  # source has one entry more than bytes for each text
        return ids, source[ends - size + step], source[ends + step], first


def piece_tokenizer(model: bytes) -> PieceTokenizer:
    return once_per_worker(PieceTokenizer, model)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every text; without begin or end ids.

    Returns ``doc_id``, ``ids``, and ``begins`` and ``ends``: the UTF-8 bytes of the text that
    each id stands for. One row per input row; a null or empty text has empty arrays, and repeated
    rows each get their own. Other columns of the input are left out.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(model)
        for texts in blocks(batches):
            ids, begins, ends, first = tokenizer.encode(texts.data, texts.bounds)
            lists = (pa.ListArray.from_arrays(first.astype(np.int32), x.astype(np.int32)) for x in (ids, begins, ends))
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), *lists], ["doc_id", "ids", "begins", "ends"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>, begins array<int>, ends array<int>")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text that the model's decoder makes of ``ids``; null ids give ''."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(model)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = tokenizer.decoder.decode([x or [] for x in part.column("ids").to_pylist()], num_threads=1)
                yield part.append_column("decoded", pa.array(texts, pa.string()))

    kept = encoded.select("doc_id", "ids")
    return kept.mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def read_model(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's bytes, from a folder or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, as digests that another encoder's can be held against."""
    model = read_model(MODEL)
    decoded = decode_ids(encode_texts(read_documents(spark, tables_dir), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
