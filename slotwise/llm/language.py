"""Language identification by how well each language's byte statistics predict a text.

Prediction by partial matching: a byte is coded after the two bytes before it if they were seen
together in the language, else at the cost of an escape after one byte, then after none. The
language that needs the fewest bits for a text is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.tables import id_and_text, read_documents
from slotwise.llm.words import LOWER, Texts, blocks

UNKNOWN = "und"


def contexts(texts: Texts) -> np.ndarray:
    """Every byte with the two before it, as one number; each text begins after two spaces."""
    # Case says nothing about the language; folding it makes shouting count like other text.
    data = LOWER[texts.data].astype(np.int64)
    before, earlier = np.full(len(data), 32), np.full(len(data), 32)
    before[1:], earlier[2:] = data[:-1], data[:-2]
    starts = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    before[starts] = earlier[starts] = 32
    second = starts + 1
    earlier[second[second < len(data)]] = 32
    return earlier << 16 | before << 8 | data


def count_contexts(labelled: DataFrame) -> DataFrame:
    """How often each byte follows each pair of bytes, per language, over all labelled texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in blocks(batches):
            langs, number = np.unique(texts.rows.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)
            keys = np.repeat(number << 24, np.diff(texts.bounds)) | contexts(texts)
            keys, counts = np.unique(keys, return_counts=True)
            names = pa.array(langs.tolist(), pa.string()).take(pa.array(keys >> 24))
            yield pa.RecordBatch.from_arrays([names, pa.array(keys & 0xFFFFFF), pa.array(counts)], ["lang", "context", "n"])

    counted = labelled.select("lang", "text").mapInArrow(run, "lang string, context long, n long")
    return counted.groupBy("lang", "context").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Bits that each language needs for a byte after two others, ready for lookup."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.langs = sorted(counts)
        seen = np.zeros(256, bool)
        for keys, _ in counts.values():
            for shift in (0, 8, 16):
                seen[keys >> shift & 255] = True
        self.size = int(seen.sum()) + 1  # the last code stands for every byte never seen
        self.code = np.where(seen, np.cumsum(seen) - 1, self.size - 1)
        self.bits = [self._bits(*counts[lang]) for lang in self.langs]

    def _bits(self, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        a, b, c = (self.code[keys >> shift & 255] for shift in (16, 8, 0))
        third = np.zeros((self.size,) * 3, np.float32)
        third[a, b, c] = n
        chance = np.full(self.size, 1 / 256)
        for order in (third.sum((0, 1)), third.sum(0), third):
            total, kinds = order.sum(-1, keepdims=True), (order > 0).sum(-1, keepdims=True)
            # A context never seen hands over to the shorter one at no cost.
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
            chance = np.where(order > 0, order / np.maximum(total + kinds, 1), escape * chance)
        return -np.log2(chance).astype(np.float32).ravel()

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Number of the language with the shortest code for each text, and how clearly it won."""
        found = contexts(texts)
        place = (self.code[found >> 16] * self.size + self.code[found >> 8 & 255]) * self.size + self.code[found & 255]
        bits = np.stack([np.diff(np.concatenate(([0.0], np.cumsum(b[place], dtype=np.float64)))[texts.bounds]) for b in self.bits])
        return bits.argmin(0), 1 / np.exp2(np.maximum(bits.min(0) - bits, -1000)).sum(0)


def has_letter(texts: Texts) -> np.ndarray:
    """Which texts hold at least one letter of any script."""
    letters = texts.per_text((LOWER[texts.data] >= 97) & (LOWER[texts.data] <= 122)) > 0
    for i in np.flatnonzero(~letters).tolist():
        rest = texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes().decode("utf-8", "replace")
        letters[i] = any(map(str.isalpha, rest))
    return letters


def fit_languages(labelled: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Fixed statistics of every language: its byte contexts and their counts.

    Reads ``text`` and ``lang``, and skips rows that lack either. What reaches the driver is bounded
    by the distinct runs of three bytes per language, however many texts there are.
    """
    rows = count_contexts(labelled.where("lang IS NOT NULL AND text IS NOT NULL AND text <> ''")).toPandas()
    return {lang: (g["context"].to_numpy(), g["n"].to_numpy()) for lang, g in rows.groupby("lang")}


def identify_languages(docs: DataFrame, statistics: dict[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Predict the language of every whole text from the text alone.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the winner's share of the probability (0 to 1). A
    text that is null or has no letter is ``und`` with score 0, and so is every text when there was
    nothing to learn from. One row per input row; ties go to the first language by name.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(statistics) if statistics else None
        for texts in blocks(batches):
            if model is None:
                names, scores = [UNKNOWN] * len(texts.rows), np.zeros(len(texts.rows))
            else:
                best, scores = model.predict(texts)
                known = has_letter(texts)
                names = np.where(known, np.array(model.langs, object)[best], UNKNOWN).tolist()
                scores = np.where(known, scores, 0.0)
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """A fixed third of all documents, by their id, that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents outside the held-out third."""
    docs = read_documents(spark, tables_dir)
    statistics = fit_languages(docs.where(~held_out()))
    return identify_languages(docs, statistics).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
