"""Quality rules: repetition, and how well a public tokenizer's vocabulary fits a text.

Running text of one language costs nearly the same number of characters per token everywhere.
Shouting, codes, tables and scrambled text cost clearly more or less, fall back to single bytes
more often, or use few different tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.llm.pieces import MODEL, piece_tokenizer, read_model
from slotwise.llm.tables import keyed, read_documents, written
from slotwise.llm.words import SPACE, Texts, Words, blocks, covered, mixed, span_hashes, split_words, window_hashes, windows_inside

WINDOW_WORDS = 5
# Texts with fewer tokens say too little about the vocabulary to be judged by it.
JUDGED_TOKENS = 64
# Bands end this many typical deviations from the median.
BAND_WIDTH = 9.0
ENTROPY_WIDTH = 5.0
BYTES_WIDTH = 5.0
# A few rare characters are no oddity, however seldom a language has any.
LEAST_BYTES_SPREAD = 0.02
# A length has bands of its own from this many texts of a language.
BAND_TEXTS = 50
# Limits where a language has too few texts for bands.
MOST_BYTES = 0.25
LEAST_ENTROPY = 0.45
_BANDED = ("chars_per_token", "byte_share", "token_bits", "token_entropy")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def sorted_repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys, and which of them in that order equal the one before."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.concatenate(([False], ordered[1:] == ordered[:-1]))[: len(keys)]


def repeated_lines(texts: Texts) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line of the text."""
    edge = np.zeros(len(texts.data) + 1, bool)
    edge[texts.bounds] = True
    edge[1:] |= texts.data == 10
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    # A newline is left out of its line, so that the last line can equal an earlier one.
    trimmed = ends - (texts.data[ends - 1] == 10) if len(ends) else ends
    words = np.diff(np.concatenate(([0], np.cumsum(~SPACE[texts.data])))[edges]) > 0
    starts, trimmed = starts[words], trimmed[words]
    of = np.searchsorted(texts.bounds, starts, "right") - 1
    keys = mixed(span_hashes(texts.data, starts, trimmed) + of.astype(np.uint64))
    order, again = sorted_repeats(keys)
    return np.bincount(of[order[again]], minlength=len(texts.bounds) - 1)


def repeated_words(words: Words) -> np.ndarray:
    """Per text, words that lie in a window of five found twice or more in the text."""
    starts = windows_inside(words.first, WINDOW_WORDS)
    of = words.text_of()
    keys = mixed(window_hashes(words.hashes, WINDOW_WORDS)[starts] + of[starts].astype(np.uint64))
    order, again = sorted_repeats(keys)
    again[:-1] |= again[1:].copy()
    inside = covered(starts[order[again]], WINDOW_WORDS, len(words.hashes))
    return np.bincount(of[inside], minlength=len(words.first) - 1)


def token_statistics(ids: np.ndarray, first: np.ndarray, is_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, share of single-byte tokens and token entropy of each text.

    The entropy is a share of the highest possible for the number of tokens (1: all differ).
    """
    counts = np.diff(first)
    of = np.repeat(np.arange(len(counts)), counts)
    pairs, times = np.unique((of << 32) | ids, return_counts=True)
    total = np.maximum(counts, 1)
    share = times / total[pairs >> 32]
    entropy = np.bincount(pairs >> 32, -share * np.log2(share), minlength=len(counts))
    single = np.bincount(of, is_byte[ids], minlength=len(counts))
    return counts, single / total, entropy / np.log2(np.maximum(counts, 2))


def measure_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Word, line and token measures of every text, a row per input row.

    Returns ``key`` (see ``keyed``), ``doc_id``, ``lang``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_tokens``, ``chars_per_token``, ``byte_share`` and ``token_entropy``. A
    null or empty text measures 0 throughout.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(model)
        for texts in blocks(batches):
            data, words = texts.data, split_words(texts)
            whole = (data & 0xC0) != 0x80
            ids, _, _, first = tokenizer.encode(data, texts.bounds)
            tokens, single, entropy = token_statistics(ids, first, tokenizer.is_byte)
            measures = {
                "n_words": words.counts,
                "word_chars": texts.per_text(whole & ~SPACE[data]),
                "n_symbols": texts.per_text(_SYMBOL[data]),
                "n_dup_lines": repeated_lines(texts),
                "n_repeat_words": repeated_words(words),
                "n_tokens": tokens,
                "chars_per_token": texts.per_text(whole) / np.maximum(tokens, 1),
                "byte_share": single,
                "token_entropy": entropy,
            }
            yield pa.RecordBatch.from_arrays(
                [*(texts.rows.column(c) for c in ("key", "doc_id", "lang")), *map(pa.array, measures.values())],
                ["key", "doc_id", "lang", *measures],
            )

    return keyed(docs, "lang").mapInArrow(
        run,
        "key long, doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "n_tokens long, chars_per_token double, byte_share double, token_entropy double",
    )


def _quartiles(measured: DataFrame, *keys: str) -> DataFrame:
    """Quartiles of each banded measure over the texts that pass the base rules, and their number."""
    counted = ~F.col("base_failed") & (F.col("n_tokens") >= JUDGED_TOKENS)
    quartiles = [F.percentile_approx(F.when(counted, F.col(c)), [0.25, 0.5, 0.75], 1000).alias(c) for c in _BANDED]
    return measured.groupBy(*keys).agg(F.count_if(counted).alias("texts"), *quartiles)


def language_bands(measured: DataFrame) -> DataFrame:
    """Usual measures of each language's texts by length: quartiles per ``band_lang`` and ``band_length``.

    Lengths with few texts take the quartiles of the next shorter length that has enough. Where
    there is none, ``mixed`` is set and those of the whole language serve, which are null but for
    characters per token if it has too few texts as well.
    """
    shorter = Window.partitionBy("lang").orderBy("length")
    own = F.last(F.when(F.col("texts") >= BAND_TEXTS, F.struct(*_BANDED)), ignorenulls=True).over(shorter)
    lengths = _quartiles(measured, "lang", "length").select(F.col("lang").alias("band_lang"), F.col("length").alias("band_length"), own.alias("own"))
    whole = _quartiles(measured, "lang")
    enough = lambda c: F.col(c) if c == "chars_per_token" else F.when(F.col("texts") >= BAND_TEXTS, F.col(c))
    return lengths.join(whole, F.col("band_lang").eqNullSafe(F.col("lang"))).select(
        "band_lang",
        "band_length",
        F.col("own").isNull().alias("mixed"),
        *(F.coalesce(F.col("own")[c], enough(c)).alias(f"usual_{c}") for c in _BANDED),
    )


def _spread(quartiles: str, least: Column) -> Column:
    """Typical deviation: half the distance between the quartiles, and never under the least."""
    return F.greatest((F.col(quartiles)[2] - F.col(quartiles)[0]) / 2, least)


def judge_texts(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short or repetitive) and ``kept`` to measured texts.

    A text that passes is still rejected when its characters per token lie outside the band of
    its language and length (texts without a language form bands of their own), or when it falls
    back to single bytes or repeats tokens more often than such texts do. High entropy is no
    fault: texts in two languages have it.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # Entropy in bits levels off in long texts, where its share of the highest possible keeps falling.
    bits = F.col("token_entropy") * F.log2(F.greatest("n_tokens", F.lit(2)))
    length = F.floor(F.log2(F.greatest("n_tokens", F.lit(1))))
    measured = measured.withColumns({"base_failed": failed, "token_bits": bits, "length": length})
    same = F.col("lang").eqNullSafe(F.col("band_lang")) & (F.col("length") == F.col("band_length"))
    banded = measured.join(language_bands(measured), same, "left")
    usual = lambda c: F.col(f"usual_{c}")[1]
    banded = banded.withColumns({"usual": usual("chars_per_token"), "spread": _spread("usual_chars_per_token", usual("chars_per_token") * 0.01)})
    most_bytes = usual("byte_share") + BYTES_WIDTH * _spread("usual_byte_share", F.lit(LEAST_BYTES_SPREAD))
    low = lambda c: F.col(c) < usual(c) - ENTROPY_WIDTH * _spread(f"usual_{c}", usual(c) * 0.01)
    # Among texts of all lengths, short ones are low in bits and long ones in their share; only repetition lowers both.
    repeats = low("token_bits") & (~F.col("mixed") | low("token_entropy"))
    odd = (F.col("n_tokens") >= JUDGED_TOKENS) & (
        (F.abs(F.col("chars_per_token") - F.col("usual")) > BAND_WIDTH * F.col("spread"))
        | (F.col("byte_share") > F.coalesce(most_bytes, F.lit(MOST_BYTES)))
        | F.coalesce(repeats, F.col("token_entropy") < LEAST_ENTROPY)
    )
    return banded.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(odd, F.lit(False)))


def quality_verdicts(docs: DataFrame, model: bytes) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_texts(written(measure_texts(docs, model), "measures")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "n_tokens", "chars_per_token", "byte_share", "token_entropy", "usual", "spread", "key",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_verdicts(read_documents(spark, tables_dir), read_model(MODEL))
