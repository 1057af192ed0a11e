"""Phrases whose words keep company more than chance explains, per language.

Words that occur often enough get numbers. Each task counts the pairs and triples of its texts in
counting quotient filters; the filters are merged by segments of their key space, so a phrase that
every text has costs one counter per filter. Words are compared as text, never by hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.llm.quotients import SCHEMA as FILTER_SCHEMA
from slotwise.llm.quotients import LEAST_BITS, NgramCounts, merged_in_parts, permuted, segment_entries
from slotwise.llm.tables import keyed, read_documents, written
from slotwise.llm.words import LOWER, Texts, blocks
from slotwise.operators.keys import assign_ids

BLOCK_BYTES = 4 << 20
SPLIT_BYTES = 1 << 19
FILTER_NGRAMS = 1 << 20
# Each segment of the merged filters counts about so many words of text.
SEGMENT_WORDS = 1 << 22
SCORE_SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"
_GAP = np.zeros(256, bool)
_GAP[[9, 32]] = True
_STOP = np.zeros(256, bool)
_STOP[[10, 11, 12, 13, *b".,;:!?"]] = True
_SPREAD = 64


def _split(texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Every word in lower case, the text it is in, and whether no phrase can reach it from the word before."""
    data = LOWER[texts.data]
    stop = _STOP[data]
    solid = ~(_GAP[data] | stop)
    edge = np.zeros(len(data) + 1, bool)
    edge[texts.bounds] = True
    begin, end = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1] | edge[1:-1]
    end[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    spelled = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[solid])])
    of = np.searchsorted(texts.bounds, starts, "right") - 1
    piece = np.searchsorted(np.flatnonzero(stop), starts)
    return spelled, of, np.concatenate(([True], (np.diff(piece) != 0) | (np.diff(of) != 0)))[: len(of)]


def numbered_words(texts: Texts) -> tuple[np.ndarray, pa.Array, pa.Array, np.ndarray]:
    """Words as numbers from 1 in order, with a 0 wherever a phrase can't go on.

    Also returns the language, spelling and number of occurrences of each numbered word. A-Z count
    as a-z. Texts are split a few at a time, as that takes many times their size in memory.
    """
    language = texts.rows.column("lang").fill_null(UNKNOWN_LANGUAGE).dictionary_encode()
    of_text, row, parts = language.indices.to_numpy(), 0, []
    for some in blocks([texts.rows], SPLIT_BYTES):
        spelled, of, apart = _split(some)
        parts.append((spelled, of_text[row + of], apart))
        row += some.rows.num_rows
    words, languages, apart = zip(*parts)
    spelled = pa.concat_arrays(words).dictionary_encode()
    size = max(len(spelled.dictionary), 1)
    pairs = pa.array(np.concatenate(languages).astype(np.int64) * size + spelled.indices.to_numpy()).dictionary_encode()
    found, codes = pairs.dictionary.to_numpy(), pairs.indices.to_numpy()
    order = np.argsort(found)
    numbers = np.empty(len(found), np.int32)
    numbers[order] = np.arange(1, len(found) + 1)
    sequence = np.insert(numbers[codes], np.flatnonzero(np.concatenate(apart)[1:]) + 1, 0)
    known = found[order]
    return sequence, language.dictionary.take(pa.array(known // size)), spelled.dictionary.take(pa.array(known % size)), np.bincount(codes, minlength=len(found))[order]


def _numbered(docs: DataFrame) -> DataFrame:
    """One row per block of text with its words' numbers and what they stand for."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for texts in blocks(batches, BLOCK_BYTES):
            sequence, language, word, count = numbered_words(texts)
            planes = sequence.view(np.uint8).reshape(-1, 4).T  # high bytes are mostly 0 and compress well together
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            columns = [pa.array([block]), pa.array([planes.tobytes()], pa.binary()), *map(one, (language.cast(pa.string()), word.cast(pa.string()), pa.array(count)))]
            yield pa.RecordBatch.from_arrays(columns, ["block", "sequence", "lang", "word", "count"])
            block += 1

    return docs.mapInArrow(run, "block long, sequence binary, lang array<string>, word array<string>, count array<long>")


def _filters(numbered: DataFrame, numbers: DataFrame, bits: int) -> DataFrame:
    """Counting quotient filters of the pairs and triples of numbered words; others are left out."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def counted() -> Iterator[pa.RecordBatch]:
            high, third = map(np.concatenate, zip(*held))
            held.clear()
            for part in merged_in_parts(high, third):
                yield part.segments(bits)

        for batch in batches:
            for sequence, known in zip(batch.column("sequence"), batch.column("known")):
                local = np.frombuffer(sequence.as_buffer(), np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()
                place, word = (known.values.field(i).to_numpy() for i in (0, 1))
                ids = np.zeros(max(int(local.max(initial=0)), 0) + 1, np.int64)
                ids[place + 1] = word
                if ids.max() >> 32:
                    raise ValueError("more than 2**32 frequent words")
                ids = ids[local].astype(np.uint32)
                for at in range(0, len(ids), FILTER_NGRAMS // 2):
                    part = np.append(ids[at : at + FILTER_NGRAMS // 2 + 2], np.zeros(2, np.uint32))
                    first, second, third = part[:-2], part[1:-1], part[2:]
                    first, second, third = (x[: FILTER_NGRAMS // 2] for x in (first, second, third))
                    two = (first > 0) & (second > 0)
                    three = two & (third > 0)
                    held.append(permuted(first[two], second[two], np.zeros(np.count_nonzero(two), np.uint32)))
                    held.append(permuted(first[three], second[three], third[three]))
                    if sum(len(x[0]) for x in held) >= FILTER_NGRAMS:
                        yield from counted()
        if held:
            yield from counted()

    words = numbered.select("block", F.posexplode(F.arrays_zip("lang", "word"))).select("block", "pos", "col.*")
    known = words.join(numbers.select("lang", "word", "id"), ["lang", "word"]).groupBy("block").agg(F.collect_list(F.struct("pos", "id")).alias("known"))
    return numbered.select("block", "sequence").join(known, "block").select("sequence", "known").mapInArrow(run, FILTER_SCHEMA)


def _frequent(filters: DataFrame, bits: int, least: int) -> DataFrame:
    """Merge filters segment by segment; word numbers and count of each run found often enough."""

    def merge(rows: pa.Table) -> pa.Table:
        found = []
        for part in merged_in_parts(*segment_entries(rows, bits), skip=bits):
            often = part.count >= least
            found.append(NgramCounts(part.high[often], part.third[often], part.count[often]))
        return pa.concat_tables(pa.table(dict(zip(["first", "second", "third", "a"], [*x.words(), x.count]))) for x in found)

    return filters.groupBy("segment").applyInArrow(merge, "first long, second long, third long, a long")


def collocations(docs: DataFrame, least: int = 10, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of every language, by how strongly they hold together.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of
    the two parts of its weakest cut), ``n`` (all words of the language) and ``score``, 1,000,000 * a * a /
    (l * r) rounded down. Phrases don't reach over line breaks or ``. , ; : ! ?``. Those found fewer than
    ``least`` times don't count, nor do pairs of which a frequent triple makes up ``absorbed_percent`` or
    more. A null language is ``und``; a null text has no words; a repeated row counts again.
    """
    numbered = written(_numbered(keyed(docs, "lang").select("text", "lang")), "numbered")
    entries = numbered.select(F.explode(F.arrays_zip("lang", "word", "count"))).select("col.*")
    vocabulary = written(entries.groupBy("lang", "word").agg(F.sum("count").alias("f")), "vocabulary")
    sizes = written(vocabulary.groupBy("lang").agg(F.sum("f").alias("n")), "sizes")
    # A phrase is no more frequent than its rarest word, so rare words need no number.
    numbers = written(assign_ids(vocabulary.where(F.col("f") >= least), ["lang", "word"]), "numbers")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    bits = max(LEAST_BITS, (total // SEGMENT_WORDS).bit_length())
    grams = written(_frequent(_filters(numbered, numbers, bits), bits, least), "ngrams")

    word = lambda place: numbers.select(F.col("id").alias(place), F.col("word").alias(f"{place}_word"), F.col("f").alias(f"{place}_f"))
    pairs = grams.where("third = 0").drop("third").join(word("second"), "second")
    pairs = written(pairs.join(word("first").join(numbers.select(F.col("id").alias("first"), "lang"), "first"), "first"), "pairs")
    triples = grams.where("third > 0")
    head = pairs.select("lang", "first", "second", F.col("a").alias("head_f"), "first_word", "second_word", "first_f")
    tail = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("tail_f"), F.col("second_word").alias("third_word"), F.col("second_f").alias("third_f"))
    triples = written(triples.join(head, ["first", "second"]).join(tail, ["second", "third"]), "triples")

    longer = triples.select("first", "second", "a").unionByName(triples.select(F.col("second").alias("first"), F.col("third").alias("second"), "a"))
    longer = longer.groupBy("first", "second").agg(F.max("a").alias("longest"))
    free = pairs.join(longer, ["first", "second"], "left").where(F.col("longest").isNull() | (100 * F.col("longest") < absorbed_percent * F.col("a")))
    two = free.select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", F.array(F.struct(F.col("first_f").alias("l"), F.col("second_f").alias("r"))).alias("cuts"))
    cuts = F.array(F.struct(F.col("first_f").alias("l"), F.col("tail_f").alias("r")), F.struct(F.col("head_f").alias("l"), F.col("third_f").alias("r")))
    three = triples.select("lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a", cuts.alias("cuts"))

    # Products pass 64 bits, so they are decimals of up to 38 digits, and ``div`` rounds down.
    exact = f"CAST({SCORE_SCALE} AS decimal(7,0)) * (CAST(a AS decimal(15,0)) * CAST(a AS decimal(15,0))) div (CAST(c.l AS decimal(18,0)) * CAST(c.r AS decimal(18,0)))"
    scored = two.unionByName(three).withColumn("cut", F.expr(f"array_min(transform(cuts, (c, i) -> struct({exact} AS score, i, c.l, c.r)))"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # A language's best are found among the best of its parts, so no task sorts a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(_SPREAD))
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def top_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents table."""
    return collocations(read_documents(spark, tables_dir))
