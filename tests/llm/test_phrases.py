"""Phrase counts and scores against a plain count over small made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from slotwise.llm.phrases import BLOCK_BYTES, collocations, numbered_words
from slotwise.llm.quotients import NgramCounts, read_segment, unmixed
from slotwise.llm.words import blocks, mixed

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, phrase string, a long"


def made_up() -> list[tuple]:
    """Invented sentences with set phrases, odd white space, capitals, null languages and texts."""
    rng = random.Random(3)
    words = ["de", "la", "É", "é", "new", "York", "x y", "Zürich", "of", "#", "a'b"]
    set_phrases = ["new york city", "point of", "of the day", "De La", "de  la"]
    rows = []
    for i in range(300):
        parts = [rng.choice(words if rng.random() < 0.6 else set_phrases) for _ in range(rng.randint(1, 40))]
        text = "".join(p + rng.choice([" ", " ", " ", "\t", ". ", ",", "\n", "\r"]) for p in parts)
        rows.append((i, text, rng.choice(["nl", "fr", "und", None]), "clash", i))
    return rows + [(900, None, "nl", None, 0), (901, "", "xx", None, 0), (901, "", "xx", None, 0), (None, "new york city " * 4000, "nl", None, 0)]


def expected(rows, least, percent, top):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    f[lang][tuple(words[i : i + size])] += 1
    out = []
    for lang, counts in f.items():
        found = []
        longer = {p: a for p, a in counts.items() if len(p) == 3 and a >= least}
        for phrase, a in counts.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(phrase in (p[:2], p[1:]) and 100 * b >= percent * a for p, b in longer.items() if len(phrase) == 2):
                continue
            cuts = [(1_000_000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("least", "percent", "top"), [(10, 50, 2000), (2, 80, 7)])
def test_collocations_equal_a_plain_count(spark, least, percent, top):
    rows = made_up()
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least, percent, top)
    assert sorted(map(tuple, found.collect())) == expected(rows, least, percent, top)


def test_collocations_of_nothing(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_filters_lose_no_ngram_and_no_count():
    rng = np.random.default_rng(1)
    first, second = rng.integers(1, 40, (2, 30_000), np.int64)
    third = rng.integers(0, 5, 30_000)
    first[:5], second[:5] = (1 << 32) - 1, (1 << 32) - 1
    first[5:900] = second[5:900] = third[5:900] = 3
    plain = Counter(zip(first.tolist(), second.tolist(), third.tolist()))
    for bits in (6, 9):
        halves = [NgramCounts.of_words(*(x[part] for x in (first, second, third))).segments(bits) for part in (slice(0, 9000), slice(9000, None))]
        found = {}
        for segment in range(1 << bits):
            rows = pa.Table.from_batches(halves).to_pandas().query("segment == @segment")
            if len(rows):
                merged = read_segment(pa.Table.from_pandas(rows), bits)
                found |= dict(zip(zip(*(x.tolist() for x in merged.words())), merged.count.tolist()))
        assert found == plain
    values = rng.integers(0, 1 << 63, 100).astype(np.uint64)
    assert (unmixed(mixed(values)) == values).all()


def test_numbering_words_takes_a_few_times_the_size_of_the_texts():
    draw = np.random.default_rng(5)
    texts = [" ".join(map(str, draw.integers(0, 5000, 1000).tolist())) for _ in range(800)]
    rows = pa.RecordBatch.from_pydict({"text": texts, "lang": ["nl"] * 800})
    (block,) = blocks([rows], BLOCK_BYTES)
    tracemalloc.start()
    try:
        sequence, _, words, counts = numbered_words(block)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(words) == 5000 and counts.sum() == 800_000 and len(sequence) == 800_799
    assert most < 12 * len(block.data)
