"""Text operators against plain versions on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from slotwise.llm import bytespans, exact, language, packing, pieces, quality, similar, token_files, transcripts, wordspans
from slotwise.llm.suffixes import suffix_array

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, kept string, n long, key string"


def made_up() -> list[tuple]:
    """Invented words with copies, near copies, shared passages, a long text, empty and null texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéü") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage = prose(70)
    texts = [prose(rng.randint(1, 160)) for _ in range(40)]
    texts += [f"{prose(30)} {passage}\n{prose(30)}" for _ in range(6)] + texts[:5] + [texts[30]] * 4
    for text in texts[:8]:
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \n\t", "one", "Two words", "two  WORDS", "ab " * 300, prose(6000), "x" * 500, "▁ a▁", "#*$ <|endoftext|> ok"]
    return [(i * 3, text, rng.choice(["en", "fr", None]), "clash", i, None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return {row[0]: row[1] or "" for row in made_up()}


def by_id(df) -> dict:
    rows = df.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("block", [3, 64, 2048])
def test_exact_copies_keep_the_latest(docs, texts, block):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    found = by_id(exact.exact_duplicates(docs, block))
    for i, text in texts.items():
        expected = (max(groups[text]), len(groups[text]), i == max(groups[text]), hashlib.sha256(text.encode()).hexdigest())
        assert tuple(found[i])[1:5] == expected


def near_groups(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    """Set size and group of every text, by comparing all pairs."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text.translate(lower))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    component, before = {i: i for i in sets}, None
    while component != before:
        before = dict(component)
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i]) for i in sets}


def test_near_duplicates_equal_all_pairs(docs, texts):
    found = by_id(similar.near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == near_groups(texts)


def test_near_duplicates_in_a_dense_family(spark):
    """Many made-up versions of one text, some linked only through others or not at all."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for i in range(150):
        words = list(base)
        for place in rng.sample(range(120), rng.randint(2, 5)):
            words[place] = f"v{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    expected = near_groups(texts)
    assert 1 < len({component for _, component in expected.values()}) < 150
    found = by_id(similar.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == expected


def test_near_duplicates_at_the_limit_of_size_and_overlap(spark):
    """Invented texts that hold another one and as many more words as still link them, or one too many."""
    texts = {}
    for n in [*range(1, 40), 301, 900, 1500]:
        for more in (n // 3, n // 3 + 1):
            words = [f"w{n}x{more}x{i}" for i in range(n + 4 + more)]
            texts[len(texts)] = " ".join(words[: n + 4])
            texts[len(texts)] = " ".join(words if n % 2 else words[::-1][: more] + words[: n + 4])
    found = by_id(similar.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == near_groups(texts)
    linked = sum(r["component_id"] != i for i, r in found.items())
    assert linked == len(texts) // 4


def test_one_of_each_group_of_near_copies_stays(spark):
    """Made-up near copies without ids, under one id, and with and without; other texts all stay."""
    words = lambda group, change: " ".join([*(f"{group}{i}" for i in range(60)), change])
    rows = [(None, words("a", c)) for c in "xyz"] + [(7, words("b", c)) for c in "xyz"] + [(None, words("c", "x")), (9, words("c", "y")), (8, words("c", "z"))]
    rows += [(7, words("d", "x")), (None, words("e", "x")), (None, ""), (3, " "), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(row["doc_id"], (row["text"] or "").strip()[:1]) for row in corpus_pipeline.without_near_copies(spark, docs, "").collect()]
    expected = [(None, "a"), (7, "b"), (8, "c"), (7, "d"), (None, "e"), (None, ""), (3, ""), (4, "")]
    assert sorted(kept, key=str) == sorted(expected, key=str)


def test_repeated_bytes_are_removed(docs, texts):
    count = defaultdict(int)
    data = {i: text.encode() for i, text in texts.items()}
    for text in data.values():
        for k in range(len(text) - 199):
            count[text[k : k + 200]] += 1
    found = by_id(bytespans.remove_repeated_bytes(docs))
    for i, text in data.items():
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if count[text[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(text, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert tuple(found[i])[2:] == (len(text), sum(gone), spans, kept)


def test_passages_of_earlier_documents_are_removed(docs, texts):
    first = {}
    words = {i: WORD.findall(text) for i, text in texts.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    found = by_id(wordspans.remove_repeated_passages(docs))
    for i, found_words in words.items():
        gone = {k + j for k in range(len(found_words) - 49) if first[tuple(found_words[k : k + 50])] < i for j in range(50)}
        kept = " ".join(w for k, w in enumerate(found_words) if k not in gone)
        assert tuple(found[i])[2:] == (len(found_words), len(gone), kept)


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(2)
    for size in range(60):
        s = np.append(rng.integers(0, 4, size), 0).astype(np.uint16)
        assert suffix_array(s, 100).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())


def test_pieces_equal_the_library_and_cover_the_text(docs, texts):
    model = pieces.read_model(pieces.MODEL)
    reference = pieces.PieceTokenizer(model).decoder
    encoded = pieces.encode_texts(docs, model)
    decoded = by_id(pieces.decode_ids(encoded, model))
    for i, row in by_id(encoded).items():
        assert row["ids"] == reference.encode(texts[i])
        assert decoded[i]["decoded"] == reference.decode(row["ids"])
        if row["ids"]:
            assert (row["begins"][0], row["ends"][-1]) == (0, len(texts[i].encode()))
            assert row["begins"][1:] == row["ends"][:-1]


def test_packed_sequences_hold_every_id_once(docs, texts):
    model = pieces.read_model(packing.MODEL)
    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.encode_special_tokens = True
    found, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, model).collect():
        found[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for i, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert b"".join(r["tokens"] for r in sorted(found[i], key=lambda r: r["start"])) == np.array(ids, "<u4").tobytes()
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS


def test_token_files_are_in_order(spark, docs, texts, tmp_path):
    model = pieces.read_model(token_files.MODEL)
    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.encode_special_tokens = True
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, model)
    found, index, start = by_id(token_files.token_checksums(spark, path)), by_id(token_files.read_token_index(spark, path)), 0
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i], add_special_tokens=False).ids, 0], "<u4")
        assert tuple(found[i])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        assert tuple(index[i])[1:] == (start, len(ids))
        start += len(ids)


def test_quality_measures(docs, texts):
    found = by_id(quality.quality_verdicts(docs, pieces.read_model(pieces.MODEL)))
    for i, text in texts.items():
        words, lines, seen = WORD.findall(text), 0, set()
        for line in text.split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        where = defaultdict(list)
        for k in range(len(words) - 4):
            where[tuple(words[k : k + 5])].append(k)
        again = len({k + j for ks in where.values() if len(ks) > 1 for k in ks for j in range(5)})
        failed = len(words) < 10 or 100 * again > 20 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, again, failed)
        assert tuple(found[i])[1:7] == expected
        assert not (failed and found[i]["kept"])


def test_quality_is_judged_against_texts_of_the_same_language_and_length(spark):
    """Made-up prose in two languages, one of which the vocabulary lacks, and tables of its words."""
    rng = random.Random(4)
    letters = {"xx": "abdeilmnorstu", "yy": "ሀለሐመሠረሰሸቀበተኀነአ"}
    rows = []
    for lang, of in letters.items():
        vocabulary = ["".join(rng.choice(of) for _ in range(rng.randint(2, 7))) for _ in range(3000)]
        prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
        rows += [(len(rows) + i, " ".join(prose(rng.randint(38, 200))), lang, True) for i in range(300)]
        rows += [(len(rows) + i, " | ".join(prose(n)), lang, False) for i, n in enumerate((45, 60, 90, 150))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good boolean")
    found = by_id(quality.quality_verdicts(docs, pieces.read_model(pieces.MODEL)))
    assert not any(row["base_failed"] for row in found.values())
    assert [i for i, _, _, good in rows if found[i]["kept"] != good] == []


def test_languages_are_told_apart_on_held_out_text(spark):
    """Two made-up languages with their own syllables."""
    rng = random.Random(1)
    syllables = {"aa": ["ka", "lo", "mi", "ren"], "bb": ["sch", "ung", "er", "ich"]}
    write = lambda lang: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(20))
    rows = [(i, write(lang), lang) for i in range(40) for lang in syllables]
    learnt = language.fit_languages(spark.createDataFrame([*rows, (1, None, "aa"), (2, "x", None)], "doc_id long, text string, lang string"))
    new = [(i, write(lang)) for i, lang in enumerate(["aa", "bb"] * 10)] + [(20, None), (21, "12 !?"), (22, "")]
    unseen = spark.createDataFrame(new, "doc_id long, text string")
    found = by_id(language.identify_languages(unseen, learnt))
    assert [found[i]["lang_pred"] for i in range(23)] == ["aa", "bb"] * 10 + ["und"] * 3
    assert all(0 <= row["score"] <= 1 for row in found.values())
    assert {row["lang_pred"] for row in language.identify_languages(unseen, {}).collect()} == {"und"}


def test_transcripts_are_parsed(spark):
    """Made-up chat turns, one of them without a marker."""
    chat = "User: Hi?\nAssistant: Hello.\nWhat now?\nUser: Bye\nAssistant: Bye"
    states = [1, 2, 5, 1, 2]
    labelled = spark.createDataFrame([(chat, states)] * 5, "transcript string, states array<int>")
    model = transcripts.fit_roles(labelled)
    rows = spark.createDataFrame([(1, chat), (2, None), (3, " ")], "conv_id long, transcript string")
    found = {row["conv_id"]: row for row in transcripts.format_transcripts(rows, model).collect()}
    assert [tuple(t) for t in found[1]["turns"]] == [("user", "Hi?"), ("assistant", "Hello.\nWhat now?"), ("user", "Bye"), ("assistant", "Bye")]
    assert found[1]["rendered"].startswith("<|im_start|>user\nHi?<|im_end|>\n")
    assert found[2]["turns"] == found[3]["turns"] == []


def test_empty_tables_and_missing_values(spark):
    """No rows at all, then rows without ids, repeated rows and null texts: nothing fails."""
    model = pieces.read_model(pieces.MODEL)
    empty = spark.createDataFrame([], SCHEMA)
    odd = spark.createDataFrame([(None, "a b c", None, None, None, None)] * 2 + [(1, None, None, None, None, None)] * 2, SCHEMA)
    for rows, count in ((empty, 0), (odd, 4)):
        for job in (
            similar.near_duplicates,
            bytespans.remove_repeated_bytes,
            wordspans.remove_repeated_passages,
            lambda d: quality.quality_verdicts(d, model),
            lambda d: pieces.decode_ids(pieces.encode_texts(d, model), model),
            lambda d: packing.pack_documents(d, pieces.read_model(packing.MODEL)),
        ):
            assert job(rows).count() == count
        assert exact.exact_duplicates(rows).count() == count / 2
        assert exact.exact_duplicates(rows).where(F.col("kept")).count() == count / 2
