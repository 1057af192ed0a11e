"""Near-duplicates: documents whose sets of five-word shingles overlap by three quarters.

Two such sets share one of their rarest shingles, so candidates meet under a short list of rare
shingles per set. Candidates are compared in tiles of similar size: hashed bitmaps bound the
overlap from above, and what passes is intersected exactly. Documents with equal sets count as
one from the start, and sets already linked through others aren't compared again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.llm.tables import keyed, read_documents, written
from slotwise.llm.words import Texts, blocks, mixed, split_words, window_hashes, windows_inside
from slotwise.operators.components import connected_components

SHINGLE_WORDS = 5
# A shingle's frequency is only used to put rare ones first; counts are kept for groups of them.
FREQUENCY_BITS = 16
BITMAP_WORDS = 16
TILE = 512
SMALL_GROUP = 48
# Sizes are compared by logarithm, in steps of 1/1024 of a doubling; one is at most 4/3 of the other within this many.
SIZE_STEPS = 1024
SIZE_BAND = 426
_LOW = np.uint64(16)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text in ascending order, end to end, and each text's bounds.

    Shingles are 48-bit hashes. A text with fewer than five words has its whole sequence as its
    only shingle; one without words has none.
    """
    words = split_words(texts, lower=True)
    starts = windows_inside(words.first, SHINGLE_WORDS)
    of = words.text_of()
    hashes = window_hashes(words.hashes, SHINGLE_WORDS)[starts]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    whole = np.array(
        [np.bitwise_xor.reduce(mixed(words.hashes[a:b] + np.arange(b - a, dtype=np.uint64) * np.uint64(977))) for a, b in zip(words.first[short], words.first[short + 1])],
        np.uint64,
    )
    owner = np.concatenate((of[starts], short)).astype(np.uint64)
    keys = np.unique((owner << np.uint64(48)) | (np.concatenate((hashes, mixed(whole))) >> _LOW))
    return keys & np.uint64((1 << 48) - 1), np.searchsorted(keys, np.arange(len(words.first), dtype=np.uint64) << np.uint64(48))


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(48 - FREQUENCY_BITS)).astype(np.int64)


def _set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit identity of every set."""
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mixed(shingles + np.uint64(1)), out=sums[1:])
    return mixed(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _bitmaps(shingles: np.ndarray, first: np.ndarray, widths: np.ndarray) -> pa.ListArray:
    """Bits of each set, each telling whether an odd number of its shingles fall there.

    Widths are powers of two from 64 bits, so the halves of a bitmap, combined by exclusive or,
    are the bitmap of half the width.
    """
    ends = np.concatenate(([0], np.cumsum(widths)))
    of = np.repeat(np.arange(len(widths)), np.diff(first))
    place = ends[of] + (mixed(shingles).view(np.int64) & (widths[of] - 1))
    odd = (np.bincount(place, minlength=int(ends[-1])) & 1).astype(bool)
    return pa.ListArray.from_arrays((ends // 64).astype(np.int32), np.packbits(odd).view(np.int64))


def _describe(docs: DataFrame) -> DataFrame:
    """A row per document with its set's size, identity and bitmaps, and rows that count shingles by bucket.

    ``bitmap`` has the same width for all sets and ``bits`` at least a bit for each shingle.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for texts in blocks(batches):
            shingles, first = shingle_sets(texts)
            counts += np.bincount(_bucket(shingles), minlength=len(counts))
            sizes, empty = np.diff(first), pa.nulls(len(texts.rows), pa.int32())
            small = np.full(len(sizes), BITMAP_WORDS * 64)
            wide = np.maximum(small, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
            columns = [texts.rows.column("key"), texts.rows.column("doc_id"), sizes, _set_ids(shingles, first), *(_bitmaps(shingles, first, w) for w in (small, wide)), empty]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], _DESCRIBED)
        used = np.flatnonzero(counts)
        none = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, pa.array(counts[used]), none, *[pa.nulls(len(used), pa.list_(pa.int64()))] * 2, pa.array(used.astype(np.int32))], _DESCRIBED)

    return docs.mapInArrow(run, "key long, doc_id long, n long, set_id long, bitmap array<long>, bits array<long>, bucket int")


_DESCRIBED = ["key", "doc_id", "n", "set_id", "bitmap", "bits", "bucket"]


def _frequencies(described: DataFrame) -> np.ndarray:
    """How common each bucket of shingles is, in 64 steps; one number per bucket reaches the driver."""
    rows = described.where("bucket IS NOT NULL").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(1 << FREQUENCY_BITS)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    usual = max(np.median(counts), 1.0)
    return np.clip(8 * np.log2(np.maximum(counts / usual, 1)), 0, 63).astype(np.uint64)


def _rare_shingles(docs: DataFrame, steps: np.ndarray) -> DataFrame:
    """The rarest quarter of each set's shingles and one more: ``tagged`` and ``set_id``.

    Sets that overlap by three quarters have one of these in common, as all sets rank shingles
    alike. In the smaller set, the first that they share is even among the rarest seventh and one more.
    ``tagged`` is the shingle below 16 bits that put smaller sets first: the size's logarithm, and
    a bit for shingles beyond that seventh. A task lists a set once, however many copies it reads.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for texts in blocks(batches):
            shingles, first = shingle_sets(texts)
            ids, sizes = _set_ids(shingles, first), np.diff(first)
            new = np.array([size > 0 and i not in seen and not seen.add(i) for i, size in zip(ids.tolist(), sizes.tolist())], bool)
            of = np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort((of.astype(np.uint64) << np.uint64(50)) | (steps[_bucket(shingles)] << np.uint64(44)) | (shingles & np.uint64((1 << 44) - 1)))
            listed = sizes - -(-3 * sizes // 4) + 1
            place = np.arange(len(of)) - np.repeat(first[:-1], sizes)
            pick = (place < listed[of]) & new[of]
            late = place[pick] > (sizes - -(-6 * sizes // 7))[of[pick]]
            of = of[pick]
            tag = ((SIZE_STEPS * np.log2(sizes[of])).astype(np.uint64) << np.uint64(1)) | late.astype(np.uint64)
            columns = [(shingles[order[pick]] | (tag << np.uint64(48))).view(np.int64), ids[of]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["tagged", "set_id"])

    return docs.mapInArrow(run, "tagged long, set_id long")


def _shared(listed: DataFrame) -> DataFrame:
    """Listed shingles under which a set can meet one that it could be linked with.

    Adds ``sets``, how many such sets the shingle has, and ``head``, one of them that all others of
    similar size are to meet first; it is null for the head itself and for sets of other sizes.
    """
    shingle = F.col("tagged").bitwiseAND(F.lit((1 << 48) - 1))
    tag = F.shiftrightunsigned("tagged", 48)
    # Dealt by an expression, so that each row moves as two numbers.
    rows = listed.repartition(shingle).select(shingle.alias("shingle"), "set_id", tag.alias("tag"), F.shiftright(tag, 1).alias("size"))
    # Of two sets that could be linked, the smaller comes first and has the shingle among its rarest seventh.
    early = F.col("tag").bitwiseAND(F.lit(1)) == 0
    by_size = Window.partitionBy("shingle").orderBy("tag")
    smaller = F.last(F.when(early, F.col("size")), ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("larger", F.lead("size").over(by_size)).withColumn("smaller", smaller)
    rows = rows.where((early & (F.col("larger") - F.col("size") <= SIZE_BAND)) | (F.col("size") - F.col("smaller") <= SIZE_BAND))

    # A set lists a hundred shingles or more, so even one that a third of all sets list has few of the rows.
    together = Window.partitionBy("shingle")
    head = F.min(F.struct(F.xxhash64("set_id"), "set_id", "size")).over(together)
    rows = rows.select("shingle", "set_id", "size", F.count("*").over(together).alias("sets"), head.alias("head"))
    near = (F.col("set_id") != F.col("head.set_id")) & (F.abs(F.col("size") - F.col("head.size")) <= SIZE_BAND)
    return rows.select("shingle", "set_id", "sets", F.when(near, F.col("head.set_id")).alias("head"))


def _arrays(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Sorted shingles of each wanted set, from one document that has it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in blocks(batches):
            shingles, first = shingle_sets(texts)
            packed = shingles.view(np.uint8).reshape(-1, 8)[:, :6]  # 48 bits each
            cut = [packed[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(_set_ids(shingles, first)), pa.array(cut, pa.binary())], ["set_id", "shingles"])

    # The keys are written first, so Spark knows their size. It moves texts only if they are too many to
    # broadcast, and then filters the texts by a Bloom filter of the keys before. The comparison, which holds
    # for every key, makes Spark take the keys for the selective side that such a filter needs.
    keys = written(wanted.select("key"), "keys").where(F.col("key") >= -(1 << 63))
    found = docs.join(keys, "key").select("text")
    return written(found.mapInArrow(run, "set_id long, shingles binary"), "arrays").dropDuplicates(["set_id"])


def alike(n: np.ndarray, m: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Whether sets of n and m shingles overlap enough with that many shared."""
    return 100 * shared >= 75 * (n + m - shared)


def _promising(pairs: DataFrame, sets: DataFrame, how: str = "inner") -> DataFrame:
    """Of pairs of sets ``a`` and ``b``, those whose sizes and bitmaps leave room for enough overlap.

    With a left join, ``sets`` may lack some; their pairs pass.
    """
    side = lambda c, n, bits: sets.select(F.col("set_id").alias(c), F.col("n").alias(n), F.col("bits").alias(bits))
    found = pairs.join(side("a", "n", "x"), "a", how).join(side("b", "m", "y"), "b", how)
    found = found.where(F.coalesce(F.expr("4 * n >= 3 * m AND 4 * m >= 3 * n"), F.lit(True)))
    # Sets this close in size differ in width by a factor of two at most; the wider bitmap is folded.
    width = F.least(F.size("x"), F.size("y"))
    folded = lambda bits, i: F.get(bits, i).bitwiseXOR(F.coalesce(F.get(bits, i + width), F.lit(0)))
    differ = F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.bit_count(folded("x", i).bitwiseXOR(folded("y", i))))
    apart = F.aggregate(differ, F.lit(0), lambda total, k: total + k)
    most = F.least(F.col("n"), F.col("m"), F.floor((F.col("n") + F.col("m") - apart) / 2))
    return found.where(F.coalesce(100 * most >= 75 * (F.col("n") + F.col("m") - most), F.lit(True))).select("a", "b")


def _overlapping(docs: DataFrame, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of candidate pairs of sets ``a`` and ``b``, those whose overlap suffices, counted exactly."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            good = []
            for i in range(len(batch)):
                n, m = (len(c[i].as_buffer()) // 6 for c in (left, right))
                both = np.zeros((n + m, 8), np.uint8)
                both[:n, :6], both[n:, :6] = (np.frombuffer(c[i].as_buffer(), np.uint8).reshape(-1, 6) for c in (left, right))
                both = np.sort(both.view(np.uint64).ravel())
                good.append(bool(alike(n, m, np.count_nonzero(both[1:] == both[:-1]))))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    pairs = written(pairs, "pairs")
    used = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    arrays = _arrays(docs, sets.join(used, "set_id"))
    side = lambda c, name: arrays.select(F.col("set_id").alias(c), F.col("shingles").alias(name))
    found = pairs.join(side("b", "right"), "b").join(side("a", "left"), "a").select("a", "b", "left", "right")
    return written(found.mapInArrow(run, "a long, b long"), "links")


def tile_pairs(n: np.ndarray, bitmap: np.ndarray, component: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs in different components that could overlap enough, from sets in order of size.

    Tiles whose sizes are too far apart are skipped. The differing bits of two bitmaps are no more
    than the shingles in which the sets differ, which bounds the overlap.
    """
    for low in range(0, len(n), TILE):
        rows = slice(low, low + TILE)
        for other in range(low, len(n), TILE):
            if 4 * n[rows][-1] < 3 * n[other]:
                break
            columns = slice(other, other + TILE)
            apart = np.zeros((len(n[rows]), len(n[columns])), np.int64)
            for word in range(bitmap.shape[1]):
                apart += np.bitwise_count(bitmap[rows, None, word] ^ bitmap[None, columns, word])
            a, b = n[rows, None], n[None, columns]
            good = alike(a, b, np.minimum(np.minimum(a, b), (a + b - apart) // 2)) & (component[rows, None] != component[None, columns])
            x, y = np.nonzero(good)
            x, y = x + low, y + other
            yield x[x < y], y[x < y]


def near_pairs(shingle: np.ndarray, n: np.ndarray, bitmap: np.ndarray, component: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """As ``tile_pairs``, for many small groups at once: rows of one shingle stand together."""
    for step in range(1, SMALL_GROUP):
        x = np.flatnonzero((shingle[step:] == shingle[:-step]) & (4 * n[:-step] >= 3 * n[step:]) & (component[step:] != component[:-step]))
        if not len(x):
            if step >= len(shingle) or not (shingle[step:] == shingle[:-step]).any():
                break
            continue
        y = x + step
        apart = np.bitwise_count(bitmap[x] ^ bitmap[y]).sum(1, dtype=np.int64)
        good = alike(n[x], n[y], np.minimum(np.minimum(n[x], n[y]), (n[x] + n[y] - apart) // 2))
        yield x[good], y[good]


def closest(pairs: Iterable[tuple[np.ndarray, np.ndarray]], n: np.ndarray, bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that are in any of the pairs, each with the partner whose bitmap differs least for their sizes."""
    none = np.iinfo(np.int64).max
    best = np.full(len(n), none)
    for x, y in pairs:
        apart = np.bitwise_count(bitmap[x] ^ bitmap[y]).sum(1, dtype=np.int64)
        rank = ((apart << 20) // (n[x] + n[y])) << 32
        np.minimum.at(best, x, rank | y)
        np.minimum.at(best, y, rank | x)
    rows = np.flatnonzero(best < none)
    return rows, best[rows] & ((1 << 32) - 1)


def _candidates(listed: DataFrame, nearest: bool = False) -> DataFrame:
    """Pairs that pass the bitmaps, from sets listed under their rare shingles.

    With ``nearest``, a set meets only the most similar one under each shingle.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            shingle, n, ids, component = (rows.column(c).to_numpy() for c in ("shingle", "n", "set_id", "component"))
            bitmap = rows.column("bitmap").combine_chunks().flatten().to_numpy().reshape(-1, BITMAP_WORDS).view(np.uint64)
            edges = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1], [True])))
            size = np.diff(edges)
            small = np.flatnonzero(np.repeat(size <= SMALL_GROUP, size))
            groups = [(small, near_pairs(shingle[small], n[small], bitmap[small], component[small]))]
            for a, b in zip(edges[:-1][size > SMALL_GROUP].tolist(), edges[1:][size > SMALL_GROUP].tolist()):
                groups.append((slice(a, b), tile_pairs(n[a:b], bitmap[a:b], component[a:b])))
            for rows_of, pairs in groups:
                for x, y in [closest(pairs, n[rows_of], bitmap[rows_of])] if nearest else pairs:
                    x, y = ids[rows_of][x], ids[rows_of][y]
                    if len(x):
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])

        for batch in batches:
            held.append(batch)
            shingle = batch.column("shingle").to_numpy()
            if held[0].column("shingle")[0].as_py() == shingle[-1]:
                continue
            rows = pa.Table.from_batches(held)
            whole = len(rows) - int(np.count_nonzero(shingle == shingle[-1]))  # the last shingle may go on
            yield from compare(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
        if held:
            yield from compare(pa.Table.from_batches(held))

    ordered = listed.repartition("shingle").sortWithinPartitions("shingle", "n", "set_id")
    return ordered.mapInArrow(run, "a long, b long").distinct()


def _unlinked(shared: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows of shared shingles whose sets aren't all linked with each other yet."""
    joined = connected_components(links).select(F.col("node").alias("set_id"), "component")
    open_ = shared.select("shingle", "set_id").join(joined, "set_id", "left")
    open_ = written(open_.withColumn("component", F.coalesce("component", "set_id")), "open")
    several = open_.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    several = several.where("low < high").select("shingle")
    return open_.join(several, "shingle").join(sets.select("set_id", "n", "bitmap"), "set_id")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked, directly or through others, by an overlap of at least 0.75.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the group), ``set_id``
    (equal for equal sets), ``key`` (see ``keyed``) and ``component``, which tells groups apart even
    if they lack ids or share one; it is null for texts without words. A-Z count as a-z. A text without words, or null, is linked with nothing.
    One row per input row; rows without an id form groups like others, but never name one that has
    an id in it.
    """
    docs = keyed(docs)
    described = written(_describe(docs), "described")
    rows = described.where("bucket IS NULL").drop("bitmap", "bits")
    one = F.min(F.struct("key", "n", "bitmap", "bits"))
    sets = described.where("n > 0 AND bucket IS NULL").groupBy("set_id").agg(F.min("doc_id").alias("least_id"), one.alias("one"))
    sets = written(sets.select("set_id", "least_id", "one.*"), "sets")
    shared = written(_shared(_rare_shingles(docs, _frequencies(described))), "shared")

    # First each set meets the same few heads, which joins large families at little cost.
    met = shared.where("head IS NOT NULL")
    pairs = met.select(F.least("set_id", "head").alias("a"), F.greatest("set_id", "head").alias("b")).distinct()
    links = _overlapping(docs, _promising(pairs, sets), sets)

    # From here on pairs have passed the bitmaps of one width; only long texts have wider ones.
    long_sets = sets.where(F.col("n") > BITMAP_WORDS * 64)

    # Under common shingles, each set then meets the most similar one that it isn't linked with, so
    # that a dense family is joined by few pairs.
    dense = _candidates(_unlinked(shared.where(F.col("sets") > SMALL_GROUP), links, sets), nearest=True)
    links = links.unionByName(_overlapping(docs, _promising(dense, long_sets, "left"), sets))

    # At last all sets that share a rare shingle but aren't linked yet are compared.
    more = _overlapping(docs, _promising(_candidates(_unlinked(shared, links, sets)), long_sets, "left"), sets)

    groups = connected_components(links.unionByName(more)).select(F.col("node").alias("set_id"), "component")
    named = sets.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = written(named.select("set_id", "component", "least_id"), "named")
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    names = written(named.join(least, "component").select("set_id", "component_id", "component"), "names")
    return rows.join(names, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "set_id", "key", "component"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return near_duplicates(read_documents(spark, tables_dir)).drop("component")
