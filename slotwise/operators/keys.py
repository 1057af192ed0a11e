"""Row ids and public slugs for new rows, assigned the way the row store would.

``assign_ids`` gives consecutive ids in a given order above a high-water mark without a
single-task window: rows are range-partitioned on the order, numbered inside each partition,
and shifted by the counts of the partitions before them (a table with one row per partition).

``assign_slugs`` gives each new row the first free slug among ``base``, ``base-2``,
``base-3`` ... in request order. Collisions can only happen inside a *family* (the slug with
trailing ``-<digits>`` groups removed), so families are independent. A family whose requests
share one stem is solved exactly with distributed ranks; families where different stems
collide are folded in request order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import text


def _ranges(df: DataFrame, partitions: int | None, order: list) -> DataFrame:
    """Rows range-partitioned on ``order``; without a number, into as many partitions as their size needs."""
    return df.repartitionByRange(*order) if partitions is None else df.repartitionByRange(partitions, *order)


def assign_ids(
    df: DataFrame,
    order_by: list[str],
    high_water: int = 0,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = high_water + 1, 2, ... following ``order_by`` (unique per row).

    ``high_water`` is the highest id ever issued, such as ``max(id)`` of the target table; it
    is passed in rather than recomputed, so a deleted id is never issued again. The numbered
    rows are checkpointed to the shared checkpoint folder, so the per-partition counts and the
    final ids come from the same materialised rows even if an executor is lost.
    """
    hw = F.lit(int(high_water)).cast("long")
    ordered = _ranges(df, partitions, order_by).sortWithinPartitions(*order_by)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per partition: the size is bounded by the partition count, not by the data.
    numbered = tagged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    new_id = hw + F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return numbered.withColumn(id_col, new_id.cast("long")).drop("_pid", "_mid", "_offset", "_first")


def rank_within(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    out: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each group of ``by`` following ``order`` (a total order).

    The same numbers as ``row_number().over(Window.partitionBy(by).orderBy(order))``, without
    sorting a whole group in one task: rows are range-partitioned on (by, order), so a group
    holding a third of the table spans many partitions; each partition numbers its rows, and
    each run of a group is shifted by the sizes of that group's runs in earlier partitions
    (a window over at most one row per group and partition). The numbered rows are
    checkpointed so the counts and the numbers come from the same partitioning. NULL group
    keys form a group of their own.
    """
    sort = [F.col(c).asc() for c in by] + list(order)
    tagged = (
        _ranges(df, partitions, sort)
        .sortWithinPartitions(*sort)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    runs = tagged.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
        F.col("_pid").alias("_run_pid"), *[F.col(c).alias(f"_run_{c}") for c in by], "_offset", "_first"
    )
    same_run = [F.col("_pid") == F.col("_run_pid")] + [F.col(c).eqNullSafe(F.col(f"_run_{c}")) for c in by]
    numbered = tagged.join(runs, same_run)
    rank = F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return numbered.select(*df.columns, rank.cast("int").alias(out))


def max_id(df: DataFrame, col: str = "id") -> int:
    """Highest id in a table, 0 when empty (a single aggregate value)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


SLUG_FOLD_SCHEMA = "_row BIGINT, slug STRING"


def _fold_family(key, pdf):
    """Assign slugs inside one family in request order; taken slugs are seeded first."""
    taken = set(pdf.loc[pdf["_taken"].notna(), "_taken"].tolist())
    requests = pdf[pdf["_row"].notna()].sort_values("_order")
    next_k: dict[str, int] = {}
    rows, slugs = [], []
    for row, base in zip(requests["_row"].tolist(), requests["base"].tolist()):
        k = next_k.get(base, 1)
        while True:
            candidate = base if k == 1 else f"{base}-{k}"
            if candidate not in taken:
                break
            k += 1
        taken.add(candidate)
        next_k[base] = k + 1
        rows.append(int(row))
        slugs.append(candidate)
    return pd.DataFrame({"_row": pd.Series(rows, dtype="int64"), "slug": pd.Series(slugs, dtype="object")})


def _suffix_of(slug: Column, base: Column) -> Column:
    """k when ``slug`` is candidate k of ``base`` (``base`` is k = 1, ``base-k`` for k >= 2)."""
    tail = F.substring(slug, F.length(base) + 2, 1 << 20)
    numbered = slug.startswith(F.concat(base, F.lit("-"))) & tail.rlike("^[1-9][0-9]{0,8}$")
    return F.when(slug == base, F.lit(1)).when(numbered & (tail.cast("int") >= 2), tail.cast("int"))


def _single_stem_slugs(reqs: DataFrame, used: DataFrame) -> DataFrame:
    """Exact slugs for families whose requests all share one stem, without a sequential fold.

    With K the taken suffix numbers of the stem in ascending order, ranked j = 1, 2, ..., and
    g = k - j the count of free numbers below k, the i-th request (in request order) receives
    the i-th free number f(i) = i + #{g < i}. That is exactly its position when requests
    (key i - 1/2) and taken numbers (key g) are sorted together, so two distributed ranks
    replace the fold, however many requests share the stem.
    """
    numbered = rank_within(reqs.select("base", "_row", "_order"), ["base"], [F.col("_order").asc()], "_i")
    stems = reqs.select("base", "family").distinct()
    taken = (
        used.join(stems, "family")
        .select("base", _suffix_of(F.col("_taken"), F.col("base")).alias("_k"))
        .filter(F.col("_k").isNotNull())
        .distinct()
    )
    ranked_taken = rank_within(taken, ["base"], [F.col("_k").asc()], "_j")
    merged = numbered.select("base", "_row", (F.col("_i") - F.lit(0.5)).alias("_key"), F.lit(1).alias("_kind")).unionByName(
        ranked_taken.select(
            "base",
            F.lit(None).cast("long").alias("_row"),
            (F.col("_k") - F.col("_j")).cast("double").alias("_key"),
            F.lit(0).alias("_kind"),
        )
    )
    placed = rank_within(merged, ["base"], [F.col("_key").asc(), F.col("_kind").asc()], "_p")
    k = F.col("_p")
    return placed.filter(F.col("_kind") == 1).select(
        "_row",
        F.when(k == 1, F.col("base")).otherwise(F.concat(F.col("base"), F.lit("-"), k.cast("string"))).alias("slug"),
    )


def assign_slugs(requests: DataFrame, taken: DataFrame) -> DataFrame:
    """Slugs for ``requests`` (``_row`` key, ``_order`` and ``name``) given ``taken`` slugs.

    Returns (``_row``, ``slug``). ``taken`` has one column ``slug`` of already used slugs.
    Families whose requests share one stem are solved with distributed ranks; families where
    different stems can collide (such as "A" and "A 2") are folded in request order.
    """
    reqs = requests.select("_row", "_order", text.slug_base(F.col("name")).alias("base")).withColumn(
        "family", text.slug_family(F.col("base"))
    )
    used = taken.select(F.col("slug").alias("_taken")).filter(
        F.col("_taken").isNotNull() & (F.col("_taken") != "")
    ).distinct().withColumn("family", text.slug_family(F.col("_taken")))

    stems = reqs.groupBy("family").agg(F.countDistinct("base").alias("_bases"))
    classified = reqs.join(stems, "family")
    single = classified.filter(F.col("_bases") == 1).drop("_bases")
    easy_slugs = _single_stem_slugs(single, used)

    hard = classified.filter(F.col("_bases") > 1).select(
        "family", "_row", "_order", "base", F.lit(None).cast("string").alias("_taken")
    )
    hard_taken = used.join(hard.select("family").distinct(), "family", "left_semi").select(
        "family",
        F.lit(None).cast("long").alias("_row"),
        F.lit(None).cast("long").alias("_order"),
        F.lit(None).cast("string").alias("base"),
        "_taken",
    )
    folded = (
        hard.unionByName(hard_taken)
        .groupBy("family")
        .applyInPandas(_fold_family, SLUG_FOLD_SCHEMA)
    )
    return easy_slugs.unionByName(folded)
