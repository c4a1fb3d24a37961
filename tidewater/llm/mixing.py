"""Mixing sources to target weights by capped water-filling.

Every source gets words in proportion to its weight, but no more than a given number of
passes over it. What a full source cannot take is shared out again among the others by
their weights until no source is above its cap. All sources are then filled to the same
level: target = min(cap, weight * level).

A target is met by whole passes over the source plus a part of one. For that part the
source's documents come in a seeded order and are taken from the front; the document at
which the part ends is taken in part, so that the words taken equal the rounded target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.llm.words import WORD_PATTERN
from tidewater.operators.sequence import sequential_id


def source_targets(
    sources: DataFrame, size: str, weight: str, total: float, max_passes: float
) -> DataFrame:
    """``sources`` (one row each) with ``target``: its share of ``total`` by water-filling.

    No target is above ``max_passes`` times the source's size. When all sources together
    cannot give ``total``, each gives all it may.
    """
    cap = F.col(size) * F.lit(float(max_passes))
    level = 0.0
    while True:
        full = cap <= F.col(weight) * F.lit(level)
        row = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~full, F.col(weight))), F.lit(0)).alias("weights"),
        ).first()
        if not row["weights"]:
            return sources.withColumn("target", cap)
        higher = (total - row["taken"]) / float(row["weights"])
        if higher <= level:
            return sources.withColumn("target", F.least(cap, F.col(weight) * F.lit(level)))
        level = higher


def mix_documents(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_ratio: float = 1.5,
    max_passes: float = 2.0,
    seed: int = 17,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How often each document is taken so that sources meet their target weights.

    Sources, ordered by code point with NULL last, weigh ``weights``, repeating. All
    targets together are ``total_ratio`` times the words of ``docs``; a source stops at
    ``max_passes`` times its own words.

    Returns doc_id, source, the columns in ``keep``, size (words; NULL text: 0),
    source_size, target, repeats (whole times taken), part (words taken beyond those,
    fewer than the size) and taken (all words taken). Documents without words are never
    taken. Rows that repeat a doc_id are documents of their own. The same rows and seed
    give the same mix.
    """
    counted = docs.select(
        "doc_id",
        "source",
        *keep,
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", F.crc32("text")).alias("_draw"),
    )
    sized = stored(counted, "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    ranked = sequential_id(totals, ["source"], "_rank", partitions=1 + len(weights))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("_rank") - 1, F.lit(len(weights))).cast("int") + 1)
    sources = stored(ranked.withColumn("_weight", weight), "mix-sources")
    rows, words = sources.agg(F.sum("_rows"), F.sum("source_size")).first()
    targets = stored(source_targets(sources, "source_size", "_weight", total_ratio * (words or 0), max_passes), "mix-targets")

    # The seeded order is found without sorting a source: hashes fall into about as many
    # bins as each bin then has rows, and only the bin in which a source's part ends is
    # ordered row by row.
    bins = max(1, math.isqrt(rows or 0))
    binned = sized.withColumn("_bin", F.pmod("_draw", F.lit(bins)))
    parts = (
        targets.withColumn("_goal", F.round("target").cast("bigint"))
        .withColumn("_passes", F.expr("if(source_size > 0, _goal div source_size, 0)"))
        .select(F.col("source").alias("_source"), "source_size", "target", "_passes", (F.col("_goal") - F.col("_passes") * F.col("source_size")).alias("_part"))
    )
    filled = F.sum("_words").over(Window.partitionBy("source").orderBy("_bin"))
    ends = (
        binned.groupBy("source", "_bin").agg(F.sum("size").alias("_words"))
        .withColumn("_before", filled - F.col("_words"))
        .join(parts, F.col("source").eqNullSafe(F.col("_source")))
        .where("_before <= _part and _part < _before + _words")
        .select(F.struct("source").alias("_key"), F.col("_bin").alias("_end"), (F.col("_part") - F.col("_before")).alias("_left"))
    )
    plan = stored(parts.join(ends, F.struct(F.col("_source").alias("source")) == F.col("_key"), "left").drop("_key", "_part"), "mix-plan")

    placed = binned.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    at_end = F.col("_bin").eqNullSafe(F.col("_end"))
    ordered = Window.partitionBy("source").orderBy("_draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    whole = placed.where(~at_end).withColumn("_extra", F.when(F.col("_bin") < F.col("_end"), F.col("size")).otherwise(0))
    split = placed.where(at_end).withColumn(
        "_extra", F.greatest(F.lit(0), F.least("size", F.col("_left") - F.coalesce(F.sum("size").over(ordered), F.lit(0))))
    )
    return (
        whole.unionByName(split)
        .withColumn("_more", (F.col("size") > 0) & (F.col("_extra") == F.col("size")))
        .select(
            "doc_id",
            "source",
            *keep,
            "size",
            "source_size",
            "target",
            F.when(F.col("size") > 0, F.col("_passes") + F.col("_more").cast("bigint")).otherwise(0).alias("repeats"),
            F.when(F.col("_more"), 0).otherwise(F.col("_extra")).cast("bigint").alias("part"),
            (F.col("size") * F.col("_passes") + F.col("_extra")).cast("bigint").alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix_documents` takes it.

    Only whole documents are returned: a document taken in part appears once more if at
    least half of its words were to be taken, so a source's words differ from its target
    by half a document at most. Takes the options of :func:`mix_documents`. The columns of
    ``docs`` may have any names.
    """
    whole = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_document"))
    mix = mix_documents(whole, keep=["_document"], **options)
    copies = F.col("repeats") + F.when((F.col("part") > 0) & (F.col("part") * 2 >= F.col("size")), 1).otherwise(0)
    times = F.sequence(F.lit(1).cast("bigint"), copies)
    return mix.where(copies > 0).withColumn("_copy", F.explode(times)).select("_document.*")
