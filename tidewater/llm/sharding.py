"""Balanced label propagation: put rows into shards so that linked rows stay together.

Rows that agree in a link column are neighbours. Every row starts in a shard drawn from
its row's hash, and a few rounds of joins move rows towards the shard where most of
their neighbours are. A round admits only as many moves into a shard as its quota of
rows allows: when more want in, a share of the groups is admitted, whole groups at a
time, and groups too large for that row by row. A shard that is full keeps its rows and
takes no more, so that a group too large for one shard fills the next. The rounds go on while
ever fewer rows want to move. :func:`cut_links` tells how many links the result cuts.

Afterwards the rows are numbered in the order (shard, link value, id) and the numbering
is cut into equal runs. Counts then differ by one row at most, and only rows at the edge
of a shard move, next to their neighbours. A group of more rows than a shard holds is
spread over as few shards as its place in that order allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.operators.sequence import sequential_id


def _admitted(wishes: dict[tuple[int, int], int], load: list[int], quota: float) -> list[float]:
    """Share of the wished moves into each shard that keeps every shard within ``quota``.

    ``wishes`` counts rows by (shard now, shard wished): shards squared at most.
    """
    shards = range(len(load))
    wanted = [sum(n for (_, to), n in wishes.items() if to == s) for s in shards]
    share = [1.0] * len(load)
    for _ in range(50):
        leaving = [sum(n * share[to] for (at, to), n in wishes.items() if at == s) for s in shards]
        share = [min(1.0, max(0.0, quota - load[s] + leaving[s]) / wanted[s]) if wanted[s] else 1.0 for s in shards]
    return share


def balanced_shards(
    rows: DataFrame,
    id_column: str,
    link_columns: Sequence[str],
    shards: int,
    patience: int = 3,
    slack: float = 0.25,
) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    patience: the rounds end after so many in a row without a new lowest number of rows that
    want to move. slack: how far above an even share of the rows a shard
    may grow during the rounds; the final counts differ by one at most, whatever it is.

    NULL link values link nothing. Rows that repeat an id are placed one by one. With
    fewer rows than shards some shards stay empty, and an empty input gives no rows. The
    result is the same for the same rows. Columns named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    start = F.pmod(F.xxhash64(F.lit("start"), *[F.col(c) for c in (id_column, *link_columns)]), F.lit(shards))
    state = stored(rows.withColumn("_shard", start.cast("int")), "shards")
    total = state.count()
    quota = (1 + slack) * total / shards
    fewest, idle, turn = total + 1, 0, 0
    while total:
        load = dict(state.groupBy("_shard").count().collect())
        load = [load.get(s, 0) for s in range(shards)]
        is_open = F.col("_shard").isin([s for s in range(shards) if load[s] < 0.98 * quota])
        wish = state
        best = F.lit(None).cast("struct<same:bigint,tie:bigint,shard:int,all:bigint>")
        for i, link in enumerate(link_columns):
            value = F.col(link)
            there = state.where(value.isNotNull() & is_open).groupBy(value.alias("_value"), "_shard").agg(F.count(F.lit(1)).alias("_n"))
            top = (
                there.groupBy("_value")
                .agg(
                    F.max(F.struct(F.col("_n").alias("same"), F.xxhash64("_value", "_shard").alias("tie"), F.col("_shard").alias("shard"))).alias("_top"),
                    F.sum("_n").alias("_all"),
                )
                .where("_all > 1")
                .select(F.col("_value").alias(f"_value{i}"), F.struct("_top.same", "_top.tie", "_top.shard", F.col("_all").alias("all")).alias(f"_top{i}"))
            )
            # Stored, so that both sides of the join are plain rows: Spark can then split the
            # rows of a value that has a large share of them.
            wish = wish.join(stored(top, "shard-tops"), value == F.col(f"_value{i}"), "left").drop(f"_value{i}")
            best = F.greatest(best, F.col(f"_top{i}")) if i else F.col("_top0")
        wish = stored(
            wish.withColumn("_best", best)
            .withColumn("_to", F.when(is_open, F.coalesce("_best.shard", "_shard")).otherwise(F.col("_shard")))
            .withColumn("_all", F.col("_best.all"))
            .select(*state.columns, "_to", "_all"),
            "shard-wishes",
        )
        counts = wish.groupBy("_shard", "_to").agg(F.count(F.lit(1)).alias("n")).collect()
        moves = {(r["_shard"], r["_to"]): r["n"] for r in counts if r["_shard"] != r["_to"]}
        wanting = sum(moves.values())
        fewest, idle = min(fewest, wanting), 0 if wanting < fewest else idle + 1
        if not moves or idle == patience:
            break
        share = F.element_at(F.array(*[F.lit(x) for x in _admitted(moves, load, quota)]), F.col("_to") + 1)
        # A group of over a tenth of a shard is admitted row by row, others as a whole.
        unit = F.when(F.col("_all") * 10 * shards > total, F.xxhash64(F.lit(turn), id_column)).otherwise(
            F.xxhash64(F.lit(turn), *link_columns)
        )
        admitted = F.pmod(unit, F.lit(1_000_000)) < share * 1_000_000
        state = wish.withColumn("_shard", F.when(admitted, F.col("_to")).otherwise(F.col("_shard"))).drop("_to", "_all")
        turn += 1
    numbered = sequential_id(state, ["_shard", *link_columns, id_column], "_number")
    # Shard s holds the numbers from ceil(s * total / shards) on.
    return (
        numbered.withColumn("_number", F.col("_number") - 1)
        .withColumn("shard", F.expr(f"cast(_number * {shards}L div {max(total, 1)}L as int)"))
        .withColumn("slot", F.expr(f"_number - (shard * {total}L + {shards - 1}L) div {shards}L"))
        .drop("_number", "_shard")
    )


def cut_links(placed: DataFrame, link_columns: Sequence[str]) -> DataFrame:
    """Per link column the pairs of rows that agree in it, and how many of them are cut: link, pairs, cut.

    ``placed`` has a ``shard`` for each row. Pairs are counted from the sizes of groups, never listed.
    """

    def pairs(rows: Column) -> Column:
        return F.coalesce(F.sum(rows.cast("decimal(19,0)") * (rows - 1).cast("decimal(19,0)") / 2), F.lit(0)).cast("decimal(38,0)")

    def counted(link: str) -> DataFrame:
        parts = placed.where(F.col(link).isNotNull()).groupBy(F.col(link).alias("_value"), "shard").agg(F.count("*").alias("_n"))
        groups = parts.groupBy("_value").agg(F.sum("_n").alias("_all"), pairs(F.col("_n")).alias("_kept"))
        return groups.agg(pairs(F.col("_all")).alias("pairs"), F.coalesce(F.sum("_kept"), F.lit(0)).alias("_kept")).select(
            F.lit(link).alias("link"), "pairs", (F.col("pairs") - F.col("_kept")).cast("decimal(38,0)").alias("cut")
        )

    return reduce(DataFrame.unionByName, map(counted, link_columns))
