"""Exact-size stratified sampling without replacement, reproducible on any cluster layout.

Every row gets a pseudo-random score from a hash of (seed, row key), so the draw does
not depend on partitioning or task order. A stratum of n rows keeps its k = ceil(f*n)
rows of smallest score. Finding those rows never sorts a whole stratum in one task:

1. count the rows of each stratum per score bucket (top 16 bits of the score), an
   aggregation combined on the map side;
2. from the per-bucket counts (at most 65,536 rows per stratum) find the boundary
   bucket that holds the k-th row, and how many rows are still needed from it;
3. repeat once inside the boundary bucket with the next 16 bits;
4. only the rows of the final boundary sub-bucket - about n / 2^32 rows - are ranked
   with a window; all rows in lower buckets are taken as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BITS = 16


def _score(seed: int, key_cols: Sequence[str]) -> Column:
    # A non-negative 62-bit score; the top two bits are dropped to keep shifts positive.
    return F.shiftright(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), 2).bitwiseAND(
        F.lit((1 << 62) - 1)
    )


def _level(score: Column, level: int) -> Column:
    shift = 62 - _BITS * (level + 1)
    return F.shiftright(score, shift).bitwiseAND(F.lit((1 << _BITS) - 1))


def _boundary(counted: DataFrame, strata: list[str], bucket: str, need: str) -> DataFrame:
    """Per stratum: the bucket holding the ``need``-th row and the rows still needed from it."""
    w = Window.partitionBy(*strata).orderBy(bucket)
    running = counted.withColumn("_upto", F.sum("_n").over(w))
    return (
        running.where((F.col("_upto") >= F.col(need)) & (F.col("_upto") - F.col("_n") < F.col(need)))
        .select(*strata, F.col(bucket).alias(f"{bucket}_edge"),
                (F.col(need) - (F.col("_upto") - F.col("_n"))).alias(f"{bucket}_need"))
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key_cols: Sequence[str],
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Exactly ceil(fraction * n) rows of every stratum of n rows, drawn uniformly.

    ``key_cols`` must identify a row; NULL strata form one stratum.
    """
    strata = list(strata)
    # Strata columns are compared NULL-safely through a struct key.
    skey = F.struct(*[F.col(c) for c in strata]).alias("_stratum")
    scored = df.withColumn("_stratum", skey).withColumn("_score", _score(seed, key_cols))
    scored = scored.withColumn("_b0", _level(F.col("_score"), 0)).withColumn("_b1", _level(F.col("_score"), 1))

    sizes = scored.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.withColumn("_k", F.ceil(F.col("_size") * F.lit(fraction)).cast("bigint")).where(F.col("_k") > 0)

    level0 = scored.groupBy("_stratum", "_b0").agg(F.count(F.lit(1)).alias("_n")).join(sizes, "_stratum")
    edge0 = _boundary(level0, ["_stratum"], "_b0", "_k")

    # One row per stratum: left to adaptive execution, which broadcasts it when small.
    in_edge0 = scored.join(edge0, "_stratum").where(F.col("_b0") == F.col("_b0_edge"))
    level1 = in_edge0.groupBy("_stratum", "_b1").agg(F.count(F.lit(1)).alias("_n")).join(
        edge0.select("_stratum", "_b0_need"), "_stratum"
    )
    edge1 = _boundary(level1, ["_stratum"], "_b1", "_b0_need")

    edges = edge0.join(edge1, "_stratum")
    marked = scored.join(edges, "_stratum")
    below = (F.col("_b0") < F.col("_b0_edge")) | (
        (F.col("_b0") == F.col("_b0_edge")) & (F.col("_b1") < F.col("_b1_edge"))
    )
    on_edge = (F.col("_b0") == F.col("_b0_edge")) & (F.col("_b1") == F.col("_b1_edge"))
    taken_below = marked.where(below)
    edge_rows = marked.where(on_edge)
    rank = F.row_number().over(
        Window.partitionBy("_stratum").orderBy("_score", *[F.col(c) for c in key_cols])
    )
    taken_edge = edge_rows.withColumn("_r", rank).where(F.col("_r") <= F.col("_b1_need")).drop("_r")
    cols = df.columns
    return taken_below.select(*cols).unionByName(taken_edge.select(*cols))
