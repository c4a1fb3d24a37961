"""Joins whose small side is broadcast only after its size has been checked.

Beyond the bound the join falls back to a salted shuffle join: the large side gets a
deterministic salt in [0, buckets) and the small side is copied once per salt value,
so a join key holding a large share of the rows (an arrival day, a busy port) is
spread over ``buckets`` tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import shuffle_partitions

MAX_BROADCAST_BYTES_CONF = "spark.tidewater.broadcast.maxBytes"
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
SALT_BUCKETS_CONF = "spark.tidewater.join.saltBuckets"


def _estimated_bytes(df: DataFrame) -> Column:
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)).cast("bigint"))
        else:
            parts.append(F.lit(8).cast("bigint"))
    return F.sum(sum(parts[1:], parts[0]) + F.lit(16)) if parts else F.lit(0)


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """True when ``df``'s rows, measured by a pass over them, fit the broadcast bound."""
    spark = df.sparkSession
    bound = max_bytes or int(spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(DEFAULT_MAX_BROADCAST_BYTES)))
    size = df.agg(_estimated_bytes(df).alias("b")).first()["b"] or 0
    return size <= bound


def _salt_buckets(df: DataFrame) -> int:
    spark = df.sparkSession
    configured = spark.conf.get(SALT_BUCKETS_CONF, None)
    if configured:
        return max(1, int(configured))
    return shuffle_partitions(spark)


def checked_join(
    large: DataFrame,
    small: DataFrame,
    on: Sequence[tuple[str, str]],
    how: str = "inner",
    max_bytes: int | None = None,
    small_fits: bool | None = None,
) -> DataFrame:
    """Equi-join ``large`` with ``small`` on pairs (large column, small column).

    The small side is broadcast when it fits the bound (checked here unless the caller
    already knows); otherwise both sides are salted so a hot key spreads over many
    tasks. NULL keys never match. Only inner and left joins are supported.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    fits = fits_broadcast(small, max_bytes) if small_fits is None else small_fits
    if fits:
        cond = [large[a] == small[b] for a, b in on]
        return large.join(F.broadcast(small), cond, how)
    buckets = _salt_buckets(large)
    salted_large = large.withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), F.lit(buckets))
    )
    salted_small = small.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long")))
    )
    cond = [salted_large[a] == salted_small[b] for a, b in on] + [
        salted_large["_salt"] == salted_small["_salt"]
    ]
    joined = salted_large.join(salted_small, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("_salt")
    return joined.drop(salted_large["_salt"]).drop(salted_small["_salt"])
