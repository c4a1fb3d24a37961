"""Deterministic deduplication.

``first_per_key`` keeps, per key, the row that sorts first by the other columns
(ascending, NULLs last). It is written as a grouped ``min`` over a struct, so Spark
runs a partial aggregation before the shuffle: a hot key holding a third of the rows
is reduced on the map side and never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nulls_last_struct(columns: Sequence[str]) -> Column:
    # Struct ordering puts NULL fields first; a leading "is null" flag per field
    # moves them last while keeping the field's own ascending order.
    parts = []
    for i, c in enumerate(columns):
        parts.append(F.col(c).isNull().alias(f"_n{i}"))
        parts.append(F.col(c).alias(f"_v{i}"))
    return F.struct(*parts)


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``; the kept row is the first in ascending ``order``, NULLs last.

    ``order`` defaults to every non-key column in declared order. NULL keys form one
    group. The result does not depend on input order or partitioning, as long as
    ``key`` plus ``order`` covers every column (rows equal on all of them are copies).
    """
    key = list(key)
    if order is None:
        order = [c for c in df.columns if c not in key]
    order = list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = (
        df.groupBy(*key)
        .agg(F.min(F.struct(_nulls_last_struct(order).alias("o"), *[F.col(c) for c in rest])).alias("_m"))
    )
    out = [F.col(c) for c in key]
    out += [F.col(f"_m.o._v{i}").alias(c) for i, c in enumerate(order)]
    out += [F.col(f"_m.{c}").alias(c) for c in rest]
    return packed.select(*out).select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one (partial and final hash aggregation)."""
    return df.distinct()


def duplicate_keys(df: DataFrame, key: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Keys occurring on more than one row, with their row counts."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
