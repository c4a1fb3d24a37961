"""Distributed sequential identifiers and prefix scans.

Both avoid a window with no partitioning, which would move every row into one task.
Rows are split into ordered ranges; each range is numbered or scanned on its own, and a
small per-range summary (one row per range) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_dir, shuffle_partitions


def _sort_key(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def sequential_id(
    df: DataFrame,
    order: Sequence[str],
    id_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Append ``id_col``, numbering rows 1..n in ascending ``order`` (NULLs last).

    The rows are range-partitioned and sorted, then checkpointed into the shared
    checkpoint folder so that the sampled range bounds are fixed once: the per-range
    counts and the numbering read the same partitions, also after an executor loss.
    The per-range offsets are one row per range, a bound that does not grow with the
    data, and are broadcast. ``order`` should make rows unique for the numbering to
    be deterministic.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    ranged = df.repartitionByRange(n, *_sort_key(order)).sortWithinPartitions(*_sort_key(order))
    fixed = ranged.checkpoint(eager=True)
    local = fixed.withColumn("_range", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("bigint"), 33)
    )
    sizes = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_range",
        (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(id_col, F.col("_offset") + F.col("_pos") + F.lit(1))
        .drop("_range", "_pos", "_offset")
    )


def carry_forward(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    chunk_rows: int = 100_000,
) -> DataFrame:
    """``out_col`` = the last non-NULL ``value_col`` strictly before each row in ``order_col``.

    ``order_col`` is a numeric position (a line number). Rows are cut into chunks of
    ``chunk_rows`` positions; a window runs inside each chunk and the last value of all
    earlier chunks comes from a per-chunk summary, so no group exceeds one chunk.
    """
    chunked = df.withColumn("_tw_chunk", F.floor(F.col(order_col) / F.lit(chunk_rows)))
    last_in_chunk = (
        chunked.where(F.col(value_col).isNotNull())
        .groupBy("_tw_chunk")
        .agg(F.max_by(F.col(value_col), F.col(order_col)).alias("_tw_last"))
    )
    # One row per chunk: a bound of positions / chunk_rows, so the window below is tiny.
    earlier = Window.orderBy("_tw_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        chunked.select("_tw_chunk").distinct()
        .join(last_in_chunk, "_tw_chunk", "left")
        .select("_tw_chunk", F.last("_tw_last", ignorenulls=True).over(earlier).alias("_tw_carry"))
    )
    inside = Window.partitionBy("_tw_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    result = chunked.join(F.broadcast(carry), "_tw_chunk", "left").withColumn(
        out_col,
        F.coalesce(F.last(F.col(value_col), ignorenulls=True).over(inside), F.col("_tw_carry")),
    )
    return result.drop("_tw_chunk", "_tw_carry")


def exclusive_running_sum(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    partition_cols: Sequence[str] = (),
    chunk_rows: int = 100_000,
) -> DataFrame:
    """``out_col`` = sum of ``value_col`` over earlier rows (by ``order_col``) of the same partition.

    Chunked like :func:`carry_forward`, so no window group exceeds one chunk.
    """
    parts = list(partition_cols)
    chunked = df.withColumn("_tw_chunk", F.floor(F.col(order_col) / F.lit(chunk_rows)))
    totals = chunked.groupBy(*parts, "_tw_chunk").agg(F.sum(value_col).alias("_tw_chunk_sum"))
    w = Window.partitionBy(*parts).orderBy("_tw_chunk")
    offsets = totals.select(
        *parts, "_tw_chunk", (F.sum("_tw_chunk_sum").over(w) - F.col("_tw_chunk_sum")).alias("_tw_offset")
    )
    inside = (
        Window.partitionBy(*parts, "_tw_chunk").orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        chunked.join(F.broadcast(offsets), [*parts, "_tw_chunk"], "left")
        .withColumn(
            out_col,
            F.coalesce(F.sum(value_col).over(inside), F.lit(0)) + F.coalesce(F.col("_tw_offset"), F.lit(0)),
        )
        .drop("_tw_chunk", "_tw_offset")
    )
