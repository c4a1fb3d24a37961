"""Approximate summaries with stated error bounds, all mergeable on the map side.

* distinct counts use HyperLogLog++ (``approx_count_distinct``) when groups are few,
  and an exact two-phase count when each task sees many small groups;
* quantiles use Spark's Greenwald-Khanna style sketch (``percentile_approx``), whose
  rank error is at most 1/accuracy of the group's rows and which returns stored values;
* shares of frequent values use exact per-value counts, which are combined on the
  map side and whose number is bounded by the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 1% keeps estimates within 5%.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / 1000, well inside n / 100.
QUANTILE_ACCURACY = 1000


def approx_distinct(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    out_col: str,
    rsd: float = DISTINCT_RSD,
    method: str = "exact",
) -> DataFrame:
    """Number of distinct ``value_col`` per group, within relative deviation ``rsd``.

    ``method="sketch"`` merges HyperLogLog++ sketches: the right choice when groups are
    few and large, since each group then costs a fixed buffer. Spark keeps the sketch's
    registers dense (about 12 KB per group at 1%), so when every task sees many groups
    (a day x port grid, for instance) the partial buffers outweigh the keys themselves;
    ``method="exact"`` then counts with a two-phase distinct aggregation - de-duplicated
    (group, value) keys are combined on the map side and shuffled once - which is
    cheaper there and meets any stated error by construction.
    """
    if method == "sketch":
        agg = F.approx_count_distinct(value_col, rsd=rsd)
    elif method == "exact":
        agg = F.count_distinct(value_col)
    else:
        raise ValueError(f"unknown method {method!r}")
    return df.groupBy(*group_cols).agg(agg.cast("double").alias(out_col))


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact row count ``n`` plus approximate quantiles of ``value_col`` per group."""
    q = F.percentile_approx(value_col, list(quantiles), accuracy)
    agg = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        *group_cols, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    )


def frequent_values(df: DataFrame, value_col: str, min_share: float, out_col: str = "share") -> DataFrame:
    """Values whose share of the non-NULL rows is at least ``min_share``, with that share."""
    rows = df.where(F.col(value_col).isNotNull())
    counts = rows.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    # One row holding the total, attached to every value by an equi-join on a constant.
    total = rows.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    return (
        counts.join(F.broadcast(total), "_one")
        .select(value_col, (F.col("_n") / F.col("_total")).alias(out_col))
        .where(F.col(out_col) >= F.lit(min_share))
    )
