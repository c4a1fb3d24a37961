"""Monthly incremental load of the arrival table.

A month's rows are rebuilt on their own (one row per record number, the load's tie
rule) and replace only partition (imm_year, imm_month) of the stored table. Other months
are not touched, a month without rows ends up empty, and rerunning a month - also after
a stop in the middle of its write - gives the result of one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.plans.dimensions import arrival_month
from tidewater.sources.lake import read_table, replace_partitions


def load_month(spark: SparkSession, root: str, arrivals: DataFrame, year: int, month: int) -> DataFrame:
    """Replace month (``year``, ``month``) of the stored arrival table; return that partition."""
    rows = arrival_month(arrivals, year, month).where(
        (F.col("imm_year") == F.lit(year)) & (F.col("imm_month") == F.lit(month))
    )
    replace_partitions(rows, root, schemas.ARRIVAL, [f"{year}/{month}"])
    table = read_table(spark, root, schemas.ARRIVAL)
    return table.where((F.col("imm_year") == F.lit(year)) & (F.col("imm_month") == F.lit(month)))
