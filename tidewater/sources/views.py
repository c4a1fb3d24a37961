"""Lake tables as SQL views, for queries written in Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import schemas
from tidewater.sources.lake import read_table


def register_views(
    spark: SparkSession, root: str, specs=schemas.ALL_TABLES, cache: bool = False
) -> dict[str, DataFrame]:
    """Publish each table under its directory name as a temporary view.

    With ``cache`` the views are cached when first used, for sessions that query the
    same small tables many times; large tables are better left uncached.
    """
    views = {}
    for spec in specs:
        df = read_table(spark, root, spec)
        if cache:
            df = df.cache()
        df.createOrReplaceTempView(spec.name)
        views[spec.name] = df
    return views
