"""Structured Streaming merge of arriving article-metadata releases into the news table.

Rows arrive as Parquet files carrying the 18 raw columns plus ``release``, the number
of the release they belong to (later releases are higher). The stored table keeps that
number next to each article, so a row of a later release replaces the stored article
whatever it holds, and within one release the news load's tie rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import schemas
from tidewater.operators.dedupe import first_per_key
from tidewater.plans.dimensions import news_dimension
from tidewater.sources.lake import read_table
from tidewater.sources.merge import merge_by_key

RELEASE_ROWS = T.StructType(schemas.ARTICLE_METADATA.fields + [T.StructField("release", T.IntegerType(), True)])

# The news table as the stream keeps it: the load's eight columns plus the release of each row.
NEWS_WITH_RELEASE = schemas.TableSpec(
    schemas.NEWS.name, schemas.NEWS.area,
    T.StructType(schemas.NEWS.schema.fields + [T.StructField("news_release", T.IntegerType(), True)]),
    schemas.NEWS.key, schemas.NEWS.partition_by,
)

_ORDER = ["_later_first"] + schemas.NEWS.columns[1:]


def _latest_release_first(df: DataFrame) -> DataFrame:
    ranked = df.withColumn("_later_first", -F.col("news_release"))
    return first_per_key(ranked, ["news_cord_uid"], order=_ORDER).drop("_later_first")


def upsert_release_rows(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Merge raw release rows into the news table by cord_uid."""
    built = [
        news_dimension(batch.where(F.col("release") == r)).withColumn("news_release", F.lit(r).cast("int"))
        for (r,) in batch.select("release").distinct().collect()
    ]
    if not built:
        return
    rows = built[0]
    for more in built[1:]:
        rows = rows.unionByName(more)
    merge_by_key(spark, root, NEWS_WITH_RELEASE, rows, ["news_cord_uid"], pick=_latest_release_first)


def stream_news_upserts(spark: SparkSession, landing: str, root: str, checkpoint: str) -> DataFrame:
    """Process every landed release row; return the news table (its eight columns)."""
    stream = spark.readStream.schema(RELEASE_ROWS).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(lambda df, _id: upsert_release_rows(spark, root, df))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_table(spark, root, schemas.NEWS)
