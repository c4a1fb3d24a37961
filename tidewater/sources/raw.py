"""Readers for the raw inputs of the lake, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas

RAW_TABLES = {
    "arrival_records": schemas.ARRIVAL_RECORDS,
    "article_metadata": schemas.ARTICLE_METADATA,
    "article_updates": schemas.ARTICLE_METADATA,
    "city_demographics": schemas.CITY_DEMOGRAPHICS,
    "label_source_lines": schemas.LABEL_SOURCE_LINES,
}


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``<source_dir>/<name>.parquet`` with its declared schema.

    The schema is given to the reader, so nothing is inferred and only the declared
    columns are read; the declared types are then enforced column by column.
    """
    schema = RAW_TABLES[name]
    df = spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def arrival_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "arrival_records")


def article_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "article_metadata")


def article_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "article_updates")


def city_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "city_demographics")


def label_source_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "label_source_lines")
