"""A lake built from text files, opened by path alone, against the stored lake."""

import datetime

import pytest

from tidewater import schemas
from tidewater.sources import raw
from tidewater.sources.lake import table_path, write_plain_table


def write_table_text(df, path, sep, header):
    """All values in double quotes, NULL as an empty field."""
    text = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(sep.join(header) + "\n" + "".join(sep.join(map(text, row)) + "\n" for row in df.collect()))


def test_an_empty_partitioned_table_opens_by_path(spark, scratch):
    row = ("a", "s", 'say "x",\n y', "l", "", datetime.date(2016, 4, 1), "x", "u")
    news = spark.createDataFrame([row], schemas.NEWS.schema)
    path = write_plain_table(news, scratch, schemas.NEWS)
    assert path == table_path(scratch, schemas.NEWS) and spark.read.parquet(path).count() == 1
    write_plain_table(news.limit(0), scratch, schemas.NEWS)
    empty = spark.read.parquet(path)
    assert empty.count() == 0 and set(empty.columns) == set(news.columns)
