"""Compare a Spark result with reference SQL run in DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

RAW_TABLES = ("arrival_records", "article_metadata", "article_updates", "city_demographics", "label_source_lines")


# Spark type -> DuckDB type name of the same values.
SAME_TYPE = {
    "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "float": "FLOAT", "date": "DATE",
    "string": "VARCHAR", "boolean": "BOOLEAN", "array<string>": "VARCHAR[]",
}


def duckdb_result(source_dir: str, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, types, rows


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cols, _types, rows = duckdb_result(source_dir, sql)
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, source_dir: str, sql: str) -> int:
    """The Spark DataFrame and the SQL give the same columns, types and multiset of rows."""
    cols, types, expected = duckdb_result(source_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    spark_types = [SAME_TYPE.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in spark_df.schema.fields]
    assert spark_types == types, list(zip(cols, spark_types, types))
    e, g = normalized(expected), normalized(got)
    if e != g:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(
            f"rows differ: expected {sum(e.values())}, got {sum(g.values())}; "
            f"missing {missing}; unexpected {extra}"
        )
    return len(got)
