"""Where every raw row of a lake build went: stored, or left out and why."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions import decimal_text_to_float, decimal_text_to_int, double_to_int
from tidewater.plans.dimensions import (
    ARRIVAL_DIMENSION_SQL, COUNTRY_BLOCK, COUNTRY_DIMENSION_SQL, DEMOGRAPHICS_DIMENSION_SQL, NEWS_DIMENSION_SQL,
    PORT_BLOCK, PORT_DIMENSION_SQL, STATE_BLOCK, STATE_DIMENSION_SQL, TRAVEL_MODE_BLOCK, TRAVEL_MODE_DIMENSION_SQL,
    TRAVELLER_DIMENSION_SQL, block_entries,
)
from tidewater.plans.lake import RawInputs, row_counts
from tidewater.sources.labels import LABEL_ENTRIES_SQL, label_entries
from tidewater.sources.lake import table_path, write_text

#: File beside a table's manifest that holds the counts of its last audited load.
COUNTS = "_LOAD_COUNTS"


class LoadAuditFailed(Exception):
    """Some table's counts don't add up; ``report`` holds those of all tables."""

    def __init__(self, report: DataFrame, tables: list[str]):
        super().__init__(f"raw rows unaccounted for in {', '.join(tables)}")
        self.report = report


def _accounted(rows: DataFrame, usable: Column, keys: dict[str, Column]) -> DataFrame:
    """Per table (``keys``: its name and key) what became of the raw ``rows``.

    Equal rows are counted together first, NULLs and NaNs being equal, so copies and hot keys
    are combined before they are shuffled. The keys must be coarser from one to the next.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies")).select(
        usable.alias("_usable"), "_copies", *[key.alias(name) for name, key in keys.items()]
    )
    names, sums = list(keys), {"_read": F.sum("_copies"), "_rows": F.count("*")}
    for i, name in enumerate(names):
        counted = counted.groupBy("_usable", *names[i:]).agg(*[value.alias(column) for column, value in sums.items()])
        sums = {column: F.sum(column) for column in sums} | {f"_keys_{name}": F.count("*")}
    totals = counted.groupBy().agg(
        F.coalesce(F.sum("_read"), F.lit(0)).alias("rows_read"),
        *[F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).alias(column) for column, condition, value in (
            ("unusable", ~F.col("_usable"), F.col("_read")),
            ("exact_copies", F.col("_usable"), F.col("_read") - F.col("_rows")),
            ("_distinct", F.col("_usable"), F.col("_rows")),
            *[(f"_{n}", F.col("_usable"), F.col(f"_keys_{n}") if n != names[-1] else F.lit(1)) for n in names],
        )],
    )
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("table_name"), "rows_read", "unusable", "exact_copies", (F.col("_distinct") - F.col(f"_{n}")).alias("superseded"))
        for n in names
    ])))


def load_audit(spark: SparkSession, raw: RawInputs, root: str) -> DataFrame:
    """Account for the raw rows of the lake under ``root``, just built from ``raw``.

    Per table: rows_read, unusable (labels that give no row), exact_copies (beyond the first
    of equal usable rows), superseded (other rows of a key that has one stored) and
    row_count (rows found stored). The first four come from the raw rows alone, so a table
    that lost or doubled rows doesn't add up: :class:`LoadAuditFailed` is then raised with
    the whole report. The counts are also kept beside each table.
    """
    entries = label_entries(raw.label_lines).cache()
    always, comma = F.lit(True), F.col("label").contains(", ")
    label = lambda block, spec, key, usable=always: _accounted(block_entries(entries, block).select("code", "label"), usable, {spec.name: key})
    # City rows that agree in the six stored columns are one.
    city = F.struct(
        "city", "state", "state_code", decimal_text_to_float("median_age").alias("age"),
        decimal_text_to_int("total_population").alias("population"), decimal_text_to_int("count").alias("count"),
    )
    parts = [
        _accounted(raw.arrivals, always, {schemas.TRAVELLER.name: F.col("cicid"), schemas.ARRIVAL.name: double_to_int("cicid")}),
        _accounted(raw.articles, always, {schemas.NEWS.name: F.col("cord_uid")}),
        _accounted(raw.demographics, always, {schemas.DEMOGRAPHICS.name: city}),
        label(COUNTRY_BLOCK, schemas.COUNTRY, decimal_text_to_int("code"), comma),
        label(PORT_BLOCK, schemas.PORT, F.col("code"), comma),
        label(TRAVEL_MODE_BLOCK, schemas.TRAVEL_MODE, decimal_text_to_float("code")),
        label(STATE_BLOCK, schemas.STATE, F.col("code")),
    ]
    specs = [spec for spec in schemas.DIMENSIONS if spec is not schemas.VISA]
    # One row for each of the eight tables.
    found = reduce(DataFrame.unionByName, parts).join(row_counts(spark, root, specs), "table_name").collect()
    entries.unpersist()
    report = spark.createDataFrame(found, "table_name string, rows_read bigint, unusable bigint, exact_copies bigint, superseded bigint, row_count bigint")
    for row in found:
        write_text(spark, f"{table_path(root, schemas.BY_NAME[row.table_name])}/{COUNTS}", json.dumps(row.asDict()))
    wrong = [r.table_name for r in found if r.rows_read != r.unusable + r.exact_copies + r.superseded + r.row_count]
    if wrong:
        raise LoadAuditFailed(report, wrong)
    return report


# Reference SQL (DuckDB) over the raw tables as views.

def _audit_sql(table: str, rows: str, stored: str, usable: str = "true") -> str:
    return f"""
SELECT '{table}' AS table_name, t.n AS rows_read, t.n - u.n AS unusable, u.n - d.n AS exact_copies, d.n - s.n AS superseded, s.n AS row_count
FROM (SELECT count(*) AS n FROM ({rows})) t, (SELECT count(*) AS n FROM ({rows}) WHERE {usable}) u,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM ({rows}) WHERE {usable})) d, (SELECT count(*) AS n FROM ({stored})) s
"""


def _block_sql(block: str) -> str:
    return f"SELECT code, label FROM ({LABEL_ENTRIES_SQL}) WHERE block = '{block}'"


LOAD_AUDIT_SQL = " UNION ALL ".join([
    _audit_sql(schemas.TRAVELLER.name, "SELECT * FROM arrival_records", TRAVELLER_DIMENSION_SQL),
    _audit_sql(schemas.ARRIVAL.name, "SELECT * FROM arrival_records", ARRIVAL_DIMENSION_SQL),
    _audit_sql(schemas.NEWS.name, "SELECT * FROM article_metadata", NEWS_DIMENSION_SQL),
    _audit_sql(schemas.DEMOGRAPHICS.name, "SELECT * FROM city_demographics", DEMOGRAPHICS_DIMENSION_SQL),
    _audit_sql(schemas.COUNTRY.name, _block_sql(COUNTRY_BLOCK), COUNTRY_DIMENSION_SQL, "contains(label, ', ')"),
    _audit_sql(schemas.PORT.name, _block_sql(PORT_BLOCK), PORT_DIMENSION_SQL, "contains(label, ', ')"),
    _audit_sql(schemas.TRAVEL_MODE.name, _block_sql(TRAVEL_MODE_BLOCK), TRAVEL_MODE_DIMENSION_SQL),
    _audit_sql(schemas.STATE.name, _block_sql(STATE_BLOCK), STATE_DIMENSION_SQL),
])
