"""Checks on the raw inputs: repeated keys, code inventories, late filing and quarantine.

Quarantine splits a raw table into the rows that fail validation (with their reasons)
and the rows that pass on to the loads; both halves come from one plan over the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import double_to_int, is_blank, parse_iso_date, sas_day_to_date, yyyymmdd_to_date
from tidewater.operators.joins import checked_join
from tidewater.sources.labels import LABEL_ENTRIES_SQL

def _rows():
    """count(*) as a column."""
    return F.count(F.lit(1))


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Keys on two or more rows, with the number of rows and of distinct full rows.

    Full rows are grouped first (NULLs and NaN compare equal as grouping keys), which
    also spreads the rows of one hot key over many tasks; the per-key counts are then
    combined on the map side.
    """
    distinct_rows = df.groupBy(*df.columns).agg(_rows().alias("_copies"))
    return (
        distinct_rows.groupBy(key)
        .agg(F.sum("_copies").cast("bigint").alias("row_count"), _rows().alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column, NULL included as one row."""
    return df.select(column).distinct()


def late_filed_arrivals(arrivals: DataFrame, lag_days: int = 14) -> DataFrame:
    """Per arrival day of the raw records: rows, rows filed more than ``lag_days`` late,
    rows with an unreadable filing date and rows whose filing month differs from the
    arrival month."""
    arrival_date = sas_day_to_date("arrdate")
    filed = yyyymmdd_to_date("dtadfile")
    rows = arrivals.select(
        arrival_date.alias("arrival_date"), filed.alias("_filed"), F.col("i94mon")
    ).where(F.col("arrival_date").isNotNull())
    return rows.groupBy("arrival_date").agg(
        _rows().alias("records"),
        F.count_if(F.datediff("_filed", "arrival_date") > lag_days).alias("late"),
        F.count_if(F.col("_filed").isNull()).alias("unreadable"),
        F.count_if(~F.col("i94mon").eqNullSafe(F.month("arrival_date").cast("double"))).alias("wrong_month"),
    )


def _reasons(rules: Sequence[tuple[str, Column]]) -> Column:
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(flagged, lambda x: x.isNotNull())


ARRIVAL_RULES = ("no_arrival", "departs_before_arrival", "unknown_port")
ARTICLE_RULES = ("no_date", "no_text")


def checked_arrivals(arrivals: DataFrame, port_codes: DataFrame) -> DataFrame:
    """Raw arrivals with ``reasons``, the :data:`ARRIVAL_RULES` that each row fails, in order.

    'no_arrival' (arrdate NULL or NaN), 'departs_before_arrival' (depdate below arrdate),
    'unknown_port' (i94port NULL or not exactly a code of the port block). ``port_codes``
    has one column ``code``.
    """
    codes = port_codes.select(F.col("code").alias("_port_code")).distinct()
    marked = checked_join(arrivals, codes, [("i94port", "_port_code")], how="left")
    no_arrival = F.col("arrdate").isNull() | F.isnan("arrdate")
    departs_before = F.coalesce(
        ~F.isnan("depdate") & ~F.isnan("arrdate") & (F.col("depdate") < F.col("arrdate")), F.lit(False)
    )
    fails = (no_arrival, departs_before, F.col("_port_code").isNull())
    return marked.withColumn("reasons", _reasons(list(zip(ARRIVAL_RULES, fails)))).drop("_port_code")


def checked_articles(articles: DataFrame) -> DataFrame:
    """Raw article rows with ``reasons``, the :data:`ARTICLE_RULES` that each row fails, in order.

    'no_date' (no date under the news load's strict parsing) and 'no_text' (title and
    abstract both NULL or blank).
    """
    fails = (parse_iso_date("publish_time").isNull(), is_blank("title") & is_blank("abstract"))
    return articles.withColumn("reasons", _reasons(list(zip(ARTICLE_RULES, fails))))


def _split(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    return checked.where(F.size("reasons") > 0), checked.where(F.size("reasons") == 0).drop("reasons")


def quarantine_arrivals(arrivals: DataFrame, port_codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw arrivals into (failing rows with ``reasons``, passing rows); see :func:`checked_arrivals`."""
    return _split(checked_arrivals(arrivals, port_codes))


def quarantine_articles(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw article rows into (failing rows with ``reasons``, passing rows); see :func:`checked_articles`."""
    return _split(checked_articles(articles))


def quarantine_summary(arrivals: DataFrame, port_codes: DataFrame, articles: DataFrame) -> DataFrame:
    """Per source, rule and filing month: raw rows (``records``) and those failing the rule.

    All rules are counted in one pass over each source, and a rule that no row of a month
    fails has a row with 0. A row counts under every rule it fails. Articles have no filing
    month, so their rules have one row each.
    """
    def per_rule(source: str, groups: DataFrame, rules: Sequence[str]) -> DataFrame:
        months = ["filing_year", "filing_month", "records"]
        counts = groups.unpivot(months, list(rules), "rule", "quarantined")
        return counts.select(F.lit(source).alias("source"), "rule", *months, "quarantined")

    def counted(rules: Sequence[str]) -> list[Column]:
        return [_rows().alias("records"), *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in rules]]

    filed = checked_arrivals(arrivals.select("arrdate", "depdate", "i94port", "i94yr", "i94mon"), port_codes)
    by_month = filed.groupBy(
        double_to_int("i94yr").alias("filing_year"), double_to_int("i94mon").alias("filing_month")
    ).agg(*counted(ARRIVAL_RULES))
    no_month = F.lit(None).cast("int")
    together = checked_articles(articles).agg(*counted(ARTICLE_RULES)).select(
        no_month.alias("filing_year"), no_month.alias("filing_month"), "*"
    )
    return per_rule("arrivals", by_month, ARRIVAL_RULES).unionByName(per_rule("articles", together, ARTICLE_RULES))


# Reference SQL (DuckDB) over the raw tables as views.

ARRIVAL_DUPLICATE_KEYS_SQL = """
SELECT cicid, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM arrival_records GROUP BY ALL) t
GROUP BY cicid HAVING sum(n) > 1
"""

ARTICLE_DUPLICATE_KEYS_SQL = """
SELECT cord_uid, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM article_metadata GROUP BY ALL) t
GROUP BY cord_uid HAVING sum(n) > 1
"""

DISTINCT_PORT_CODES_SQL = "SELECT DISTINCT i94port FROM arrival_records"

LATE_FILED_ARRIVALS_SQL = """
WITH r AS (
  SELECT CASE WHEN NOT isnan(arrdate) THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrival_date,
         CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS filed,
         i94mon
  FROM arrival_records)
SELECT arrival_date, count(*) AS records,
       count(*) FILTER (WHERE filed - arrival_date > 14) AS late,
       count(*) FILTER (WHERE filed IS NULL) AS unreadable,
       count(*) FILTER (WHERE i94mon IS DISTINCT FROM CAST(month(arrival_date) AS DOUBLE)) AS wrong_month
FROM r WHERE arrival_date IS NOT NULL GROUP BY arrival_date
"""

QUARANTINE_BAD_ARRIVALS_SQL = f"""
WITH e AS ({LABEL_ENTRIES_SQL}), codes AS (SELECT DISTINCT code FROM e WHERE block = '$i94prtl'),
r AS (
  SELECT a.*, list_filter([
           CASE WHEN a.arrdate IS NULL OR isnan(a.arrdate) THEN 'no_arrival' END,
           CASE WHEN NOT isnan(a.depdate) AND NOT isnan(a.arrdate) AND a.depdate < a.arrdate THEN 'departs_before_arrival' END,
           CASE WHEN c.code IS NULL THEN 'unknown_port' END], lambda x: x IS NOT NULL) AS reasons
  FROM arrival_records a LEFT JOIN codes c ON a.i94port = c.code)
SELECT * FROM r WHERE len(reasons) > 0
"""

QUARANTINE_BAD_ARTICLES_SQL = """
WITH r AS (
  SELECT *, list_filter([
           CASE WHEN NOT regexp_full_match(coalesce(publish_time, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     OR TRY_CAST(publish_time AS DATE) IS NULL THEN 'no_date' END,
           CASE WHEN (title IS NULL OR regexp_full_match(title, '\\s*'))
                 AND (abstract IS NULL OR regexp_full_match(abstract, '\\s*')) THEN 'no_text' END],
           lambda x: x IS NOT NULL) AS reasons
  FROM article_metadata)
SELECT * FROM r WHERE len(reasons) > 0
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH a AS ({QUARANTINE_BAD_ARRIVALS_SQL}), n AS ({QUARANTINE_BAD_ARTICLES_SQL}),
months AS (
  SELECT TRY_CAST(CASE WHEN NOT isnan(i94yr) THEN trunc(i94yr) END AS INTEGER) AS filing_year,
         TRY_CAST(CASE WHEN NOT isnan(i94mon) THEN trunc(i94mon) END AS INTEGER) AS filing_month, count(*) AS records
  FROM arrival_records GROUP BY ALL),
failed AS (
  SELECT TRY_CAST(CASE WHEN NOT isnan(i94yr) THEN trunc(i94yr) END AS INTEGER) AS y,
         TRY_CAST(CASE WHEN NOT isnan(i94mon) THEN trunc(i94mon) END AS INTEGER) AS m, unnest(reasons) AS rule FROM a)
SELECT 'arrivals' AS source, r.rule, filing_year, filing_month, records,
       (SELECT count(*) FROM failed f WHERE f.rule = r.rule AND f.y IS NOT DISTINCT FROM filing_year
                                        AND f.m IS NOT DISTINCT FROM filing_month) AS quarantined
FROM months, (SELECT unnest(['no_arrival', 'departs_before_arrival', 'unknown_port']) AS rule) r
UNION ALL
SELECT 'articles', r.rule, NULL, NULL, (SELECT count(*) FROM article_metadata),
       (SELECT count(*) FROM n WHERE list_contains(n.reasons, r.rule))
FROM (SELECT unnest(['no_date', 'no_text']) AS rule) r
"""
