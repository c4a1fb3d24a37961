"""The nine dimension tables, built from raw DataFrames.

Each builder is DataFrame -> DataFrame and deterministic: the kept row of a repeated
key is the first by the table's other columns (NULLs last), never an arbitrary one, so
a rebuild gives the same table whatever the cluster size or input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions import (
    cicid_text,
    decimal_text_to_float,
    decimal_text_to_int,
    double_to_int,
    parse_iso_date,
    sas_day_to_date,
)
from tidewater.operators.dedupe import first_per_key
from tidewater.operators.sequence import sequential_id
from tidewater.sources.labels import LABEL_ENTRIES_SQL, block_entries

# Names of the value blocks in the code-label file.
COUNTRY_BLOCK = "i94cntyl"
PORT_BLOCK = "$i94prtl"
TRAVEL_MODE_BLOCK = "i94model"
STATE_BLOCK = "i94addrl"

# Visa categories: fixed codes with no block in the code-label file.
VISA_CATEGORIES = [(1, "Business"), (2, "Pleasure"), (3, "Student")]


def traveller_dimension(arrivals: DataFrame) -> DataFrame:
    """df_immigration_personal: one row per cicid with birth year, gender and visa type.

    The key is the cicid written as '<digits>.0'. Among a cicid's rows the kept values
    are the first by (birth year, gender, visa type), NULLs last.
    """
    projected = arrivals.select(
        F.col("cicid"),
        double_to_int("biryear").alias("imm_person_birth_year"),
        F.col("gender").alias("imm_person_gender"),
        F.col("visatype").alias("imm_visatype"),
    )
    kept = first_per_key(projected, ["cicid"])
    return kept.select(cicid_text("cicid").alias("imm_per_cic_id"), *schemas.TRAVELLER.columns[1:])


def arrival_rows(arrivals: DataFrame) -> DataFrame:
    """The arrival dimension's columns of every raw row (before deduplication)."""
    return arrivals.select(
        double_to_int("cicid").alias("imm_main_cic_id"),
        double_to_int("i94yr").alias("imm_year"),
        double_to_int("i94mon").alias("imm_month"),
        double_to_int("i94cit").alias("imm_cntyl"),
        double_to_int("i94visa").alias("imm_visa"),
        F.col("i94port").alias("imm_port"),
        sas_day_to_date("arrdate").alias("imm_arrival_date"),
        sas_day_to_date("depdate").alias("imm_departure_date"),
        double_to_int("i94mode").alias("imm_model"),
        F.col("i94addr").alias("imm_address"),
        F.col("airline").alias("imm_airline"),
        F.col("fltno").alias("imm_flight_no"),
    )


def arrival_dimension(arrivals: DataFrame) -> DataFrame:
    """immigration_main_information: one trip per cicid, SAS day numbers decoded to dates.

    Among a cicid's rows the kept row is the first by the other eleven columns in
    declared order, NULLs last. A departure before arrival is kept.
    """
    return first_per_key(arrival_rows(arrivals), ["imm_main_cic_id"])


def arrival_month(arrivals: DataFrame, year: int, month: int) -> DataFrame:
    """The arrival dimension of one filing month, built from that month's rows alone."""
    rows = arrivals.where((F.col("i94yr") == F.lit(float(year))) & (F.col("i94mon") == F.lit(float(month))))
    return arrival_dimension(rows)


def news_dimension(articles: DataFrame) -> DataFrame:
    """news_article_data: one article per cord_uid, text unchanged, strict date parse.

    ``news_publish_time`` is set only for exact yyyy-MM-dd text naming a real day.
    A repeated cord_uid keeps the first row by the other seven columns, NULLs last,
    strings compared by code point.
    """
    projected = articles.select(
        F.col("cord_uid").alias("news_cord_uid"),
        F.col("source_x").alias("news_source"),
        F.col("title").alias("news_title"),
        F.col("license").alias("news_licence"),
        F.col("abstract").alias("news_abstract"),
        parse_iso_date("publish_time").alias("news_publish_time"),
        F.col("authors").alias("news_authors"),
        F.col("url").alias("news_url"),
    )
    return first_per_key(projected, ["news_cord_uid"])


DEMOGRAPHICS_ORDER = [
    "cidemo_city", "cidemo_state", "cidemo_median_age", "cidemo_total_population",
    "cidemo_state_code", "cidemo_count",
]


def demographics_rows(demographics: DataFrame) -> DataFrame:
    """The six typed demographic columns of every raw row (before deduplication)."""
    return demographics.select(
        F.col("city").alias("cidemo_city"),
        F.col("state").alias("cidemo_state"),
        decimal_text_to_float("median_age").alias("cidemo_median_age"),
        decimal_text_to_int("total_population").alias("cidemo_total_population"),
        F.col("state_code").alias("cidemo_state_code"),
        decimal_text_to_int("count").alias("cidemo_count"),
    )


def demographics_dimension(demographics: DataFrame) -> DataFrame:
    """us_cities_demographics_data: distinct six-column city rows numbered 1..n.

    ``cidemo_id`` follows ascending order of the six columns, NULLs last, so the same
    rows always get the same identifiers.
    """
    distinct = demographics_rows(demographics).distinct()
    return sequential_id(distinct, DEMOGRAPHICS_ORDER, "cidemo_id").select(
        *schemas.DEMOGRAPHICS.columns
    )


def country_dimension(entries: DataFrame) -> DataFrame:
    """imm_city_res_label: country code -> last ', '-separated piece of its label.

    Only labels holding ', ' give a row; a repeated code keeps the smallest value.
    """
    rows = block_entries(entries, COUNTRY_BLOCK).where(F.col("label").contains(", "))
    return rows.groupBy(decimal_text_to_int("code").alias("col_of_imm_cntyl")).agg(
        F.min(F.trim(F.element_at(F.split("label", ", "), -1))).alias("value_of_imm_cntyl")
    )


def port_dimension(entries: DataFrame, require: bool = True) -> DataFrame:
    """imm_destination_city: port code -> first piece (city) and last piece (state alias).

    Only labels holding ', ' give a row; a repeated code keeps the smallest pair.
    """
    rows = block_entries(entries, PORT_BLOCK, require).where(F.col("label").contains(", "))
    pieces = F.split("label", ", ")
    best = rows.groupBy(F.col("code").alias("code_of_imm_destination_city")).agg(
        F.min(
            F.struct(
                F.trim(pieces[0]).alias("city"), F.trim(F.element_at(pieces, -1)).alias("alias")
            )
        ).alias("_m")
    )
    return best.select(
        "code_of_imm_destination_city",
        F.col("_m.city").alias("value_of_imm_destination_city"),
        F.col("_m.alias").alias("value_of_alias_imm_destination_city"),
    )


def travel_mode_dimension(entries: DataFrame) -> DataFrame:
    """imm_travel_code: travel-mode code as float -> name; a repeated code keeps the smallest."""
    rows = block_entries(entries, TRAVEL_MODE_BLOCK)
    return rows.groupBy(decimal_text_to_float("code").alias("code_of_imm_travel_code")).agg(
        F.min("label").alias("value_of_imm_travel_code")
    )


def state_dimension(entries: DataFrame) -> DataFrame:
    """imm_address: state code -> state name, every entry; a repeated code keeps the smallest."""
    rows = block_entries(entries, STATE_BLOCK)
    return rows.groupBy(F.col("code").alias("code_of_imm_address")).agg(
        F.min("label").alias("value_of_imm_address")
    )


def visa_dimension(spark: SparkSession) -> DataFrame:
    """imm_visa: the three fixed visa categories."""
    rows = F.array(*[
        F.struct(F.lit(code).cast("int").alias("code_of_imm_visa"), F.lit(name).alias("value_of_imm_visa"))
        for code, name in VISA_CATEGORIES
    ])
    return spark.range(1).select(F.inline(rows))


# Reference SQL (DuckDB) for each load over the raw tables registered as views.
# Tests run it next to the Spark builders; report queries reuse it as CTEs.
# One trip per record number, SAS day numbers decoded, first row by the other columns.
ARRIVAL_DIMENSION_SQL = """
SELECT * FROM (
  SELECT
    TRY_CAST(CASE WHEN NOT isnan(cicid) THEN trunc(cicid) END AS INTEGER) AS imm_main_cic_id,
    TRY_CAST(CASE WHEN NOT isnan(i94yr) THEN trunc(i94yr) END AS INTEGER) AS imm_year,
    TRY_CAST(CASE WHEN NOT isnan(i94mon) THEN trunc(i94mon) END AS INTEGER) AS imm_month,
    TRY_CAST(CASE WHEN NOT isnan(i94cit) THEN trunc(i94cit) END AS INTEGER) AS imm_cntyl,
    TRY_CAST(CASE WHEN NOT isnan(i94visa) THEN trunc(i94visa) END AS INTEGER) AS imm_visa,
    i94port AS imm_port,
    CASE WHEN NOT isnan(arrdate) THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS imm_arrival_date,
    CASE WHEN NOT isnan(depdate) THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS imm_departure_date,
    TRY_CAST(CASE WHEN NOT isnan(i94mode) THEN trunc(i94mode) END AS INTEGER) AS imm_model,
    i94addr AS imm_address,
    airline AS imm_airline,
    fltno AS imm_flight_no
  FROM arrival_records
) t
QUALIFY row_number() OVER (
  PARTITION BY imm_main_cic_id
  ORDER BY imm_year NULLS LAST, imm_month NULLS LAST, imm_cntyl NULLS LAST, imm_visa NULLS LAST,
           imm_port NULLS LAST, imm_arrival_date NULLS LAST, imm_departure_date NULLS LAST,
           imm_model NULLS LAST, imm_address NULLS LAST, imm_airline NULLS LAST,
           imm_flight_no NULLS LAST) = 1
"""

# One traveller per record number, key written as '<digits>.0'.
TRAVELLER_DIMENSION_SQL = """
SELECT CAST(CAST(cicid AS BIGINT) AS VARCHAR) || '.0' AS imm_per_cic_id,
       imm_person_birth_year, imm_person_gender, imm_visatype
FROM (
  SELECT cicid,
         TRY_CAST(CASE WHEN NOT isnan(biryear) THEN trunc(biryear) END AS INTEGER) AS imm_person_birth_year,
         gender AS imm_person_gender,
         visatype AS imm_visatype
  FROM arrival_records
) t
QUALIFY row_number() OVER (
  PARTITION BY cicid
  ORDER BY imm_person_birth_year NULLS LAST, imm_person_gender NULLS LAST, imm_visatype NULLS LAST) = 1
"""

# One article per cord_uid; the date only for exact, real yyyy-MM-dd text.
NEWS_DIMENSION_SQL = """
SELECT * FROM (
  SELECT cord_uid AS news_cord_uid, source_x AS news_source, title AS news_title,
         license AS news_licence, abstract AS news_abstract,
         CASE WHEN regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(publish_time AS DATE) END AS news_publish_time,
         authors AS news_authors, url AS news_url
  FROM article_metadata
) t
QUALIFY row_number() OVER (
  PARTITION BY news_cord_uid
  ORDER BY news_source NULLS LAST, news_title NULLS LAST, news_licence NULLS LAST,
           news_abstract NULLS LAST, news_publish_time NULLS LAST, news_authors NULLS LAST,
           news_url NULLS LAST) = 1
"""

# Distinct typed city rows numbered in ascending order of all six columns.
DEMOGRAPHICS_DIMENSION_SQL = """
WITH typed AS (
  SELECT DISTINCT
    city AS cidemo_city,
    state AS cidemo_state,
    CASE WHEN regexp_full_match(median_age, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
         THEN TRY_CAST(trim(median_age) AS FLOAT) END AS cidemo_median_age,
    CASE WHEN regexp_full_match(total_population, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
         THEN TRY_CAST(trunc(TRY_CAST(trim(total_population) AS DECIMAL(38,10))) AS INTEGER) END AS cidemo_total_population,
    state_code AS cidemo_state_code,
    CASE WHEN regexp_full_match("count", '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
         THEN TRY_CAST(trunc(TRY_CAST(trim("count") AS DECIMAL(38,10))) AS INTEGER) END AS cidemo_count
  FROM city_demographics
)
SELECT *, row_number() OVER (
  ORDER BY cidemo_city NULLS LAST, cidemo_state NULLS LAST, cidemo_median_age NULLS LAST,
           cidemo_total_population NULLS LAST, cidemo_state_code NULLS LAST, cidemo_count NULLS LAST
) AS cidemo_id
FROM typed
"""

PORT_DIMENSION_SQL = f"""
WITH e AS ({LABEL_ENTRIES_SQL}),
p AS (
  SELECT code, trim(string_split(label, ', ')[1]) AS city,
         trim(string_split(label, ', ')[-1]) AS alias
  FROM e WHERE block = '$i94prtl' AND contains(label, ', ')
)
SELECT code AS code_of_imm_destination_city,
       min({{'c': city, 'a': alias}}).c AS value_of_imm_destination_city,
       min({{'c': city, 'a': alias}}).a AS value_of_alias_imm_destination_city
FROM p GROUP BY code
"""

COUNTRY_DIMENSION_SQL = f"""
WITH e AS ({LABEL_ENTRIES_SQL})
SELECT TRY_CAST(code AS INTEGER) AS col_of_imm_cntyl,
       min(trim(string_split(label, ', ')[-1])) AS value_of_imm_cntyl
FROM e WHERE block = 'i94cntyl' AND contains(label, ', ')
GROUP BY 1
"""

TRAVEL_MODE_DIMENSION_SQL = f"""
WITH e AS ({LABEL_ENTRIES_SQL})
SELECT TRY_CAST(code AS FLOAT) AS code_of_imm_travel_code, min(label) AS value_of_imm_travel_code
FROM e WHERE block = 'i94model' GROUP BY 1
"""

STATE_DIMENSION_SQL = f"""
WITH e AS ({LABEL_ENTRIES_SQL})
SELECT code AS code_of_imm_address, min(label) AS value_of_imm_address
FROM e WHERE block = 'i94addrl' GROUP BY 1
"""

VISA_DIMENSION_SQL = """
SELECT * FROM (VALUES (1, 'Business'), (2, 'Pleasure'), (3, 'Student')) v(code_of_imm_visa, value_of_imm_visa)
"""
