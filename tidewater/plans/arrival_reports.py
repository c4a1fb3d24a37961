"""Reports over the arrival, traveller and demographics dimensions.

All are grouped aggregations or small windows over already-aggregated rows: Spark
combines each group on the map side before the shuffle, so a port or day holding a
large share of the arrivals costs one partial row per task, not a hot reducer. Windows
run only after aggregation, over one row per (port, day) or (port, month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import checked_join
from tidewater.plans.dimensions import (
    ARRIVAL_DIMENSION_SQL,
    DEMOGRAPHICS_DIMENSION_SQL,
    PORT_DIMENSION_SQL,
    STATE_DIMENSION_SQL,
    TRAVEL_MODE_DIMENSION_SQL,
    TRAVELLER_DIMENSION_SQL,
    VISA_DIMENSION_SQL,
)
from tidewater.sources.labels import LABEL_ENTRIES_SQL

def _rows():
    """count(*) as a column."""
    return F.count(F.lit(1))


def arrivals_per_day_port(arrival: DataFrame) -> DataFrame:
    """Arrivals per (arrival day, port); NULL ports form their own group."""
    return (
        arrival.where(F.col("imm_arrival_date").isNotNull())
        .groupBy("imm_arrival_date", "imm_port")
        .agg(_rows().alias("arrivals"))
    )


def arrivals_by_visa_and_mode(arrival: DataFrame, visa: DataFrame, mode: DataFrame) -> DataFrame:
    """Arrivals per (visa category name, travel mode name); unknown codes give NULL names.

    The arrivals are counted per code pair first, so the lookups join a handful of
    aggregated rows instead of every arrival.
    """
    per_code = arrival.groupBy("imm_visa", "imm_model").agg(_rows().alias("arrivals"))
    v = visa.select("code_of_imm_visa", "value_of_imm_visa")
    m = mode.select("code_of_imm_travel_code", "value_of_imm_travel_code")
    named = checked_join(per_code, v, [("imm_visa", "code_of_imm_visa")], how="left")
    named = checked_join(
        named.withColumn("_mode", F.col("imm_model").cast("float")), m,
        [("_mode", "code_of_imm_travel_code")], how="left",
    )
    return named.groupBy(
        F.col("value_of_imm_visa").alias("visa"), F.col("value_of_imm_travel_code").alias("travel_mode")
    ).agg(F.sum("arrivals").cast("bigint").alias("arrivals"))


def country_names(entries: DataFrame) -> DataFrame:
    """Country code (``_code``) and its whole cleaned label; a repeated code keeps the first."""
    return (
        entries.where(F.col("block") == "i94cntyl")
        .withColumn("_code", F.col("code").try_cast("int"))
        .where(F.col("_code").isNotNull())
        .groupBy("_code")
        .agg(F.min_by("label", "position").alias("country"))
    )


def arrivals_by_citizenship(arrival: DataFrame, entries: DataFrame) -> DataFrame:
    """Arrivals per citizenship code with the country's whole cleaned label."""
    per_code = arrival.groupBy("imm_cntyl").agg(_rows().alias("arrivals"))
    joined = checked_join(per_code, country_names(entries), [("imm_cntyl", "_code")], how="left")
    return joined.select("imm_cntyl", "country", "arrivals")


def completed_stays(arrival: DataFrame) -> DataFrame:
    """Arrivals with both dates and departure not before arrival, plus ``stay_days``."""
    stay = F.datediff("imm_departure_date", "imm_arrival_date")
    return arrival.where(
        F.col("imm_arrival_date").isNotNull()
        & F.col("imm_departure_date").isNotNull()
        & (F.col("imm_departure_date") >= F.col("imm_arrival_date"))
    ).withColumn("stay_days", stay)


def stay_length_by_visa(arrival: DataFrame) -> DataFrame:
    """Count, mean, min and max stay in days per visa category (completed stays only)."""
    return completed_stays(arrival).groupBy("imm_visa").agg(
        _rows().alias("stays"),
        F.avg("stay_days").cast("double").alias("mean_days"),
        F.min("stay_days").cast("int").alias("min_days"),
        F.max("stay_days").cast("int").alias("max_days"),
    )


def open_stays(arrival: DataFrame) -> DataFrame:
    """Per port: arrivals, arrivals without departure and their share."""
    return arrival.groupBy("imm_port").agg(
        _rows().alias("arrivals"),
        F.count_if(F.col("imm_departure_date").isNull()).alias("no_departure"),
    ).withColumn("open_share", F.col("no_departure") / F.col("arrivals"))


def arrivals_by_destination_state(arrival: DataFrame, state: DataFrame) -> DataFrame:
    """Arrivals per state-of-address code (exact text) with the state's name."""
    per_code = arrival.groupBy("imm_address").agg(_rows().alias("arrivals"))
    names = state.select("code_of_imm_address", F.col("value_of_imm_address").alias("state_name"))
    joined = checked_join(per_code, names, [("imm_address", "code_of_imm_address")], how="left")
    return joined.select("imm_address", "state_name", "arrivals")


AGE_BANDS = [(0, 17, "0-17"), (18, 34, "18-34"), (35, 54, "35-54"), (55, 74, "55-74"), (75, 110, "75+")]


def traveller_age_gender_mix(traveller: DataFrame, as_of_year: int = 2016) -> DataFrame:
    """Travellers per (age band, gender); ages outside 0..110 or unknown are 'unknown'."""
    age = F.lit(as_of_year) - F.col("imm_person_birth_year")
    band = F.lit("unknown")
    for low, high, name in reversed(AGE_BANDS):
        band = F.when(age.between(low, high), F.lit(name)).otherwise(band)
    return traveller.groupBy(band.alias("age_band"), "imm_person_gender").agg(
        _rows().alias("travellers")
    )


def busiest_flights(arrival: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` (airline, flight, day) with most arrivals; a distributed top-k."""
    flights = (
        arrival.where(
            F.col("imm_airline").isNotNull()
            & F.col("imm_flight_no").isNotNull()
            & F.col("imm_arrival_date").isNotNull()
        )
        .groupBy("imm_airline", "imm_flight_no", "imm_arrival_date")
        .agg(_rows().alias("arrivals"))
    )
    order = [F.col("arrivals").desc(), "imm_airline", "imm_flight_no", "imm_arrival_date"]
    top = flights.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def monthly_port_change(arrival: DataFrame) -> DataFrame:
    """Arrivals per (port, year, month) and the change from the port's previous calendar month."""
    monthly = (
        arrival.where(F.col("imm_port").isNotNull())
        .groupBy("imm_port", "imm_year", "imm_month")
        .agg(_rows().alias("arrivals"))
        .withColumn("_idx", F.col("imm_year") * 12 + F.col("imm_month") - 1)
    )
    previous = monthly.select(
        F.col("imm_port").alias("_p"), (F.col("_idx") + 1).alias("_next"), F.col("arrivals").alias("_prev")
    )
    joined = monthly.join(
        previous,
        (monthly["imm_port"] == previous["_p"]) & (monthly["_idx"] == previous["_next"]),
        "left",
    )
    prev = F.coalesce(F.col("_prev"), F.lit(0)).cast("bigint")
    return joined.select(
        "imm_port", "imm_year", "imm_month", "arrivals",
        prev.alias("prev_arrivals"), (F.col("arrivals") - prev).alias("change"),
    )


def rolling_week_arrivals(arrival: DataFrame) -> DataFrame:
    """Daily arrivals per port and the total of the seven days ending that day."""
    daily = (
        arrival.where(F.col("imm_port").isNotNull() & F.col("imm_arrival_date").isNotNull())
        .groupBy("imm_port", "imm_arrival_date")
        .agg(_rows().alias("arrivals"))
    )
    week = (
        Window.partitionBy("imm_port")
        .orderBy(F.unix_date("imm_arrival_date"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumn("arrivals_7d", F.sum("arrivals").over(week).cast("bigint"))


def port_rank_by_month(arrival: DataFrame) -> DataFrame:
    """Dense rank of ports by arrivals within each month, with the port's share of the month."""
    monthly = (
        arrival.where(F.col("imm_port").isNotNull())
        .groupBy("imm_year", "imm_month", "imm_port")
        .agg(_rows().alias("arrivals"))
    )
    month = Window.partitionBy("imm_year", "imm_month")
    return monthly.select(
        "imm_year", "imm_month", "imm_port", "arrivals",
        F.dense_rank().over(month.orderBy(F.col("arrivals").desc())).cast("int").alias("rank"),
        (F.col("arrivals") / F.sum("arrivals").over(month)).alias("share"),
    )


def port_state_mismatch(arrival: DataFrame, port: DataFrame) -> DataFrame:
    """Per resolvable port: travellers addressed in the port's state, elsewhere, or nowhere."""
    per_pair = arrival.groupBy("imm_port", "imm_address").agg(_rows().alias("n"))
    p = port.select("code_of_imm_destination_city", F.col("value_of_alias_imm_destination_city").alias("port_state"))
    joined = checked_join(per_pair, p, [("imm_port", "code_of_imm_destination_city")])
    same = F.col("imm_address") == F.col("port_state")
    return joined.groupBy("code_of_imm_destination_city", "port_state").agg(
        F.sum(F.when(same, F.col("n")).otherwise(0)).cast("bigint").alias("same_state"),
        F.sum(F.when(F.col("imm_address").isNotNull() & ~F.coalesce(same, F.lit(False)), F.col("n")).otherwise(0))
        .cast("bigint").alias("other_state"),
        F.sum(F.when(F.col("imm_address").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("no_address"),
    )


def unknown_port_codes(arrival: DataFrame, port: DataFrame, entries: DataFrame) -> DataFrame:
    """Port codes of arrivals that the port dimension cannot resolve, with their arrivals.

    ``listed_in_block`` marks codes that are entries of the port block whose label had
    no comma (so the dimension dropped them).
    """
    per_port = arrival.groupBy("imm_port").agg(_rows().alias("arrivals"))
    known = port.select("code_of_imm_destination_city").distinct()
    unresolved = checked_join(per_port, known, [("imm_port", "code_of_imm_destination_city")], how="left_anti")
    listed = entries.where(F.col("block") == "$i94prtl").select(F.col("code").alias("_code")).distinct()
    flagged = checked_join(unresolved, listed, [("imm_port", "_code")], how="left")
    return flagged.select(
        "imm_port", F.col("_code").isNotNull().alias("listed_in_block"), "arrivals"
    )


def state_demographic_summary(demographics: DataFrame) -> DataFrame:
    """Per state code: cities, summed city population and the range of median ages."""
    rows = demographics.where(F.col("cidemo_state_code").isNotNull())
    cities = rows.groupBy("cidemo_state_code", "cidemo_city").agg(
        F.max("cidemo_total_population").alias("_pop")
    )
    per_state_cities = cities.groupBy("cidemo_state_code").agg(
        _rows().alias("cities"), F.sum("_pop").cast("bigint").alias("population")
    )
    ages = rows.groupBy("cidemo_state_code").agg(
        F.min("cidemo_median_age").alias("min_median_age"),
        F.max("cidemo_median_age").alias("max_median_age"),
    )
    return per_state_cities.join(ages, "cidemo_state_code").select(
        "cidemo_state_code", "cities", "population", "min_median_age", "max_median_age"
    )


def preview_rows(arrival: DataFrame, n: int = 20, width: int | None = None) -> DataFrame:
    """Up to ``n`` rows; with ``width``, string values longer than that are cut to it."""
    rows = arrival.limit(n)
    if width is None:
        return rows
    return rows.select(
        *[
            F.substring(F.col(f.name), 1, width).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
            for f in rows.schema.fields
        ]
    )


# Reference SQL (DuckDB) over the raw tables as views.

ARRIVALS_PER_DAY_PORT_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL})
SELECT imm_arrival_date, imm_port, count(*) AS arrivals
FROM a WHERE imm_arrival_date IS NOT NULL GROUP BY ALL
"""

ARRIVALS_BY_VISA_AND_MODE_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL}), v AS ({VISA_DIMENSION_SQL}), m AS ({TRAVEL_MODE_DIMENSION_SQL})
SELECT v.value_of_imm_visa AS visa, m.value_of_imm_travel_code AS travel_mode, count(*) AS arrivals
FROM a LEFT JOIN v ON a.imm_visa = v.code_of_imm_visa
       LEFT JOIN m ON CAST(a.imm_model AS FLOAT) = m.code_of_imm_travel_code
GROUP BY ALL
"""

ARRIVALS_BY_CITIZENSHIP_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL}), e AS ({LABEL_ENTRIES_SQL}),
c AS (SELECT TRY_CAST(code AS INTEGER) AS code, arg_min(label, position) AS country
      FROM e WHERE block = 'i94cntyl' AND TRY_CAST(code AS INTEGER) IS NOT NULL GROUP BY 1)
SELECT a.imm_cntyl, c.country, count(*) AS arrivals
FROM a LEFT JOIN c ON a.imm_cntyl = c.code GROUP BY ALL
"""

STAY_LENGTH_BY_VISA_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL})
SELECT imm_visa, count(*) AS stays,
       avg(imm_departure_date - imm_arrival_date)::DOUBLE AS mean_days,
       min(imm_departure_date - imm_arrival_date)::INTEGER AS min_days,
       max(imm_departure_date - imm_arrival_date)::INTEGER AS max_days
FROM a
WHERE imm_arrival_date IS NOT NULL AND imm_departure_date IS NOT NULL
  AND imm_departure_date >= imm_arrival_date
GROUP BY imm_visa
"""

OPEN_STAYS_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL})
SELECT imm_port, count(*) AS arrivals,
       count(*) FILTER (WHERE imm_departure_date IS NULL) AS no_departure,
       (count(*) FILTER (WHERE imm_departure_date IS NULL))::DOUBLE / count(*) AS open_share
FROM a GROUP BY imm_port
"""

ARRIVALS_BY_DESTINATION_STATE_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL}), s AS ({STATE_DIMENSION_SQL})
SELECT a.imm_address, s.value_of_imm_address AS state_name, count(*) AS arrivals
FROM a LEFT JOIN s ON a.imm_address = s.code_of_imm_address GROUP BY ALL
"""

TRAVELLER_AGE_GENDER_MIX_SQL = f"""
WITH p AS ({TRAVELLER_DIMENSION_SQL})
SELECT CASE
         WHEN 2016 - imm_person_birth_year BETWEEN 0 AND 17 THEN '0-17'
         WHEN 2016 - imm_person_birth_year BETWEEN 18 AND 34 THEN '18-34'
         WHEN 2016 - imm_person_birth_year BETWEEN 35 AND 54 THEN '35-54'
         WHEN 2016 - imm_person_birth_year BETWEEN 55 AND 74 THEN '55-74'
         WHEN 2016 - imm_person_birth_year BETWEEN 75 AND 110 THEN '75+'
         ELSE 'unknown' END AS age_band,
       imm_person_gender, count(*) AS travellers
FROM p GROUP BY ALL
"""

BUSIEST_FLIGHTS_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL}),
f AS (SELECT imm_airline, imm_flight_no, imm_arrival_date, count(*) AS arrivals FROM a
      WHERE imm_airline IS NOT NULL AND imm_flight_no IS NOT NULL AND imm_arrival_date IS NOT NULL
      GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY arrivals DESC, imm_airline, imm_flight_no, imm_arrival_date) AS INTEGER) AS rank
FROM f ORDER BY rank LIMIT 20
"""

MONTHLY_PORT_CHANGE_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL}),
m AS (SELECT imm_port, imm_year, imm_month, count(*) AS arrivals, imm_year * 12 + imm_month - 1 AS idx
      FROM a WHERE imm_port IS NOT NULL GROUP BY imm_port, imm_year, imm_month)
SELECT m.imm_port, m.imm_year, m.imm_month, m.arrivals,
       coalesce(p.arrivals, 0) AS prev_arrivals, m.arrivals - coalesce(p.arrivals, 0) AS change
FROM m LEFT JOIN m p ON p.imm_port = m.imm_port AND p.idx = m.idx - 1
"""

ROLLING_WEEK_ARRIVALS_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL}),
d AS (SELECT imm_port, imm_arrival_date, count(*) AS arrivals FROM a
      WHERE imm_port IS NOT NULL AND imm_arrival_date IS NOT NULL GROUP BY ALL)
SELECT imm_port, imm_arrival_date, arrivals,
       CAST(sum(arrivals) OVER (PARTITION BY imm_port ORDER BY imm_arrival_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS arrivals_7d
FROM d
"""

PORT_RANK_BY_MONTH_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL}),
m AS (SELECT imm_year, imm_month, imm_port, count(*) AS arrivals FROM a
      WHERE imm_port IS NOT NULL GROUP BY ALL)
SELECT imm_year, imm_month, imm_port, arrivals,
       CAST(dense_rank() OVER (PARTITION BY imm_year, imm_month ORDER BY arrivals DESC) AS INTEGER) AS rank,
       arrivals / sum(arrivals) OVER (PARTITION BY imm_year, imm_month) AS share
FROM m
"""

PORT_STATE_MISMATCH_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL}), d AS ({PORT_DIMENSION_SQL})
SELECT d.code_of_imm_destination_city, d.value_of_alias_imm_destination_city AS port_state,
       count(*) FILTER (WHERE a.imm_address = d.value_of_alias_imm_destination_city) AS same_state,
       count(*) FILTER (WHERE a.imm_address IS NOT NULL
                        AND a.imm_address IS DISTINCT FROM d.value_of_alias_imm_destination_city) AS other_state,
       count(*) FILTER (WHERE a.imm_address IS NULL) AS no_address
FROM a JOIN d ON a.imm_port = d.code_of_imm_destination_city
GROUP BY ALL
"""

UNKNOWN_PORT_CODES_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL}), d AS ({PORT_DIMENSION_SQL}), e AS ({LABEL_ENTRIES_SQL})
SELECT a.imm_port,
       a.imm_port IN (SELECT code FROM e WHERE block = '$i94prtl') IS TRUE AS listed_in_block,
       count(*) AS arrivals
FROM a
WHERE a.imm_port IS NULL
   OR a.imm_port NOT IN (SELECT code_of_imm_destination_city FROM d)
GROUP BY ALL
"""

STATE_DEMOGRAPHIC_SUMMARY_SQL = f"""
WITH c AS ({DEMOGRAPHICS_DIMENSION_SQL}),
r AS (SELECT * FROM c WHERE cidemo_state_code IS NOT NULL),
cities AS (SELECT cidemo_state_code, cidemo_city, max(cidemo_total_population) AS pop FROM r GROUP BY ALL)
SELECT s.cidemo_state_code, s.cities, s.population, g.min_median_age, g.max_median_age
FROM (SELECT cidemo_state_code, count(*) AS cities, CAST(sum(pop) AS BIGINT) AS population
      FROM cities GROUP BY ALL) s
JOIN (SELECT cidemo_state_code, min(cidemo_median_age) AS min_median_age,
             max(cidemo_median_age) AS max_median_age FROM r GROUP BY ALL) g USING (cidemo_state_code)
"""
