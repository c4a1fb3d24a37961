"""One complete, readable record per traveller, stored so that a single one is found quickly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators.joins import checked_join
from tidewater.plans.arrival_reports import country_names
from tidewater.plans.dimensions import (
    ARRIVAL_DIMENSION_SQL, PORT_DIMENSION_SQL, STATE_DIMENSION_SQL, TRAVEL_MODE_DIMENSION_SQL,
    TRAVELLER_DIMENSION_SQL, VISA_DIMENSION_SQL,
)
from tidewater.sources.labels import LABEL_ENTRIES_SQL
from tidewater.sources.lake import read_table, write_table

RECORDS = schemas.TableSpec(
    "traveller_records", "record_table",
    schemas.struct_of(
        "imm_main_cic_id int, imm_arrival_date date, imm_departure_date date, imm_airline string, imm_flight_no string, "
        "imm_person_birth_year int, imm_person_gender string, imm_visatype string, country string, port_city string, "
        "port_state string, travel_mode string, address_state string, visa string"
    ),
    ("imm_main_cic_id",),
)


def traveller_records(
    arrival: DataFrame, traveller: DataFrame, entries: DataFrame, port: DataFrame, mode: DataFrame, state: DataFrame, visa: DataFrame
) -> DataFrame:
    """Every arrival with its traveller's details and the names of its codes.

    A NULL or unlisted code gives a NULL name, and an arrival without traveller details
    keeps its row. The code tables are small; only the two record tables are shuffled.
    """
    person = traveller.withColumn("_person", F.col("imm_per_cic_id").try_cast("double").try_cast("int"))
    rows = arrival.join(person, F.col("imm_main_cic_id") == F.col("_person"), "left").withColumn("_mode", F.col("imm_model").cast("float"))
    names = [
        (country_names(entries), "imm_cntyl", "_code"),
        (port, "imm_port", "code_of_imm_destination_city"),
        (mode, "_mode", "code_of_imm_travel_code"),
        (state, "imm_address", "code_of_imm_address"),
        (visa, "imm_visa", "code_of_imm_visa"),
    ]
    for table, column, code in names:
        rows = checked_join(rows, table, [(column, code)], how="left")
    return rows.select(
        *RECORDS.columns[:9],
        F.col("value_of_imm_destination_city").alias("port_city"),
        F.col("value_of_alias_imm_destination_city").alias("port_state"),
        F.col("value_of_imm_travel_code").alias("travel_mode"),
        F.col("value_of_imm_address").alias("address_state"),
        F.col("value_of_imm_visa").alias("visa"),
    )


def write_records(records: DataFrame, root: str) -> None:
    """Store the records in order of their number, replacing those stored before in one step.

    Every file then covers a range of numbers of its own, which its footer tells, so that a
    search for one number reads a single block of rows.
    """
    ordered = records.repartitionByRange("imm_main_cic_id").sortWithinPartitions("imm_main_cic_id")
    write_table(ordered, root, RECORDS)


def find_record(spark: SparkSession, root: str, number: int) -> DataFrame:
    """The stored record with this number, or no row."""
    return read_table(spark, root, RECORDS).where(F.col("imm_main_cic_id") == number)


# Reference SQL (DuckDB) over the raw tables as views.

TRAVELLER_RECORDS_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL}), t AS ({TRAVELLER_DIMENSION_SQL}), e AS ({LABEL_ENTRIES_SQL}),
p AS ({PORT_DIMENSION_SQL}), m AS ({TRAVEL_MODE_DIMENSION_SQL}), s AS ({STATE_DIMENSION_SQL}), v AS ({VISA_DIMENSION_SQL}),
c AS (SELECT TRY_CAST(code AS INTEGER) AS code, arg_min(label, position) AS country
      FROM e WHERE block = 'i94cntyl' AND TRY_CAST(code AS INTEGER) IS NOT NULL GROUP BY 1)
SELECT a.imm_main_cic_id, a.imm_arrival_date, a.imm_departure_date, a.imm_airline, a.imm_flight_no,
       t.imm_person_birth_year, t.imm_person_gender, t.imm_visatype, c.country,
       p.value_of_imm_destination_city AS port_city, p.value_of_alias_imm_destination_city AS port_state,
       m.value_of_imm_travel_code AS travel_mode, s.value_of_imm_address AS address_state, v.value_of_imm_visa AS visa
FROM a LEFT JOIN t ON t.imm_per_cic_id = a.imm_main_cic_id || '.0'
LEFT JOIN c ON c.code = a.imm_cntyl
LEFT JOIN p ON p.code_of_imm_destination_city = a.imm_port
LEFT JOIN m ON m.code_of_imm_travel_code = CAST(a.imm_model AS FLOAT)
LEFT JOIN s ON s.code_of_imm_address = a.imm_address
LEFT JOIN v ON v.code_of_imm_visa = a.imm_visa
"""
