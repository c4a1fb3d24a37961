"""Declared schemas of the raw inputs and of every lake table.

Column names of the lake tables are the public interface of the lake; keep them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def struct_of(spec: str) -> T.StructType:
    """A flat schema from "name type, name type, ..." without needing a Spark session."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw monthly arrival records as a SAS reader decodes them: numbers are double, text is string.
ARRIVAL_RECORDS = struct_of(
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string, "
    "arrdate double, i94mode double, i94addr string, depdate double, i94bir double, i94visa double, "
    "count double, dtadfile string, visapost string, occup string, entdepa string, entdepd string, "
    "entdepu string, matflag string, biryear double, dtaddto string, gender string, insnum string, "
    "airline string, admnum double, fltno string, visatype string"
)

# Raw article-metadata release: every column is text.
ARTICLE_METADATA = struct_of(
    "cord_uid string, sha string, source_x string, title string, doi string, pmcid string, "
    "pubmed_id string, license string, abstract string, publish_time string, authors string, "
    "journal string, mag_id string, who_covidence_id string, arxiv_id string, "
    "pdf_json_files string, url string, s2_id string"
)

# Raw city demographics, header names lower-cased with '_' for spaces and hyphens.
CITY_DEMOGRAPHICS = struct_of(
    "city string, state string, median_age string, male_population string, "
    "female_population string, total_population string, number_of_veterans string, "
    "foreign_born string, average_household_size string, state_code string, race string, "
    "count string"
)

# Header of the demographics file as published: City;State;Median Age;...
DEMOGRAPHICS_SOURCE_HEADER = [
    "City", "State", "Median Age", "Male Population", "Female Population", "Total Population",
    "Number of Veterans", "Foreign-born", "Average Household Size", "State Code", "Race", "Count",
]

# The code-label description file, one row per line.
LABEL_SOURCE_LINES = struct_of("line_no bigint, line string")


@dataclass(frozen=True)
class TableSpec:
    """A lake table: directory name, area, declared schema, key and partition columns."""

    name: str
    area: str
    schema: T.StructType
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = field(default=())
    # True for tables with many small partitions (one per day): writes then spread the
    # partition values over a fixed number of tasks instead of letting adaptive
    # execution merge them into very few writers.
    many_partitions: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


DIMENSION = "dimension_table"
FACT = "fact_table"

TRAVELLER = TableSpec(
    "df_immigration_personal", DIMENSION,
    struct_of("imm_per_cic_id string, imm_person_birth_year int, imm_person_gender string, "
            "imm_visatype string"),
    ("imm_per_cic_id",), ("imm_person_birth_year",),
)

ARRIVAL = TableSpec(
    "immigration_main_information", DIMENSION,
    struct_of("imm_main_cic_id int, imm_year int, imm_month int, imm_cntyl int, imm_visa int, "
            "imm_port string, imm_arrival_date date, imm_departure_date date, imm_model int, "
            "imm_address string, imm_airline string, imm_flight_no string"),
    ("imm_main_cic_id",), ("imm_year", "imm_month"),
)

NEWS = TableSpec(
    "news_article_data", DIMENSION,
    struct_of("news_cord_uid string, news_source string, news_title string, news_licence string, "
            "news_abstract string, news_publish_time date, news_authors string, news_url string"),
    ("news_cord_uid",), ("news_publish_time",), many_partitions=True,
)

DEMOGRAPHICS = TableSpec(
    "us_cities_demographics_data", DIMENSION,
    struct_of("cidemo_city string, cidemo_state string, cidemo_median_age float, "
            "cidemo_total_population int, cidemo_state_code string, cidemo_count int, "
            "cidemo_id bigint"),
    ("cidemo_id",),
)

COUNTRY = TableSpec(
    "imm_city_res_label", DIMENSION,
    struct_of("col_of_imm_cntyl int, value_of_imm_cntyl string"),
    ("col_of_imm_cntyl",),
)

PORT = TableSpec(
    "imm_destination_city", DIMENSION,
    struct_of("code_of_imm_destination_city string, value_of_imm_destination_city string, "
            "value_of_alias_imm_destination_city string"),
    ("code_of_imm_destination_city",),
)

TRAVEL_MODE = TableSpec(
    "imm_travel_code", DIMENSION,
    struct_of("code_of_imm_travel_code float, value_of_imm_travel_code string"),
    ("code_of_imm_travel_code",),
)

STATE = TableSpec(
    "imm_address", DIMENSION,
    struct_of("code_of_imm_address string, value_of_imm_address string"),
    ("code_of_imm_address",),
)

VISA = TableSpec(
    "imm_visa", DIMENSION,
    struct_of("code_of_imm_visa int, value_of_imm_visa string"),
    ("code_of_imm_visa",),
)

NOTIFICATION = TableSpec(
    "notification", FACT,
    T.StructType(
        ARRIVAL.schema.fields + TRAVELLER.schema.fields + NEWS.schema.fields
        + DEMOGRAPHICS.schema.fields + PORT.schema.fields
    ),
    ("imm_main_cic_id", "news_cord_uid", "cidemo_id"),
    ("news_publish_time",),
)

DIMENSIONS = (TRAVELLER, ARRIVAL, NEWS, DEMOGRAPHICS, COUNTRY, PORT, TRAVEL_MODE, STATE, VISA)
ALL_TABLES = DIMENSIONS + (NOTIFICATION,)
BY_NAME = {spec.name: spec for spec in ALL_TABLES}
