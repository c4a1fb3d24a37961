"""Column expressions shared by the loads and reports. All are native Spark expressions."""

from tidewater.functions.casts import (
    cicid_text,
    decimal_text_to_float,
    decimal_text_to_int,
    double_to_int,
    is_blank,
    parse_iso_date,
    sas_day_to_date,
    yyyymmdd_to_date,
)

__all__ = [
    "cicid_text",
    "decimal_text_to_float",
    "decimal_text_to_int",
    "double_to_int",
    "is_blank",
    "parse_iso_date",
    "sas_day_to_date",
    "yyyymmdd_to_date",
]
