"""Conversions of raw values, on small rows built here (odd values included)."""

import datetime

from pyspark.sql import functions as F

from tidewater.functions import (
    cicid_text,
    decimal_text_to_float,
    decimal_text_to_int,
    double_to_int,
    is_blank,
    parse_iso_date,
    sas_day_to_date,
    yyyymmdd_to_date,
)


def _one_column(spark, values, type_name, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_sas_days(spark):
    got = _one_column(spark, [0.0, 20545.0, 20691.0, -0.5, None, float("nan")], "double", sas_day_to_date)
    assert got == [
        datetime.date(1960, 1, 1), datetime.date(2016, 4, 1), datetime.date(2016, 8, 25),
        datetime.date(1959, 12, 31), None, None,
    ]


def test_cicid_text_never_uses_exponent(spark):
    assert _one_column(spark, [6.0, 12345678.0, None], "double", cicid_text) == ["6.0", "12345678.0", None]


def test_double_to_int_drops_fraction(spark):
    got = _one_column(spark, [6.9, -6.9, 3.0e9, float("nan"), None], "double", double_to_int)
    assert got == [6, -6, None, None, None]


def test_strict_iso_dates(spark):
    got = _one_column(
        spark, ["2016-04-01", "2016", "2016-4-1", "2016-02-30", "01/04/2016", "2016-04-01x", None],
        "string", parse_iso_date,
    )
    assert got == [datetime.date(2016, 4, 1), None, None, None, None, None, None]


def test_filing_dates(spark):
    got = _one_column(spark, ["20160401", "20161301", "2016041", None], "string", yyyymmdd_to_date)
    assert got == [datetime.date(2016, 4, 1), None, None, None]


def test_decimal_text_to_int(spark):
    got = _one_column(
        spark, ["12345.0", " 41 ", "n/a", "", "NaN", "3O.5", "3000000000", "-7.9", None],
        "string", decimal_text_to_int,
    )
    assert got == [12345, 41, None, None, None, None, None, -7, None]


def test_decimal_text_to_float(spark):
    got = _one_column(spark, ["33.8", " 30.5", "NaN", "1e3", None], "string", decimal_text_to_float)
    assert got[0] == float(__import__("numpy").float32(33.8))
    assert got[1] == 30.5
    assert got[2:] == [None, None, None]


def test_blank(spark):
    assert _one_column(spark, [None, "", "  \t", "x"], "string", is_blank) == [True, True, True, False]
