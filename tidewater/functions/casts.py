"""Strict, null-safe conversions of raw values.

ANSI mode stays on: every conversion that may meet bad input uses a ``try_`` form or
a guard, so a bad value becomes NULL instead of failing the job.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day 0 of SAS date numbers.
SAS_EPOCH = datetime.date(1960, 1, 1)

# A plain decimal number: optional sign, digits, optional fraction. No exponent, no NaN.
_DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"

# yyyy-MM-dd with zero-padded month and day, nothing before or after.
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _not_nan(c: Column) -> Column:
    """NaN becomes NULL; other values pass."""
    return F.when(~F.isnan(c), c)


def double_to_int(c: Column | str) -> Column:
    """Double to int, fraction dropped toward zero; NULL, NaN and out-of-range give NULL."""
    return _not_nan(_col(c)).try_cast("int")


def sas_day_to_date(c: Column | str) -> Column:
    """SAS day number to date: 1960-01-01 plus floor(days). NULL and NaN give NULL.

    A native expression, so the decode stays inside whole-stage code generation.
    """
    days = F.floor(_not_nan(_col(c))).try_cast("int")
    return F.date_add(F.lit(SAS_EPOCH), days)


def cicid_text(c: Column | str) -> Column:
    """A whole-number double written as its digits plus '.0' (6 -> '6.0'), never in exponent form."""
    whole = _not_nan(_col(c)).try_cast("bigint")
    return F.concat(whole.cast("string"), F.lit(".0"))


def parse_iso_date(c: Column | str) -> Column:
    """Text to date only when it is exactly yyyy-MM-dd and names a real calendar day."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def yyyymmdd_to_date(c: Column | str) -> Column:
    """Text yyyyMMdd to date; anything else, including impossible days, gives NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def _decimal_text(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), F.regexp_extract(c, _DECIMAL_TEXT, 1))


def decimal_text_to_int(c: Column | str) -> Column:
    """Decimal text to int: spaces around are ignored, the fraction is dropped.

    Text that is not a finite decimal number, or lies outside the int range, gives NULL.
    """
    return _decimal_text(c).try_cast("decimal(38,10)").try_cast("int")


def decimal_text_to_float(c: Column | str) -> Column:
    """Decimal text to float; text that is not a finite decimal number gives NULL."""
    return _decimal_text(c).try_cast("float")


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or holds only white space."""
    c = _col(c)
    return c.isNull() | (F.regexp_replace(c, r"\s", "") == F.lit(""))
