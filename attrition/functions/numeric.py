"""Numeric helpers: strict numeral parsing, NaN handling and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from attrition.functions.text import strip_ws

# A decimal numeral: optional sign, digits, optional fraction.
DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# An integer numeral: optional sign and digits.
INTEGER_NUMERAL = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Text to double when, stripped, it is a plain decimal numeral; otherwise null.

    ``try_cast`` alone would accept ``1d``, ``0x1p3`` or ``NaN``; the pattern
    guard rejects them, and blanks or junk become null instead of failing.
    """
    s = strip_ws(_col(c).cast("string"))
    return F.when(s.rlike(DECIMAL_NUMERAL), s.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Text to long when, stripped, it is an integer numeral; otherwise null."""
    s = strip_ws(_col(c).cast("string"))
    return F.when(s.rlike(INTEGER_NUMERAL), s.try_cast("long"))


def nan_to_null(c: Column | str) -> Column:
    """NaN is a value in Spark, not a null; every statistic here treats it as missing."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def is_missing(c: Column | str, numeric: bool) -> Column:
    """Null, or NaN for floating columns."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if numeric else col.isNull()


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round half away from zero on the binary value: sign(x)·floor(|x|·10^d + 0.5)/10^d.

    Spark's round() works on the decimal text of the double and can differ in
    the last digit; this form is reproducible in any SQL engine. Scaled values
    from 2^53 on have no fraction to round and stay as they are.
    """
    col = _col(c).cast("double")
    scale = float(10**digits)
    rounded = F.signum(col) * F.floor(F.abs(col) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    return F.when(F.abs(col) * F.lit(scale) >= F.lit(2.0**53), col).otherwise(rounded)


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))
