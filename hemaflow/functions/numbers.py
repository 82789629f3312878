"""Shares, rounding and number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemaflow.functions.dates import col


def percent(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100`` as a double; null when ``whole`` is zero or null."""
    return F.try_divide(col(part).cast("double"), col(whole).cast("double")) * F.lit(100.0)


def round_half_even(x: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals, exact ties to even.

    Scales, rounds to the nearest integer with ties to even and scales back,
    as binary floating point reports do; Spark's ``round`` would round ties up.
    """
    scale = float(10**digits)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def two_decimal_text(x: str | Column) -> Column:
    """Shortest text of a value already rounded to two decimals, keeping one fraction digit.

    ``60.0`` stays ``60.0``, ``33.30`` becomes ``33.3`` and ``12.34`` stays ``12.34``.
    """
    return F.regexp_replace(F.format_string("%.2f", col(x)), r"(\.[0-9])0$", "$1")


def one_decimal_text(part: str | Column, whole: str | Column, scale: int = 1) -> Column:
    """``part / whole * scale`` with exactly one decimal, exact ties to even; null when ``whole`` is zero.

    Both are whole numbers, so the quotient is rounded without a binary fraction in between.
    """
    part, whole = col(part).cast("bigint"), F.nullif(col(whole).cast("bigint"), F.lit(0).cast("bigint"))
    tenths = F.abs(part) * (10 * scale)
    down = F.call_function("div", tenths, whole)
    rest = 2 * (tenths - down * whole)
    rounded = down + F.when((rest > whole) | ((rest == whole) & (down % 2 == 1)), 1).otherwise(0)
    sign = F.when((part < 0) & (rounded > 0), "-").otherwise("")
    return F.concat(sign, F.call_function("div", rounded, F.lit(10)).cast("string"), F.lit("."), (rounded % 10).cast("string"))
