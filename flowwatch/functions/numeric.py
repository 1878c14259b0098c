"""Numeric cleanup: finite values, text-to-number coercion, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def finite_or_null(c: Column) -> Column:
    """The value when it is a finite number, else NULL (NaN and both infinities count as missing).

    NaN is greater than infinity, so one comparison rules out all of them."""
    return F.when(F.abs(c) < F.lit(INF), c)


def zero_if_missing(c: Column) -> Column:
    """NULL and NaN become 0; infinities are kept."""
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


# A plain decimal or scientific number, optionally signed: '5e-3', '.5', '+1', '12.', '-3.2E+4'.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Spellings of infinity accepted in uploaded cells.
_POS_INF = ("inf", "+inf", "infinity", "+infinity")
_NEG_INF = ("-inf", "-infinity")


def _trimmed(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def text_to_finite(c: Column) -> Column:
    """The value of a text cell that is a finite number, else NULL."""
    t = _trimmed(c)
    return F.when(t.rlike(_NUMBER), finite_or_null(t.try_cast("double")))


def text_to_number(c: Column) -> Column:
    """Parse an untrusted text cell: numbers give their value, infinity spellings give
    infinities, anything else (empty, NaN, n/a, '1,25', hex, dashes, NULL) gives 0."""
    t = _trimmed(c)
    low = F.lower(t)
    return (F.when(t.rlike(_NUMBER), t.try_cast("double"))
            .when(low.isin(*_POS_INF), F.lit(INF))
            .when(low.isin(*_NEG_INF), F.lit(-INF))
            .otherwise(F.lit(0.0)))


def pct(c: Column, digits: int) -> Column:
    """Fraction as a percentage rounded half up to `digits` decimals."""
    return F.round(c * F.lit(100.0), digits)
