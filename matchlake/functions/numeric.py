"""Exact rounding.

Every rounded figure in the warehouse is a ratio of integers rounded half
away from zero (the rule of SQL ``ROUND`` on exact numerics).  Doing it in
integer arithmetic keeps results identical on any engine: floating point
would turn 41/40 = 1.025 into 1.02.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sign(c: Column) -> Column:
    return F.when(c < 0, F.lit(-1)).otherwise(F.lit(1))


def int_div(a: Column, b: Column) -> Column:
    """floor(a / b) for BIGINT a and positive BIGINT b, in exact arithmetic."""
    a = a.cast("bigint")
    b = b.cast("bigint")
    exact_multiple = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (exact_multiple / b.cast("decimal(38,0)")).cast("bigint")


def round_ratio(num: Column, den: Column, places: int = 0) -> Column:
    """round(num / den, places) half away from zero, as a BIGINT count of 10^-places units.

    NULL when either side is NULL or den is 0.
    """
    scale = 10**places
    n = num.cast("bigint") * F.lit(scale)
    d = F.nullif(den.cast("bigint"), F.lit(0).cast("bigint"))
    units = int_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    return units * _sign(n) * _sign(d)


def units_to_decimal(units: Column, places: int = 2, precision: int = 10) -> Column:
    """A count of 10^-places units as DECIMAL(precision, places), exactly."""
    return (units.cast("decimal(38,0)") / F.lit(10**places)).cast(f"decimal({precision},{places})")


def units_to_double(units: Column, places: int = 2) -> Column:
    """A count of 10^-places units as the nearest DOUBLE."""
    return units.cast("double") / F.lit(float(10**places))


def double_to_units(x: Column, places: int = 2) -> Column:
    """Recover the exact unit count of a DOUBLE that holds a value with ``places`` decimals."""
    return F.round(x * F.lit(float(10**places)), 0).cast("bigint")


def floor_div(num: Column, den: int) -> Column:
    """floor(num / den) for a positive integer den, exact for BIGINT num."""
    return int_div(num, F.lit(den))
