"""Exact rounding.

Reports round half away from zero on exact values.  Money is ``decimal(18,2)``, so sums stay
exact; ratios are rounded with integer arithmetic so that no intermediate binary or shortened
decimal result can move a value across a rounding boundary.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The type in which mean scores are averaged: equal scores stay equal in any order of adding.
EXACT_SCORE = "decimal(18,12)"

# Means that differ by less are equal: what is left between them comes from rounding thirds, sevenths and so on.
SAME_MEAN = Decimal("0.000000001")

_INT = "decimal(38,0)"


def _units(col: Column, scale: int) -> Column:
    """``col`` as a whole number of ``10**-scale`` units (``col`` must have at most that scale)."""
    if scale:
        return (col * F.lit(10 ** scale)).cast(_INT)
    return col.cast(_INT)


def round_ratio(num: Column, den: Column, places: int, scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` are exact numbers (integers or decimals) with at most ``scale`` decimals.
    Null when ``den`` is null or 0.  For integers ``a`` and ``b`` the rounded value is
    ``sign(a*b) * ((2|a|*10^d + |b|) div 2|b|) / 10^d``.
    """
    a = _units(num, scale)
    b = _units(den, scale)
    q = F.call_function("div", F.abs(a) * F.lit(2 * 10 ** places) + F.abs(b), F.abs(b) * F.lit(2))
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    return F.when(b != 0, signed.cast("double") / F.lit(float(10 ** places)))


def round_money(col: Column, places: int) -> Column:
    """A decimal value rounded half away from zero, as a double."""
    return F.round(col, places).cast("double")


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is null or 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def round_double(col: Column, places: int) -> Column:
    """Round a double half away from zero (for statistics that are not exact ratios)."""
    return F.round(col, places)


def round_ratio_decimal(num: Column, den: Column, places: int, scale: int = 0) -> Column:
    """Like :func:`round_ratio`, but keeps the rounded value as an exact decimal."""
    a = _units(num, scale)
    b = _units(den, scale)
    q = F.call_function("div", F.abs(a) * F.lit(2 * 10 ** places) + F.abs(b), F.abs(b) * F.lit(2))
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q).cast(_INT)
    return F.when(b != 0, signed * F.lit(Decimal(1).scaleb(-places)))
