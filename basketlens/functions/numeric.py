"""Exact decimal arithmetic for money and rounded means.

Floating-point sums depend on the order rows arrive in, and rounding a double
that prints as ``x.xx5`` can go either way.  Money is therefore summed as
decimals, and rounded means are computed from exact integer numerators and
denominators, so the result is the same on every partitioning of the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices up to 1e15 with 12 decimals; times a 32-bit quantity they fill a 38-digit decimal.
PRICE_TYPE = "decimal(27,12)"
SUM_TYPE = "decimal(38,12)"


def finite(c: Column) -> Column:
    """True for a number that is neither NaN nor infinite."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _idiv(num: Column, den: Column) -> Column:
    """Exact integer division of non-negative decimals: floor(num / den)."""
    return ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")


def ratio_half_up(num: Column, den: Column, digits: int = 2, num_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` places, exactly.

    ``num`` is an exact value with at most ``num_scale`` decimals (an integer sum,
    or a decimal sum of money) and ``den`` a positive integer count.  The ratio
    is formed in integers, so no intermediate rounding can tip a tie.
    """
    unit = 10**num_scale
    t = (num * F.lit(unit)).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = _idiv(F.abs(t) * F.lit(2 * 10**digits) + d * F.lit(unit), d * F.lit(2 * unit))
    return F.when(d > 0, (F.signum(t) * q / F.lit(10**digits)).cast("double"))
