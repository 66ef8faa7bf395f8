"""Exact decimal arithmetic for ratios, means and money.

Ratios are rounded half away from zero from the exact quotient, never from a
double or from a quotient that Spark has already rounded to six places:
round(n / d, s) = sign * floor((2 * |n| * 10^s + |d|) / (2 * |d|)) / 10^s,
evaluated on integral decimals, so the answer does not depend on the size of
the operands (up to 38 digits).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def money_sum(column: str | Column, precision: int = 20) -> Column:
    """Exact sum of a decimal(10,2) column, typed decimal(precision, 2)."""
    column = F.col(column) if isinstance(column, str) else column
    return F.sum(column).cast(f"decimal({precision},2)")


def cents(column: str | Column) -> Column:
    """A scale-2 decimal as an integral decimal of hundredths."""
    column = F.col(column) if isinstance(column, str) else column
    return (column * F.lit(100)).cast(WIDE)


def _floor_div(a: Column, b: Column) -> Column:
    # Both operands are non-negative integral decimals and b > 0. Subtracting
    # the remainder first makes the decimal division exact.
    return ((a - F.pmod(a, b)) / b).cast(WIDE)


def round_ratio(num: Column, den: Column, scale: int, precision: int = 38) -> Column:
    """num / den rounded half away from zero to `scale` (<= 6) places, exactly.

    `num` and `den` must be integral (longs or scale-0 decimals). The result is
    null when `den` is 0 or either side is null.
    """
    n = num.cast(WIDE)
    d = den.cast(WIDE)
    an, ad = F.abs(n), F.abs(d)
    factor = F.lit(10**scale).cast(WIDE)
    two = F.lit(2).cast(WIDE)
    q = _floor_div(two * an * factor + ad, two * ad)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (q != 0), -q).otherwise(q)
    value = (signed / factor).cast(f"decimal({precision},{scale})")
    return F.when(d != 0, value)
