"""Exact rounding of ratios and money, kept inside Spark's JVM expressions.

Percentages in the KPI tables are rounded half away from zero from the exact
quotient of two counts. Doing that on a double can land on the wrong side of a
tie (100 * 23 / 4000 is 0.575 exactly but not as a double), so these helpers
work on integers: a count ratio is rounded with one exact integer division.
Money is summed in cents as a long, which is exact and independent of the
order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _floor_div(num: Column, den: Column) -> Column:
    """floor(num / den) for num >= 0 and den > 0, exact for any long values."""
    whole = num - (num % den)
    return (whole.cast(_EXACT) / den.cast(_EXACT)).cast("long")


def floor_div_decimal(num: Column, den: Column) -> Column:
    """floor(num / den) for num >= 0 and den > 0 as an exact decimal(38,0) value."""
    num = num.cast(_EXACT)
    den = den.cast(_EXACT)
    return ((num - (num % den)) / den).cast(_EXACT)


def ratio_round(num: Column, den: Column, dp: int = 2, scale: int = 1) -> Column:
    """round(scale * num / den, dp), half away from zero, for counts num >= 0.

    Null when den is 0 or null. The quotient is never formed as a double; the
    rounded value is k / 10**dp for an exact integer k.
    """
    num = num.cast("long")
    den = den.cast("long")
    unit = scale * 10**dp
    k = _floor_div(num * (2 * unit) + den, den * 2)
    return F.when(den > 0, k.cast("double") / float(10**dp))


def ratio_round_wide(num: Column, den: Column, dp: int = 2) -> Column:
    """ratio_round for products of counts, which may exceed a long."""
    num, den = num.cast("decimal(38,0)"), den.cast("decimal(38,0)")
    n, d = num * F.lit(2 * 10**dp) + den, den * F.lit(2)
    return F.when(den > 0, ((n - n % d) / d).cast("double") / float(10**dp))


def pct(num: Column, den: Column, dp: int = 2) -> Column:
    """100 * num / den in percent, rounded half away from zero to dp decimals."""
    return ratio_round(num, den, dp, scale=100)


def cents(amount: Column) -> Column:
    """A 2-decimal money value as a whole number of cents (long); null stays null."""
    return (amount.cast("decimal(18,2)") * 100).cast("long")


def cents_mean(total_cents: Column, n: Column, dp: int = 2) -> Column:
    """(total_cents / 100) / n rounded half away from zero to dp decimals.

    total_cents may be negative; null when n is 0 or the total is null.
    """
    total_cents = total_cents.cast("long")
    n = n.cast("long")
    shift = 10 ** (dp - 2) if dp >= 2 else None
    if shift is None:
        raise ValueError("money means are rounded to 2 or more decimals")
    mag = F.abs(total_cents) * shift
    k = _floor_div(mag * 2 + n, n * 2)
    signed = F.when(total_cents < 0, -k).otherwise(k)
    return F.when(n > 0, signed.cast("double") / float(10**dp))


def decimal_round(value: Column, dp: int = 2) -> Column:
    """Round a decimal value half away from zero and return it as a double."""
    return F.round(value, dp).cast("double")


def cents_to_amount(total_cents: Column) -> Column:
    """Cents (long) back to a money value as a double; the division is exact to 2 dp."""
    return total_cents.cast("double") / 100.0


def half_even_quotient(num: Column, den: Column) -> Column:
    """num / den rounded to an integer with ties to even; den > 0, num of any sign.

    Works on exact decimal(38,0) values and returns one; null when den is 0.
    """
    num = num.cast(_EXACT)
    den = den.cast(_EXACT)
    mag = F.abs(num)
    q = floor_div_decimal(mag, den)
    r = mag - q * den
    up = (r * 2 > den) | ((r * 2 == den) & (q % 2 == 1))
    rounded = (q + F.when(up, 1).otherwise(0)).cast(_EXACT)
    return F.when(den > 0, F.when(num < 0, -rounded).otherwise(rounded))


def half_away_quotient(num: Column, den: Column) -> Column:
    """num / den rounded to an integer, ties away from zero; den > 0, num of any sign."""
    num = num.cast(_EXACT)
    den = den.cast(_EXACT)
    mag = floor_div_decimal(F.abs(num) * 2 + den, den * 2)
    return F.when(den > 0, F.when(num < 0, -mag).otherwise(mag))


def ratio_bround(num: Column, den: Column, dp: int = 3) -> Column:
    """num / den rounded to dp decimals with ties to even, from exact integers."""
    k = half_even_quotient(num.cast(_EXACT) * (10**dp), den)
    return k.cast("double") / float(10**dp)
