"""Exact money and ratio arithmetic as native Column expressions.

Revenue stays ``decimal`` end to end; only finished percentages leave as ``double``.
Rounding is half away from zero, as in an accounting database.  Spark's decimal
division keeps only a few fractional digits once precision runs out, which can round
twice; ``ratio_half_up`` instead rounds with whole-number arithmetic on scaled operands,
so the result is the exact quotient rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_TOTAL = T.DecimalType(38, 2)
WHOLE = T.DecimalType(38, 0)
# Operands are scaled by 10**_SCALE to whole numbers before dividing; sums of cents and
# plain counts both fit this scale exactly.
_SCALE = 4


def money(col: Column) -> Column:
    """Round to cents, half away from zero, as ``decimal(38,2)``."""
    return F.round(col, 2).cast(MONEY_TOTAL)


def money_or_zero(col: Column) -> Column:
    """``money`` with 0.00 in place of null."""
    return F.coalesce(money(col), F.lit(0).cast(MONEY_TOTAL))


def whole(col: Column) -> Column:
    """Exact whole-number decimal, wide enough for products of counts."""
    return col.cast(WHOLE)


def _scaled_whole(col: Column) -> Column:
    return (col.cast(T.DecimalType(38, _SCALE)) * F.lit(10**_SCALE)).cast(WHOLE)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact ``a div b`` for whole non-negative ``a`` and positive ``b``."""
    return ((a - F.pmod(a, b)) / b).cast(WHOLE)


def ratio_half_up(numerator: Column, denominator: Column, digits: int, multiplier: int = 1) -> Column:
    """``round(multiplier * numerator / denominator, digits)`` computed exactly.

    Halves round away from zero.  Operands may be integers or decimals with at most
    four fractional digits.  The result is a ``double``; null when either operand is
    null or the denominator is zero.
    """
    num = _scaled_whole(numerator)
    den = _scaled_whole(denominator)
    safe_den = F.when(den != 0, F.abs(den))
    scaled = F.abs(num) * F.lit(2 * multiplier * 10**digits).cast(WHOLE)
    quotient = _floor_div(scaled + safe_den, safe_den * F.lit(2).cast(WHOLE))
    sign = F.signum(num) * F.signum(den)
    return (sign * quotient.cast(T.DoubleType()) / F.lit(float(10**digits))).cast(T.DoubleType())


def quotient_below(numerator: Column, denominator: Column, bound: int) -> Column:
    """Exact test ``numerator / denominator < bound``; null when the denominator is 0 or null."""
    num = numerator.cast(T.DecimalType(38, _SCALE))
    den = denominator.cast(T.DecimalType(38, _SCALE))
    return (
        F.when(den > 0, num < den * F.lit(bound))
        .when(den < 0, num > den * F.lit(bound))
    )


def quotient_at_most(numerator: Column, denominator: Column, num_bound: int, den_bound: int) -> Column:
    """Exact test ``numerator / denominator <= num_bound / den_bound`` (``den_bound`` > 0).

    Null when the denominator is zero or null.
    """
    num = numerator.cast(T.DecimalType(38, _SCALE)) * F.lit(den_bound)
    den = denominator.cast(T.DecimalType(38, _SCALE)) * F.lit(num_bound)
    base = denominator.cast(T.DecimalType(38, _SCALE))
    return F.when(base > 0, num <= den).when(base < 0, num >= den)


def mean_money(total: Column, count: Column) -> Column:
    """``round(total / count, 2)`` as ``decimal(38,2)``, exact, half away from zero.

    ``total`` is a money amount with at most four fractional digits; null when
    ``count`` is zero or null.
    """
    cents = _scaled_whole(total)
    n = _scaled_whole(count)
    safe_n = F.when(n != 0, F.abs(n))
    # cents is total * 10**4; dividing by n * 10**4 and rounding to 2 digits:
    scaled = F.abs(cents) * F.lit(200).cast(WHOLE)
    quotient = _floor_div(scaled + safe_n, safe_n * F.lit(2).cast(WHOLE))
    sign = F.signum(cents) * F.signum(n)
    return (quotient * sign.cast(WHOLE) / F.lit(100)).cast(MONEY_TOTAL)
