"""Exact arithmetic on columns.

Verdicts flip on the last digit of a percentage, so ratios are computed with
exact integral decimal division rather than doubles: ``half_up_ratio(a, b, s)``
is ``round(a / b, s)`` with ties away from zero, for any decimal or integral
``a`` and ``b``. Doubles appear only in the final output columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WIDE = DecimalType(38, 0)
WIDE_FRACTION = DecimalType(38, 10)


def _div(a: Column, b: Column) -> Column:
    """Exact integral quotient ``a div b`` (truncates toward zero)."""
    return F.call_function("div", a, b)


def _signed(a: Column, b: Column) -> Column:
    return F.when((a < 0) != (b < 0), F.lit(-1)).otherwise(F.lit(1))


def half_up_ratio(num: Column, den: Column, scale: int = 0) -> Column:
    """``round(num / den, scale)`` with ties away from zero, computed exactly.

    NULL when either side is NULL or ``den`` is zero.
    """
    factor = F.lit(10 ** scale).cast(WIDE)
    a = num.cast(WIDE_FRACTION)
    b = F.when(den.cast(WIDE_FRACTION) != 0, den.cast(WIDE_FRACTION))
    # floor((2*|a|*10^s + |b|) / (2*|b|)) is |a/b| * 10^s rounded half up.
    magnitude = _div(F.abs(a) * 2 * factor + F.abs(b), F.abs(b) * 2)
    return ((magnitude * _signed(a, b)).cast(WIDE) / factor).cast(DecimalType(38, scale))


def truncated_ratio(num: Column, den: Column, scale: int = 0) -> Column:
    """``trunc(num / den, scale)``: digits after ``scale`` cut toward zero."""
    factor = F.lit(10 ** scale).cast(WIDE)
    a = num.cast(WIDE_FRACTION)
    b = F.when(den.cast(WIDE_FRACTION) != 0, den.cast(WIDE_FRACTION))
    magnitude = _div(F.abs(a) * factor, F.abs(b))
    return ((magnitude * _signed(a, b)).cast(WIDE) / factor).cast(DecimalType(38, scale))


def floor_ratio(num: Column, den: Column) -> Column:
    """``floor(num / den)`` as bigint; NULL for a zero divisor."""
    a = num.cast(WIDE_FRACTION)
    b = F.when(den.cast(WIDE_FRACTION) != 0, den.cast(WIDE_FRACTION))
    q = _div(a, b)
    # ``div`` truncates; step down by one when the signs differ and it was inexact.
    inexact = (a - q.cast(WIDE_FRACTION) * b) != 0
    return F.when(((a < 0) != (b < 0)) & inexact, q - 1).otherwise(q).cast("bigint")


def half_up(value: Column, scale: int = 0) -> Column:
    """``round(value, scale)``, ties away from zero, on the exact decimal value."""
    return F.round(value.cast(WIDE_FRACTION), scale)
