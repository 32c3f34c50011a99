"""Numeric column expressions: truncating means, half-up percentages, report formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trunc_div(num: Column, den: Column) -> Column:
    """Integer quotient truncated toward zero; NULL when ``den`` is 0 or NULL.

    ``%`` keeps the dividend's sign, so ``num - num % den`` divides exactly.
    """
    exact = (num - num % den).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    return F.when(den != 0, exact.cast("bigint"))


def half_up_ratio(num: Column, den: Column, scale: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places, as a
    decimal(18, scale), computed in integers so that both halves of a tie agree.
    Operands are non-negative counts."""
    unit = 10 ** scale
    num = num.cast("bigint")
    den = den.cast("bigint")
    quotient = trunc_div(F.lit(2 * factor * unit) * num + den, F.lit(2) * den)
    return F.when(den != 0, (quotient.cast("decimal(38,0)") / F.lit(unit))
                  .cast(f"decimal(18,{scale})"))


def format_2dp(x: Column) -> Column:
    """Report number: 2 decimals, half away from zero, comma thousands separators
    ('6.67', '1,234.50')."""
    return F.format_number(F.round(x, 2), 2)
