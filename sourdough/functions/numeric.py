"""Decimal helpers.

Spark rounds a decimal cast half away from zero, which is the shop's rounding
rule, so rounding is always expressed as a cast to the target scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(value: Column, precision: int = 18) -> Column:
    """Round to 2 decimals, half away from zero."""
    return value.cast(f"decimal({precision},2)")


def round5(value: Column, precision: int = 10) -> Column:
    """Round to 5 decimals, half away from zero (NULL when it does not fit)."""
    return value.try_cast(f"decimal({precision},5)")


def known_sum(value: Column, precision: int = 38, scale: int = 7) -> Column:
    """Sum that is NULL as soon as one input is NULL, or when there are no rows."""
    return F.when(
        (F.count(F.lit(1)) > 0) & (F.count(value) == F.count(F.lit(1))),
        F.sum(value),
    ).cast(f"decimal({precision},{scale})")


def quotient5(value: Column, quantity: Column, precision: int = 10) -> Column:
    """value / quantity to 5 decimals, half away from zero; NULL if it does not fit.

    Both inputs are brought to whole units of their smallest scale, and the
    quotient is rounded from the integer remainder, so no intermediate decimal
    division can round first.  A quantity of 0 gives NULL.
    """
    v = (value * F.lit(10**9)).cast("decimal(38,0)")
    q = F.nullif((quantity * F.lit(10**4)).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    av, aq = F.abs(v), F.abs(q)
    rem = av % aq
    whole = ((av - rem) / aq).cast("decimal(38,0)")
    up = F.when(rem * 2 >= aq, F.lit(1)).otherwise(F.lit(0))
    sign = F.when((v < 0) != (q < 0), F.lit(-1)).otherwise(F.lit(1))
    return ((whole + up) * sign / F.lit(10**5)).try_cast(f"decimal({precision},5)")
