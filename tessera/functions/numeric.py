"""Small numeric column helpers: safe ratios and decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` as double, 0.0 when the divisor is 0 or NULL."""
    value = F.try_divide(num.cast("double") * F.lit(scale), den.cast("double"))
    return F.coalesce(value, F.lit(0.0))


def pct(num: Column, den: Column) -> Column:
    """Percentage ``100 * num / den``; NULL when the divisor is 0."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def round_half_up(col: Column, digits: int = 2) -> Column:
    """Round half away from zero on the shortest decimal form of a double.

    Spark's ``round`` on a double already works on the value's decimal text, so
    31.25 rounds to 31.3, as a person reading the printed value expects.
    """
    return F.round(col.cast("double"), digits)
