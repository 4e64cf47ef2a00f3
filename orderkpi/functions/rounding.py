"""Rounding and exact money aggregation.

Two rounding modes are in use. The load's KPI tables round half to even on the
double value (scale, round to an integer, unscale), which is how a column of
floats is rounded in NumPy. Reports round half away from zero, as SQL's ROUND
does. ``round(x, k)`` and ``bround(x, k)`` in Spark go through the decimal text
of ``x`` instead, which differs on values near a tie, so neither is used.

Money is rounded to cents per row, then summed as whole cents in a 64-bit
integer, so a total never depends on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_even(c: Column | str, places: int) -> Column:
    """Round half to even: rint(x * 10^k) / 10^k; a negative zero becomes 0.0."""
    scale = float(10**places)
    return F.rint(_col(c) * scale) / scale + F.lit(0.0)


def half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero: round(x * 10^k) / 10^k, as SQL reports do."""
    scale = float(10**places)
    return F.round(_col(c).cast("double") * scale, 0) / scale + F.lit(0.0)


def sum_cents(c: Column | str) -> Column:
    """Sum of a money column in whole cents (an aggregate), as a double."""
    return _sum_scaled(c, 100.0)


def exact_sum(c: Column | str, places: int = 2) -> Column:
    """Exact sum of a column whose values have at most ``places`` decimals (an
    aggregate), by default money."""
    factor = float(10**places)
    return _sum_scaled(c, factor) / F.lit(factor)


def _sum_scaled(c: Column | str, factor: float) -> Column:
    """Sum of a column times ``factor``, each value rounded to a whole number.
    Values of a hundred billion and more then are summed as doubles, so that
    one absurd row can't overflow the 64-bit sum of all others."""
    scaled = F.round(_col(c) * factor, 0)
    usual = F.abs(scaled) < 1e11
    whole = F.sum(F.when(usual, scaled.cast("long"))).cast("double")
    absurd = F.sum(F.when(~usual, scaled))
    return F.coalesce(whole + absurd, whole, absurd)


def exact_avg(c: Column | str) -> Column:
    """Mean of a money column (an aggregate): exact sum over the non-null count."""
    return exact_sum(c) / F.count(_col(c))


def pct(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator * 100 rounded half away from zero; null on 0."""
    return half_up(F.try_divide(numerator.cast("double"), F.nullif(denominator, F.lit(0))) * 100.0, places)


def exact_mean(c: Column | str, scale: int) -> Column:
    """Mean of a column whose values have at most ``scale`` decimals (an
    aggregate): the values are summed as scaled integers, so the result does
    not depend on the order in which partitions are added."""
    return exact_sum(c, scale) / F.count(_col(c))
