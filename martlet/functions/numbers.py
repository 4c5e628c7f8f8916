"""Exact decimal rounding.

Averages and ratios are reported rounded half away from zero. Spark's own
decimal division rounds at an intermediate scale first, which can round
twice once group counts pass about a million; these helpers do the division
in integers so the result is exact at any scale.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(numerator: Column, denominator: Column, scale: int,
                result_type: str, denominator_scale: int = 0) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` digits.

    ``numerator`` may be an integer or a decimal whose scale is at most
    ``scale``; ``denominator`` is an integer, or a decimal with at most
    ``denominator_scale`` digits after the point. NULL when either side is
    NULL or the denominator is 0.
    """
    big = "decimal(38,0)"
    shift = scale + denominator_scale
    n = (numerator.cast("decimal(38,%d)" % scale) * F.lit(10 ** shift)).cast(big)
    d = (denominator.cast("decimal(38,%d)" % denominator_scale)
         * F.lit(10 ** denominator_scale)).cast(big)
    safe_d = F.when(d != 0, d)
    r = n % safe_d
    q = ((n - r) / safe_d).cast(big)
    bump = (F.when(F.abs(r) * 2 >= F.abs(safe_d),
                   F.when((n < 0) != (safe_d < 0), F.lit(-1)).otherwise(F.lit(1)))
            .otherwise(F.lit(0)))
    unit = F.lit(Decimal(1).scaleb(-scale)).cast("decimal(%d,%d)" % (scale + 1, scale))
    return ((q + bump).cast(big) * unit).cast(result_type)


def exact_mean(total: Column, count: Column, scale: int = 6,
               result_type: str = "decimal(22,6)") -> Column:
    """Mean from an exact sum and count, rounded half away from zero."""
    return round_ratio(total, count, scale, result_type)
