"""Exact half-up rounding of ratios, done in integer arithmetic.

Rounding a double misrounds (201 of 20,000 would give 1.0), and a decimal
division rounds once to its own scale before ROUND rounds again, so ratios
are rounded in one integer step: round(a / b, 2) = (2a*100 + b) div 2b.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(num: Column | str, den: Column | str, scale: int = 100) -> Column:
    """num / den rounded half away from zero to 1/scale, as a double; NULL when den is 0 or NULL.

    num and den are integers; den is positive when non-zero.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    a = F.abs(n) * (2 * scale) + d
    b = d * 2
    # (a - a mod b) / b is an exact multiple, so the decimal division cannot round.
    q = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    rounded = F.when(n < 0, -q).otherwise(q)
    return F.when(d != 0, (rounded.cast("double") / F.lit(float(scale))))


def half_up_pct(part: Column | str, whole: Column | str) -> Column:
    """part x 100 / whole rounded half up to two places; NULL for an empty whole."""
    return half_up_ratio(_col(part).cast("long") * 100, whole)


def half_up_mean(total: Column | str, count: Column | str) -> Column:
    """Mean total / count of integers rounded half up to two places; NULL when count is 0."""
    return half_up_ratio(total, count)
