"""Demographic labels and prescription flags used by the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper age bounds (exclusive) and their labels; older and unknown ages are '65+'.
AGE_BANDS = [(18, "0-17"), (35, "18-34"), (50, "35-49"), (65, "50-64")]
OLDEST_BAND = "65+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_group(age: Column | str) -> Column:
    """Age band label; a NULL age falls into '65+', as the first true branch never matches."""
    a = _col(age)
    expr = None
    for bound, label in AGE_BANDS:
        expr = F.when(a < bound, label) if expr is None else expr.when(a < bound, label)
    return expr.otherwise(OLDEST_BAND)


def gender_display(gender: Column | str) -> Column:
    """'male' -> 'Male', 'female' -> 'Female', anything else (NULL, 'Male', ' female') -> 'Other'."""
    g = _col(gender)
    return F.when(g == "male", "Male").when(g == "female", "Female").otherwise("Other")


def is_active(status: Column | str) -> Column:
    """True only for the exact text 'active'; NULL gives false."""
    return _col(status).eqNullSafe("active")
