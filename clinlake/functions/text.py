"""Text helpers for flattened FHIR values and loaded CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reference_id(reference: Column | str) -> Column:
    """Text after the last ':' ('urn:uuid:a' gives 'a'; 'Patient/a' stays); NULL stays NULL."""
    return F.substring_index(_col(reference), ":", -1)


def blank_to_null(text: Column | str) -> Column:
    """Empty text becomes NULL; everything else is kept as it is."""
    t = _col(text)
    return F.when(t != "", t)
