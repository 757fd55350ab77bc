"""Picking rows by composite keys whose columns may be NULL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.session import cut_lineage

# Keys that every task may hold, about 10 MB of ids.
_SENT_KEYS = 100_000


def by_key(rows: DataFrame, keys: DataFrame, key: list[str], how: str = "left_semi") -> DataFrame:
    """Rows whose key columns equal a row of `keys` (`left_anti`: equal none), NULL equal to NULL."""
    keys = keys.select(*[F.col(c).alias(f"_key_{i}") for i, c in enumerate(key)]).distinct()
    same = [rows[c].eqNullSafe(keys[f"_key_{i}"]) for i, c in enumerate(key)]
    return rows.join(keys, reduce(Column.__and__, same), how)


def key_set(keys: DataFrame) -> DataFrame:
    """The distinct keys, worked out once. If they are few, every task gets them, so rows are picked without a shuffle."""
    keys = cut_lineage(keys.distinct())
    return F.broadcast(keys) if keys.count() <= _SENT_KEYS else keys
