"""Counting how many groups hold each pair of values, without emitting pairs as rows.

Co-occurrence (which conditions appear together in patients, which drugs
are prescribed at the same encounter) is a sparse matrix product. A join
of a group's values with themselves would emit every pair of every group
as a Spark row; instead each group's distinct values are reduced to one
row (bounded by the vocabulary, not by the data), and each task counts the
pairs of its groups in pandas and emits partial counts by pair whenever its
buffer is full, so its memory does not depend on the groups. Spark then sums
the partial counts.
"""

from __future__ import annotations

import sys

from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions here run inside Python workers; pickling this module by value
# ships them with the job, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pairs that a task holds before it emits their counts.
_FLUSH_PAIRS = 2_000_000


def _pair_counts(batches: Iterator[pd.DataFrame], ordered: bool) -> Iterator[pd.DataFrame]:
    numbers: dict[str, int] = {}  # of the values in pending pairs
    pending = array("q")  # a pair is one integer, whatever the size of its group

    def flush() -> pd.DataFrame:
        pairs, groups = np.unique(np.array(pending, dtype=np.int64), return_counts=True)
        values = np.array(list(numbers), dtype=object)
        return pd.DataFrame({"a": values[pairs >> 32], "b": values[pairs & 0xFFFFFFFF], "groups": groups})

    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            if left is None or right is None or len(left) == 0 or len(right) == 0:
                continue
            if not pending:
                numbers.clear()
            if ordered:
                left, right = sorted(left), sorted(right)
            la, rb = (np.array([numbers.setdefault(v, len(numbers)) for v in side], dtype=np.int64) for side in (left, right))
            step = max(1, _FLUSH_PAIRS // len(rb))
            for i in range(0, len(la), step):
                pairs = (la[i : i + step, None] << 32) | rb
                if ordered:
                    after = np.array([bisect_right(right, v) for v in left[i : i + step]])
                    pairs = pairs[np.arange(len(rb)) >= after[:, None]]
                pending.frombytes(pairs.tobytes())
                if len(pending) >= _FLUSH_PAIRS:
                    yield flush()
                    del pending[:]
    if pending:
        yield flush()


def co_occurrence(left: DataFrame, right: DataFrame | None, group: str, value: str,
                  right_value: str | None = None) -> DataFrame:
    """(a, b, groups): the number of groups holding value a on the left and b on the right.

    With `right=None` the left values are paired with themselves and only
    pairs with a < b are counted (unordered pairs of different values).
    NULL groups and values are ignored.
    """
    ordered = right is None
    right_value = right_value or value
    lsets = (left.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
             .groupBy(group).agg(F.collect_set(value).alias("left")))
    if ordered:
        sets = lsets.withColumn("right", F.col("left"))
    else:
        rsets = (right.filter(F.col(group).isNotNull() & F.col(right_value).isNotNull())
                 .groupBy(group).agg(F.collect_set(right_value).alias("right")))
        sets = lsets.join(rsets, group, "inner")
    partial = sets.select("left", "right").mapInPandas(
        lambda it: _pair_counts(it, ordered), "a string, b string, groups long")
    return partial.groupBy("a", "b").agg(F.sum("groups").cast("long").alias("groups"))
