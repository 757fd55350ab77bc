"""Ordered operations within a group that stay balanced when one group is huge.

A plain `Window.partitionBy(key)` sends every row of a key to one task; when
one patient holds a third of all rows that task holds a third of the data.
These operators split each key into time buckets (for example the calendar
day of the ordering time), do the ordered work inside each (key, bucket),
and carry values across bucket edges through a per-(key, bucket) summary.
That summary has at most one row per bucket, a number bounded by the time
span rather than by the data size, so every task stays small.

`bucket` must be non-NULL and non-decreasing in the ordering: every row of
an earlier bucket sorts before every row of a later one. Keys must be
non-NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BK = "_bucket"


def _order(order: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order]


def next_in_group(df: DataFrame, key: str, order: list[str], bucket: Column,
                  fields: list[str], prefix: str = "next_") -> DataFrame:
    """Adds `<prefix><field>`: the field's value in the next row of the same key.

    Rows are ordered by the `order` columns, ascending with NULL last. The
    last row of a key gets NULL.
    """
    d = df.withColumn(_BK, bucket)
    w1 = Window.partitionBy(key, _BK).orderBy(*_order(order))
    for f in fields:
        d = d.withColumn(f"_in_{f}", F.lead(F.col(f)).over(w1))
    d = d.withColumn("_has_next", F.lead(F.lit(True)).over(w1).isNotNull())
    firsts = (d.groupBy(key, _BK)
                .agg(F.min_by(F.struct(*[F.col(f).alias(f) for f in fields]),
                              F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]))
                     .alias("_first")))
    w2 = Window.partitionBy(key).orderBy(F.col(_BK).asc_nulls_last())
    firsts = firsts.withColumn("_next_first", F.lead("_first").over(w2)).drop("_first")
    d = d.join(firsts, on=[key, _BK], how="left")
    for f in fields:
        d = d.withColumn(f"{prefix}{f}", F.when(F.col("_has_next"), F.col(f"_in_{f}"))
                         .otherwise(F.col("_next_first")[f]))
    return d.drop(_BK, "_has_next", "_next_first", *[f"_in_{f}" for f in fields])


def running_sum_in_group(df: DataFrame, key: str, order: list[str], bucket: Column,
                         value: Column, name: str) -> DataFrame:
    """Adds `name`: the running sum of `value` over the key's rows up to and including each row."""
    d = df.withColumn(_BK, bucket).withColumn("_v", value.cast("long"))
    w1 = (Window.partitionBy(key, _BK).orderBy(*_order(order))
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_in_sum", F.sum("_v").over(w1))
    totals = d.groupBy(key, _BK).agg(F.sum("_v").alias("_total"))
    w2 = (Window.partitionBy(key).orderBy(F.col(_BK).asc_nulls_last())
          .rowsBetween(Window.unboundedPreceding, -1))
    totals = (totals.withColumn("_offset", F.coalesce(F.sum("_total").over(w2), F.lit(0)))
                    .drop("_total"))
    d = d.join(totals, on=[key, _BK], how="left")
    return (d.withColumn(name, (F.col("_offset") + F.col("_in_sum")).cast("long"))
             .drop(_BK, "_v", "_in_sum", "_offset"))


def sequence_in_group(df: DataFrame, key: str, order: list[str], bucket: Column,
                      name: str = "seq") -> DataFrame:
    """Adds `name`: the 1-based position of each row within its key."""
    return running_sum_in_group(df, key, order, bucket, F.lit(1), name)
