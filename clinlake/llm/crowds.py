"""Comparing the members of groups of any size inside tasks of bounded size.

A crowd is a set of members any two of which may belong together. Small crowds
meet in one cell. A large one is cut into slices that are compared within
themselves first, each with the crowd's first member, which joins most of it.
Only members still outside the crowd's largest part then meet all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Members of a slice, and their sizes in all, on average.
MEMBERS, SIZE = 2000, 2_000_000


def _slices(members: Column, size: Column) -> Column:
    return F.ceil(F.greatest(members / MEMBERS, size / SIZE, F.lit(1)))


def _spread(doc: str, parts: str) -> Column:
    return F.expr(f"pmod(xxhash64({doc}), {parts})")


def first_cells(crowds: DataFrame) -> DataFrame:
    """(cell, doc, slices) from crowds (crowd, doc, size): the slices of each crowd, every one with its least doc."""
    whole = crowds.groupBy("crowd").agg(F.min("doc").alias("least"), _slices(F.count("*"), F.sum("size")).alias("slices"))
    rows = crowds.join(whole, "crowd")
    at = F.when(F.col("doc") == F.col("least"), F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).otherwise(F.array(_spread("doc", "slices")))
    return rows.select("crowd", "doc", "slices", F.explode(at).alias("at")).select(F.xxhash64("crowd", "at").alias("cell"), "doc", "slices")


def later_cells(crowds: DataFrame, group: DataFrame) -> DataFrame:
    """(cell, doc, group) in which any two members of different groups meet.

    crowds has (crowd, doc, size), group (node, label) for members known to
    belong together. Members of a crowd's largest group stand in few cells,
    so the number of rows grows with what is still apart.
    """
    rows = crowds.join(group.toDF("doc", "group"), "doc", "left").withColumn("group", F.coalesce("group", "doc"))
    parts = rows.groupBy("crowd", "group").agg(F.count("*").alias("members"), F.sum("size").alias("size"))
    whole = parts.groupBy("crowd").agg(
        F.max_by("group", F.struct("members", "group")).alias("main"), F.count("*").alias("parts"), F.sum("members").alias("members"), F.sum("size").alias("size"),
        F.max(F.struct("members", "group", "size")).alias("most")).filter("parts > 1")
    whole = whole.select("crowd", "main", _slices(F.col("members"), F.col("size")).alias("slices"),
                         _slices(F.col("members") - F.col("most.members"), F.col("size") - F.col("most.size")).alias("blocks"))
    rows = rows.join(whole, "crowd").withColumn("slice", _spread("doc", "slices")).withColumn("block", _spread("doc", "blocks"))
    down = F.expr("transform(sequence(0L, blocks - 1), b -> struct(b AS block, slice AS slice))")
    across = F.expr("transform(sequence(0L, slices - 1), s -> struct(block AS block, s AS slice))")
    rows = rows.withColumn("at", F.explode(F.when(F.col("group") == F.col("main"), down).otherwise(F.array_union(down, across))))
    return rows.select(F.xxhash64("crowd", "at").alias("cell"), "doc", "group")


def by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell after another, from batches sorted by their first column, the cell."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cell = batch.column(0).to_numpy()
        cuts = [0, *(i for i in range(1, len(cell)) if cell[i] != cell[i - 1]), len(cell)]
        for a, b in zip(cuts, cuts[1:]):
            if held and b > a and held[0].column(0)[0].as_py() != cell[a]:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
