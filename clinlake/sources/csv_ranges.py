"""Records of large CSV files whose quoted fields may hold line breaks, read by many tasks at once.

Whether a line break ends a record depends on all quotes before it. So the
quotes of each file range are counted first; added up from the start of the
file they tell every range whether it begins inside a quoted field. Each task
then puts the records of its ranges together, and only records that cross from
one range into the next meet in a shuffle.

A field that holds a quote must itself be quoted, as the CSV format requires.
Quoted line breaks are kept as written, also in files whose lines end in CRLF.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Functions here run inside Python workers; pickling this module by value
# ships them with the job, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PIECES = "path string, range_start long, position long, text string, begins boolean, ends boolean"


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins the lines of each record, as far as they lie in one range; lines come in file order."""
    place, lines, inside, begins, position = None, [], False, True, 0
    for batch in batches:
        out = []
        for path, start, opened, line in zip(batch["path"], batch["range_start"], batch["opened"], batch["value"]):
            if (path, start) != place:
                if lines:
                    out.append((*place, position, "\n".join(lines), begins, False))
                place, lines, inside, begins, position = (path, start), [], opened, not opened, 0
            lines.append(line)
            inside ^= line.count('"') % 2 == 1
            if not inside:
                out.append((path, start, position, "\n".join(lines), begins, True))
                lines, begins, position = [], True, position + 1
        yield pd.DataFrame(out, columns=["path", "range_start", "position", "text", "begins", "ends"])
    if lines:
        yield pd.DataFrame([(*place, position, "\n".join(lines), begins, False)],
                           columns=["path", "range_start", "position", "text", "begins", "ends"])


def record_pieces(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The files' records in pieces: whole ones, and parts of those that cross a range's edge.

    The state of each range goes to every task: one short row per file range,
    of which Spark's driver keeps a longer description anyway.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("range_start"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("path").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (lines.groupBy("path", "range_start").agg(F.sum(quotes).alias("quotes"))
              .select("path", "range_start", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("opened")))
    return lines.join(F.broadcast(ranges), ["path", "range_start"]).select(
        "path", "range_start", "opened", "value").mapInPandas(_pieces, _PIECES)


def joined_records(pieces: DataFrame) -> DataFrame:
    """(path, text) of each record but the header and empty lines. `pieces` is read twice, so write it first."""
    whole = F.col("begins") & F.col("ends")
    in_file = Window.partitionBy("path").orderBy("range_start", "position")
    crossing = (pieces.filter(~whole).withColumn("record", F.count_if("begins").over(in_file))
                .groupBy("path", "record")
                .agg(F.array_sort(F.collect_list(F.struct("range_start", "position", "text"))).alias("parts"))
                .select("path", F.array_join("parts.text", "\n").alias("text")))
    header = (F.col("range_start") == 0) & (F.col("position") == 0)
    records = pieces.filter(whole & ~header).select("path", "text").unionByName(crossing)
    return records.withColumn("text", F.regexp_replace("text", r"\r\z", "")).filter(F.col("text") != "")
