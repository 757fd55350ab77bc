"""Months in which the values of a loaded column shifted against all months before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.timefmt import utc_date
from clinlake.schemas import LOADED_AT

# Columns with a limited set of values, per bronze table.
WATCHED_COLUMNS = {
    "patients": ["gender", "state"],
    "encounters": ["status", "class", "type"],
    "conditions": ["code"],
    "medications": ["medication_code", "status"],
    "medication_dispenses": ["days_supply", "status"],
    "encounter_discharges": ["discharge_disposition", "planned_admission"],
}


def value_counts(rows: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Rows per watched column, load month (UTC) and value; the table is read once for all columns."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    month = F.trunc(utc_date(LOADED_AT), "month")
    return (rows.select(month.alias("month"), pairs.alias("p"))
            .groupBy(F.lit(table).alias("table_name"), "p.column_name", "month", "p.value")
            .agg(F.count(F.lit(1)).alias("n")))


def feed_value_drift(counts: DataFrame) -> DataFrame:
    """Per watched column and month: rows, NULLs, values never seen before and the shift of the mix.

    The shift is half the sum of the differences between each value's share of
    the month and its share of all earlier months: 0 for the same mix, 1 for
    nothing in common, NULL for the first month. Values that a month lacks
    need no rows of their own: together they hold what the month's values
    leave of the earlier rows.
    """
    column = ["table_name", "column_name"]
    by_month = Window.partitionBy(*column).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    by_value = Window.partitionBy(*column, "value").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (counts.groupBy(*column, "month").agg(F.sum("n").alias("rows"))
              .withColumn("before", F.sum("rows").over(by_month)))
    seen = counts.withColumn("seen", F.sum("n").over(by_value))
    old_share = F.coalesce("seen", F.lit(0)) / F.col("before")
    distance = F.sum(F.abs(F.col("n") / F.col("rows") - old_share)) + 1 - F.sum(old_share)
    return (seen.join(months, [*column, "month"]).groupBy(*column, "month", "rows").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.count_if(F.col("value").isNotNull() & F.col("seen").isNull()).alias("new_values"),
        F.when(F.max("before").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), distance / 2))).alias("shift")))
