"""How many inpatients are in hospital at once, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.plans.marts import INPATIENT_CLASSES


def inpatient_stays(encounters: DataFrame, classes: list[str] = INPATIENT_CLASSES) -> DataFrame:
    """Inpatient encounters with `left_out`: why a stay cannot be counted, NULL if it can."""
    start, end = F.col("encounter_start"), F.col("encounter_end")
    reason = F.when(start.isNull(), "no_start").when(end.isNull(), "no_end").when(end < start, "end_before_start")
    return encounters.filter(F.col("encounter_class").isin(classes)).withColumn("left_out", reason)


def hospital_census_daily(stays: DataFrame) -> DataFrame:
    """Per day from the first start to the last end: admissions, discharges, beds taken overnight and at the peak.

    A stay takes a bed from its start up to, but not including, its end.

    Starts and ends are summed per moment before anything is ordered, so a day
    is at most one row per distinct time, however many stays it has. Days are
    then chained through one row each.
    """
    moment = F.explode(F.array(
        F.struct(F.col("encounter_start").alias("at"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.col("encounter_end").alias("at"), F.lit(0).alias("started"), F.lit(1).alias("ended"))))
    changes = (stays.select(moment.alias("m")).groupBy(F.col("m.at").alias("at"))
               .agg(F.sum("m.started").alias("started"), F.sum("m.ended").alias("ended"))
               .withColumn("day", F.to_date("at")))
    within = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_day = (changes.withColumn("beds", F.sum(F.col("started") - F.col("ended")).over(within))
               .groupBy("day").agg(
                   F.sum("started").alias("admissions"), F.sum("ended").alias("discharges"),
                   F.max("beds").alias("rise"),
                   # Whoever is there as the day begins counts for its peak, unless beds change at midnight itself.
                   F.bool_or(F.col("at") == F.col("day").cast("timestamp_ntz")).alias("from_midnight")))
    # Days without changes: each day with changes is repeated up to the next one.
    by_day = Window.orderBy("day")
    upto = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day"))
    chained = per_day.withColumns({
        "overnight": F.sum(F.col("admissions") - F.col("discharges")).over(by_day),
        "upto": upto})
    days = chained.withColumn("each", F.explode(F.sequence("day", "upto")))
    before = F.col("overnight") - F.col("admissions") + F.col("discharges")
    peak = F.when(F.col("from_midnight"), before + F.col("rise")).otherwise(before + F.greatest("rise", F.lit(0)))
    changed = F.col("each") == F.col("day")
    return days.select(
        F.col("each").alias("day"),
        F.when(changed, F.col("admissions")).otherwise(0).cast("long").alias("admissions"),
        F.when(changed, F.col("discharges")).otherwise(0).cast("long").alias("discharges"),
        F.col("overnight").cast("long").alias("overnight"),
        F.when(changed, peak).otherwise(F.col("overnight")).cast("long").alias("peak"))
