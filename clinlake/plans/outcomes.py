"""Outcome measures that need dispensing and discharge records.

Adherence from the days that dispensed supply covered, how long patients stay
on treatment, and readmissions that were not planned, after stays that ended in an ordinary discharge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions import half_up_pct, parse_wall_clock
from clinlake.plans.marts import ADHERENCE_THRESHOLD
from clinlake.plans.staging import DEFAULT_AS_OF

MAX_DAYS_SUPPLY = 365

# Days without supply that end a treatment, and the days after which persistence is told.
TREATMENT_GAP = 30
PERSISTENCE_DAYS = [30, 90, 180, 365]

# Dispositions that exclude a stay from the readmission measure, and why.
EXCLUDED_DISPOSITIONS = {"exp": "died", "other-hcf": "transferred", "aadvice": "against_advice"}


def counted_fills(medications: DataFrame, dispenses: DataFrame) -> DataFrame:
    """Fills that count as supply: patient, drug, day and days of supply.

    `medications` and `dispenses` hold current rows; completed fills with a
    readable date and a supply of 1 to 365 days count.
    """
    supply = F.when(F.col("days_supply").rlike(r"^[0-9]+\z"), F.col("days_supply").try_cast("int"))
    fills = dispenses.select("medication_id", F.to_date(parse_wall_clock("dispensed_on")).alias("day"),
                             supply.alias("supply"), "status").filter(
        (F.col("status") == "completed") & F.col("day").isNotNull()
        & F.col("supply").between(1, MAX_DAYS_SUPPLY))
    drugs = medications.filter(F.col("patient_id").isNotNull() & F.col("medication_code").isNotNull())
    return (fills.join(drugs.select("medication_id", "patient_id", "medication_code"), "medication_id")
            .select("patient_id", "medication_code", "day", "supply"))


def medication_days_covered(medications: DataFrame, dispenses: DataFrame,
                            threshold: int = ADHERENCE_THRESHOLD) -> DataFrame:
    """Per patient, drug and year with a fill: days covered by supply from the first fill to 31 December.

    A supply that arrives before the last one is used up starts when that one
    ends. Fills are summed per day first, so a year of one patient and drug is
    at most 366 rows.
    """
    group = ["patient_id", "medication_code", "year"]
    days = (counted_fills(medications, dispenses).withColumn("year", F.year("day").cast("long"))
            .groupBy(*group, "day").agg(F.sum("supply").alias("supply"), F.count(F.lit(1)).alias("fills")))
    # All supply handed out is used without a break after the last day on which
    # none was left. That day is the greatest (fill day - supply handed out before it).
    by_day = F.array_sort(F.collect_list(F.struct("day", "supply")))
    per_year = days.groupBy(*group).agg(F.sum("fills").alias("fills"), F.sum("supply").alias("supplied"),
                                        F.min("day").alias("first_day"), by_day.alias("by_day"))
    year_end = F.unix_date(F.make_date(F.col("year").cast("int") + 1, F.lit(1), F.lit(1))).cast("long")
    start = F.struct(F.lit(0).cast("long").alias("before"), F.lit(None).cast("long").alias("latest"))
    last_restart = F.aggregate("by_day", start, lambda acc, d: F.struct(
        (acc["before"] + d["supply"]).alias("before"),
        F.greatest(acc["latest"], F.unix_date(d["day"]) - acc["before"]).alias("latest")))["latest"]
    out = per_year.select(
        *group, F.col("fills").cast("long").alias("fills"),
        (year_end - F.unix_date("first_day")).alias("period_days"),
        F.least("supplied", year_end - last_restart).cast("long").alias("covered_days"))
    return out.withColumns({
        "pdc_pct": half_up_pct("covered_days", "period_days"),
        "is_adherent": F.col("covered_days") * 100 >= F.col("period_days") * threshold})


def treatment_lengths(fills: DataFrame, as_of: dt.date = DEFAULT_AS_OF, gap: int = TREATMENT_GAP) -> DataFrame:
    """Per patient and drug: days from the first fill to the end of unbroken supply, and whether treatment stopped.

    A supply starts when the one before is used up. Treatment ends with the
    supply after which no fill comes within `gap` days; it is still running if
    those days are not over at `as_of`. Fills are summed per day first, so a
    treatment is at most one entry per calendar day.
    """
    days = fills.groupBy("patient_id", "medication_code", "day").agg(F.sum("supply").alias("supply"))
    first, last = F.unix_date("first_day"), F.col("last_day")

    def supplied(until: Column, fill: Column) -> Column:
        day = F.unix_date(fill["day"]).cast("long")
        return (F.when(until.isNull(), day + fill["supply"] - 1)
                .when(day > until + gap, until)
                .otherwise(F.greatest(day, until + 1) + fill["supply"] - 1))

    # Once a gap is too long, every later fill is further away still, so the end stays.
    return (days.groupBy("patient_id", "medication_code")
            .agg(F.min("day").alias("first_day"), F.array_sort(F.collect_list(F.struct("day", "supply"))).alias("by_day"))
            .withColumn("last_day", F.aggregate("by_day", F.lit(None).cast("long"), supplied))
            .select("patient_id", "medication_code", (last - first + 1).alias("length"),
                    (last + gap < F.unix_date(F.lit(as_of))).alias("stopped")))


def treatment_persistence(lengths: DataFrame, days: list[int] = PERSISTENCE_DAYS) -> DataFrame:
    """Per drug and day: treatments, those longer, and the Kaplan-Meier share still supplied.

    Treatments are counted per drug and length before the shares are
    multiplied, so a drug is one row per length in days.
    """
    longest_first = Window.partitionBy("medication_code").orderBy(F.col("length").desc())
    counts = (lengths.groupBy("medication_code", "length")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("stopped").alias("stopped"))
              .withColumn("at_risk", F.sum("n").over(longest_first)))
    reached = F.col("length") <= F.col("day")
    return (counts.withColumn("day", F.explode(F.array(*[F.lit(d).cast("long") for d in days])))
            .groupBy("medication_code", "day").agg(
                F.sum("n").alias("patients"),
                F.coalesce(F.sum(F.when(~reached, F.col("n"))), F.lit(0)).alias("longer"),
                F.product(F.when(reached, 1 - F.col("stopped") / F.col("at_risk")).otherwise(1.0)).alias("persistent_share")))


def unplanned_readmissions(links: DataFrame, discharges: DataFrame) -> DataFrame:
    """Per inpatient stay: why it is not measured, the next stay, and how the 30 days after it ended.

    `links` are stays with their next stay, `discharges` the current discharge
    rows. Only the next stay counts, planned or not.
    """
    # A patient's last stay has no next one; its own id keeps such rows spread over all tasks.
    following = F.coalesce("next_encounter_id", "encounter_id")
    stays = (links.withColumn("_following", following)
             .join(discharges.select("encounter_id", "discharge_disposition"), "encounter_id", "left")
             .join(discharges.select(F.col("encounter_id").alias("_following"), "planned_admission"), "_following", "left"))
    exclusion = F.when(F.col("encounter_end").isNull(), "open")
    for disposition, reason in EXCLUDED_DISPOSITIONS.items():
        exclusion = exclusion.when(F.col("discharge_disposition") == disposition, reason)
    outcome = (F.when(F.col("exclusion").isNotNull(), None).when(~F.col("is_readmitted"), "none")
               .when(F.col("planned_admission") == "true", "planned").otherwise("unplanned"))
    return stays.withColumn("exclusion", exclusion).select(
        "encounter_id", "patient_id", "exclusion", "next_encounter_id", outcome.alias("outcome"), "encounter_end")


def unplanned_readmissions_yearly(stays: DataFrame) -> DataFrame:
    """Per year of discharge: measured stays, unplanned readmissions and their share in percent."""
    return (stays.filter(F.col("exclusion").isNull())
            .groupBy(F.year("encounter_end").cast("long").alias("year"))
            .agg(F.count(F.lit(1)).alias("stays"), F.count_if(F.col("outcome") == "unplanned").alias("unplanned"))
            .withColumn("unplanned_pct", half_up_pct("unplanned", "stays")))
