"""Datasets behind the population-health dashboard charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions import half_up_mean, half_up_pct


def _distribution(df: DataFrame, label: str, count_name: str, pct_name: str) -> DataFrame:
    # The window runs over the aggregated rows, one per label.
    agg = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    return agg.select(label, F.col("_n").cast("long").alias(count_name),
                      half_up_pct("_n", F.sum("_n").over(Window.partitionBy())).alias(pct_name))


def population_kpis(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Current patients, current encounters (orphans included) and the mean visit duration.

    The patient total counts distinct non-null ids, so `patients` may be the
    current rows or every staging row.
    """
    n_patients = patients.agg(F.count_distinct("patient_id")).scalar()
    e = encounters.agg(F.count(F.lit(1)).alias("n"), F.sum("duration_minutes").alias("s"),
                       F.count("duration_minutes").alias("c"))
    return e.select(n_patients.cast("long").alias("total_patients"),
                    F.col("n").cast("long").alias("total_encounters"),
                    half_up_mean("s", "c").alias("avg_duration_minutes"))


def age_distribution(summary: DataFrame) -> DataFrame:
    return _distribution(summary, "age_group", "patient_count", "patient_pct")


def gender_distribution(summary: DataFrame) -> DataFrame:
    return _distribution(summary, "gender_display", "patient_count", "patient_pct")


def risk_distribution(risk: DataFrame) -> DataFrame:
    return _distribution(risk, "risk_level", "patient_count", "patient_pct")


def prescription_status(medications: DataFrame) -> DataFrame:
    """Prescriptions per exact status text, NULL one value."""
    return _distribution(medications, "status", "prescriptions", "prescription_pct")


def high_risk_by_age(risk: DataFrame) -> DataFrame:
    agg = risk.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("risk_level") == "High").alias("h"))
    return agg.select("age_group", F.col("n").cast("long").alias("patients"),
                      F.col("h").cast("long").alias("high_risk_patients"),
                      half_up_pct("h", "n").alias("high_risk_pct"))


def readmission_rate(risk: DataFrame) -> DataFrame:
    """Summed readmissions over summed admissions (a ratio of sums, not a mean of rates)."""
    agg = risk.agg(F.coalesce(F.sum("total_admissions"), F.lit(0)).cast("long").alias("a"),
                   F.coalesce(F.sum("readmission_count"), F.lit(0)).cast("long").alias("r"))
    return agg.select(F.col("a").alias("total_admissions"), F.col("r").alias("total_readmissions"),
                      half_up_pct("r", "a").alias("readmission_rate_pct"))
