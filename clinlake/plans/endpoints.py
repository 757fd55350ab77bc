"""The eight named clinical queries served to dashboards and clients.

Each takes a stored or lazy mart and returns the endpoint's rows in the
endpoint's order. Sorting happens here, never inside the marts: a stored
table has no order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RISK_COLUMNS = ["patient_id", "first_name", "last_name", "age_years", "age_group",
                "gender_display", "state", "readmission_count", "readmission_rate_pct",
                "risk_level"]

PREVALENCE_COLUMNS = ["condition_code", "condition_description", "affected_patients",
                      "total_occurrences", "total_patients", "prevalence_pct", "prevalence_rank"]

MEDICATION_COLUMNS = ["medication_name", "medication_code", "total_prescriptions",
                      "total_active", "patients_prescribed", "active_rate_pct",
                      "prescription_rank"]

ADHERENCE_COLUMNS = ["segment_type", "segment_value", "patients_in_group", "adherent_count",
                     "adherence_pct", "avg_active_rate_pct", "avg_unique_medications"]


def high_risk_patients(risk: DataFrame, n: int = 20) -> DataFrame:
    """Patients with readmissions, most first, ties broken by id; the first n (a top-n report)."""
    return (risk.filter(F.col("readmission_count") > 0)
                .orderBy(F.col("readmission_count").desc(), F.col("patient_id").asc())
                .limit(n)
                .select(*RISK_COLUMNS))


def patient_demographics(summary: DataFrame) -> DataFrame:
    """Patients per (age group, display gender), sorted by both."""
    return (summary.groupBy("age_group", "gender_display")
                   .agg(F.count(F.lit(1)).cast("long").alias("patient_count"))
                   .orderBy("age_group", "gender_display"))


def _adherence_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("segment_type").asc(), F.col("adherence_pct").desc())


def patient_adherence(adherence_summary: DataFrame) -> DataFrame:
    """Adherence segments without the mean distinct-drug column."""
    return _adherence_order(adherence_summary.select(*ADHERENCE_COLUMNS[:-1]))


def medication_adherence(adherence_summary: DataFrame) -> DataFrame:
    """Adherence segments with all summary columns."""
    return _adherence_order(adherence_summary.select(*ADHERENCE_COLUMNS))


def top_conditions(prevalence: DataFrame, k: int = 10) -> DataFrame:
    """Conditions ranked k or better; ties kept, so there can be more than k rows."""
    cols = [c for c in PREVALENCE_COLUMNS if c != "total_patients"]
    return (prevalence.filter(F.col("prevalence_rank") <= k)
                      .select(*cols).orderBy("prevalence_rank"))


def all_conditions(prevalence: DataFrame) -> DataFrame:
    """The whole prevalence ranking without the onset range."""
    return prevalence.select(*PREVALENCE_COLUMNS).orderBy("prevalence_rank")


def top_medications(cost: DataFrame, k: int = 10) -> DataFrame:
    """Drugs ranked k or better by prescriptions; ties kept."""
    return (cost.filter(F.col("prescription_rank") <= k)
                .select(*MEDICATION_COLUMNS).orderBy("prescription_rank"))


def all_medications(cost: DataFrame) -> DataFrame:
    """Every drug with its prescription statistics, by rank."""
    return cost.select(*MEDICATION_COLUMNS).orderBy("prescription_rank")
