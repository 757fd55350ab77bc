"""Gold marts and intermediate models over the current staging rows.

Aggregations run before joins: facts are reduced to one row per patient (or
per code) with map-side partial aggregation, and only then joined to
demographics, so a patient holding a large share of the facts never lands
in a single join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions import age_group, gender_display, half_up_mean, half_up_pct, half_up_ratio
from clinlake.operators.sequence import next_in_group
from clinlake.schemas import LOADED_AT

# Encounter class values counted by the per-patient statistics: the
# lower-case words only, so codes such as 'AMB' count in none.
WORD_CLASSES = {
    "ambulatory": ["ambulatory"],
    "emergency": ["emergency"],
    "inpatient": ["inpatient"],
}

# The same counts also accepting the standard FHIR R4 v3 ActCode codes.
R4_CLASSES = {
    "ambulatory": ["ambulatory", "AMB"],
    "emergency": ["emergency", "EMER"],
    "inpatient": ["inpatient", "IMP"],
}

# Encounter classes that make an inpatient stay for readmission windows.
INPATIENT_CLASSES = ["IMP", "inpatient"]

READMISSION_DAYS = 30
ADHERENCE_THRESHOLD = 80
HIGH_RISK_FROM = 1


def mart_patient_summary(patients: DataFrame) -> DataFrame:
    """Current typed patients with age band and display gender."""
    return patients.select(
        "patient_id", "first_name", "last_name", "birth_date", "gender", "city", "state",
        "postal_code", "age_years", age_group("age_years").alias("age_group"),
        gender_display("gender").alias("gender_display"), LOADED_AT)


def mart_encounter_stats(encounters: DataFrame, summary: DataFrame,
                         classes: dict[str, list[str]] = WORD_CLASSES) -> DataFrame:
    """Per encounter patient id (NULL one group): visit counts, mean duration, first and last start.

    Labels come from the patient with the same id text, else NULL.
    """
    c = F.col("encounter_class")
    stats = encounters.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.count_if(c.isin(classes["ambulatory"])).alias("ambulatory_count"),
        F.count_if(c.isin(classes["emergency"])).alias("emergency_count"),
        F.count_if(c.isin(classes["inpatient"])).alias("inpatient_count"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
        F.min("encounter_start").alias("first_encounter"),
        F.max("encounter_start").alias("last_encounter"))
    labels = summary.select("patient_id", "first_name", "last_name", "age_years", "age_group",
                            "gender_display", "city", "state")
    return stats.join(labels, "patient_id", "left").select(
        "patient_id", "first_name", "last_name", "age_years", "age_group", "gender_display",
        "city", "state",
        *[F.col(n).cast("long").alias(n) for n in
          ("total_encounters", "ambulatory_count", "emergency_count", "inpatient_count")],
        "avg_duration_minutes", "first_encounter", "last_encounter")


def mart_condition_prevalence(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Per (code, description): distinct patients, rows, share of all patients, onset range, rank.

    The patient total is a scalar subquery, computed once: the number of
    distinct non-null patient ids, which equals the number of current
    patients, so `patients` may be the current rows or every staging row
    (which lets the scan read only the id column). The rank is a global
    window over the aggregated rows, whose number is the size of the
    condition vocabulary, not of the data.
    """
    return ranked_conditions(condition_totals(conditions), patients)


def condition_totals(conditions: DataFrame) -> DataFrame:
    """Per (code, description): distinct patients, rows and onset range."""
    return conditions.groupBy("condition_code", "condition_description").agg(
        F.count_distinct("patient_id").alias("affected_patients"),
        F.count(F.lit(1)).alias("total_occurrences"),
        F.min("onset_date").alias("first_seen"),
        F.max("onset_date").alias("last_seen"))


def ranked_conditions(totals: DataFrame, patients: DataFrame) -> DataFrame:
    """Condition totals with their share of all patients and their rank."""
    total = patients.agg(F.count_distinct("patient_id")).scalar()
    rank = F.rank().over(Window.orderBy(F.col("affected_patients").desc()))
    # Projected once: the percentage refers to the column, not to the subquery.
    agg = totals.withColumn("_total", total.cast("long"))
    return agg.select(
        "condition_code", "condition_description",
        F.col("affected_patients").cast("long").alias("affected_patients"),
        F.col("total_occurrences").cast("long").alias("total_occurrences"),
        F.col("_total").alias("total_patients"),
        half_up_pct("affected_patients", "_total").alias("prevalence_pct"),
        "first_seen", "last_seen", rank.cast("long").alias("prevalence_rank"))


def readmission_links(encounters: DataFrame,
                      classes: list[str] = INPATIENT_CLASSES,
                      days: int = READMISSION_DAYS) -> DataFrame:
    """Inpatient stays with the patient's next stay (start and id) and the readmission flag."""
    stays = encounters.filter(F.col("encounter_class").isin(classes)
                              & F.col("patient_id").isNotNull()
                              & F.col("encounter_start").isNotNull())
    stays = stays.select("encounter_id", "patient_id", "encounter_start", "encounter_end")
    linked = next_in_group(stays, "patient_id", ["encounter_start", "encounter_id"],
                           F.to_date("encounter_start"), ["encounter_start", "encounter_id"])
    gap = F.datediff(F.to_date("next_encounter_start"), F.to_date("encounter_end")).cast("long")
    flag = F.coalesce((F.col("next_encounter_start") >= F.col("encounter_end"))
                      & (gap <= days), F.lit(False))
    return linked.select(
        "encounter_id", "patient_id", "encounter_start", "encounter_end",
        F.col("next_encounter_start").alias("next_admission"),
        gap.alias("days_to_readmission"), flag.alias("is_readmitted"),
        F.col("next_encounter_id").alias("next_encounter_id"))


def int_readmission_windows(encounters: DataFrame,
                            classes: list[str] = INPATIENT_CLASSES,
                            days: int = READMISSION_DAYS) -> DataFrame:
    """Per inpatient stay: next admission, calendar days from discharge, 30-day flag.

    Day 30 counts, day 31 does not; open stays, overlaps and last stays are false.
    """
    return readmission_links(encounters, classes, days).drop("next_encounter_id")


def int_medication_adherence(medications: DataFrame,
                             threshold: float = ADHERENCE_THRESHOLD) -> DataFrame:
    """Per patient with prescriptions: totals, active share (a proxy, not days covered), flag."""
    agg = (medications.filter(F.col("patient_id").isNotNull())
           .groupBy("patient_id").agg(
               F.count(F.lit(1)).alias("total"),
               F.count_if("is_active").alias("active"),
               F.count_distinct("medication_code").alias("unique")))
    adherent = (F.col("active").cast("decimal(38,6)") * 100
                >= F.lit(threshold).cast("decimal(38,6)") * F.col("total"))
    return agg.select(
        "patient_id", F.col("total").cast("long").alias("total_prescriptions"),
        F.col("active").cast("long").alias("active_prescriptions"),
        F.col("unique").cast("long").alias("unique_medications"),
        half_up_pct("active", "total").alias("active_rate_pct"),
        adherent.alias("is_adherent"))


def mart_readmission_risk(summary: DataFrame, windows: DataFrame,
                          high_from: int = HIGH_RISK_FROM) -> DataFrame:
    """Per current patient: stays, readmissions, rate (0 without stays) and High/Low risk."""
    per_patient = windows.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("stays"), F.count_if("is_readmitted").alias("readmitted"))
    j = summary.join(per_patient, "patient_id", "left")
    total = F.coalesce(F.col("stays"), F.lit(0)).cast("long")
    readm = F.coalesce(F.col("readmitted"), F.lit(0)).cast("long")
    return j.select(
        "patient_id", "first_name", "last_name", "age_years", "age_group", "gender_display",
        "state", readm.alias("readmission_count"),
        F.coalesce(half_up_pct(readm, total), F.lit(0.0)).alias("readmission_rate_pct"),
        F.when(readm >= high_from, "High").otherwise("Low").alias("risk_level"),
        total.alias("total_admissions"))


def mart_adherence_summary(adherence: DataFrame, summary: DataFrame) -> DataFrame:
    """Adherence by age group and by display gender, stacked as segments (one grouping-sets pass)."""
    j = adherence.join(summary.select("patient_id", "age_group", "gender_display"),
                       "patient_id", "inner")
    rate_hundredths = F.round(F.col("active_rate_pct") * 100).cast("long")
    g = (j.groupingSets([["age_group"], ["gender_display"]], "age_group", "gender_display")
          .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_adherent").alias("adherent"),
               F.sum(rate_hundredths).alias("rate_sum"),
               F.sum("unique_medications").alias("unique_sum"),
               F.grouping_id().alias("gid")))
    seg_type = F.when(F.col("gid") == 1, "age_group").otherwise("gender")
    seg_value = F.when(F.col("gid") == 1, F.col("age_group")).otherwise(F.col("gender_display"))
    return g.select(
        seg_type.alias("segment_type"), seg_value.alias("segment_value"),
        F.col("n").cast("long").alias("patients_in_group"),
        F.col("adherent").cast("long").alias("adherent_count"),
        half_up_pct("adherent", "n").alias("adherence_pct"),
        half_up_ratio("rate_sum", F.col("n") * 100).alias("avg_active_rate_pct"),
        half_up_mean("unique_sum", "n").alias("avg_unique_medications"))


def mart_medication_cost(medications: DataFrame) -> DataFrame:
    """Per (name, code): prescriptions, active, distinct patients, active share, rank by count.

    Rows with neither name nor code are left out. No price is ingested.
    """
    return ranked_medications(medication_totals(medications))


def medication_totals(medications: DataFrame) -> DataFrame:
    """Per (name, code): prescriptions, active ones and distinct patients."""
    return (medications.filter(F.col("medication_name").isNotNull()
                               | F.col("medication_code").isNotNull())
            .groupBy("medication_name", "medication_code").agg(
                F.count(F.lit(1)).alias("total_prescriptions"),
                F.count_if("is_active").alias("total_active"),
                F.count_distinct("patient_id").alias("patients_prescribed")))


def ranked_medications(totals: DataFrame) -> DataFrame:
    """Drug totals with the active share and the rank by prescriptions."""
    rank = F.rank().over(Window.orderBy(F.col("total_prescriptions").desc()))
    return totals.select(
        "medication_name", "medication_code",
        *[F.col(c).cast("long").alias(c) for c in ("total_prescriptions", "total_active", "patients_prescribed")],
        half_up_pct("total_active", "total_prescriptions").alias("active_rate_pct"),
        rank.cast("long").alias("prescription_rank"))


def mart_encounter_analysis(encounters: DataFrame) -> DataFrame:
    """Per raw class (NULL one class): visits, distinct patients, mean duration, share of visits."""
    return class_shares(class_totals(encounters))


def class_totals(encounters: DataFrame) -> DataFrame:
    """Per raw class: visits, distinct patients and mean duration."""
    agg = encounters.groupBy("encounter_class").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum("duration_minutes").alias("dur_sum"),
        F.count("duration_minutes").alias("dur_n"))
    return agg.select(
        "encounter_class", F.col("total").cast("long").alias("total_encounters"),
        F.col("patients").cast("long").alias("unique_patients"),
        half_up_mean("dur_sum", "dur_n").alias("avg_duration_minutes"))


def class_shares(totals: DataFrame) -> DataFrame:
    """Class totals with each class's share of all visits."""
    all_rows = F.sum("total_encounters").over(Window.partitionBy())
    return totals.select("*", half_up_pct("total_encounters", all_rows).alias("encounter_pct"))
