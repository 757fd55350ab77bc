"""Screening drugs for diagnoses that begin unusually often soon after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPORT_DAYS = 90
MIN_REPORTS = 3


def _beginnings(rows: DataFrame, code: str, time: str) -> DataFrame:
    """First day of each code per patient."""
    return (rows.filter(F.col("patient_id").isNotNull() & F.col(code).isNotNull() & F.col(time).isNotNull())
            .groupBy("patient_id", code).agg(F.to_date(F.min(time)).alias("day")))


def report_counts(medications: DataFrame, conditions: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """Per drug and condition: patients whose condition began 1 to `days` days after the drug.

    Patients are first reduced to one row per code. Drugs then meet only the
    conditions of the same patient in the same or the following span of `days`
    days, so a patient with many codes is spread over time, and the pairs are
    counted where they arise, before the next shuffle.
    """
    span = F.floor(F.unix_date("day") / F.lit(days))
    drugs = _beginnings(medications, "medication_code", "authored_on").select(
        "patient_id", "medication_code", F.col("day").alias("drug_day"),
        F.explode(F.array(span, span + 1)).alias("span"))
    found = _beginnings(conditions, "condition_code", "onset_date").withColumn("span", span)
    after = F.datediff("day", "drug_day")
    return (drugs.join(found, ["patient_id", "span"]).filter(after.between(1, days))
            .groupBy("medication_code", "condition_code").agg(F.count(F.lit(1)).alias("reports")))


def adverse_event_signals(counts: DataFrame, min_reports: int = MIN_REPORTS) -> DataFrame:
    """Proportional reporting ratio and chi-square of each drug and condition with enough reports.

    `counts` is the result of `report_counts`, best written once: it is read
    for the pairs and again for the number of all reports.
    """
    drug, condition = Window.partitionBy("medication_code"), Window.partitionBy("condition_code")
    totals = counts.withColumns({
        "drug_reports": F.sum("reports").over(drug), "condition_reports": F.sum("reports").over(condition),
        "_all": counts.agg(F.sum("reports")).scalar()}).filter(F.col("reports") >= min_reports)
    a, d, c, n = (F.col(x).cast("double") for x in ("reports", "drug_reports", "condition_reports", "_all"))
    others = F.nullif(c - a, F.lit(0.0)) / F.nullif(n - d, F.lit(0.0))
    margins = F.nullif(d * c * (n - d) * (n - c), F.lit(0.0))
    return totals.select(
        "medication_code", "condition_code", "reports", "drug_reports", "condition_reports",
        ((a / d) / others).alias("prr"), (n * (a * n - d * c) * (a * n - d * c) / margins).alias("chi_square"))
