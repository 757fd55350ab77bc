"""Data-quality checks on the staging views.

Each check returns the offending values or counts; an empty result, or a
zero count, passes. Fact-side checks aggregate first, so a patient with a
large share of the rows is reduced to one row before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions import half_up_pct
from clinlake.plans.staging import STAGING_KEYS

# Accepted patient gender codes; case and spaces matter.
ACCEPTED_GENDERS = ["male", "female", "other", "unknown"]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_unique_keys(views: dict[str, DataFrame]) -> DataFrame:
    """Non-null key values held by more than one row, per view."""
    parts = []
    for view, key in STAGING_KEYS.items():
        parts.append(views[view].filter(F.col(key).isNotNull()).groupBy(key)
                     .agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
                     .select(F.lit(view).alias("table_name"), F.col(key).alias("key_value"),
                             F.col("copies").cast("long").alias("copies")))
    return _union(parts)


def check_not_null_keys(views: dict[str, DataFrame]) -> DataFrame:
    """Rows without a key, per view; all four views always present."""
    parts = [views[view].agg(F.count_if(F.col(key).isNull()).cast("long").alias("null_rows"))
             .select(F.lit(view).alias("table_name"), F.lit(key).alias("key_column"), "null_rows")
             for view, key in STAGING_KEYS.items()]
    return _union(parts)


def check_gender_values(patients: DataFrame, accepted: list[str] = ACCEPTED_GENDERS) -> DataFrame:
    """Gender texts outside the accepted domain, with their row counts; NULL ignored."""
    return (patients.filter(F.col("gender").isNotNull() & ~F.col("gender").isin(accepted))
                    .groupBy("gender").agg(F.count(F.lit(1)).cast("long").alias("row_count")))


def check_encounter_patient_link(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Encounter patient ids with no patient row (exact text), with their encounter rows."""
    per_id = (encounters.filter(F.col("patient_id").isNotNull()).groupBy("patient_id")
              .agg(F.count(F.lit(1)).cast("long").alias("encounter_rows")))
    known = patients.select("patient_id").filter(F.col("patient_id").isNotNull())
    return per_id.join(known, "patient_id", "left_anti")


def check_medication_code_null(medications: DataFrame) -> DataFrame:
    """Prescriptions without a drug code: count, total and share."""
    agg = medications.agg(F.count_if(F.col("medication_code").isNull()).cast("long").alias("n"),
                          F.count(F.lit(1)).cast("long").alias("t"))
    return agg.select(F.col("n").alias("null_rows"), F.col("t").alias("total_rows"),
                      half_up_pct("n", "t").alias("null_pct"))


def quality_report(views: dict[str, DataFrame]) -> DataFrame:
    """The eleven staging checks with failures and pass / warn / error.

    Each table is read once per key that its checks group by. Patients and
    the patient ids of encounters are counted together, which settles the
    patients' own checks and the link in one pass.
    """
    patients, encounters = views["stg_patients"], views["stg_encounters"]
    gender = F.col("gender").isNotNull() & ~F.col("gender").isin(ACCEPTED_GENDERS)
    ids = patients.select("patient_id", F.lit(1).alias("own"), gender.cast("int").alias("bad")).unionByName(
        encounters.select("patient_id", F.lit(0).alias("own"), F.lit(0).alias("bad")))
    people = ids.groupBy("patient_id").agg(
        F.sum("own").alias("copies"), F.sum("bad").alias("bad"), F.count_if(F.col("own") == 0).alias("visits"))
    unlinked = F.when(F.col("patient_id").isNotNull() & (F.col("copies") == 0), F.col("visits"))
    parts = [_checks(people, "stg_patients", "patient_id", [
        ("stg_patients", "gender", "accepted_values", "error", F.sum("bad")),
        ("stg_encounters", "patient_id", "relationships", "error", F.sum(unlinked))])]
    copies = F.count(F.lit(1)).alias("copies")
    for view in ("stg_encounters", "stg_conditions"):
        parts.append(_checks(views[view].groupBy(STAGING_KEYS[view]).agg(copies), view, STAGING_KEYS[view], []))
    drugs = views["stg_medications"].groupBy("medication_id").agg(
        copies, F.count_if(F.col("medication_code").isNull()).alias("no_code"))
    parts.append(_checks(drugs, "stg_medications", "medication_id", [
        ("stg_medications", "medication_code", "not_null", "warn", F.sum("no_code"))]))
    return _union(parts)


def stamp_report(report: DataFrame, run_at: dt.datetime) -> DataFrame:
    """The report with the time of the run that produced it."""
    return report.withColumn("run_at", F.lit(run_at).cast("timestamp"))


def store_report(views: dict[str, DataFrame], store, run_at: dt.datetime | None = None,
                 name: str = "quality_report") -> DataFrame:
    """Run the checks, store the report with its run time, and return its rows."""
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    store.replace(stamp_report(quality_report(views), run_at), name)
    return store.read(name).drop("run_at")


def _checks(per_key: DataFrame, view: str, key: str, more: list[tuple]) -> DataFrame:
    """Report rows of the key's own checks and `more` ones, from one row per key with its `copies`."""
    known = F.col(key).isNotNull()
    checks = [(view, key, "unique", "error", F.count_if(known & (F.col("copies") > 1))),
              (view, key, "not_null", "error", F.sum(F.when(~known, F.col("copies")))), *more]
    counted = per_key.agg(*[F.coalesce(failures, F.lit(0)).cast("long").alias(f"f{i}")
                            for i, (*_, failures) in enumerate(checks)])
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     F.lit(check).alias("check_name"), F.lit(severity).alias("severity"),
                     F.col(f"f{i}").alias("failures"),
                     F.when(F.col(f"f{i}") == 0, "pass").otherwise(severity).alias("status"))
            for i, (table, column, check, severity, _) in enumerate(checks)]
    return counted.select(F.inline(F.array(*rows)))


def condition_code_conflicts(conditions: DataFrame) -> DataFrame:
    """Condition codes recorded with more than one description (NULL counts as one).

    `description_texts` lists the non-null texts, sorted.

    One code under several descriptions splits its prevalence over several
    mart rows; this lists each such code with its descriptions and rows.
    """
    per = (conditions.filter(F.col("condition_code").isNotNull())
           .groupBy("condition_code", "condition_description")
           .agg(F.count(F.lit(1)).alias("rows")))
    agg = per.groupBy("condition_code").agg(
        F.count(F.lit(1)).cast("long").alias("descriptions"),
        F.sum("rows").cast("long").alias("rows"),
        F.sort_array(F.collect_list("condition_description")).alias("description_texts"))
    return agg.filter(F.col("descriptions") > 1)
