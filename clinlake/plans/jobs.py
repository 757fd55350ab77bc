"""End-to-end jobs: gold build, exports and the full refresh.

Each job publishes its tables as new versions in a `TableStore`: a failed
step leaves the previous versions readable, and later steps do not run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.plans import endpoints, ingest, marts, quality, reports, staging
from clinlake.plans.layers import ClinicalLayers
from clinlake.schemas import BRONZE_TABLES, bronze_schema
from clinlake.session import run_concurrently
from clinlake.storage import TableStore

GOLD_TABLES = ["mart_patient_summary", "mart_encounter_stats", "mart_condition_prevalence",
               "int_readmission_windows", "int_medication_adherence", "mart_readmission_risk",
               "mart_adherence_summary", "mart_medication_cost", "mart_encounter_analysis"]

ENDPOINTS = ["high_risk_patients", "patient_demographics", "patient_adherence",
             "top_conditions", "all_conditions", "top_medications", "medication_adherence",
             "all_medications"]

DASHBOARD = ["population_kpis", "age_distribution", "gender_distribution", "high_risk_by_age",
             "readmission_rate", "risk_distribution", "prescription_status", "top_conditions",
             "top_medications", "medication_adherence"]


def _count_rows(store: TableStore, names: list[str], label: str) -> DataFrame:
    parts = [store.read(n).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(n).alias(label), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _json_counts(spark: SparkSession, store: TableStore, names: list[str],
                 label: str) -> DataFrame:
    # One JSON object per line: counting lines needs no JSON parsing.
    parts = [spark.read.text(store.paths(n)).agg(F.count(F.lit(1)).cast("long")
                                                 .alias("row_count"))
             .select(F.lit(n).alias(label), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layers_from_store(store: TableStore, as_of: dt.date = staging.DEFAULT_AS_OF) -> ClinicalLayers:
    """Clinical layers over the bronze tables held in a store."""
    return ClinicalLayers({t: store.read(t, schema=bronze_schema(t)) for t in BRONZE_TABLES},
                          as_of)


def gold_build(spark: SparkSession, layers: ClinicalLayers, gold: TableStore,
               run_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild the nine mart tables, then store the quality report; rows per mart.

    Current staging rows are written once and every mart reads them, so the
    deduplication runs once per table rather than once per mart.
    """
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    run_concurrently([(lambda v=view: gold.replace(layers.current(v), f"current_{v}"))
                  for view in staging.STAGING_VIEWS])
    patients = gold.read("current_stg_patients")
    encounters = gold.read("current_stg_encounters")
    conditions = gold.read("current_stg_conditions")
    medications = gold.read("current_stg_medications")
    first_wave = {
        "mart_patient_summary": lambda: marts.mart_patient_summary(patients),
        "mart_condition_prevalence": lambda: marts.mart_condition_prevalence(conditions, patients),
        "int_readmission_windows": lambda: marts.int_readmission_windows(encounters),
        "int_medication_adherence": lambda: marts.int_medication_adherence(medications),
        "mart_medication_cost": lambda: marts.mart_medication_cost(medications),
        "mart_encounter_analysis": lambda: marts.mart_encounter_analysis(encounters),
    }
    run_concurrently([(lambda n=n, f=f: gold.replace(f(), n)) for n, f in first_wave.items()])
    summary = gold.read("mart_patient_summary")
    second_wave = {
        "mart_encounter_stats": lambda: marts.mart_encounter_stats(encounters, summary),
        "mart_readmission_risk": lambda: marts.mart_readmission_risk(
            summary, gold.read("int_readmission_windows")),
        "mart_adherence_summary": lambda: marts.mart_adherence_summary(
            gold.read("int_medication_adherence"), summary),
    }
    run_concurrently([(lambda n=n, f=f: gold.replace(f(), n)) for n, f in second_wave.items()])
    gold.replace(quality.stamp_report(quality.quality_report(layers.views), run_at),
                 "quality_report")
    return _count_rows(gold, GOLD_TABLES, "table_name")


def endpoint_results(gold: TableStore) -> dict[str, DataFrame]:
    """The eight named queries over the stored marts."""
    risk = gold.read("mart_readmission_risk")
    summary = gold.read("mart_patient_summary")
    adherence = gold.read("mart_adherence_summary")
    prevalence = gold.read("mart_condition_prevalence")
    cost = gold.read("mart_medication_cost")
    return {
        "high_risk_patients": endpoints.high_risk_patients(risk),
        "patient_demographics": endpoints.patient_demographics(summary),
        "patient_adherence": endpoints.patient_adherence(adherence),
        "top_conditions": endpoints.top_conditions(prevalence),
        "all_conditions": endpoints.all_conditions(prevalence),
        "top_medications": endpoints.top_medications(cost),
        "medication_adherence": endpoints.medication_adherence(adherence),
        "all_medications": endpoints.all_medications(cost),
    }


def dashboard_results(gold: TableStore) -> dict[str, DataFrame]:
    """The ten chart datasets over the stored marts."""
    risk = gold.read("mart_readmission_risk")
    summary = gold.read("mart_patient_summary")
    ep = endpoint_results(gold)
    return {
        "population_kpis": reports.population_kpis(gold.read("current_stg_patients"),
                                                   gold.read("current_stg_encounters")),
        "age_distribution": reports.age_distribution(summary),
        "gender_distribution": reports.gender_distribution(summary),
        "high_risk_by_age": reports.high_risk_by_age(risk),
        "readmission_rate": reports.readmission_rate(risk),
        "risk_distribution": reports.risk_distribution(risk),
        "prescription_status": reports.prescription_status(gold.read("current_stg_medications")),
        "top_conditions": ep["top_conditions"],
        "top_medications": ep["top_medications"],
        "medication_adherence": ep["medication_adherence"],
    }


def endpoint_export(spark: SparkSession, gold: TableStore, out: TableStore) -> DataFrame:
    """Each endpoint's rows as JSON lines in its own folder, nulls kept, in the query's order.

    The sort range-partitions the rows, and part files are numbered in
    partition order, so reading the files in name order gives the query's order.
    """
    results = endpoint_results(gold)
    for name, df in results.items():
        out.replace(df, name, fmt="json", options={"ignoreNullFields": "false"})
    return _json_counts(spark, out, ENDPOINTS, "endpoint")


def dashboard_export(spark: SparkSession, gold: TableStore, out: TableStore) -> DataFrame:
    """Each chart dataset as its own table (a new version per run); rows per dataset."""
    for name, df in dashboard_results(gold).items():
        out.replace(df, name)
    return _count_rows(out, DASHBOARD, "dataset")


def full_refresh_job(spark: SparkSession, bundles: DataFrame, root: str,
                     as_of: dt.date = staging.DEFAULT_AS_OF,
                     loaded_at: dt.datetime = ingest.DEFAULT_LOADED_AT) -> DataFrame:
    """Bundles to bronze, staging views, marts with quality checks, then both exports.

    Steps run in order and stop at the first failure, leaving earlier
    outputs in place. Returns one row per table or export written.
    """
    bronze = TableStore(spark, f"{root}/bronze")
    gold = TableStore(spark, f"{root}/gold")
    ingest.bundle_ingest(spark, bundles, bronze, loaded_at)
    layers = layers_from_store(bronze, as_of)
    staging.publish_views(spark, layers.views)
    gold_build(spark, layers, gold)
    endpoint_export(spark, gold, TableStore(spark, f"{root}/endpoints"))
    dashboard_export(spark, gold, TableStore(spark, f"{root}/dashboard"))
    frames = [
        _count_rows(bronze, BRONZE_TABLES, "name").withColumn("stage", F.lit("bronze")),
        _count_rows(gold, GOLD_TABLES, "name").withColumn("stage", F.lit("gold")),
        _json_counts(spark, TableStore(spark, f"{root}/endpoints"), ENDPOINTS, "name")
        .withColumn("stage", F.lit("endpoint")),
        _count_rows(TableStore(spark, f"{root}/dashboard"), DASHBOARD, "name")
        .withColumn("stage", F.lit("dashboard")),
    ]
    out = frames[0].select("stage", "name", "row_count")
    for f in frames[1:]:
        out = out.unionByName(f.select("stage", "name", "row_count"))
    return out
