"""Runnable queries over a data folder holding the bronze and raw tables.

Each function takes a SparkSession and the folder with one Parquet dataset
per table (`patients.parquet`, `fhir_bundles.parquet`, ...) and returns the
query's DataFrame. Jobs that write tables put them in a fresh folder under
the session's shared work root (see `clinlake.session.work_root`).
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.current import current_rows
from clinlake.plans import (
    analytics,
    census,
    drift,
    drug_safety,
    endpoints,
    fhir_export,
    identity,
    jobs,
    ingest,
    loads,
    marts,
    models,
    outcomes,
    patient_records,
    quality,
    reports,
    staging,
)
from clinlake.plans.layers import ClinicalLayers
from clinlake.session import new_run_dir, stable_run_dir
from clinlake.schemas import BRONZE_KEYS, BRONZE_TABLES
from clinlake.sources import staged_csv
from clinlake.sources.tables import read_bronze, read_table
from clinlake.storage import TableStore


def _layers(spark: SparkSession, data_dir: str) -> ClinicalLayers:
    return ClinicalLayers.from_folder(spark, data_dir)


# Staging views

def stg_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).views["stg_patients"]


def stg_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).views["stg_encounters"]


def stg_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).views["stg_conditions"]


def stg_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).views["stg_medications"]


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    folders = {view: f"{data_dir.rstrip('/')}/{table}.parquet" for view, table in staging.STAGING_VIEWS.items()}
    return staging.publish_views(spark, _layers(spark, data_dir).views, folders)


# Marts and intermediate models

def mart_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).patient_summary


def mart_encounter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).encounter_stats


def mart_encounter_stats_r4(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return marts.mart_encounter_stats(L.encounters, L.patient_summary, marts.R4_CLASSES)


def mart_condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).condition_prevalence


def int_readmission_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).readmission_windows


def int_medication_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).medication_adherence


def mart_readmission_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).readmission_risk


def mart_adherence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).adherence_summary


def mart_medication_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).medication_cost


def mart_encounter_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).encounter_analysis


# Named endpoint queries

def high_risk_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoints.high_risk_patients(_layers(spark, data_dir).readmission_risk)


def patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoints.patient_demographics(_layers(spark, data_dir).patient_summary)


def patient_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoints.patient_adherence(_layers(spark, data_dir).adherence_summary)


def top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoints.top_conditions(_layers(spark, data_dir).condition_prevalence)


def all_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoints.all_conditions(_layers(spark, data_dir).condition_prevalence)


def top_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoints.top_medications(_layers(spark, data_dir).medication_cost)


def medication_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoints.medication_adherence(_layers(spark, data_dir).adherence_summary)


def all_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoints.all_medications(_layers(spark, data_dir).medication_cost)


# Dashboard datasets

def population_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return reports.population_kpis(L.views["stg_patients"], L.encounters)


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.age_distribution(_layers(spark, data_dir).patient_summary)


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gender_distribution(_layers(spark, data_dir).patient_summary)


def high_risk_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_risk_by_age(_layers(spark, data_dir).readmission_risk)


def readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.readmission_rate(_layers(spark, data_dir).readmission_risk)


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_distribution(_layers(spark, data_dir).readmission_risk)


def prescription_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.prescription_status(_layers(spark, data_dir).medications)


# Quality checks

def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_keys(_layers(spark, data_dir).views)


def check_not_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null_keys(_layers(spark, data_dir).views)


def check_gender_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_gender_values(_layers(spark, data_dir).views["stg_patients"])


def check_encounter_patient_link(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _layers(spark, data_dir).views
    return quality.check_encounter_patient_link(v["stg_encounters"], v["stg_patients"])


def check_medication_code_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_medication_code_null(_layers(spark, data_dir).views["stg_medications"])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven checks; the report is also stored with its run time under the work root."""
    store = TableStore(spark, new_run_dir(spark, "quality-report"))
    return quality.store_report(_layers(spark, data_dir).views, store)


# FHIR bundle files

def _bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fhir_bundles")


def read_bundle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.read_bundle_files(_bundles(spark, data_dir))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_counts(_bundles(spark, data_dir))


def bundle_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparseable bundle files; their text is written to a quarantine table under the work root."""
    store = TableStore(spark, new_run_dir(spark, "bundle-quarantine"))
    return ingest.write_quarantine(_bundles(spark, data_dir), store)


def bundle_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.bundle_resources(_bundles(spark, data_dir))


def fhir_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.fhir_patients(_bundles(spark, data_dir))


def fhir_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.fhir_encounters(_bundles(spark, data_dir))


def fhir_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.fhir_conditions(_bundles(spark, data_dir))


def fhir_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.fhir_medications(_bundles(spark, data_dir))


def bundle_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery into a fresh bronze folder under the work root."""
    store = TableStore(spark, new_run_dir(spark, "bundle-ingest"))
    return ingest.bundle_ingest(spark, _bundles(spark, data_dir), store)


def bundle_ingest_resume(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Restartable ingest: a rerun under the same run name resumes where it stopped.

    Without a name, a run belongs to the delivered files (their names and
    times), so another delivery in the same folder starts afresh. Name the
    run to keep adding to the same tables as files arrive.
    """
    files = _bundles(spark, data_dir)
    if run is None:
        run = f"{data_dir.rstrip('/')} {ingest.delivery_fingerprint(files)}"
    store = TableStore(spark, stable_run_dir(spark, "bundle-resume", run))
    return ingest.bundle_ingest_resume(spark, files, store)


# Staged CSV loads, exports and merges

def _bronze(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_bronze(spark, data_dir, t) for t in BRONZE_TABLES}


def staged_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged CSV lines into bronze tables in a fresh folder under the work root."""
    store = TableStore(spark, new_run_dir(spark, "staged-csv-load"))
    return loads.staged_csv_load(spark, read_table(spark, data_dir, "staged_csv_lines"), store)


def bronze_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "bronze-csv-export"))
    return loads.bronze_csv_export(spark, _bronze(spark, data_dir), store)


def bronze_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "bronze-current"))
    return loads.bronze_current_rows(spark, _bronze(spark, data_dir), store)


def bronze_patient_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "patient-upsert"))
    return loads.bronze_patient_upsert(
        spark, read_bronze(spark, data_dir, "patients"),
        read_table(spark, data_dir, "staged_csv_lines"), _bundles(spark, data_dir), store)


def bronze_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "delivery-upsert"))
    return loads.bronze_delivery_upsert(
        spark, _bronze(spark, data_dir), read_table(spark, data_dir, "staged_csv_lines"),
        _bundles(spark, data_dir), store)


# Analyses

def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return analytics.patient_timeline(L.encounters, L.conditions, L.medications)


def condition_prevalence_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return analytics.condition_prevalence_by_segment(L.conditions, L.patient_summary)


def condition_prevalence_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return analytics.condition_prevalence_by_state(L.conditions, L.patients)


def encounter_volume_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.encounter_volume_monthly(_layers(spark, data_dir).encounters)


def readmission_rate_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.readmission_rate_yearly(_layers(spark, data_dir).readmission_windows)


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.comorbidity_pairs(_layers(spark, data_dir).conditions)


def readmission_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return analytics.readmission_by_condition(L.readmission_windows, L.conditions)


def polypharmacy_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return analytics.polypharmacy_patients(L.medications, L.patient_summary)


def co_prescribed_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return analytics.co_prescribed_medications(L.conditions, L.medications)


def visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.visit_gaps(_layers(spark, data_dir).encounters)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return analytics.orphan_facts(L.patients, L.encounters, L.conditions, L.medications)


def encounter_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous current encounters; the rows are also written to a quarantine table."""
    L = _layers(spark, data_dir)
    current = current_rows(L.bronze["encounters"], "encounter_id")
    anomalies = analytics.encounter_time_anomalies(current)
    store = TableStore(spark, new_run_dir(spark, "encounter-quarantine"))
    store.replace(anomalies, "quarantine_encounters")
    return store.read("quarantine_encounters")


def patient_rollup_state_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.patient_rollup_state_age(_layers(spark, data_dir).patient_summary)


def readmission_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.readmission_episodes(_layers(spark, data_dir).readmission_links)


def patient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return analytics.patient_profile(L.patient_summary, L.encounter_stats, L.conditions,
                                     L.medication_adherence, L.readmission_risk)


def condition_incidence_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.condition_incidence_yearly(_layers(spark, data_dir).conditions)


def medication_trend_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.medication_trend_yearly(_layers(spark, data_dir).medications)


def approx_condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_condition_prevalence(_layers(spark, data_dir).conditions)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_duration_quantiles(_layers(spark, data_dir).encounters)


def approx_top_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_top_medications(_layers(spark, data_dir).medications)


def approx_monthly_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_monthly_active_patients(_layers(spark, data_dir).encounters)


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters over current bronze patients, accepted staged CSV patients and bundle patients."""
    L = _layers(spark, data_dir)
    cols = ["patient_id", "last_name", "birth_date", "postal_code"]
    bronze = current_rows(L.bronze["patients"], "patient_id").select(
        F.lit("bronze").alias("source"), *cols)
    parsed = staged_csv.parse_staged_lines(read_table(spark, data_dir, "staged_csv_lines"))
    csv = staged_csv.accepted_rows(parsed, "patients").select(F.lit("csv").alias("source"), *cols)
    bundle = ingest.fhir_patients(_bundles(spark, data_dir)).select(
        F.lit("bundle").alias("source"), *cols)
    return identity.patient_identity_clusters(bronze.unionByName(csv).unionByName(bundle))


def golden_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged persons; they, the person of each patient id and the linked facts are written under the work root."""
    current = _current(spark, data_dir)
    delivered = loads.delivered_all(read_table(spark, data_dir, "staged_csv_lines"), _bundles(spark, data_dir))
    records = identity.source_records(current.pop("patients"), loads.delivered_rows(delivered, "patients"))
    return identity.write_people(records, current, TableStore(spark, new_run_dir(spark, "people")))


def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return models.readmission_risk_model(L.readmission_links, L.patients, L.conditions,
                                         L.medications)


def adherence_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return models.adherence_risk_model(L.medications, L.patients, L.conditions)


def _current(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: current_rows(df, BRONZE_KEYS[t]) for t, df in _bronze(spark, data_dir).items()}


def length_of_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.length_of_stay_quantiles(_layers(spark, data_dir).encounters)


def medication_days_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    dispenses = current_rows(read_table(spark, data_dir, "medication_dispenses"), "dispense_id")
    return outcomes.medication_days_covered(_layers(spark, data_dir).medications, dispenses)


def treatment_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    dispenses = current_rows(read_table(spark, data_dir, "medication_dispenses"), "dispense_id")
    fills = outcomes.counted_fills(_layers(spark, data_dir).medications, dispenses)
    return outcomes.treatment_persistence(outcomes.treatment_lengths(fills))


def hospital_census_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatients day by day; stays left out for their times are written under the work root."""
    stays = census.inpatient_stays(_layers(spark, data_dir).encounters)
    store = TableStore(spark, new_run_dir(spark, "hospital-census"))
    store.replace(stays.filter(F.col("left_out").isNotNull()), "stays_left_out")
    return census.hospital_census_daily(stays.filter(F.col("left_out").isNull()))


def adverse_event_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals from report counts, which are written under the work root."""
    L = _layers(spark, data_dir)
    store = TableStore(spark, new_run_dir(spark, "drug-safety"))
    store.replace(drug_safety.report_counts(L.medications, L.conditions), "report_counts")
    return drug_safety.adverse_event_signals(store.read("report_counts"))


def unplanned_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stays of the measure; its yearly table is written under the work root."""
    discharges = current_rows(read_table(spark, data_dir, "encounter_discharges"), "encounter_id")
    store = TableStore(spark, new_run_dir(spark, "unplanned-readmissions"))
    store.replace(outcomes.unplanned_readmissions(_layers(spark, data_dir).readmission_links, discharges), "stays")
    stays = store.read("stays")
    store.replace(outcomes.unplanned_readmissions_yearly(stays), "yearly")
    return stays.drop("encounter_end")


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "patient-history"))
    return patient_records.update_patient_history(read_bronze(spark, data_dir, "patients"), store)


def patient_link_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "link-repair"))
    return patient_records.write_repaired_links(_current(spark, data_dir), store)


def deidentified_extract(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """The written extract. Without a secret, one is made up for this run and forgotten."""
    L = _layers(spark, data_dir)
    events = analytics.patient_events(L.encounters, L.conditions, L.medications)
    store = TableStore(spark, new_run_dir(spark, "deidentified"))
    store.replace(patient_records.deidentified_extract(events, L.patient_summary, secret or secrets.token_hex(32)), "events")
    return store.read("events")


def fhir_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_export.fhir_bulk_export(_current(spark, data_dir), TableStore(spark, new_run_dir(spark, "fhir-export")))


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of known patients; their sizes, means and the model are saved under the work root."""
    L = _layers(spark, data_dir)
    profile = analytics.patient_profile(L.patient_summary, L.encounter_stats, L.conditions,
                                        L.medication_adherence, L.readmission_risk)
    care_use = models.care_use(profile, L.readmission_risk, L.medication_adherence)
    return models.patient_segments(care_use, new_run_dir(spark, "segments"))


# Jobs

def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts of the data folder's bronze tables into a fresh gold folder."""
    gold = TableStore(spark, new_run_dir(spark, "gold"))
    return jobs.gold_build(spark, _layers(spark, data_dir), gold)


def _built_gold(spark: SparkSession, data_dir: str) -> TableStore:
    gold = TableStore(spark, new_run_dir(spark, "gold"))
    jobs.gold_build(spark, _layers(spark, data_dir), gold)
    return gold


def endpoint_export(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = _built_gold(spark, data_dir)
    return jobs.endpoint_export(spark, gold, TableStore(spark, new_run_dir(spark, "endpoints")))


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = _built_gold(spark, data_dir)
    return jobs.dashboard_export(spark, gold, TableStore(spark, new_run_dir(spark, "dashboard")))


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundles of the data folder through bronze, marts and exports in a fresh folder."""
    return jobs.full_refresh_job(spark, _bundles(spark, data_dir),
                                 new_run_dir(spark, "full-refresh"))


# Further data-quality views

def feed_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the watched columns; their monthly value counts are written under the work root."""
    store = TableStore(spark, new_run_dir(spark, "feed-drift"))
    counts = [drift.value_counts(read_table(spark, data_dir, table), table, columns)
              for table, columns in drift.WATCHED_COLUMNS.items()]
    store.replace(reduce(DataFrame.unionByName, counts), "value_counts")
    return drift.feed_value_drift(store.read("value_counts"))


def condition_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.condition_code_conflicts(_layers(spark, data_dir).conditions)


def resent_bundle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.resent_bundle_files(_bundles(spark, data_dir))


def readmission_interval_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.readmission_interval_histogram(_layers(spark, data_dir).readmission_windows)


def length_of_stay_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.length_of_stay_by_class(_layers(spark, data_dir).encounters)
