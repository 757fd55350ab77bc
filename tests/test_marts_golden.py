"""Hand-worked expected values for the marts on a small built data set (as of 2024-01-01)."""

from __future__ import annotations

import datetime as dt

import pytest

from clinlake.plans import marts
from clinlake.plans.layers import ClinicalLayers
from clinlake.schemas import bronze_schema

AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def layers(spark):
    patients = [("p1", None, None, "1980-05-17", "female", None, None, None, AT),
                ("p2", None, None, "2006-12-31", "male", None, None, None, AT),
                ("p3", None, None, None, "unknown", None, None, None, AT)]
    encounters = [
        ("e1", "p1", "2023-01-01T10:00:59-05:00", "2023-01-02T10:01:01-05:00", "finished", "IMP", None, AT),
        ("e2", "p1", "2023-02-01T09:00:00-05:00", "2023-02-01T10:00:00-05:00", "finished", "inpatient", None, AT),
        ("e3", "p1", "2023-03-04T09:00:00-05:00", None, "in-progress", "IMP", None, AT),
        ("e4", "p2", "2023-03-12T01:30:00-05:00", "2023-03-12T03:30:00-04:00", "finished", "AMB", None, AT),
        ("e5", "p9", "2023-05-01T00:00:00Z", "2023-05-01T00:15:00Z", "finished", "emergency", None, AT)]
    conditions = [(cid, pid, None, code, desc, "2023-01-01T00:00:00Z", None, AT) for cid, pid, code, desc in
                  [("c1", "p1", "A", "Alpha"), ("c2", "p1", "A", "Alpha"), ("c3", "p2", "A", "Alpha"),
                   ("c4", "p1", "B", "Beta"), ("c5", "p9", "B", "Beta"), ("c6", "p3", "A", "Alias")]]
    medications = [("m1", "p1", None, "X", "X", None, "active", AT),
                   ("m2", "p1", None, "X", "X", None, "stopped", AT),
                   ("m3", "p1", None, None, None, None, None, AT),
                   ("m4", "p2", None, "Y", "Y", None, "active", AT)]
    bronze = {t: spark.createDataFrame(rows, bronze_schema(t)) for t, rows in
              [("patients", patients), ("encounters", encounters), ("conditions", conditions),
               ("medications", medications)]}
    return ClinicalLayers(bronze, as_of=dt.date(2024, 1, 1))


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_patient_summary(layers):
    s = _by(layers.patient_summary, "patient_id")
    assert (s["p1"]["age_years"], s["p1"]["age_group"], s["p1"]["gender_display"]) == (44, "35-49", "Female")
    assert (s["p2"]["age_years"], s["p2"]["age_group"], s["p2"]["gender_display"]) == (18, "18-34", "Male")
    assert (s["p3"]["age_years"], s["p3"]["age_group"], s["p3"]["gender_display"]) == (None, "65+", "Other")


def test_encounter_stats(layers):
    s = _by(layers.encounter_stats, "patient_id")
    assert set(s) == {"p1", "p2", "p9"}
    p1 = s["p1"]
    assert (p1["total_encounters"], p1["ambulatory_count"], p1["emergency_count"],
            p1["inpatient_count"], p1["avg_duration_minutes"]) == (3, 0, 0, 1, 750.5)
    assert (s["p2"]["total_encounters"], s["p2"]["avg_duration_minutes"]) == (1, 120.0)
    p9 = s["p9"]
    assert (p9["emergency_count"], p9["first_name"], p9["age_group"]) == (1, None, None)


def test_encounter_stats_r4_codes(layers):
    s = _by(marts.mart_encounter_stats(layers.encounters, layers.patient_summary, marts.R4_CLASSES),
            "patient_id")
    assert s["p1"]["inpatient_count"] == 3
    assert s["p2"]["ambulatory_count"] == 1


def test_condition_prevalence(layers):
    p = _by(layers.condition_prevalence, "condition_description")
    assert (p["Alpha"]["affected_patients"], p["Alpha"]["total_occurrences"],
            p["Alpha"]["prevalence_pct"], p["Alpha"]["prevalence_rank"]) == (2, 3, 66.67, 1)
    assert (p["Beta"]["affected_patients"], p["Beta"]["prevalence_pct"],
            p["Beta"]["prevalence_rank"]) == (2, 66.67, 1)
    assert (p["Alias"]["affected_patients"], p["Alias"]["prevalence_pct"],
            p["Alias"]["prevalence_rank"]) == (1, 33.33, 3)
    assert {r["total_patients"] for r in p.values()} == {3}


def test_readmission_windows_day_30_counts_day_31_does_not(layers):
    w = _by(layers.readmission_windows, "encounter_id")
    assert (w["e1"]["days_to_readmission"], w["e1"]["is_readmitted"]) == (30, True)
    assert (w["e2"]["days_to_readmission"], w["e2"]["is_readmitted"]) == (31, False)
    assert (w["e3"]["days_to_readmission"], w["e3"]["is_readmitted"]) == (None, False)
    assert set(w) == {"e1", "e2", "e3"}


def test_medication_adherence(layers):
    a = _by(layers.medication_adherence, "patient_id")
    p1 = a["p1"]
    assert (p1["total_prescriptions"], p1["active_prescriptions"], p1["unique_medications"],
            p1["active_rate_pct"], p1["is_adherent"]) == (3, 1, 1, 33.33, False)
    p2 = a["p2"]
    assert (p2["total_prescriptions"], p2["active_rate_pct"], p2["is_adherent"]) == (1, 100.0, True)


def test_readmission_risk(layers):
    r = _by(layers.readmission_risk, "patient_id")
    assert (r["p1"]["readmission_count"], r["p1"]["readmission_rate_pct"], r["p1"]["risk_level"]) == (1, 33.33, "High")
    for p in ("p2", "p3"):
        assert (r[p]["readmission_count"], r[p]["readmission_rate_pct"], r[p]["risk_level"]) == (0, 0.0, "Low")


def test_adherence_summary(layers):
    s = {(r["segment_type"], r["segment_value"]): r for r in layers.adherence_summary.collect()}
    for key in [("age_group", "35-49"), ("gender", "Female")]:
        r = s[key]
        assert (r["patients_in_group"], r["adherent_count"], r["adherence_pct"],
                r["avg_active_rate_pct"], r["avg_unique_medications"]) == (1, 0, 0.0, 33.33, 1.0)
    for key in [("age_group", "18-34"), ("gender", "Male")]:
        r = s[key]
        assert (r["patients_in_group"], r["adherent_count"], r["adherence_pct"],
                r["avg_active_rate_pct"]) == (1, 1, 100.0, 100.0)
    totals = {}
    for (t, _), r in s.items():
        totals[t] = totals.get(t, 0) + r["patients_in_group"]
    assert totals["age_group"] == totals["gender"]


def test_medication_cost(layers):
    c = _by(layers.medication_cost, "medication_code")
    assert set(c) == {"X", "Y"}
    assert (c["X"]["total_prescriptions"], c["X"]["total_active"], c["X"]["patients_prescribed"],
            c["X"]["active_rate_pct"], c["X"]["prescription_rank"]) == (2, 1, 1, 50.0, 1)
    assert (c["Y"]["total_prescriptions"], c["Y"]["active_rate_pct"], c["Y"]["prescription_rank"]) == (1, 100.0, 2)
