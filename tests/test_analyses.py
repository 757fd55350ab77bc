"""Analyses with no result SQL, checked against brute-force versions and laws."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clinlake import queries
from clinlake.plans import analytics, identity, models
from clinlake.plans.layers import ClinicalLayers


@pytest.fixture(scope="module")
def layers(spark, sf001):
    return ClinicalLayers.from_folder(spark, sf001)


def test_readmission_episodes_match_chains(layers):
    links = layers.readmission_links.collect()
    got = {r["encounter_id"]: r for r in analytics.readmission_episodes(
        layers.readmission_links).collect()}
    by_patient = defaultdict(list)
    for r in links:
        by_patient[r["patient_id"]].append(r)
    for stays in by_patient.values():
        stays.sort(key=lambda r: (r["encounter_start"], r["encounter_id"]))
        chain = []
        for i, s in enumerate(stays):
            if i == 0 or not stays[i - 1]["is_readmitted"]:
                chain = []
            chain.append(s)
            if s["is_readmitted"] and i + 1 < len(stays):
                continue
            for pos, c in enumerate(chain, start=1):
                g = got[c["encounter_id"]]
                assert (g["episode_id"], g["episode_seq"], g["episode_stays"]) == (
                    chain[0]["encounter_id"], pos, len(chain))
    assert len(got) == len(links)


def test_encounter_time_anomalies(spark):
    rows = [("a", "2023-01-01T10:00:00Z", "2023-01-01T09:00:00Z", "finished"),
            ("b", None, None, "in-progress"),
            ("c", "2023-01-01T10:00:00Z", "soon", "finished"),
            ("d", "2023-01-01T10:00:00Z", "2023-03-01T10:00:00Z", "finished"),
            ("e", "2023-01-01T10:00:00Z", "2023-01-01T11:00:00Z", "finished")]
    df = spark.createDataFrame(rows, "encounter_id string, start string, end string, status string")
    got = sorted((r["encounter_id"], r["anomaly"]) for r in
                 analytics.encounter_time_anomalies(df).collect())
    assert got == [("a", "end_before_start"), ("b", "missing_start"), ("b", "open"),
                   ("c", "bad_end"), ("d", "long_stay")]


def test_visit_gaps_brute_force(layers):
    rows = layers.encounters.filter("patient_id is not null and encounter_start is not null").collect()
    by = defaultdict(list)
    for r in rows:
        by[r["patient_id"]].append((r["encounter_start"], r["encounter_id"]))
    got = {r["patient_id"]: r for r in analytics.visit_gaps(layers.encounters).collect()}
    for pid, v in by.items():
        v.sort()
        if len(v) < 2:
            assert pid not in got
            continue
        gaps = [(b[0] - a[0]).total_seconds() / 86400 for a, b in zip(v, v[1:])]
        assert got[pid]["visits"] == len(v)
        assert got[pid]["max_gap_days"] == pytest.approx(max(gaps))
        assert got[pid]["mean_gap_days"] == pytest.approx(sum(gaps) / len(gaps))


def test_identity_clusters_brute_force(spark):
    # Made-up patient records for the test.
    rows = [("bronze", "a", "Smith", "1980-01-01", "02134"),
            ("csv", "b", " smith ", "1980-01-01", "02134-1111"),
            ("bundle", "c", "Jones", "1990-01-01", None),
            ("bundle", "a", "Other", "1970-01-01", "99999"),
            ("csv", "d", "Café", "1975-05-05", "11111"),
            ("bronze", "e", "Café", "1975-05-05", "11111"),
            ("bronze", "f", None, "1975-05-05", "11111")]
    df = spark.createDataFrame(rows, "source string, patient_id string, last_name string, "
                                     "birth_date string, postal_code string")
    got = {(r["source"], r["patient_id"]): (r["cluster_id"], r["cluster_ids"])
           for r in identity.patient_identity_clusters(df).collect()}
    assert got[("bronze", "a")] == ("a", 2) and got[("csv", "b")] == ("a", 2)
    assert got[("bundle", "a")] == ("a", 2)
    assert got[("bundle", "c")] == ("c", 1)
    assert got[("csv", "d")] == ("d", 2) and got[("bronze", "e")] == ("d", 2)
    assert got[("bronze", "f")] == ("f", 1)


def test_timeline_is_gapless(spark, sf001):
    t = queries.patient_timeline(spark, sf001)
    bad = (t.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("m"),
                                       F.min("seq").alias("lo"))
           .filter("n != m or lo != 1").count())
    assert bad == 0


def test_approximations_within_bounds(spark, sf001, layers):
    est = {r["condition_code"]: r["est_patients"] for r in
           queries.approx_condition_prevalence(spark, sf001).collect()}
    exact = {r["condition_code"]: r["n"] for r in layers.conditions.filter(
        "patient_id is not null and condition_code is not null").groupBy("condition_code").agg(
        F.count_distinct("patient_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n
    q = {r["encounter_class"]: r for r in queries.approx_duration_quantiles(spark, sf001).collect()}
    durations = defaultdict(list)
    for r in layers.encounters.filter("duration_minutes is not null").collect():
        durations[r["encounter_class"]].append(r["duration_minutes"])
    for cls, vals in durations.items():
        vals.sort()
        n = len(vals)
        for col, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            v = q[cls][col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1
    top = {r["medication_code"]: r["est_prescriptions"] for r in
           queries.approx_top_medications(spark, sf001).collect()}
    coded = layers.medications.filter("medication_code is not null")
    n = coded.count()
    counts = {r["medication_code"]: r["count"] for r in coded.groupBy("medication_code").count().collect()}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in top
        if c < 0.009 * n:
            assert code not in top
    for code, e in top.items():
        assert abs(e - counts[code]) <= 0.001 * n


def test_risk_models_score_everything_and_beat_chance(spark, data_root):
    # sf0.1 gives about 900 held-out stays; the smaller folders hold too few for an AUC.
    sf = f"{data_root}/sf0.1"
    big = ClinicalLayers.from_folder(spark, sf)
    scored = queries.readmission_risk_model(spark, sf)
    assert scored.count() == big.readmission_windows.count()
    assert scored.filter("score < 0 or score > 1").count() == 0
    assert models.held_out_auc(scored) > 0.6
    adh = queries.adherence_risk_model(spark, sf)
    assert adh.count() == big.patients.count()
    known = {r["actual"]: r["count"] for r in adh.filter("held_out").groupBy("actual").count().collect()}
    assert min(known[True], known[False]) >= 15
    assert models.held_out_auc(adh) > 0.6


def test_later_prescriptions_do_not_change_a_stay(layers):
    stay = layers.readmission_links.orderBy("encounter_start", "encounter_id").limit(1)
    start = stay.first()["encounter_start"]
    everything, before = (models.readmission_features(stay, layers.patients, layers.conditions, m).first()
                          for m in (layers.medications, layers.medications.filter(F.col("authored_on") < F.lit(start))))
    assert everything == before


def test_prior_diagnoses_counts_only_earlier_onsets(layers):
    f = {r["encounter_id"]: r["prior_diagnoses"] for r in models.readmission_features(
        layers.readmission_links, layers.patients, layers.conditions,
        layers.medications).collect()}
    firsts = defaultdict(dict)
    for r in layers.conditions.filter("patient_id is not null and onset_date is not null "
                                      "and condition_code is not null").collect():
        cur = firsts[r["patient_id"]].get(r["condition_code"])
        if cur is None or r["onset_date"] < cur:
            firsts[r["patient_id"]][r["condition_code"]] = r["onset_date"]
    for s in layers.readmission_links.collect():
        want = sum(1 for t in firsts[s["patient_id"]].values() if t < s["encounter_start"])
        assert f[s["encounter_id"]] == want
