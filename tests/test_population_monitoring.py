"""Census, persistence, safety signals, drift and outcome measures on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinlake.plans import census, drift, drug_safety, outcomes


def _time(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def _stays(spark, rows):
    schema = "encounter_class string, encounter_start timestamp_ntz, encounter_end timestamp_ntz"
    return spark.createDataFrame([(c, _time(s), _time(e)) for c, s, e in rows], schema)


def test_census_counts_beds_at_each_moment(spark):
    stays = census.inpatient_stays(_stays(spark, [
        ("IMP", "2024-03-01T10:00:00", "2024-03-04T00:00:00"),
        ("inpatient", "2024-03-01T12:00:00", "2024-03-01T14:00:00"),
        ("IMP", "2024-03-01T14:00:00", "2024-03-01T15:00:00"),      # starts as the last one ends
        ("IMP", "2024-03-04T00:00:00", "2024-03-04T00:00:00"),      # takes no bed
        ("AMB", "2024-03-01T10:00:00", "2024-03-09T10:00:00"),
        ("IMP", "2024-03-02T10:00:00", None),
        ("IMP", "2024-03-02T10:00:00", "2024-03-02T09:00:00")]))
    left_out = sorted(r["left_out"] for r in stays.filter("left_out is not null").collect())
    assert left_out == ["end_before_start", "no_end"]
    days = census.hospital_census_daily(stays.filter("left_out is null")).orderBy("day").collect()
    assert [tuple(d)[1:] for d in days] == [(3, 2, 1, 2), (0, 0, 1, 1), (0, 0, 1, 1), (1, 2, 0, 0)]
    assert [d["day"].day for d in days] == [1, 2, 3, 4]


def test_census_without_stays_is_empty(spark):
    assert census.hospital_census_daily(_stays(spark, [])).count() == 0


def _fills(spark, rows):
    return spark.createDataFrame([(p, m, dt.date.fromisoformat(d), s) for p, m, d, s in rows],
                                 "patient_id string, medication_code string, day date, supply int")


def test_treatment_ends_at_the_first_long_gap(spark):
    fills = _fills(spark, [
        ("early", "m", "2024-01-01", 30), ("early", "m", "2024-01-11", 30),   # used up on day 60, 29 February
        ("gap30", "m", "2024-01-01", 10), ("gap30", "m", "2024-02-09", 10),   # 30 days after the last day
        ("gap31", "m", "2024-01-01", 10), ("gap31", "m", "2024-02-10", 10), ("gap31", "m", "2024-02-11", 90),
        ("runs", "m", "2024-12-01", 5)])
    got = {r["patient_id"]: (r["length"], r["stopped"]) for r in outcomes.treatment_lengths(fills).collect()}
    assert got == {"early": (60, True), "gap30": (49, True), "gap31": (10, True), "runs": (5, False)}


def test_persistence_allows_for_running_treatments(spark):
    lengths = spark.createDataFrame(
        [("a", "m", 10, True), ("b", "m", 20, False), ("c", "m", 40, True), ("d", "m", 400, True)],
        "patient_id string, medication_code string, length long, stopped boolean")
    got = {r["day"]: (r["patients"], r["longer"], r["persistent_share"])
           for r in outcomes.treatment_persistence(lengths).collect()}
    assert got[30] == (4, 2, pytest.approx(0.75))
    assert got[90] == (4, 1, pytest.approx(0.75 * 0.5))
    assert got[365] == (4, 1, pytest.approx(0.375))


def test_reports_count_first_events_within_the_window(spark):
    drugs = [("p", "x", "2024-01-01T23:59:59"), ("p", "x", "2024-05-01T00:00:00"), ("q", "x", "2024-01-01T00:00:00"),
             ("r", "x", None), (None, "x", "2024-01-01T00:00:00")]
    found = [("p", "next_day", "2024-01-02T00:00:00"), ("p", "same_day", "2024-01-01T23:59:59"),
             ("q", "day_90", "2024-03-31T10:00:00"), ("q", "day_91", "2024-04-01T00:00:00"),
             ("p", "known", "2023-01-01T00:00:00"), ("p", "known", "2024-01-05T00:00:00")]
    medications = spark.createDataFrame([(p, c, _time(t)) for p, c, t in drugs],
                                        "patient_id string, medication_code string, authored_on timestamp_ntz")
    conditions = spark.createDataFrame([(p, c, _time(t)) for p, c, t in found],
                                       "patient_id string, condition_code string, onset_date timestamp_ntz")
    got = {tuple(r) for r in drug_safety.report_counts(medications, conditions).collect()}
    assert got == {("x", "next_day", 1), ("x", "day_90", 1)}


def test_signals_compare_a_drug_with_all_others(spark):
    counts = spark.createDataFrame([("x", "rash", 6), ("x", "cough", 4), ("y", "rash", 3), ("y", "cough", 87)],
                                   "medication_code string, condition_code string, reports long")
    got = {(r["medication_code"], r["condition_code"]): r for r in drug_safety.adverse_event_signals(counts).collect()}
    rash = got["x", "rash"]
    assert (rash["reports"], rash["drug_reports"], rash["condition_reports"]) == (6, 10, 9)
    assert rash["prr"] == pytest.approx((6 / 10) / (3 / 90))
    assert rash["chi_square"] == pytest.approx(100 * (6 * 87 - 4 * 3) ** 2 / (10 * 90 * 9 * 91))
    alone = drug_safety.adverse_event_signals(counts.filter("medication_code = 'x'")).collect()
    assert {(r["prr"], r["chi_square"]) for r in alone} == {(None, None)}


def test_drift_measures_the_shift_of_the_mix(spark):
    rows = [("2024-01-31T23:30:00", "a")] * 3 + [("2024-01-01T00:00:00", None)] + [
        ("2024-03-01T00:00:00", "a"), ("2024-03-02T00:00:00", "b"), ("2024-04-01T00:00:00", "c")]
    loaded = spark.createDataFrame(rows, "at string, code string").select(
        F.to_timestamp(F.concat("at", F.lit("Z"))).alias("_loaded_at"), "code")
    got = drift.feed_value_drift(drift.value_counts(loaded, "conditions", ["code"])).orderBy("month").collect()
    assert [tuple(r)[3:6] for r in got] == [(4, 1, 1), (2, 0, 1), (1, 0, 1)]
    # March: a falls from 3/4 to 1/2, NULL from 1/4 to 0, b rises from 0 to 1/2.
    assert [r["shift"] for r in got] == [None, pytest.approx(0.5), pytest.approx(1.0)]


def test_days_covered_carry_early_refills_forward(spark):
    medications = spark.createDataFrame([("m1", "p", "x"), ("m2", None, "x")],
                                        "medication_id string, patient_id string, medication_code string")
    fills = [("m1", "2024-12-02T09:00:00Z", "10", "completed"), ("m1", "2024-12-07T09:00:00Z", "10", "completed"),
             ("m1", "2024-12-30T09:00:00Z", "30", "completed"), ("m1", "2024-12-20T09:00:00Z", "5", "cancelled"),
             ("m1", "2024-12-20T09:00:00Z", "0", "completed"), ("m1", "soon", "5", "completed"),
             ("m2", "2024-12-20T09:00:00Z", "5", "completed")]
    dispenses = spark.createDataFrame(fills, "medication_id string, dispensed_on string, days_supply string, status string")
    [row] = outcomes.medication_days_covered(medications, dispenses).collect()
    # 2 to 21 December without a break, then 30 and 31 December, of 30 days.
    assert (row["fills"], row["period_days"], row["covered_days"]) == (3, 30, 22)
    assert (row["pdc_pct"], row["is_adherent"]) == (73.33, False)


def test_only_the_next_stay_decides_a_readmission(spark):
    links = spark.createDataFrame(
        [("a", "p", _time("2024-01-05T00:00:00"), "b", True), ("b", "p", _time("2024-01-20T00:00:00"), "c", True),
         ("c", "p", _time("2024-02-02T00:00:00"), None, False), ("d", "q", None, None, False),
         ("e", "r", _time("2024-01-05T00:00:00"), "f", True), ("f", "r", _time("2024-01-09T00:00:00"), None, False)],
        "encounter_id string, patient_id string, encounter_end timestamp_ntz, next_encounter_id string, is_readmitted boolean")
    discharges = spark.createDataFrame(
        [("a", "home", "false"), ("b", "home", "true"), ("c", "home", "false"), ("e", "exp", "false")],
        "encounter_id string, discharge_disposition string, planned_admission string")
    stays = outcomes.unplanned_readmissions(links, discharges)
    got = {r["encounter_id"]: (r["exclusion"], r["outcome"]) for r in stays.collect()}
    assert got == {"a": (None, "planned"), "b": (None, "unplanned"), "c": (None, "none"), "d": ("open", None),
                   "e": ("died", None), "f": (None, "none")}
