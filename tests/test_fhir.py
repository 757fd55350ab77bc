"""Bundle files: outcomes, resource extraction and the ingest jobs, on built bundles."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clinlake.plans import ingest
from clinlake.storage import TableStore

T0 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def _patient(pid, given=("A", "B"), family="Fam", **extra):
    name = [{"given": list(given), "family": family}] if given is not None else [{"family": family}]
    r = {"resourceType": "Patient", "id": pid, "name": name, "birthDate": "1980",
         "gender": "female", "address": [{"city": "C", "state": "S", "postalCode": "02134"}]}
    r.update(extra)
    return r


def _encounter(eid, ref, **extra):
    r = {"resourceType": "Encounter", "id": eid, "subject": {"reference": ref},
         "period": {"start": "2023-01-01T10:00:00-05:00", "end": "2023-01-01T11:00:00-05:00"},
         "status": "finished", "class": {"code": "IMP"}, "type": [{"text": "Stay"}]}
    r.update(extra)
    return r


def _bundle(*resources, raw_entries=None):
    entries = [{"fullUrl": "urn:uuid:x", "resource": r} for r in resources]
    return json.dumps({"resourceType": "Bundle", "entry": entries + (raw_entries or [])})


@pytest.fixture(scope="module")
def files(spark):
    # Made-up delivery for the test: names, ids and values are invented.
    rows = [
        ("two_patients.json", _bundle(_patient("p1"), _patient("p2"),
                                      _encounter("e1", "urn:uuid:p1"))),
        ("no_patient.json", _bundle(_encounter("e2", "Patient/p7"),
                                    {"resourceType": "Organization", "name": "Clinic",
                                     "type": {"text": "x"}})),
        ("empty_object.json", "{}"),
        ("entries.json", _bundle(_patient("p3", given=None, name=[]),
                                 raw_entries=[{"fullUrl": "x"}, {"resource": "text"}])),
        ("odd_values.json", _bundle(
            _patient("p4", given=[]),
            _encounter("e3", None, subject=None, type=[], period={"start": "2023-01-01T10:00:00Z"}),
            {"resourceType": "Condition", "id": "c1", "subject": {"reference": "urn:uuid:p4"},
             "encounter": {"reference": "urn:uuid:e3"},
             "code": {"coding": [{"code": "11", "display": "First"}, {"code": "22", "display": "Second"}]},
             "onsetDateTime": "2023-01-01T10:00:00Z", "recordedDate": ""},
            {"resourceType": "MedicationRequest", "id": "m1", "subject": {"reference": "urn:uuid:p4"},
             "medicationReference": {"reference": "Medication/1"}, "authoredOn": "2023-01-01T10:00:00Z",
             "status": "active"},
            {"resourceType": "MedicationRequest", "id": "m2", "subject": {"reference": "urn:uuid:p4"},
             "medicationCodeableConcept": {"coding": [{"code": "9", "display": "Drug"}]},
             "status": "stopped"})),
        ("truncated.json", _bundle(_patient("p5"))[:40]),
        ("zero.json", ""),
        ("notes.txt", _bundle(_patient("p6"))),
        ("archive/old.json", _bundle(_patient("p8"))),
        ("two_patients_resend.json", _bundle(_patient("p1"), _patient("p2"),
                                             _encounter("e1", "urn:uuid:p1"))),
    ]
    return spark.createDataFrame([(n, T0, c) for n, c in rows],
                                 "file_name string, received_at timestamp, content string")


def test_outcomes(files):
    got = {r["outcome"]: r["files"] for r in ingest.ingest_counts(files).collect()}
    assert got == {"read": 6, "quarantined": 1, "skipped_empty": 1, "skipped_name": 2}
    assert sum(got.values()) == files.count()


def test_read_files_and_entry_counts(files):
    got = {r["file_name"]: r["entries"] for r in ingest.read_bundle_files(files).collect()}
    assert got["empty_object.json"] == 0
    assert got["entries.json"] == 3
    assert "truncated.json" not in got and "notes.txt" not in got


def test_quarantine(files):
    q = ingest.bundle_quarantine(files).collect()
    assert [(r["file_name"], r["text_length"]) for r in q] == [("truncated.json", 40)]


def test_first_patient_only_and_missing_values(files):
    p = {r["patient_id"]: r for r in ingest.fhir_patients(files).collect()}
    assert sorted(p) == ["p1", "p3", "p4"]
    rows = ingest.fhir_patients(files).collect()
    assert sorted(r["patient_id"] for r in rows) == ["p1", "p1", "p3", "p4"]
    assert p["p1"]["first_name"] == "A B" and p["p1"]["postal_code"] == "02134"
    assert p["p3"]["first_name"] is None and p["p3"]["last_name"] is None
    assert p["p4"]["first_name"] is None


def test_encounters_references_and_empties(files):
    e = {r["encounter_id"]: r for r in ingest.fhir_encounters(files).collect()}
    assert e["e1"]["patient_id"] == "p1"
    assert e["e2"]["patient_id"] == "Patient/p7"
    assert (e["e3"]["patient_id"], e["e3"]["type"], e["e3"]["end"]) == (None, None, None)
    assert e["e1"]["start"] == "2023-01-01T10:00:00-05:00"
    assert ingest.fhir_encounters(files).count() == 4


def test_conditions_first_coding(files):
    c = ingest.fhir_conditions(files).collect()
    assert [(r["code"], r["description"], r["recorded_date"], r["encounter_id"]) for r in c] == [
        ("11", "First", None, "e3")]


def test_medications_without_inline_concept(files):
    m = {r["medication_id"]: r for r in ingest.fhir_medications(files).collect()}
    assert (m["m1"]["medication_code"], m["m1"]["medication_name"]) == (None, None)
    assert (m["m2"]["medication_code"], m["m2"]["authored_on"]) == ("9", None)


def test_bundle_resources_keeps_all_kinds(files):
    r = ingest.bundle_resources(files).filter("file_name = 'no_patient.json'").collect()
    assert sorted((x["entry_index"], x["resource_type"]) for x in r) == [
        (0, "Encounter"), (1, "Organization")]
    entries = ingest.bundle_resources(files).filter("file_name = 'entries.json'").collect()
    assert [x["entry_index"] for x in entries] == [0]


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_bundle_ingest_writes_four_tables(spark, files, tmp_path):
    store = TableStore(spark, str(tmp_path / "bronze"))
    report = {r["table_name"]: r for r in ingest.bundle_ingest(spark, files, store).collect()}
    assert {r["files_read"] for r in report.values()} == {6}
    assert report["patients"]["rows_written"] == 4
    assert report["encounters"]["rows_written"] == 4
    assert store.read("patients").filter("_loaded_at is null").count() == 0
    assert [r["file_name"] for r in store.read(ingest.QUARANTINE_TABLE).collect()] == ["truncated.json"]


def test_resume_equals_one_uninterrupted_run(spark, files, tmp_path):
    later = files.withColumn("received_at", F.col("received_at") + F.expr(
        "make_interval(0, 0, 0, length(file_name) % 3)"))
    full = TableStore(spark, str(tmp_path / "full"))
    ingest.bundle_ingest(spark, later, full)
    resumed = TableStore(spark, str(tmp_path / "resumed"))
    ingest.bundle_ingest_resume(spark, later, resumed, stop_after_batches=1)
    first_pass = resumed.read("encounters").count()
    report = ingest.bundle_ingest_resume(spark, later, resumed)
    again = ingest.bundle_ingest_resume(spark, later, resumed)
    for t in ["patients", "encounters", "conditions", "medications"]:
        assert _bag(resumed.read(t).drop("_loaded_at")) == _bag(full.read(t).drop("_loaded_at"))
    assert first_pass < full.read("encounters").count()
    assert {r["files_read"] for r in report.collect()} == {6}
    assert _bag(again) == _bag(report)


def test_interrupted_batch_is_rewritten_not_duplicated(spark, files, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "crash"))
    full = TableStore(spark, str(tmp_path / "full2"))
    ingest.bundle_ingest(spark, files, full)

    append = TableStore.append

    def stop_at_log(self, df, name, tag=None):
        if name == ingest.INGEST_LOG_TABLE:
            raise RuntimeError("stopped")
        return append(self, df, name, tag)

    # The run stops with its tables written but not its log entry; one more
    # file of the same day arrives before the restart.
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(TableStore, "append", stop_at_log)
        ingest.bundle_ingest_resume(spark, files.filter("file_name <> 'no_patient.json'"), store)
    assert not any(store.exists(t) for t in ["patients", "encounters", "conditions", "medications"])
    ingest.bundle_ingest_resume(spark, files, store)
    for t in ["patients", "encounters"]:
        assert _bag(store.read(t).drop("_loaded_at")) == _bag(full.read(t).drop("_loaded_at"))


def test_fingerprint_tells_deliveries_apart(files):
    some = files.filter("file_name <> 'no_patient.json'")
    assert ingest.delivery_fingerprint(files) == ingest.delivery_fingerprint(files.repartition(3))
    assert ingest.delivery_fingerprint(files) != ingest.delivery_fingerprint(some)


def test_resent_files_are_paired(files):
    got = sorted((r["file_name"], r["copies"], r["original_file"])
                 for r in ingest.resent_bundle_files(files).collect())
    assert got == [("two_patients.json", 2, "two_patients.json"),
                   ("two_patients_resend.json", 2, "two_patients.json")]


def test_quarantine_is_written_with_text(spark, files, tmp_path):
    store = TableStore(spark, str(tmp_path / "q"))
    report = ingest.write_quarantine(files, store).collect()
    assert [(r["file_name"], r["text_length"]) for r in report] == [("truncated.json", 40)]
    stored = store.read(ingest.QUARANTINE_TABLE).first()
    assert stored["content"].startswith('{"resourceType": "Bundle"')


def test_repeated_key_keeps_its_last_value(spark):
    text = '{"entry": [], "entry": [{"resource": {"resourceType": "Patient", "id": "p", "gender": "male", "gender": "female"}}]}'
    files = spark.createDataFrame([("a.json", None, text)], "file_name string, received_at timestamp, content string")
    assert [(r["patient_id"], r["gender"]) for r in ingest.fhir_patients(files).collect()] == [("p", "female")]
