"""Streaming jobs on small built feeds: alerts are raised and withdrawn as rows arrive."""

from __future__ import annotations

import datetime as dt

from clinlake.operators.current import current_rows
from clinlake.plans import loads
from clinlake.plans.fhir_export import fhir_bulk_export
from clinlake.schemas import BRONZE_KEYS, BRONZE_TABLES, BUNDLE_FILES_SCHEMA, STAGED_LINES_SCHEMA, bronze_schema
from clinlake.storage import TableStore
from clinlake.streaming import jobs as sj

DAYS = [dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) for day in (1, 20, 25)]


def _alerts(spark, folder, deliveries):
    """The store after each delivery of encounter rows was streamed as one batch."""
    schema = bronze_schema("encounters")
    for i, rows in enumerate(deliveries):
        spark.createDataFrame([(*r, DAYS[i]) for r in rows], schema).coalesce(1).write.parquet(
            str(folder / "landing" / f"part-{i}"))
    store = TableStore(spark, str(folder / "out"))
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(str(folder / "landing")))
    sj.stream_readmission_alerts(spark, stream, store, str(folder / "cp")).awaitTermination()
    return store


def _events(store):
    return sorted((r["epoch"], r["encounter_id"], r["event"]) for r in store.read("alert_events").collect())


# Made-up encounter feed for the tests: two stays of one patient, ten days apart.
STAYS = [("s1", "p1", "2023-12-01T10:00:00Z", "2023-12-03T10:00:00Z", "finished", "IMP", None),
         ("s2", "p1", "2023-12-13T10:00:00Z", "2023-12-15T10:00:00Z", "finished", "IMP", None)]


def test_late_correction_withdraws_an_alert(spark, tmp_path):
    other = ("s3", "p2", "2023-12-01T10:00:00Z", None, "in-progress", "IMP", None)
    # The corrected copy of the second stay is not an inpatient stay.
    corrected = ("s2", "p1", "2023-12-13T10:00:00Z", "2023-12-13T11:00:00Z", "finished", "AMB", None)
    store = _alerts(spark, tmp_path, [[*STAYS, other], [corrected]])
    assert _events(store) == [(0, "s1", "raised"), (1, "s1", "withdrawn")]
    assert sj.readmission_alerts_result(store).count() == 0


def test_stay_moved_to_another_patient_stays_moved(spark, tmp_path):
    moved = ("s2", "p2", *STAYS[1][2:])
    later = ("s4", "p1", "2024-06-01T10:00:00Z", "2024-06-02T10:00:00Z", "finished", "IMP", None)
    store = _alerts(spark, tmp_path, [STAYS, [moved], [later]])
    assert _events(store) == [(0, "s1", "raised"), (1, "s1", "withdrawn")]
    assert sj.readmission_alerts_result(store).count() == 0


class _PlannedStore(TableStore):
    """Notes for each written table whether its rows were worked out by a window, not read back."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.windows = {}

    def _write(self, df, path, *rest):
        self.windows[path.split("/")[-2]] = "Window" in df._jdf.queryExecution().optimizedPlan().toString()
        TableStore._write(df, path, *rest)


def test_first_arrivals_are_worked_out_once(spark, tmp_path):
    # Made-up feeds for the test.
    for table, job, written in (("encounters", sj.stream_encounter_daily_counts, "seen_encounter_ids"),
                                ("medications", sj.stream_medication_dedup, "medications_first")):
        schema = bronze_schema(table)
        rows = [("a", *["2024-01-01T10:00:00Z"] * (len(schema) - 2), DAYS[0])] * 2
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / table / "in"))
        store = _PlannedStore(spark, str(tmp_path / table / "out"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / table / "in"))
        job(spark, stream, store, str(tmp_path / table / "cp")).awaitTermination()
        assert [t for t, window in store.windows.items() if window] == [written]


def test_merge_and_export_read_back_what_they_worked_out(spark, tmp_path):
    store = _PlannedStore(spark, str(tmp_path))
    bronze = {t: spark.createDataFrame([("a", *[""] * (len(bronze_schema(t)) - 2), DAYS[0])], bronze_schema(t)) for t in BRONZE_TABLES}
    # A made-up delivery for the test.
    lines = spark.createDataFrame([("delivery_2025-01-01/patients.csv", 2, "a,b")], STAGED_LINES_SCHEMA)
    loads.bronze_delivery_upsert(spark, bronze, lines, spark.createDataFrame([], BUNDLE_FILES_SCHEMA), store)
    assert {t for t, window in store.windows.items() if window} == {f"delivered_{t}" for t in BRONZE_TABLES}
    exported = fhir_bulk_export({t: current_rows(df, BRONZE_KEYS[t]) for t, df in bronze.items()}, store)
    assert "Window" not in exported._jdf.queryExecution().optimizedPlan().toString()
    assert {r["resource_id"] for r in exported.collect()} == {"a"}


def test_alert_tables_are_written_from_each_other(spark, tmp_path, monkeypatch):
    written = {}
    write = TableStore._write
    monkeypatch.setattr(TableStore, "_write", staticmethod(lambda df, path, *rest: (
        written.update({path.split("/")[-2]: "Window" in df._jdf.queryExecution().optimizedPlan().toString()}), write(df, path, *rest))))
    _alerts(spark, tmp_path, [STAYS])
    assert [t for t, window in written.items() if window] == ["alert_sets"]
