"""Jobs: gold build, exports and full refresh report the rows their queries give."""

from __future__ import annotations

import glob
import json
import os

import pytest

from clinlake import queries
from clinlake.plans import jobs
from clinlake.plans.layers import ClinicalLayers
from clinlake.storage import TableStore


@pytest.fixture(scope="module")
def gold(spark, sf001, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("gold")))
    report = {r["table_name"]: r["row_count"] for r in
              jobs.gold_build(spark, ClinicalLayers.from_folder(spark, sf001), store).collect()}
    return store, report


def test_gold_counts_match_queries(spark, sf001, gold):
    _, report = gold
    assert set(report) == set(jobs.GOLD_TABLES)
    for name, n in report.items():
        assert getattr(queries, name)(spark, sf001).count() == n
    store, _ = gold
    q = store.read("quality_report")
    assert q.count() == 11 and "run_at" in q.columns


def test_endpoint_export_json_lines(spark, sf001, gold, tmp_path):
    store, _ = gold
    out = TableStore(spark, str(tmp_path / "ep"))
    counts = {r["endpoint"]: r["row_count"] for r in jobs.endpoint_export(spark, store, out).collect()}
    assert set(counts) == set(jobs.ENDPOINTS)
    for name in jobs.ENDPOINTS:
        assert counts[name] == getattr(queries, name)(spark, sf001).count()
    folder = out.paths("high_risk_patients")[0].replace("file:", "")
    lines = [json.loads(x) for f in sorted(glob.glob(os.path.join(folder, "part-*")))
             for x in open(f)]
    assert all(set(o) == set(lines[0]) for o in lines)
    got = [(o["readmission_count"], o["patient_id"]) for o in lines]
    assert got == sorted(got, key=lambda t: (-t[0], t[1]))
    conds = [json.loads(x) for f in sorted(glob.glob(os.path.join(
        out.paths("all_conditions")[0].replace("file:", ""), "part-*"))) for x in open(f)]
    expected_keys = set(queries.all_conditions(spark, sf001).columns)
    assert all(set(o) == expected_keys for o in conds)
    ranks = [o["prevalence_rank"] for o in conds]
    assert ranks == sorted(ranks)


def test_dashboard_export(spark, sf001, gold, tmp_path):
    store, _ = gold
    out = TableStore(spark, str(tmp_path / "dash"))
    counts = {r["dataset"]: r["row_count"] for r in jobs.dashboard_export(spark, store, out).collect()}
    assert set(counts) == set(jobs.DASHBOARD)
    for name, n in counts.items():
        assert getattr(queries, name)(spark, sf001).count() == n


def test_full_refresh(spark, sf001, tmp_path):
    from clinlake.sources.tables import read_table
    out = {(r["stage"], r["name"]): r["row_count"] for r in jobs.full_refresh_job(
        spark, read_table(spark, sf001, "fhir_bundles"), str(tmp_path / "run")).collect()}
    ingest = {r["table_name"]: r["rows_written"] for r in queries.bundle_ingest(spark, sf001).collect()}
    for t, n in ingest.items():
        assert out[("bronze", t)] == n
    assert len([k for k in out if k[0] == "gold"]) == 9
    assert len([k for k in out if k[0] == "endpoint"]) == 8
    assert len([k for k in out if k[0] == "dashboard"]) == 10


def test_quality_report_is_stored_with_run_time(spark, sf001, tmp_path):
    import datetime as dt
    from clinlake.plans import quality
    layers = ClinicalLayers.from_folder(spark, sf001)
    store = TableStore(spark, str(tmp_path / "qr"))
    at = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)
    rows = quality.store_report(layers.views, store, at)
    assert rows.count() == 11
    assert {r["run_at"] for r in store.read("quality_report").collect()} == {
        at.replace(tzinfo=None)}
