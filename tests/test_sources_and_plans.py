"""Reading delivered folders, and plan properties: pushdown, pruning, JVM-only paths."""

from __future__ import annotations

import json
import os
import re

from clinlake import queries
from clinlake.plans import ingest
from clinlake.sources.bundles import classify_bundles, read_bundle_folder


def test_read_bundle_folder_skips_subfolders(spark, tmp_path):
    # Made-up delivery for the test.
    bundle = json.dumps({"entry": [{"resource": {"resourceType": "Patient", "id": "p1"}}]})
    (tmp_path / "a.json").write_text(bundle)
    (tmp_path / "b.txt").write_text(bundle)
    (tmp_path / "c.json").write_text('{"entry": [')
    os.makedirs(tmp_path / "archive")
    (tmp_path / "archive" / "d.json").write_text(bundle)
    files = read_bundle_folder(spark, str(tmp_path))
    got = {r["file_name"]: r["outcome"] for r in classify_bundles(files).collect()}
    assert got == {"a.json": "read", "b.txt": "skipped_name", "c.json": "quarantined"}
    assert [r["patient_id"] for r in ingest.fhir_patients(files).collect()] == ["p1"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flattening_has_no_exchange_or_python(spark, sf001):
    plan = _plan(queries.fhir_encounters(spark, sf001))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_marts_stay_in_the_jvm_and_prune_columns(spark, sf001):
    for name in ["mart_condition_prevalence", "mart_encounter_stats", "int_readmission_windows",
                 "mart_readmission_risk", "mart_adherence_summary", "quality_report",
                 "patient_timeline", "visit_gaps"]:
        plan = _plan(getattr(queries, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    plan = queries.check_medication_code_null(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "medication_code" in plan and "medication_name" not in plan


def test_filters_reach_the_scan(spark, sf001):
    df = queries.top_conditions(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(condition_id)]" in plan


def test_next_admission_splits_patients_by_day(spark, sf001):
    from clinlake.plans.layers import ClinicalLayers
    links = ClinicalLayers.from_folder(spark, sf001).readmission_links
    plan = links._jdf.queryExecution().sparkPlan().toString()
    # The lead() window is partitioned by patient and day bucket, not by patient alone.
    assert re.search(r"Window \[lead\(.*\], \[patient_id#\d+, _bucket#\d+\]", plan)


def test_dedup_limits_rows_before_the_shuffle(spark, sf001):
    plan = queries.mart_medication_cost(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_bundle_text_is_exactly_one_json_object(spark):
    long = '{"entry":[' + ",".join(['{"a":"' + "x" * 1000 + '"}'] * 5000) + "]}"
    texts = {  # made-up texts, some broken on purpose
        '{"entry":[{}]}\n': ("read", 1), '\r\n {"entry":[]}\t': ("read", 0), long: ("read", 5000), '{"entry":"x"}': ("read", None),
        "{} x}": ("quarantined", None), "{}{}": ("quarantined", None), "{},{}": ("quarantined", None), "[{}]": ("quarantined", None),
        '{"entry":[{}': ("quarantined", None), "{'entry':[]}": ("quarantined", None), '{"a":1,"a":2}': ("read", None), "\n": ("quarantined", None)}
    df = spark.createDataFrame([(f"{i}.json", t) for i, t in enumerate(texts)], "file_name string, content string")
    got = {r["content"]: (r["outcome"], None if r["entries"] is None else len(r["entries"])) for r in classify_bundles(df).collect()}
    assert got == texts


def test_aggregates_read_only_the_columns_they_use(spark, sf001):
    from clinlake import queries
    plan = queries.mart_encounter_analysis(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "status" not in plan and "class" in plan


def test_views_show_later_loads(spark, sf001, tmp_path):
    from clinlake import queries
    from clinlake.plans.layers import ClinicalLayers
    from clinlake.schemas import BRONZE_TABLES
    from clinlake.sources.tables import read_bronze
    for table in BRONZE_TABLES:
        read_bronze(spark, sf001, table).write.parquet(f"{tmp_path}/{table}.parquet")
    counts = {r["view_name"]: r["row_count"] for r in queries.silver_build(spark, str(tmp_path)).collect()}
    for view, rows in ClinicalLayers.from_folder(spark, sf001).views.items():
        assert spark.table(view).schema == rows.schema
        assert spark.table(view).exceptAll(rows).isEmpty() and rows.count() == counts[view]
    read_bronze(spark, sf001, "patients").limit(5).write.mode("append").parquet(f"{tmp_path}/patients.parquet")
    assert spark.table("stg_patients").count() == counts["stg_patients"] + 5
