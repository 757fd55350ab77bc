"""Patient history, de-identified events, FHIR export, stay quantiles and patient segments."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from clinlake import queries
from clinlake.functions import blank_to_null, reference_id
from clinlake.operators.current import current_rows
from clinlake.plans.ingest import fhir_conditions, fhir_encounters, fhir_medications, fhir_patients
from clinlake.plans.patient_records import patient_history, update_patient_history
from clinlake.schemas import BRONZE_COLUMNS, BRONZE_KEYS, bronze_schema
from clinlake.sources.tables import read_bronze
from clinlake.storage import TableStore


def _patients(spark, *loads):
    """Made-up patient rows: (id, city, day of January)."""
    return spark.createDataFrame([(i, "A", "B", None, None, city, None, None, dt.datetime(2025, 1, day))
                                  for i, city, day in loads], bronze_schema("patients"))


def test_history_counts_returning_values_and_skips_copies(spark):
    rows = patient_history(_patients(spark, ("p", "X", 1), ("p", "X", 2), ("p", "Y", 3), ("p", "X", 5), (None, "X", 1), ("q", None, 1)))
    got = sorted((r["patient_id"], r["version"], r["city"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
                 for r in rows.collect())
    assert got == [("p", 1, "X", 1, 3), ("p", 2, "Y", 3, 5), ("p", 3, "X", 5, None), ("q", 1, None, 1, None)]


def test_history_grown_load_by_load_equals_one_build(spark, tmp_path):
    loads = [("p", "X", 1), ("p", "Y", 3), ("q", "X", 2)], [("p", "Y", 4), ("r", "X", 4), ("q", "Z", 6), ("q", "X", 7)]
    store = TableStore(spark, str(tmp_path))
    for part in loads:
        grown = update_patient_history(_patients(spark, *part), store)
    whole = patient_history(_patients(spark, *loads[0], *loads[1]))
    assert sorted(map(str, grown.collect())) == sorted(map(str, whole.collect()))


def test_exported_resources_are_read_back_unchanged(spark, odd_dir):
    exported = queries.fhir_bulk_export(spark, odd_dir)
    lines = exported.select("resource_type", "resource_id", "resource").collect()
    assert all("\n" not in r["resource"] for r in lines)
    assert not any(empty in r["resource"] for r in lines for empty in (":{}", ":[]", "[{}]", '""'))
    assert all(json.loads(r["resource"])["resourceType"] == r["resource_type"] for r in lines)
    files = exported.select(F.concat("resource_type", "resource_id", F.lit(".json")).alias("file_name"),
                            F.current_timestamp().alias("received_at"),
                            F.format_string('{"entry":[{"resource":%s}]}', "resource").alias("content"))
    files = files.withColumn("file_name", F.replace("file_name", F.lit("/"), F.lit("_")))
    read = {"patients": fhir_patients, "encounters": fhir_encounters, "conditions": fhir_conditions, "medications": fhir_medications}
    for table, extract in read.items():
        names, key = BRONZE_COLUMNS[table], BRONZE_KEYS[table]
        linked = {c for c in ("patient_id", "encounter_id") if c != key}
        current = current_rows(read_bronze(spark, odd_dir, table), key).select(
            *[blank_to_null(reference_id(c) if c in linked else c).alias(c) for c in names])
        assert Counter(map(tuple, extract(files).select(names).collect())) == Counter(map(tuple, current.collect())), table


def test_extract_groups_events_as_the_timeline_does(spark, odd_dir):
    extract = queries.deidentified_extract(spark, odd_dir, secret="made up for this test")
    again = queries.deidentified_extract(spark, odd_dir, secret="made up for this test")
    other = queries.deidentified_extract(spark, odd_dir)
    assert extract.columns == ["person_key", "event_kind", "code", "day", "age_years", "gender_display", "state"]
    sizes = lambda df, key: Counter(r["count"] for r in df.groupBy(key).count().collect())
    assert "made up for this" not in extract._jdf.queryExecution().toString()
    keys = lambda df: {r["person_key"] for r in df.select("person_key").distinct().collect()}
    assert sizes(extract, "person_key") == sizes(queries.patient_timeline(spark, odd_dir), "patient_id")
    assert keys(extract) == keys(again) and not keys(extract) & keys(other)
    assert extract.agg(F.min("day"), F.max("age_years")).first()[0] == 0


def test_stay_quantiles_within_one_percent_of_rank(spark, sf001):
    durations = defaultdict(list)
    for r in queries.stg_encounters(spark, sf001).transform(lambda d: current_rows(d, "encounter_id")).filter(
            "encounter_start IS NOT NULL AND duration_minutes IS NOT NULL").collect():
        durations[r["encounter_start"].year, r["encounter_class"]].append(r["duration_minutes"])
    rows = queries.length_of_stay_quantiles(spark, sf001).collect()
    assert {(r["year"], r["encounter_class"]): r["encounters"] for r in rows} == {k: len(v) for k, v in durations.items()}
    for r in rows:
        group = np.array(durations[r["year"], r["encounter_class"]])
        for q, value in ((0.5, r["p50_minutes"]), (0.9, r["p90_minutes"])):
            assert value in group
            assert (group < value).sum() <= (q + 0.01) * len(group) and (group <= value).sum() >= (q - 0.01) * len(group)


def test_patients_are_nearest_to_their_own_segment(spark, sf001):
    rows = queries.patient_segments(spark, sf001).toPandas()
    assert len(rows) == queries.mart_patient_summary(spark, sf001).count()
    x = np.column_stack([rows["age_years"].fillna(rows["age_years"].mean()).astype(float),
                         np.log1p(rows[["visits", "stays", "conditions", "drugs"]].to_numpy(float))])
    x = (x - x.mean(0)) / x.std(0)
    means = np.stack([x[rows["segment"] == s].mean(0) for s in range(1, 6)])
    nearest = np.linalg.norm(x[:, None] - means[None], axis=2).argmin(1) + 1
    assert (nearest == rows["segment"]).mean() >= 0.99
