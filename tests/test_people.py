"""Merging the records of one person: newest usable values, whole addresses, and facts that follow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinlake import queries
from clinlake.plans import identity
from clinlake.storage import TableStore

# Made-up patient records for the test.
RECORDS = [
    ("bronze", 1, "a", "Ann", "Lee", "1980", "female", "Salem", "OR", "97301"),
    ("csv", 2, "a", " ", "Lee", "soon", None, None, " ", "97302"),
    ("bundle", 3, "b", None, "lee ", "1980", "other", " ", None, None),
    ("bundle", 3, "b", None, "lee ", "1980", "other", " ", None, None),
    ("csv", 4, "b", "Anna", "Lee", "1980", "", None, None, "97301"),
    ("csv", 1, "c", None, None, None, None, None, None, None)]


def _records(spark):
    rows = [(s, dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc), *rest) for s, day, *rest in RECORDS]
    return spark.createDataFrame(rows, "source string, at timestamp, patient_id string, first_name string, last_name string, "
                                       "birth_date string, gender string, city string, state string, postal_code string")


def test_newest_usable_values_win(spark, tmp_path):
    visits = spark.createDataFrame([("v1", "a"), ("v2", "b"), ("v3", None), ("a", None), ("v4", "unknown")],
                                   "encounter_id string, patient_id string")
    store = TableStore(spark, str(tmp_path / "people"))
    persons = {r["person_id"]: tuple(r)[1:] for r in identity.write_people(_records(spark), {"encounters": visits}, store).collect()}
    assert persons == {
        "a": (2, "Anna", "Lee", dt.date(1980, 1, 1), "other", None, None, "97301"),
        "c": (1, None, None, None, None, None, None, None)}
    linked = {r["encounter_id"]: r["person_id"] for r in store.read("encounters").collect()}
    assert linked == {"v1": "a", "v2": "a", "v3": None, "a": None, "v4": None}


def test_every_patient_belongs_to_one_person(spark, odd_dir):
    persons = queries.golden_patient_records(spark, odd_dir)
    clusters = queries.patient_identity_clusters(spark, odd_dir)
    expected = clusters.select(F.col("cluster_id").alias("person_id"), F.col("cluster_ids").alias("patient_ids")).distinct()
    assert sorted(map(tuple, persons.select("person_id", "patient_ids").collect())) == sorted(map(tuple, expected.collect()))
