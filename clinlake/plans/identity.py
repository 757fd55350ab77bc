"""Linking patient records from bronze, staged CSV and bundles that describe one person, and merging them."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.functions import parse_birth_date
from clinlake.operators.components import min_label_components
from clinlake.schemas import BRONZE_COLUMNS, BRONZE_KEYS, LOADED_AT
from clinlake.storage import TableStore

# Functions here run inside Python workers; pickling this module by value
# ships them with the job, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def normalize_text(s: pd.Series) -> pd.Series:
    """Trim, lower-case and NFC-normalise text (NULL stays NULL)."""
    def one(v):
        if v is None:
            return None
        return unicodedata.normalize("NFC", unicodedata.normalize("NFC", v).strip().lower())
    return s.map(one, na_action="ignore")


def identity_keys(records: DataFrame) -> DataFrame:
    """Demographic match key of each record, or NULL when a part is missing.

    The key joins last name, birth date and the first five characters of
    the postal code, each trimmed, lower-cased and NFC-normalised.
    """
    last = normalize_text(F.col("last_name"))
    birth = normalize_text(F.col("birth_date"))
    postal = F.substring(normalize_text(F.col("postal_code")), 1, 5)
    parts = [last, birth, postal]
    complete = F.lit(True)
    for p in parts:
        complete = complete & p.isNotNull()
    return records.withColumn("match_key", F.when(complete, F.to_json(F.array(*parts))))


def patient_identity_clusters(records: DataFrame) -> DataFrame:
    """Connected groups of records that share a patient id or a complete demographic key.

    `records` holds (source, patient_id, last_name, birth_date, postal_code).
    Returns one row per distinct (source, patient_id): the least patient id
    of its cluster and the number of distinct patient ids in the cluster.
    """
    r = identity_keys(records.filter(F.col("patient_id").isNotNull()))
    labels = min_label_components(r.select(F.col("patient_id").alias("node"),
                                           F.col("match_key").alias("key")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("cluster_ids"))
    ids = r.select("source", "patient_id").distinct()
    return (ids.join(labels.withColumnRenamed("node", "patient_id"), "patient_id")
            .join(sizes, "label")
            .select("source", "patient_id", F.col("label").alias("cluster_id"), "cluster_ids"))


def source_records(patients: DataFrame, delivered: DataFrame) -> DataFrame:
    """Patient records of all sources with `at`, the time each one tells of.

    `patients` are current bronze rows; `delivered` are accepted staged rows,
    which count from midnight UTC of their delivery, and bundle rows.
    """
    columns = BRONZE_COLUMNS["patients"]
    version = F.col("_version")
    midnight = F.timestamp_micros(F.unix_date(F.to_date(version["at"])).cast("long") * 86_400_000_000)
    staged = version["source"] == 1
    known = patients.select(F.lit("bronze").alias("source"), F.col(LOADED_AT).alias("at"), *columns)
    new = delivered.select(F.when(staged, "csv").otherwise("bundle").alias("source"),
                           F.when(staged, midnight).otherwise(version["at"]).alias("at"), *columns)
    return known.unionByName(new).filter(F.col("patient_id").isNotNull())


def golden_patient_records(records: DataFrame, people: DataFrame) -> DataFrame:
    """One row per person, each value from the newest record that has it.

    `people` gives the person of each patient id. Text of white space only and
    unreadable birth dates count as missing. City, state and postal code stay
    together: an address is never mixed from two records. Of equally new
    records the greatest value counts, so a repeated task picks the same.
    """
    def usable(c: str):
        return F.coalesce(F.col(c).rlike(r"(?U)\S"), F.lit(False))

    def newest(value, known):
        return F.max_by(value, F.when(known, F.struct(F.col("at"), value)))

    birth = parse_birth_date("birth_date")
    place = ["city", "state", "postal_code"]
    merged = records.join(people, "patient_id").groupBy("person_id").agg(
        F.count_distinct("patient_id").alias("patient_ids"),
        *[newest(F.col(c), usable(c)).alias(c) for c in ("first_name", "last_name")],
        newest(birth, birth.isNotNull()).alias("birth_date"), newest(F.col("gender"), usable("gender")).alias("gender"),
        newest(F.struct(*place), usable("city") | usable("state") | usable("postal_code")).alias("place"))
    return merged.select("person_id", "patient_ids", "first_name", "last_name", "birth_date", "gender",
                         *[f"place.{c}" for c in place])


def write_people(records: DataFrame, facts: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Write the merged persons, the person of each patient id, and the facts with their person.

    Facts of patient ids that no source describes keep a NULL `person_id`.
    """
    store.replace(records, "source_records")
    records = store.read("source_records")
    linked = patient_identity_clusters(records)
    store.replace(linked.select("patient_id", F.col("cluster_id").alias("person_id")).distinct(), "person_of_patient")
    people = store.read("person_of_patient")
    for table, rows in facts.items():
        # Rows without a patient would all meet in one task; their own key spreads them.
        spread = rows.withColumn("_id", F.coalesce("patient_id", BRONZE_KEYS[table]))
        joined = spread.join(people.withColumnRenamed("patient_id", "_id"), "_id", "left")
        person = F.when(F.col("patient_id").isNotNull(), F.col("person_id"))
        store.replace(joined.select(*rows.columns, person.alias("person_id")), table)
    store.replace(golden_patient_records(records, people), "persons")
    return store.read("persons")
