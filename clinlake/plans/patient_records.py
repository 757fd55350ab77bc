"""Patient records over time, repaired patient links and a de-identified extract."""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.timefmt import utc_date
from clinlake.operators.sequence import next_in_group, sequence_in_group
from clinlake.schemas import BRONZE_COLUMNS, BRONZE_KEYS, LOADED_AT
from clinlake.storage import TableStore

HISTORY_TABLE = "patient_history"
TOP_AGE = 90

_FACTS = ["encounters", "conditions", "medications"]


def patient_history(patients: DataFrame) -> DataFrame:
    """Each patient's versions with their period of validity.

    A version is a run of loads with the same values; a re-sent copy adds none,
    values that return later do. Of rows with the same id and load time one counts.
    """
    values = BRONZE_COLUMNS["patients"][1:]
    loads = (patients.filter(F.col("patient_id").isNotNull()).groupBy("patient_id", LOADED_AT)
             .agg(F.min(F.struct(*values)).alias("record")))
    # Seen backwards in time, the next row of a patient is the load before.
    back = loads.withColumn("_back", -F.unix_micros(LOADED_AT)).withColumn("_any", F.lit(True))
    day = F.unix_date(utc_date(LOADED_AT))
    seen = next_in_group(back, "patient_id", ["_back"], -day, ["record", "_any"], "before_")
    starts = seen.filter(F.col("before__any").isNull() | ~F.col("record").eqNullSafe(F.col("before_record"))).select(
        "patient_id", "record", F.col(LOADED_AT).alias("valid_from"))
    day = utc_date("valid_from")
    numbered = sequence_in_group(starts, "patient_id", ["valid_from"], day, "version")
    closed = next_in_group(numbered, "patient_id", ["valid_from"], day, ["valid_from"])
    return closed.select("patient_id", "version", "record.*", "valid_from", F.col("next_valid_from").alias("valid_to"))


def update_patient_history(patients: DataFrame, store: TableStore) -> DataFrame:
    """Write the history of `patients`, or add loads newer than all stored ones to a stored history.

    Closed versions stay as they are: only each patient's open version is compared with the new loads.
    """
    if not store.exists(HISTORY_TABLE):
        store.replace(patient_history(patients), HISTORY_TABLE)
        return store.read(HISTORY_TABLE)
    stored = store.read(HISTORY_TABLE)
    opened = stored.filter("valid_to IS NULL")
    as_loads = opened.select(*BRONZE_COLUMNS["patients"], F.col("valid_from").alias(LOADED_AT))
    earlier = opened.select("patient_id", (F.col("version") - 1).alias("_earlier"))
    grown = (patient_history(as_loads.unionByName(patients)).join(earlier, "patient_id", "left")
             .withColumn("version", F.col("version") + F.coalesce("_earlier", F.lit(0))).drop("_earlier"))
    store.replace(stored.filter("valid_to IS NOT NULL").unionByName(grown), HISTORY_TABLE)
    return store.read(HISTORY_TABLE)


def patient_link_repair(current: dict[str, DataFrame]) -> DataFrame:
    """Current facts whose patient is missing or unknown, with the patient they belong to if that is certain.

    Rule 'reference': the text after the last '/' is a known id. Rule 'visit': no
    patient is given and the other rows of the visit name exactly one. Else 'none'.
    """
    known = current["patients"].select(F.col("patient_id").alias("named"))
    facts = None
    for table in _FACTS:
        part = current[table].select(F.lit(table).alias("table_name"), F.col(BRONZE_KEYS[table]).alias("record_id"),
                                     "patient_id", F.col("encounter_id").alias("visit"))
        facts = part if facts is None else facts.unionByName(part)
    # Each distinct patient text is looked up once, whole and then by its last part.
    texts = facts.select("patient_id").filter("patient_id IS NOT NULL").distinct()
    whole = texts.join(known, texts["patient_id"] == known["named"], "left")
    unknown = whole.filter("named IS NULL").select("patient_id", F.substring_index("patient_id", "/", -1).alias("named"))
    names = (whole.filter("named IS NOT NULL").select("patient_id", "named", F.lit(True).alias("direct"))
             .unionByName(unknown.join(known, "named").select("patient_id", "named", F.lit(False).alias("direct"))))
    named = facts.join(names, "patient_id", "left")
    visits = (named.filter("visit IS NOT NULL AND named IS NOT NULL").groupBy("visit")
              .agg(F.min("named").alias("of_visit"), F.max("named").alias("other"))
              .filter("of_visit = other").select("visit", "of_visit"))
    lost = named.filter(~F.coalesce("direct", F.lit(False))).join(visits, "visit", "left")
    by_visit = F.when(F.col("patient_id").isNull(), F.col("of_visit"))
    rule = F.when(F.col("named").isNotNull(), "reference").when(by_visit.isNotNull(), "visit").otherwise("none")
    return lost.select("table_name", "record_id", "patient_id", rule.alias("rule"),
                       F.coalesce("named", by_visit).alias("repaired_id"))


def write_repaired_links(current: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Write the repairs and the three fact tables with repaired patient ids; returns the repairs."""
    store.replace(patient_link_repair(current), "patient_link_repairs")
    repairs = store.read("patient_link_repairs")
    for table in _FACTS:
        key = BRONZE_KEYS[table]
        found = repairs.filter((F.col("table_name") == table) & F.col("repaired_id").isNotNull()).select(
            F.col("record_id").alias(key), "repaired_id")
        rows = current[table].join(found, key, "left").withColumn("patient_id", F.coalesce("repaired_id", "patient_id"))
        store.replace(rows.select(current[table].columns), table)
    return repairs


def person_key(patient_id: Column, secret: str) -> Column:
    """A pseudonym that is the same for equal ids and cannot be computed without the secret.

    The secret travels inside a function, not as a value of the query, so plans
    and event logs don't show it.
    """
    @F.arrow_udf("string")
    def pseudonym(ids: pa.Array) -> pa.Array:
        return pa.array([None if i is None else hmac.digest(secret.encode(), i.encode(), "sha256").hex() for i in ids.to_pylist()], pa.string())
    return pseudonym(patient_id)


def deidentified_extract(events: DataFrame, summary: DataFrame, secret: str) -> DataFrame:
    """Timeline events under a pseudonym, dated in days since the patient's first event.

    Nothing else that could name a person is kept; ages over 89 become 90.
    """
    persons = (events.groupBy("patient_id").agg(F.to_date(F.min("event_time")).alias("first_day"))
               .join(summary.select("patient_id", "age_years", "gender_display", "state"), "patient_id", "left")
               .withColumn("person_key", person_key(F.col("patient_id"), secret)))
    return events.join(persons, "patient_id").select(
        "person_key", "event_kind", "code",
        F.datediff(F.to_date("event_time"), "first_day").cast("long").alias("day"),
        F.when(F.col("age_years") >= TOP_AGE, TOP_AGE).otherwise(F.col("age_years")).cast("long").alias("age_years"),
        "gender_display", "state")
