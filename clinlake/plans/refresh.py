"""Bringing the marts up to date with newly loaded rows instead of building them anew.

The gold store keeps the current version of each staging row. New loads
replace some of these rows; from the old and the new versions follow the
patients, conditions, drugs and encounter classes whose figures may have
moved. Only their mart rows are worked out again, from their own facts, and
only the buckets that hold them are written. The current rows, which are many,
are not shuffled to take in new versions. Shares and ranks over a whole
vocabulary are set anew from the stored totals.

All tables and the load time they are current to change together, so a failed
run leaves every mart as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.current import current_rows
from clinlake.operators.keys import by_key, key_set
from clinlake.plans import marts, staging
from clinlake.plans.layers import ClinicalLayers
from clinlake.schemas import LOADED_AT
from clinlake.session import cut_lineage, run_concurrently
from clinlake.storage import TableStore

STATE_TABLE = "gold_current_to"

MART_KEYS = {
    "mart_patient_summary": ["patient_id"],
    "mart_encounter_stats": ["patient_id"],
    "mart_condition_prevalence": ["condition_code", "condition_description"],
    "int_readmission_windows": ["encounter_id"],
    "int_medication_adherence": ["patient_id"],
    "mart_readmission_risk": ["patient_id"],
    "mart_adherence_summary": ["segment_type", "segment_value"],
    "mart_medication_cost": ["medication_name", "medication_code"],
    "mart_encounter_analysis": ["encounter_class"],
}


class _Refresh:
    """One run over an open batch of the gold store; `counts` has a row of changes per mart."""

    def __init__(self, layers: ClinicalLayers, since: dt.datetime, out: TableStore):
        self.out, self.counts = out, {}
        new_rows = {t: df.filter(F.col(LOADED_AT) >= F.lit(since)) for t, df in layers.bronze.items()}
        changed = run_concurrently([lambda v=v: self._merge(v, new_rows, layers.as_of) for v in staging.STAGING_VIEWS])
        self.changed = dict(zip(staging.STAGING_VIEWS, changed))

    def _merge(self, view: str, new_rows: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
        """Put new versions into the view's current rows; returns old and new versions of the rows that changed."""
        table, key, name = staging.STAGING_VIEWS[view], staging.STAGING_KEYS[view], f"current_{view}"
        new = cut_lineage(staging.staging_views({table: current_rows(new_rows[table], key)}, as_of, only=table)[view])
        return self.out.merge(name, key, new).unionByName(new)

    def current(self, view: str, only: DataFrame | None = None, key: list[str] | None = None) -> DataFrame:
        rows = self.out.read(f"current_{view}")
        return rows if only is None else by_key(rows, only, key or ["patient_id"])

    def touched(self, view: str, *key: str) -> DataFrame:
        """Key values held by old or new versions of the view's changed rows."""
        return key_set(self.changed[view].select(*key))

    def patch(self, mart: str, new: DataFrame, gone: DataFrame | None = None) -> DataFrame:
        """Replace mart rows and count the changes; returns the keys of the rows that differ.

        `gone` holds the rows to be replaced, by default all of the mart.
        """
        key, before = MART_KEYS[mart], self.out.read(mart)
        new, gone = cut_lineage(new), cut_lineage(before if gone is None else gone)
        left, right = gone.select(F.struct(*before.columns).alias("old")), new.select(F.struct(*before.columns).alias("new"))
        same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in key]
        on = same[0]
        for s in same[1:]:
            on = on & s
        both = left.join(right, on, "full_outer")
        moved = cut_lineage(both.filter(~F.col("old").eqNullSafe(F.col("new"))))
        inserted, deleted, updated = moved.agg(
            F.count_if(F.col("old").isNull()), F.count_if(F.col("new").isNull()), F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull())).first()
        rows = before.count()
        self.counts[mart] = (mart, rows, inserted, updated, deleted, rows - updated - deleted, rows + inserted - deleted)
        old_keys, new_rows = moved.filter("old is not null").select("old.*"), moved.filter("new is not null").select("new.*")
        self.out.update(mart, key, old_keys, new_rows)
        return old_keys.select(*key).union(new_rows.select(*key)).distinct()

    def run(self) -> None:
        run_concurrently([self._patients, self._conditions, self._medications, self._classes])

    def _patients(self) -> None:
        """The marts with a row per patient or stay, and the adherence segments over them."""
        read, patch = self.out.read, self.patch
        patients = self.touched("stg_patients", "patient_id")
        patch("mart_patient_summary", marts.mart_patient_summary(self.current("stg_patients", patients)), by_key(read("mart_patient_summary"), patients, ["patient_id"]))
        summary = read("mart_patient_summary")

        seen = key_set(self.touched("stg_encounters", "patient_id").union(patients))
        visits = self.current("stg_encounters", seen)
        patch("mart_encounter_stats", marts.mart_encounter_stats(visits, by_key(summary, seen, ["patient_id"])), by_key(read("mart_encounter_stats"), seen, ["patient_id"]))
        patch("int_readmission_windows", marts.int_readmission_windows(visits), by_key(read("int_readmission_windows"), seen, ["patient_id"]))
        risk = marts.mart_readmission_risk(by_key(summary, seen, ["patient_id"]), by_key(read("int_readmission_windows"), seen, ["patient_id"]))
        patch("mart_readmission_risk", risk, by_key(read("mart_readmission_risk"), seen, ["patient_id"]))

        treated = self.touched("stg_medications", "patient_id")
        patch("int_medication_adherence", marts.int_medication_adherence(self.current("stg_medications", treated)), by_key(read("int_medication_adherence"), treated, ["patient_id"]))
        patch("mart_adherence_summary", marts.mart_adherence_summary(read("int_medication_adherence"), summary))

    def _conditions(self) -> None:
        key = MART_KEYS["mart_condition_prevalence"]
        codes = self.touched("stg_conditions", *key)
        old = by_key(self.out.read("mart_condition_prevalence"), codes, key, "left_anti")
        totals = marts.condition_totals(self.current("stg_conditions", codes, key))
        self.patch("mart_condition_prevalence", marts.ranked_conditions(old.select(*totals.columns).unionByName(totals), self.current("stg_patients")))

    def _medications(self) -> None:
        key = MART_KEYS["mart_medication_cost"]
        drugs = self.touched("stg_medications", *key)
        old = by_key(self.out.read("mart_medication_cost"), drugs, key, "left_anti")
        totals = marts.medication_totals(self.current("stg_medications", drugs, key))
        self.patch("mart_medication_cost", marts.ranked_medications(old.select(*totals.columns).unionByName(totals)))

    def _classes(self) -> None:
        key = MART_KEYS["mart_encounter_analysis"]
        classes = self.touched("stg_encounters", *key)
        old = by_key(self.out.read("mart_encounter_analysis"), classes, key, "left_anti")
        totals = marts.class_totals(self.current("stg_encounters", classes, key))
        self.patch("mart_encounter_analysis", marts.class_shares(old.select(*totals.columns).unionByName(totals)))


def refresh_gold(spark: SparkSession, layers: ClinicalLayers, gold: TableStore, since: dt.datetime | None = None) -> DataFrame:
    """Update all marts with the bronze rows loaded at `since` or later; rows inserted, updated, deleted and unchanged per mart.

    `since` defaults to just after the latest load time that an earlier run took
    in, so running it again changes nothing. The marts must stand as
    `jobs.gold_build` makes them from all earlier rows, with the same day for
    ages. Loads carry rising load times; a row that arrives with an older one
    is only seen with an explicit `since`.
    """
    if since is None:
        since = gold.read(STATE_TABLE).agg(F.max("current_to") + F.expr("interval 1 microsecond")).first()[0]
    with gold.batch() as out:
        refresh = _Refresh(layers, since, out)
        refresh.run()
        newest = [df.agg(F.max(LOADED_AT).alias("current_to")) for df in layers.bronze.values()]
        for more in newest[1:]:
            newest[0] = newest[0].union(more)
        out.replace(newest[0].agg(F.max("current_to").alias("current_to")), STATE_TABLE)
    schema = "table_name string, rows_before long, inserted long, updated long, deleted long, unchanged long, rows_after long"
    return spark.createDataFrame([refresh.counts[m] for m in MART_KEYS], schema)
