"""The bronze tables of one data folder and the layers derived from them.

Everything here is lazy: each property is a DataFrame plan, and Spark reads
only the columns and rows the final query needs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clinlake.operators.current import current_rows
from clinlake.plans import marts, staging
from clinlake.schemas import BRONZE_TABLES
from clinlake.sources.tables import read_bronze


class ClinicalLayers:
    """Bronze, staging (all rows and current rows) and the marts built on them."""

    def __init__(self, bronze: dict[str, DataFrame], as_of: dt.date = staging.DEFAULT_AS_OF):
        self.bronze = bronze
        self.as_of = as_of

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str,
                    as_of: dt.date = staging.DEFAULT_AS_OF) -> "ClinicalLayers":
        return cls({t: read_bronze(spark, data_dir, t) for t in BRONZE_TABLES}, as_of)

    @cached_property
    def views(self) -> dict[str, DataFrame]:
        """The four staging views, one row per bronze row."""
        return staging.staging_views(self.bronze, self.as_of)

    def current(self, view: str) -> DataFrame:
        """Latest loaded row per non-null key of a staging view.

        Rows are deduplicated on the raw bronze text and typed afterwards, so
        the tie-break needs no parsing and only kept rows are parsed.
        """
        table = staging.STAGING_VIEWS[view]
        kept = current_rows(self.bronze[table], staging.STAGING_KEYS[view])
        return staging.staging_views({table: kept}, self.as_of, only=table)[view]

    @cached_property
    def patients(self) -> DataFrame:
        return self.current("stg_patients")

    @cached_property
    def encounters(self) -> DataFrame:
        return self.current("stg_encounters")

    @cached_property
    def conditions(self) -> DataFrame:
        return self.current("stg_conditions")

    @cached_property
    def medications(self) -> DataFrame:
        return self.current("stg_medications")

    @cached_property
    def patient_summary(self) -> DataFrame:
        return marts.mart_patient_summary(self.patients)

    @cached_property
    def readmission_windows(self) -> DataFrame:
        return marts.int_readmission_windows(self.encounters)

    @cached_property
    def readmission_links(self) -> DataFrame:
        return marts.readmission_links(self.encounters)

    @cached_property
    def medication_adherence(self) -> DataFrame:
        return marts.int_medication_adherence(self.medications)

    @cached_property
    def readmission_risk(self) -> DataFrame:
        return marts.mart_readmission_risk(self.patient_summary, self.readmission_windows)

    @cached_property
    def adherence_summary(self) -> DataFrame:
        return marts.mart_adherence_summary(self.medication_adherence, self.patient_summary)

    @cached_property
    def condition_prevalence(self) -> DataFrame:
        return marts.mart_condition_prevalence(self.conditions, self.views["stg_patients"])

    @cached_property
    def medication_cost(self) -> DataFrame:
        return marts.mart_medication_cost(self.medications)

    @cached_property
    def encounter_stats(self) -> DataFrame:
        return marts.mart_encounter_stats(self.encounters, self.patient_summary)

    @cached_property
    def encounter_analysis(self) -> DataFrame:
        return marts.mart_encounter_analysis(self.encounters)
