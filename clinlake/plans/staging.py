"""Typed staging views over the bronze tables (one row per bronze row)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions import (
    age_years,
    is_active,
    minutes_between,
    parse_birth_date,
    parse_wall_clock,
)
from clinlake.schemas import LOADED_AT

DEFAULT_AS_OF = dt.date(2025, 1, 1)

STAGING_VIEWS = {
    "stg_patients": "patients",
    "stg_encounters": "encounters",
    "stg_conditions": "conditions",
    "stg_medications": "medications",
}

STAGING_KEYS = {
    "stg_patients": "patient_id",
    "stg_encounters": "encounter_id",
    "stg_conditions": "condition_id",
    "stg_medications": "medication_id",
}


def stg_patients(patients: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Parse the birth date (partial dates give the first day) and add age in years."""
    birth = parse_birth_date("birth_date")
    return patients.select(
        "patient_id", "first_name", "last_name", birth.alias("birth_date"), "gender",
        "city", "state", "postal_code",
        age_years(birth, F.lit(as_of)).alias("age_years"), LOADED_AT)


def stg_encounters(encounters: DataFrame) -> DataFrame:
    """Wall-clock start and end, duration in minute boundaries, renamed class and type."""
    start = parse_wall_clock("start")
    end = parse_wall_clock("end")
    return encounters.select(
        "encounter_id", "patient_id", start.alias("encounter_start"),
        end.alias("encounter_end"), minutes_between(start, end).alias("duration_minutes"),
        "status", F.col("class").alias("encounter_class"),
        F.col("type").alias("encounter_type"), LOADED_AT)


def stg_conditions(conditions: DataFrame) -> DataFrame:
    """Renamed code and description; onset and recorded times as wall-clock timestamps."""
    return conditions.select(
        "condition_id", "patient_id", "encounter_id",
        F.col("code").alias("condition_code"),
        F.col("description").alias("condition_description"),
        parse_wall_clock("onset_date").alias("onset_date"),
        parse_wall_clock("recorded_date").alias("recorded_date"), LOADED_AT)


def stg_medications(medications: DataFrame) -> DataFrame:
    """Wall-clock authored time and the exact-'active' flag."""
    return medications.select(
        "medication_id", "patient_id", "encounter_id", "medication_code", "medication_name",
        parse_wall_clock("authored_on").alias("authored_on"), "status",
        is_active("status").alias("is_active"), LOADED_AT)


def staging_views(bronze: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF,
                  only: str | None = None) -> dict[str, DataFrame]:
    """The staging views keyed by view name (all four, or the one over table `only`)."""
    builders = {
        "stg_patients": lambda df: stg_patients(df, as_of),
        "stg_encounters": stg_encounters,
        "stg_conditions": stg_conditions,
        "stg_medications": stg_medications,
    }
    return {view: builders[view](bronze[table]) for view, table in STAGING_VIEWS.items()
            if only is None or table == only}


def _view_text(view: DataFrame, folder: str) -> str:
    """The view's columns as SQL over a Parquet folder."""
    columns = view._jdf.queryExecution().analyzed().projectList()
    listed = ", ".join(columns.apply(i).sql() for i in range(columns.size()))
    return f"SELECT {listed} FROM parquet.`{folder.replace('`', '``')}`"


def publish_views(spark: SparkSession, views: dict[str, DataFrame], folders: dict[str, str] | None = None) -> DataFrame:
    """Register each view by name (lazy: nothing is copied) and count its rows.

    With `folders`, the Parquet folder of each view's bronze table, a view is
    kept as SQL text and looks for the folder's files at every query, so later
    loads show. Otherwise it stays with the files of its DataFrame.

    The counts run as one job: each view contributes a partial count, and the
    union is a narrow operation.
    """
    for name, df in views.items():
        if folders:
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {_view_text(df, folders[name])}")
        else:
            df.createOrReplaceTempView(name)
    parts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("view_name"), "row_count") for name in views]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
