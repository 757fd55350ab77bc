"""Column layouts of the bronze, staging and raw-delivery tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Bronze column order per table; the first column is the table's key.
BRONZE_COLUMNS: dict[str, list[str]] = {
    "patients": ["patient_id", "first_name", "last_name", "birth_date", "gender",
                 "city", "state", "postal_code"],
    "encounters": ["encounter_id", "patient_id", "start", "end", "status", "class", "type"],
    "conditions": ["condition_id", "patient_id", "encounter_id", "code", "description",
                   "onset_date", "recorded_date"],
    "medications": ["medication_id", "patient_id", "encounter_id", "medication_code",
                    "medication_name", "authored_on", "status"],
}

BRONZE_TABLES = list(BRONZE_COLUMNS)

# Key column of each bronze table and of its staging view.
BRONZE_KEYS = {name: cols[0] for name, cols in BRONZE_COLUMNS.items()}

# Text columns holding dates or times; over-long values reject a staged CSV row.
DATE_COLUMNS: dict[str, list[str]] = {
    "patients": ["birth_date"],
    "encounters": ["start", "end"],
    "conditions": ["onset_date", "recorded_date"],
    "medications": ["authored_on"],
}

# Date text longer than this is rejected by the staged CSV loader.
MAX_DATE_TEXT = 50

LOADED_AT = "_loaded_at"


def bronze_schema(table: str) -> T.StructType:
    """All-text bronze schema with the trailing load-time stamp."""
    fields = [T.StructField(c, T.StringType(), True) for c in BRONZE_COLUMNS[table]]
    fields.append(T.StructField(LOADED_AT, T.TimestampType(), True))
    return T.StructType(fields)


def text_schema(table: str) -> T.StructType:
    """All-text bronze schema without the load-time stamp (CSV layout)."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in BRONZE_COLUMNS[table]])


BUNDLE_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("content", T.StringType(), True),
])

STAGED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_number", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])
