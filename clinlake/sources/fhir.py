"""Flattening FHIR resources into bronze rows.

Field paths follow the bronze layout: the first name entry, the first
address, the first coding and the first type. A missing key, a JSON null or
an empty array gives NULL, and so does empty text. References keep the
text after their last ':' ('urn:uuid:a' gives 'a'; 'Patient/a' stays).
Values are copied as text, unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.functions import blank_to_null, reference_id
from clinlake.schemas import BRONZE_COLUMNS

# Resource kind feeding each bronze table.
KIND_OF_TABLE = {
    "patients": "Patient",
    "encounters": "Encounter",
    "conditions": "Condition",
    "medications": "MedicationRequest",
}


# Layout of `flatten_resources` output: the table, the source file, then c0..c7.
FLAT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("file_name", T.StringType()),
     T.StructField("received_at", T.TimestampType())]
    + [T.StructField(f"c{i}", T.StringType()) for i in range(8)])


def _text(res: Column, path: str) -> Column:
    return blank_to_null(F.try_variant_get(res, path, "string"))


def _ref(res: Column, path: str) -> Column:
    return blank_to_null(reference_id(F.try_variant_get(res, path, "string")))


def resource_fields(kind: str, res: Column) -> list[Column]:
    """The bronze text columns of one resource kind, in table order."""
    if kind == "Patient":
        given = F.try_variant_get(res, "$.name[0].given", "array<string>")
        return [_text(res, "$.id"), blank_to_null(F.concat_ws(" ", given)),
                _text(res, "$.name[0].family"), _text(res, "$.birthDate"),
                _text(res, "$.gender"), _text(res, "$.address[0].city"),
                _text(res, "$.address[0].state"), _text(res, "$.address[0].postalCode")]
    if kind == "Encounter":
        return [_text(res, "$.id"), _ref(res, "$.subject.reference"),
                _text(res, "$.period.start"), _text(res, "$.period.end"),
                _text(res, "$.status"), _text(res, "$.class.code"), _text(res, "$.type[0].text")]
    if kind == "Condition":
        return [_text(res, "$.id"), _ref(res, "$.subject.reference"),
                _ref(res, "$.encounter.reference"), _text(res, "$.code.coding[0].code"),
                _text(res, "$.code.coding[0].display"), _text(res, "$.onsetDateTime"),
                _text(res, "$.recordedDate")]
    if kind == "MedicationRequest":
        return [_text(res, "$.id"), _ref(res, "$.subject.reference"),
                _ref(res, "$.encounter.reference"),
                _text(res, "$.medicationCodeableConcept.coding[0].code"),
                _text(res, "$.medicationCodeableConcept.coding[0].display"),
                _text(res, "$.authoredOn"), _text(res, "$.status")]
    raise ValueError(f"unknown resource kind {kind!r}")


def _resource_type(entry: Column) -> Column:
    return F.try_variant_get(entry, "$.resource.resourceType", "string")


def entry_rows(read: DataFrame) -> DataFrame:
    """One row per entry of each read file: file_name, received_at, entry_index, resource."""
    return read.select("file_name", "received_at",
                       F.posexplode_outer("entries").alias("entry_index", "entry")).filter(
        F.col("entry").isNotNull()).select(
        "file_name", "received_at", F.col("entry_index").cast("long").alias("entry_index"),
        F.try_variant_get("entry", "$.resource", "variant").alias("resource"))


def flatten_resources(read: DataFrame) -> DataFrame:
    """Every bronze row of the read files in one pass: table_name, file_name, c0..c7.

    Each file's first Patient and all its Encounters, Conditions and
    MedicationRequests. The columns c0..c7 hold the table's text columns
    in order; one explode feeds all four tables.
    """
    # The file's first Patient, followed by its other kept entries: both are
    # single passes over the array, and the exploded rows carry one entry each.
    patients = F.filter("entries", lambda e: _resource_type(e) == "Patient")
    first = F.filter(F.array(F.get(patients, 0)), lambda e: e.isNotNull())
    others = F.filter("entries", lambda e: _resource_type(e).isin(
        "Encounter", "Condition", "MedicationRequest"))
    rows = read.select("file_name", "received_at",
                       F.explode(F.concat(first, others)).alias("_entry"))
    rt = _resource_type(F.col("_entry"))
    rows = rows.withColumn("_rt", rt).withColumn(
        "_res", F.try_variant_get("_entry", "$.resource", "variant"))
    table = F.when(F.col("_rt") == "Patient", "patients").when(
        F.col("_rt") == "Encounter", "encounters").when(
        F.col("_rt") == "Condition", "conditions").otherwise("medications")
    per_kind = {k: resource_fields(k, F.col("_res")) for k in KIND_OF_TABLE.values()}
    cols = []
    for i in range(8):
        expr = None
        for kind, fields in per_kind.items():
            if i < len(fields):
                expr = (F.when(F.col("_rt") == kind, fields[i]) if expr is None
                        else expr.when(F.col("_rt") == kind, fields[i]))
        cols.append(expr.alias(f"c{i}"))
    return rows.select(table.alias("table_name"), "file_name", "received_at", *cols)


def table_rows(flat: DataFrame, table: str) -> DataFrame:
    """The bronze text columns of one table from `flatten_resources` output."""
    names = BRONZE_COLUMNS[table]
    return flat.filter(F.col("table_name") == table).select(
        *[F.col(f"c{i}").alias(n) for i, n in enumerate(names)])


def fhir_table(read: DataFrame, table: str) -> DataFrame:
    """One bronze table straight from the read files (no other kinds parsed)."""
    kind = KIND_OF_TABLE[table]
    names = BRONZE_COLUMNS[table]
    if table == "patients":
        first = F.get(F.filter("entries", lambda e: _resource_type(e) == "Patient"), 0)
        res = read.select(F.try_variant_get(first, "$.resource", "variant").alias("_res")).filter(
            F.col("_res").isNotNull())
    else:
        res = (read.select(F.explode("entries").alias("_entry"))
               .filter(_resource_type(F.col("_entry")) == kind)
               .select(F.try_variant_get("_entry", "$.resource", "variant").alias("_res")))
    fields = resource_fields(kind, F.col("_res"))
    return res.select(*[f.alias(n) for f, n in zip(fields, names)])
