"""Bronze records as FHIR resources, one JSON object per line.

The fields are those that `clinlake.sources.fhir` reads, so an export can be
ingested again. Empty or missing text gives no field.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions import blank_to_null
from clinlake.schemas import BRONZE_KEYS
from clinlake.sources.fhir import KIND_OF_TABLE
from clinlake.storage import TableStore


def _object(**fields: Column) -> Column:
    """A JSON object of the fields that are not NULL; NULL if none is left."""
    present = reduce(lambda a, b: a | b, [c.isNotNull() for c in fields.values()])
    return F.when(present, F.struct(*[c.alias(n) for n, c in fields.items()]))


def _list(item: Column) -> Column:
    return F.when(item.isNotNull(), F.array(item))


def _reference(column: str) -> Column:
    return _object(reference=F.concat(F.lit("urn:uuid:"), blank_to_null(column)))


def _coded(code: str, display: str) -> Column:
    return _object(coding=_list(_object(code=blank_to_null(code), display=blank_to_null(display))))


def _fields(table: str) -> dict[str, Column]:
    text = blank_to_null
    if table == "patients":
        return {"name": _list(_object(given=_list(text("first_name")), family=text("last_name"))),
                "birthDate": text("birth_date"), "gender": text("gender"),
                "address": _list(_object(city=text("city"), state=text("state"), postalCode=text("postal_code")))}
    if table == "encounters":
        return {"subject": _reference("patient_id"), "period": _object(start=text("start"), end=text("end")),
                "status": text("status"), "class": _object(code=text("class")), "type": _list(_object(text=text("type")))}
    linked = {"subject": _reference("patient_id"), "encounter": _reference("encounter_id")}
    if table == "conditions":
        return {**linked, "code": _coded("code", "description"), "onsetDateTime": text("onset_date"),
                "recordedDate": text("recorded_date")}
    return {**linked, "medicationCodeableConcept": _coded("medication_code", "medication_name"),
            "authoredOn": text("authored_on"), "status": text("status")}


def fhir_resources(rows: DataFrame, table: str) -> DataFrame:
    """One resource per row of a bronze table: resource_type, resource_id and the JSON text."""
    kind, key = KIND_OF_TABLE[table], BRONZE_KEYS[table]
    resource = F.struct(F.lit(kind).alias("resourceType"), blank_to_null(key).alias("id"),
                        *[c.alias(n) for n, c in _fields(table).items()])
    return rows.select(F.lit(kind).alias("resource_type"), F.col(key).alias("resource_id"),
                       F.to_json(resource, {"ignoreNullFields": "true"}).alias("resource"))


def fhir_bulk_export(current: dict[str, DataFrame], out: TableStore) -> DataFrame:
    """Write one folder of newline-delimited JSON per resource kind, superseding earlier exports.

    The returned rows are read from the written lines. `current` holds rows
    with a key, so a resource without id is one whose key is empty text.
    """
    exported = []
    for table, kind in KIND_OF_TABLE.items():
        path = out.replace(fhir_resources(current[table], table).select("resource"), kind, fmt="text")
        key = F.coalesce(F.from_json("value", "id string")["id"], F.lit(""))
        exported.append(out.spark.read.text(path).select(
            F.lit(kind).alias("resource_type"), key.alias("resource_id"), F.col("value").alias("resource")))
    return reduce(DataFrame.unionByName, exported)
