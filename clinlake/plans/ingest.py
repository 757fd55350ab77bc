"""Bundle ingest: delivered FHIR files to the four bronze tables.

The files are parsed once. `flatten_resources` turns every kept resource
into one row of a shared text layout, which is written once to the store
(partitioned by table) and then split into the four bronze tables. That
written copy also cuts the lineage: a lost executor never forces the JSON
to be parsed again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from clinlake.functions import utc_date
from clinlake.schemas import BRONZE_TABLES, LOADED_AT, bronze_schema
from clinlake.session import run_concurrently
from clinlake.sources.bundles import classify_bundles, read_files
from clinlake.sources.fhir import (
    FLAT_SCHEMA,
    entry_rows,
    fhir_table,
    flatten_resources,
    table_rows,
)
from clinlake.storage import TableStore

DEFAULT_LOADED_AT = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

QUARANTINE_TABLE = "quarantine_bundles"
INGEST_LOG_TABLE = "bundle_ingest_log"
_FLAT_TABLE = "bundle_rows"

_PENDING_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                               T.StructField("received_at", T.TimestampType()),
                               T.StructField("content", T.StringType()),
                               T.StructField("_day", T.DateType())])

LOG_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                           T.StructField("outcome", T.StringType()),
                           T.StructField("batch", T.StringType())])


def read_bundle_files(files: DataFrame) -> DataFrame:
    """Each read file with its number of entries (0 when 'entry' is not an array)."""
    return read_files(files).select(
        "file_name", F.coalesce(F.size("entries"), F.lit(0)).cast("long").alias("entries"),
        "received_at")


def ingest_counts(files: DataFrame) -> DataFrame:
    """Files per outcome: read, skipped_name, skipped_empty, quarantined."""
    return (classify_bundles(files).groupBy("outcome")
            .agg(F.count(F.lit(1)).cast("long").alias("files")))


def bundle_quarantine(files: DataFrame) -> DataFrame:
    """Files read by name with non-empty text that is not one valid JSON object."""
    return (classify_bundles(files).filter(F.col("outcome") == "quarantined")
            .select("file_name", "received_at",
                    F.length("content").cast("long").alias("text_length")))


def write_quarantine(files: DataFrame, store: TableStore) -> DataFrame:
    """Write the quarantined files with their text to their own table; return the report."""
    q = (classify_bundles(files).filter(F.col("outcome") == "quarantined")
         .select("file_name", "received_at", "content",
                 F.length("content").cast("long").alias("text_length")))
    store.replace(q, QUARANTINE_TABLE)
    return store.read(QUARANTINE_TABLE).select("file_name", "received_at", "text_length")


def bundle_resources(files: DataFrame) -> DataFrame:
    """Kind and id of every resource object held by an entry of a read file."""
    rows = entry_rows(read_files(files))
    is_object = F.try_variant_get("resource", "$", "map<string,variant>").isNotNull()
    return rows.filter(is_object).select(
        "file_name", "entry_index",
        F.try_variant_get("resource", "$.resourceType", "string").alias("resource_type"),
        F.try_variant_get("resource", "$.id", "string").alias("resource_id"))


def fhir_patients(files: DataFrame) -> DataFrame:
    return fhir_table(read_files(files), "patients")


def fhir_encounters(files: DataFrame) -> DataFrame:
    return fhir_table(read_files(files), "encounters")


def fhir_conditions(files: DataFrame) -> DataFrame:
    return fhir_table(read_files(files), "conditions")


def fhir_medications(files: DataFrame) -> DataFrame:
    return fhir_table(read_files(files), "medications")


def _stamp(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    return df.withColumn(LOADED_AT, F.lit(loaded_at).cast("timestamp"))


def write_batch(store: TableStore, files: DataFrame, loaded_at: dt.datetime,
                tag: str | None = None, log_table: str | None = None) -> dict[str, int]:
    """Parse one set of files and publish its bronze rows and quarantined files.

    With `tag=None` the four bronze tables are replaced; with a tag the rows
    are appended as parts under that tag (a retry rewrites the same parts),
    and with `log_table` so is each file's outcome. All these tables change
    together, so no reader sees part of a batch. The classification is persisted for the batch
    (spilling to disk, recomputed if an executor is lost), so each file is
    parsed once. Returns the number of valid files.
    """
    outcome = F.col("outcome")
    classified = classify_bundles(files).select(
        "file_name", "received_at", "outcome", "entries",
        F.when(outcome == "quarantined", F.col("content")).alias("content")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        with store.batch() as out:
            read = classified.filter(outcome == "read")
            flat_name = _FLAT_TABLE if tag is None else f"{_FLAT_TABLE}_{tag}"
            out.replace(flatten_resources(read), flat_name, partition_by=["table_name"])
            flat = out.read(flat_name, schema=FLAT_SCHEMA)
            quarantined = classified.filter(outcome == "quarantined").select(
                "file_name", "received_at", "content",
                F.length("content").cast("long").alias("text_length"))
            outputs = {t: _stamp(table_rows(flat, t), loaded_at) for t in BRONZE_TABLES}
            outputs[QUARANTINE_TABLE] = quarantined

            def publish(name: str, df: DataFrame):
                return lambda: (out.replace(df, name) if tag is None
                                else out.append(df, name, tag=tag))
            run_concurrently([publish(n, df) for n, df in outputs.items()])
            n_read = read.count()
            if log_table is not None:
                out.append(classified.select("file_name", "outcome", F.lit(tag).alias("batch")),
                           log_table, tag=tag)
    finally:
        classified.unpersist()
    return {"files_read": n_read}


def flattened_rows(store: TableStore, tag: str) -> DataFrame:
    """The rows of all tables that a batch added, with their file names."""
    return store.read(f"{_FLAT_TABLE}_{tag}", schema=FLAT_SCHEMA)


def ingest_report(spark: SparkSession, store: TableStore, files_read: int) -> DataFrame:
    """One row per bronze table: files read and rows now in the table."""
    parts = [store.read(t, schema=bronze_schema(t)).agg(F.count(F.lit(1)).cast("long").alias("rows_written"))
             .select(F.lit(t).alias("table_name"), F.lit(files_read).cast("long")
                     .alias("files_read"), "rows_written") for t in BRONZE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bundle_ingest(spark: SparkSession, files: DataFrame, store: TableStore,
                  loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Replace the four bronze tables with the rows of every readable file.

    Re-sent files are not deduplicated; unparseable files go to the
    quarantine table by name, with their text.
    """
    counts = write_batch(store, files, loaded_at)
    return ingest_report(spark, store, counts["files_read"])


def delivery_fingerprint(files: DataFrame) -> str:
    """A short text that tells deliveries apart by their files' names and times; no content is read."""
    one = F.xxhash64("file_name", "received_at").cast("decimal(38,0)")
    return "{}-{}".format(*files.agg(F.count(F.lit(1)), F.sum(one)).first())


def bundle_ingest_resume(spark: SparkSession, files: DataFrame, store: TableStore,
                         loaded_at: dt.datetime = DEFAULT_LOADED_AT,
                         stop_after_batches: int | None = None) -> DataFrame:
    """Restartable ingest: files not yet committed are appended, one delivery day per batch.

    A batch is the pending files of one UTC day of `received_at`. Its rows
    are appended under a tag made of the day and the number of batches the
    log already holds for it, and appear together with the log of the batch's
    files, so readers never see rows of an interrupted batch.
    `stop_after_batches` ends the run early, as an interruption would.
    """
    log = store.read(INGEST_LOG_TABLE, schema=LOG_SCHEMA)
    logged = Counter(r["batch"].rsplit("-n", 1)[0] for r in log.select("batch").distinct().collect())
    # The pending files are written once per run, by delivery day, so each
    # batch reads only its own day.
    pending_name = f"pending_{uuid.uuid4().hex[:12]}"
    store.replace(files.join(log.select("file_name"), "file_name", "left_anti")
                  .withColumn("_day", utc_date("received_at")), pending_name,
                  partition_by=["_day"])
    pending = store.read(pending_name, schema=_PENDING_SCHEMA)
    days = [r["_day"] for r in pending.select("_day").distinct().orderBy("_day").collect()]
    for day in days[:stop_after_batches]:
        batch_files = pending.filter(F.col("_day").eqNullSafe(F.lit(day))).drop("_day")
        write_batch(store, batch_files, loaded_at, tag=f"d{day}-n{logged[f'd{day}']}",
                    log_table=INGEST_LOG_TABLE)
    log = store.read(INGEST_LOG_TABLE, schema=LOG_SCHEMA)
    files_read = log.filter(F.col("outcome") == "read").count()
    return ingest_report(spark, store, files_read)


def resent_bundle_files(files: DataFrame) -> DataFrame:
    """Read files whose text equals another read file's text, such as re-sent deliveries.

    One row per such file: its text hash, how many read files share that
    text, and the least file name among them (the original). The ingest
    keeps re-sent rows; this shows where repeats in bronze come from.
    """
    read = read_files(files).select("file_name", F.sha2("content", 256).alias("content_hash"))
    groups = read.groupBy("content_hash").agg(F.count(F.lit(1)).cast("long").alias("copies"),
                                             F.min("file_name").alias("original_file"))
    return (read.join(groups.filter(F.col("copies") > 1), "content_hash", "inner")
            .select("file_name", "content_hash", "copies", "original_file"))
