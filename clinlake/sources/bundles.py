"""Delivered FHIR bundle files as a DataFrame, and how the ingest treats each file.

A delivery is a frame of (file_name, received_at, content), one row per
file, read from a folder with `read_bundle_folder` or taken from a table.
Each file gets one outcome:

- 'skipped_name': the name does not end in '.json' or holds a '/'
  (files in subfolders are not read);
- 'skipped_empty': the text is empty;
- 'quarantined': the text is not one valid JSON object, white space around it
  aside;
- 'read': everything else, including '{}'.

Each text is parsed once into a VARIANT, files of every size alike. Where an
object repeats a key the last value counts; the session is set to allow that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Follows the text in the array that is parsed, to tell whether the text is exactly one value.
_END = "end of file"

OUTCOMES = ["read", "skipped_name", "skipped_empty", "quarantined"]


def read_bundle_folder(spark: SparkSession, path: str) -> DataFrame:
    """Files directly in `path` (not in subfolders) as (file_name, received_at, content)."""
    df = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "false")
          .text(path).select("value", "_metadata"))
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return df.select(name.alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("received_at"),
                     F.col("value").alias("content"))


def classify_bundles(files: DataFrame) -> DataFrame:
    """Adds `outcome` and, for read files, `entries` (ARRAY<VARIANT>, NULL if not an array)."""
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    content = F.col("content")
    name_ok = F.col("file_name").endswith(".json") & ~F.col("file_name").contains("/")
    empty = content.isNull() | (content == "")
    wrapped = F.concat(F.lit("["), content, F.lit(f',"{_END}"]'))
    doc = F.when(name_ok & ~empty, F.try_parse_json(wrapped))
    valid = ((F.size(F.try_variant_get(doc, "$", "array<variant>")) == 2)
             & (F.try_variant_get(doc, "$[1]", "string") == _END)
             & F.try_variant_get(doc, "$[0]", "map<string,variant>").isNotNull())
    outcome = (F.when(~name_ok, "skipped_name").when(empty, "skipped_empty")
               .when(~F.coalesce(valid, F.lit(False)), "quarantined").otherwise("read"))
    entries = F.when(outcome == "read", F.try_variant_get(doc, "$[0].entry", "array<variant>"))
    return files.withColumn("outcome", outcome).withColumn("entries", entries)


def read_files(files: DataFrame) -> DataFrame:
    """Read files only, with their entry array."""
    return classify_bundles(files).filter(F.col("outcome") == "read")
