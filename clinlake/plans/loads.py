"""Loading, exporting and merging the bronze tables.

Loads append or replace bronze tables in a `TableStore`; merges rewrite
them from the newest version of each key. All row-level work runs on the
executors; Spark's driver only lists segments and loops over the four tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.operators.current import current_rows, key_versions
from clinlake.schemas import BRONZE_COLUMNS, BRONZE_KEYS, BRONZE_TABLES, LOADED_AT, bronze_schema, text_schema
from clinlake.session import run_concurrently
from clinlake.sources import csv_ranges, staged_csv
from clinlake.sources.bundles import read_files
from clinlake.sources.fhir import flatten_resources
from clinlake.storage import TableStore

DEFAULT_LOAD_TIME = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
DEFAULT_MERGE_TIME = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

REJECTED_TABLE = "rejected_csv_lines"


def _stamp(df: DataFrame, at: dt.datetime) -> DataFrame:
    return df.withColumn(LOADED_AT, F.lit(at).cast("timestamp"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _row_count(store: TableStore, table: str) -> DataFrame:
    return store.read(table, schema=bronze_schema(table)).agg(
        F.count(F.lit(1)).cast("long").alias("n"))


def _parsed_once(store: TableStore, lines: DataFrame, name: str = "staged_parsed") -> DataFrame:
    """Parse the staged lines once into the store; every later step reads that copy."""
    store.replace(staged_csv.parse_staged_lines(lines), name, partition_by=["table_name"])
    return store.read(name, schema=staged_csv.PARSED_SCHEMA)


def staged_csv_load(spark: SparkSession, lines: DataFrame, store: TableStore,
                    loaded_at: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Append every staged file's accepted rows to its bronze table; record rejected lines.

    Every file is loaded, even one seen before. Returns per-file counts.
    """
    parsed = _parsed_once(store, lines)
    steps = [(lambda t=t: store.append(
        _stamp(staged_csv.accepted_rows(parsed, t), loaded_at), t)) for t in BRONZE_TABLES]
    steps.append(lambda: store.append(staged_csv.rejected_lines(parsed), REJECTED_TABLE))
    run_concurrently(steps)
    return staged_csv.load_counts(parsed, lines)


def _load(spark: SparkSession, lines: DataFrame, store: TableStore, loaded_at: dt.datetime,
          replace: bool) -> DataFrame:
    parsed = _parsed_once(store, lines)
    before = {t: _row_count(store, t).first()["n"] for t in BRONZE_TABLES}
    loaded = {}

    def load(table: str):
        rows = _stamp(staged_csv.accepted_rows(parsed, table), loaded_at)
        return lambda: store.replace(rows, table) if replace else store.append(rows, table)
    run_concurrently([load(t) for t in BRONZE_TABLES]
                     + [lambda: store.append(staged_csv.rejected_lines(parsed), REJECTED_TABLE)])
    counts = {r["table_name"]: r["n"] for r in parsed.filter(~F.col("rejected"))
              .groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    for table in BRONZE_TABLES:
        loaded[table] = counts.get(table, 0)
    parts = [_row_count(store, t).select(
        F.lit(t).alias("table_name"), F.lit(before[t]).cast("long").alias("rows_before"),
        F.lit(loaded[t]).cast("long").alias("rows_loaded"), F.col("n").alias("rows_after"))
        for t in BRONZE_TABLES]
    return _union(parts)


def bronze_append_load(spark: SparkSession, lines: DataFrame, store: TableStore,
                       loaded_at: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Append accepted staged rows to the bronze tables; loading n times adds them n times."""
    return _load(spark, lines, store, loaded_at, replace=False)


def bronze_replace_load(spark: SparkSession, lines: DataFrame, store: TableStore,
                        loaded_at: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Replace each bronze table with the accepted staged rows; reloading never duplicates."""
    return _load(spark, lines, store, loaded_at, replace=True)


def csv_folder_load(spark: SparkSession, files: dict[str, list[str]], store: TableStore,
                    loaded_at: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Replace each bronze table that has files with their accepted rows; rejected rows keep their file name.

    Plain files are read in ranges, by as many tasks as they need; their
    records are written once, as `records_<table>`, before they are parsed. A
    compressed file is read by one task.

    Returns per table and column the loaded rows, the NULL values and the characters of the others.
    """
    def load(table: str, paths: list[str]) -> None:
        plain = [p for p in paths if p.endswith(".csv")]
        parts = []
        if plain:
            store.replace(csv_ranges.record_pieces(spark, plain), f"records_{table}")
            parts.append(staged_csv.parse_csv_records(csv_ranges.joined_records(store.read(f"records_{table}")), table))
        if packed := [p for p in paths if not p.endswith(".csv")]:
            parts.append(staged_csv.read_csv_files(spark, packed, table))
        rows = _union(parts)
        store.replace(_stamp(rows.filter(~F.col("rejected")).drop("file_name", "rejected"), loaded_at), table)
        store.append(rows.filter("rejected").drop("rejected"), f"rejected_{table}")
    run_concurrently([lambda t=t, p=p: load(t, p) for t, p in files.items() if p])
    return _union([_column_profile(store.read(t, schema=bronze_schema(t)), t) for t in BRONZE_TABLES])


def _column_profile(rows: DataFrame, table: str) -> DataFrame:
    columns = [F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows_loaded"),
                        F.count_if(F.col(c).isNull()).alias("null_values"),
                        F.coalesce(F.sum(F.length(c)), F.lit(0)).cast("long").alias("characters"))
               for c in BRONZE_COLUMNS[table]]
    return rows.agg(F.array(*columns).alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns"))


def exported_csv_files(out: TableStore) -> dict[str, list[str]]:
    """The files of the latest CSV export in `out` by table."""
    return {t: out.paths(f"{t}_csv") for t in BRONZE_TABLES}


def bronze_csv_export(spark: SparkSession, bronze: dict[str, DataFrame],
                      out: TableStore) -> DataFrame:
    """Write each bronze table (repeats kept, no load time) as one gzip CSV file with a header.

    Each export is a new version in `out`; the earlier one is superseded. All
    tasks write it, unless the file system cannot join files, as some object
    stores cannot: then one task writes each file.
    """
    parts = []
    for table in BRONZE_TABLES:
        cols = BRONZE_COLUMNS[table]
        if out.joins_files():
            out.replace_with_file(staged_csv.csv_rows(bronze[table], cols), f"{table}_csv", ",".join(cols))
        else:
            out.replace(staged_csv.single_csv_file(bronze[table], cols), f"{table}_csv", fmt="text",
                        options={"compression": "gzip"})
        parts.append(bronze[table].agg(F.count(F.lit(1)).cast("long").alias("rows_written"))
                     .select(F.lit(table).alias("table_name"), "rows_written"))
    return _union(parts)


def bronze_current_rows(spark: SparkSession, bronze: dict[str, DataFrame],
                        out: TableStore | None = None) -> DataFrame:
    """Per table and non-null key: the latest load time and the number of copies.

    With `out`, a deduplicated copy of each table (latest row per key) is written.
    """
    parts = []
    for table in BRONZE_TABLES:
        key = BRONZE_KEYS[table]
        if out is not None:
            out.replace(current_rows(bronze[table], key), table)
        parts.append(key_versions(bronze[table], key).select(
            F.lit(table).alias("table_name"), F.col(key).alias("record_id"), LOADED_AT,
            F.col("copies").cast("long").alias("copies")))
    return _union(parts)


_VERSION = T.StructType([T.StructField("source", T.IntegerType(), False),
                         T.StructField("at", T.TimestampType()),
                         T.StructField("line", T.LongType()),
                         T.StructField("name", T.StringType())])

DELIVERY_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType())]
    + [T.StructField(f"c{i}", T.StringType()) for i in range(8)]
    + [T.StructField("_version", _VERSION, False)])


def delivered_all(lines: DataFrame, bundles: DataFrame) -> DataFrame:
    """A delivery's rows for all four tables in generic columns, each with a sortable version.

    Staged rows rank by the delivery date in their file name, then line
    number; bundle rows rank after all staged rows, by received_at, then
    file name. The newest version is the greatest.
    """
    parsed = staged_csv.parse_staged_lines(lines).filter(~F.col("rejected"))
    cols = [F.col(f"c{i}") for i in range(8)]
    staged = parsed.select(
        "table_name", *cols,
        F.struct(F.lit(1).alias("source"),
                 staged_csv.delivery_date(F.col("file_name")).cast("timestamp").alias("at"),
                 F.col("line_number").alias("line"), F.col("file_name").alias("name"))
        .alias("_version"))
    flat = flatten_resources(read_files(bundles))
    from_bundles = flat.select(
        "table_name", *cols,
        F.struct(F.lit(2).alias("source"), F.col("received_at").alias("at"),
                 F.lit(None).cast("long").alias("line"), F.col("file_name").alias("name"))
        .alias("_version"))
    return staged.unionByName(from_bundles)


def delivered_rows(delivered: DataFrame, table: str) -> DataFrame:
    """One table's delivered rows with its text columns and the version."""
    names = BRONZE_COLUMNS[table]
    return delivered.filter(F.col("table_name") == table).select(
        *[F.col(f"c{i}").alias(n) for i, n in enumerate(names)], "_version")


def _newest(df: DataFrame, key: str) -> DataFrame:
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in (key, "_version")]
    w = Window.partitionBy(key).orderBy(F.col("_version").desc(), *rest)
    return (df.filter(F.col(key).isNotNull()).withColumn("_rn", F.row_number().over(w))
              .filter("_rn = 1").drop("_rn"))


def bronze_patient_upsert(spark: SparkSession, patients: DataFrame, lines: DataFrame,
                          bundles: DataFrame, store: TableStore,
                          merged_at: dt.datetime = DEFAULT_MERGE_TIME) -> DataFrame:
    """Merge delivered patients into bronze patients: each id keeps its newest version.

    Bronze rows rank below every delivered row; a bronze row that wins
    keeps its load time, a delivered one gets `merged_at`. The merged table
    is written as the new version of `patients` and returned.
    """
    cols = BRONZE_COLUMNS["patients"]
    bronze = patients.select(*cols, LOADED_AT, F.struct(
        F.lit(0).alias("source"), F.col(LOADED_AT).alias("at"),
        F.lit(None).cast("long").alias("line"), F.lit(None).cast("string").alias("name"))
        .alias("_version"))
    delivered = _stamp(delivered_rows(delivered_all(lines, bundles), "patients"), merged_at)
    merged = _newest(bronze.unionByName(delivered.select(*bronze.columns)), "patient_id")
    store.replace(merged.drop("_version"), "patients")
    return store.read("patients", schema=bronze_schema("patients"))


def bronze_delivery_upsert(spark: SparkSession, bronze: dict[str, DataFrame], lines: DataFrame,
                           bundles: DataFrame, store: TableStore,
                           merged_at: dt.datetime = DEFAULT_MERGE_TIME) -> DataFrame:
    """Merge a delivery (staged CSV and bundles) into all four bronze tables by key.

    The newest delivered version of each key replaces every bronze row with
    that key, or is inserted; other bronze rows stay as they were. Returns
    inserts, updates and unchanged keys per table, and the rows after.
    """
    store.replace(delivered_all(lines, bundles), "delivery_rows", partition_by=["table_name"])
    delivered = store.read("delivery_rows", schema=DELIVERY_SCHEMA)
    def merge(table: str):
        key = BRONZE_KEYS[table]
        cols = BRONZE_COLUMNS[table]
        # Written once: the comparison, the rows kept and the merged table all read it.
        store.replace(_newest(delivered_rows(delivered, table), key).drop("_version"), f"delivered_{table}")
        newest = store.read(f"delivered_{table}", schema=text_schema(table))
        old = bronze[table]
        # Only rows with a delivered key are compared.
        current = current_rows(old.join(newest.select(key), key, "left_semi"), key).select(
            *[F.col(c).alias(f"_b_{c}") for c in cols])
        cmp = newest.join(current, newest[key] == current[f"_b_{key}"], "left")
        same = None
        for c in cols:
            e = F.col(c).eqNullSafe(F.col(f"_b_{c}"))
            same = e if same is None else (same & e)
        stats = cmp.agg(
            F.count_if(F.col(f"_b_{key}").isNull()).cast("long").alias("inserted"),
            F.count_if(F.col(f"_b_{key}").isNotNull() & ~same).cast("long").alias("updated"),
            F.count_if(F.col(f"_b_{key}").isNotNull() & same).cast("long").alias("unchanged"))
        stats_row = stats.first()
        # Rows without key skip the join: they all hash alike and would meet in one task.
        keyless = old.filter(F.col(key).isNull())
        kept = old.filter(F.col(key).isNotNull()).join(newest.select(key), key, "left_anti")
        merged = (kept.unionByName(keyless).select(*cols, LOADED_AT)
                  .unionByName(_stamp(newest, merged_at)))
        store.replace(merged, table)
        return _row_count(store, table).select(
            F.lit(table).alias("table_name"),
            F.lit(stats_row["inserted"]).cast("long").alias("inserted"),
            F.lit(stats_row["updated"]).cast("long").alias("updated"),
            F.lit(stats_row["unchanged"]).cast("long").alias("unchanged"),
            F.col("n").alias("rows_after"))
    parts = run_concurrently([(lambda t=t: merge(t)) for t in BRONZE_TABLES])
    return _union(parts)
