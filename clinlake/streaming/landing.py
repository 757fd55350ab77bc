"""Loading real bundle and CSV files from landing folders, each once, as they arrive.

Spark's file source notes every file it has seen in the checkpoint. It passes on
bundles with their text and CSV files by their paths, for the CSV reader. A batch
holds files up to a total size, not a number of files, so many small files need few
batches. It loads them by the batch loaders' rules and writes under its own tag, so
a batch repeated after a stop replaces itself.

Files must be complete when they appear: write them elsewhere and move them in.
Names are relative to the folder, with percent-encoded characters decoded. Spark
does not list names that begin with `_` or `.`.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clinlake.plans import ingest
from clinlake.schemas import BRONZE_TABLES, LOADED_AT
from clinlake.session import run_concurrently
from clinlake.sources import staged_csv
from clinlake.storage import TableStore
from clinlake.streaming.jobs import batch_tag, start_batches

LANDED_TABLE = "landed_files"
LANDED_SCHEMA = T.StructType([T.StructField(c, T.LongType() if c.startswith("rows_") else T.StringType())
                              for c in ("source", "file_name", "outcome", "rows_loaded", "rows_rejected", "batch")])

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class LandingFolder:
    """A folder in any file system that Spark reads, with its subfolders."""

    def __init__(self, spark: SparkSession, path: str, source: str):
        self.spark, self.source = spark, source
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self.fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        self.path = self.fs.makeQualified(path)

    def stream(self, bytes_per_batch: int, with_text: bool) -> DataFrame:
        files = (self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA).option("recursiveFileLookup", "true")
                 .option("maxBytesPerTrigger", bytes_per_batch).load(self.path.toString()))
        text = F.col("content").cast("string") if with_text else F.lit(None).cast("string")
        return files.select(F.lit(self.source).alias("source"), "path", text.alias("content"))

    def name(self, path: Column) -> Column:
        inside = F.substring(path, len(self.path.toString()) + 2, 2**30)
        return F.coalesce(F.try_url_decode(F.replace(inside, F.lit("+"), F.lit("%2B"))), inside)

    def name_read(self) -> Column:
        """The name of the file a row was read from."""
        return self.name(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))))

    def empty_files(self) -> list[str]:
        """Paths of files without a byte, which Spark lists but never reads."""
        # Plain listings: those that also locate each file's blocks take milliseconds a file.
        found, folders = [], [self.path]
        while folders:
            for file in self.fs.listStatus(folders.pop()):
                if file.getLen() and file.isFile():
                    continue
                if not (path := file.getPath()).getName().startswith(("_", ".")):
                    if file.isDirectory():
                        folders.append(path)
                    else:
                        found.append(path.toString())
        return found


def _as_pattern(path: str) -> str:
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def stream_landing_folders(spark: SparkSession, bundles: str, csv: str, store: TableStore, checkpoint: str,
                           bytes_per_batch: int = 2**30, available_now: bool = True) -> StreamingQuery:
    """Append the rows of each file that lands in either folder to the bronze tables, and note what came of the file."""
    folders = {"bundle": LandingFolder(spark, bundles, "bundle"), "csv": LandingFolder(spark, csv, "csv")}

    def sink(batch: DataFrame, epoch: int) -> None:
        session, tag, now = batch.sparkSession, batch_tag(spark, checkpoint, epoch), dt.datetime.now(dt.timezone.utc)
        known = store.read(LANDED_TABLE, schema=LANDED_SCHEMA).filter(F.col("batch") != tag)

        def empty(source: str) -> DataFrame:
            old = known.filter(F.col("source") == source).select("file_name")
            paths = session.createDataFrame([(p,) for p in folders[source].empty_files()], "path string")
            return paths.select("path", folders[source].name(F.col("path")).alias("file_name")).join(old, "file_name", "left_anti").select("path", "file_name")

        bundle = batch.filter("source = 'bundle'").select(folders["bundle"].name(F.col("path")).alias("file_name"), "content")
        bundle = bundle.unionByName(empty("bundle").select("file_name", F.lit(None).cast("string").alias("content")))
        paths = session.createDataFrame(batch.filter("source = 'csv'").select("path").collect(), "path string")
        csv = paths.select("path", folders["csv"].name(F.col("path")).alias("file_name"), F.lit(False).alias("empty"))
        csv = csv.unionByName(empty("csv").withColumn("empty", F.lit(True)))
        reports = [_load_bundles(folders["bundle"], bundle, store, now, tag), _load_csv(folders["csv"], csv, store, now, tag)]
        store.append(reports[0].unionByName(reports[1]).withColumn("batch", F.lit(tag)), LANDED_TABLE, tag=tag)

    stream = folders["bundle"].stream(bytes_per_batch, True).union(folders["csv"].stream(bytes_per_batch, False))
    return start_batches(stream, sink, checkpoint, available_now)


def landing_report(store: TableStore) -> DataFrame:
    """One row per file handled so far: its outcome and the rows it added to bronze or had rejected."""
    return store.read(LANDED_TABLE, schema=LANDED_SCHEMA).drop("batch")


def _load_bundles(folder: LandingFolder, files: DataFrame, store: TableStore, now: dt.datetime, tag: str) -> DataFrame:
    delivered = files.select("file_name", F.lit(now).cast("timestamp").alias("received_at"), "content")
    ingest.write_batch(store, delivered, now, tag=tag, log_table=ingest.INGEST_LOG_TABLE)
    rows = ingest.flattened_rows(store, tag).groupBy("file_name").agg(F.count("*").alias("n"))
    log = store.read(ingest.INGEST_LOG_TABLE, schema=ingest.LOG_SCHEMA).filter(F.col("batch") == tag)
    return log.join(rows, "file_name", "left").select(
        F.lit(folder.source).alias("source"), "file_name", "outcome", F.coalesce("n", F.lit(0)).cast("long").alias("rows_loaded"), F.lit(0).cast("long").alias("rows_rejected"))


def _load_csv(folder: LandingFolder, files: DataFrame, store: TableStore, now: dt.datetime, tag: str) -> DataFrame:
    """Files named after no bronze table add no rows."""
    spark, loaded = files.sparkSession, [files.sparkSession.createDataFrame([], "file_name string, rows_loaded long, rows_rejected long")]
    listed = files.filter("not empty").select("path", staged_csv.file_table(F.col("file_name")).alias("table")).collect()
    with store.batch() as out:
        def load(table: str, paths: list[str]) -> None:
            rows = staged_csv.read_csv_files(spark, paths, table, folder.name_read()).persist(StorageLevel.MEMORY_AND_DISK)
            accepted = rows.filter("not rejected").drop("file_name", "rejected").withColumn(LOADED_AT, F.lit(now).cast("timestamp"))
            out.append(accepted, table, tag=f"{tag}-csv")
            out.append(rows.filter("rejected").drop("rejected"), f"rejected_{table}", tag=tag)
            counts = rows.groupBy("file_name").agg(F.count_if(~F.col("rejected")).alias("rows_loaded"), F.count_if("rejected").alias("rows_rejected"))
            loaded.append(spark.createDataFrame(counts.collect(), loaded[0].schema))
            rows.unpersist()
        paths = {t: [_as_pattern(r["path"]) for r in listed if r["table"] == t] for t in BRONZE_TABLES}
        run_concurrently([lambda t=t, p=p: load(t, p) for t, p in paths.items() if p])
    total = loaded[0]
    for more in loaded[1:]:
        total = total.union(more)
    return files.join(total, "file_name", "left").select(
        F.lit(folder.source).alias("source"), "file_name", F.lit("read").alias("outcome"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_loaded", "rows_rejected")])
