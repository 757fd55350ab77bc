"""Streaming ingest and monitoring with exactly-once results across restarts.

Every job is a Structured Streaming query with a checkpoint location. Sinks
are `foreachBatch` functions that write segments tagged by the batch's
epoch into a `TableStore`; when Spark replays an epoch after a failure, the
replay's segments supersede the first attempt's, so no batch lands twice.
State that must outlive a batch (ids already seen, the encounter feed) is
kept in store tables written the same way and excluded from its own epoch
on replay.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clinlake.functions import parse_wall_clock, utc_date
from clinlake.operators.current import current_rows
from clinlake.plans import ingest, loads, marts, staging
from clinlake.schemas import BRONZE_COLUMNS, LOADED_AT, bronze_schema
from clinlake.session import cut_lineage, run_concurrently
from clinlake.sources import staged_csv
from clinlake.storage import TableStore


def landing_stream(spark: SparkSession, folder: str, schema: T.StructType,
                   files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files landing in `folder`, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def start_batches(stream: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _epoch_tag(epoch: int) -> str:
    return f"e{epoch:012d}"


def batch_tag(spark: SparkSession, checkpoint: str, epoch: int) -> str:
    """The epoch and the id that Spark keeps in the stream's checkpoint, so two streams can fill one table."""
    stream = spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]
    return f"{_epoch_tag(epoch)}-{stream}"


# Bundle files

def stream_bundle_ingest(spark: SparkSession, files: DataFrame, store: TableStore,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ingest bundle files as they arrive; each batch's rows carry its commit time."""
    def sink(batch: DataFrame, epoch: int) -> None:
        ingest.write_batch(store, batch, dt.datetime.now(dt.timezone.utc), tag=batch_tag(spark, checkpoint, epoch),
                           log_table=ingest.INGEST_LOG_TABLE)
    return start_batches(files, sink, checkpoint, available_now)


def bundle_stream_report(spark: SparkSession, store: TableStore) -> DataFrame:
    log = store.read(ingest.INGEST_LOG_TABLE, schema=ingest.LOG_SCHEMA)
    return ingest.ingest_report(spark, store, log.filter(F.col("outcome") == "read").count())


# Staged CSV files

LOAD_COUNTS_TABLE = "staged_load_counts"


def stream_csv_load(spark: SparkSession, lines: DataFrame, store: TableStore,
                    checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load staged CSV files as they land, with the batch loader's rules, once per file."""
    def sink(batch: DataFrame, epoch: int) -> None:
        tag = batch_tag(spark, checkpoint, epoch)
        at = dt.datetime.now(dt.timezone.utc)
        parsed = staged_csv.parse_staged_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)

        def load(table: str) -> None:
            rows = staged_csv.accepted_rows(parsed, table).withColumn(
                LOADED_AT, F.lit(at).cast("timestamp"))
            store.append(rows, table, tag=tag)
        run_concurrently([lambda t=t: load(t) for t in BRONZE_COLUMNS]
                         + [lambda: store.append(staged_csv.rejected_lines(parsed), loads.REJECTED_TABLE, tag=tag)])
        # Last: a file counts as loaded once all its rows are in.
        store.append(staged_csv.load_counts(parsed, batch), LOAD_COUNTS_TABLE, tag=tag)
        parsed.unpersist()
    return start_batches(lines, sink, checkpoint, available_now)


def csv_stream_report(store: TableStore) -> DataFrame:
    schema = "file_name string, table_name string, rows_loaded long, rows_rejected long"
    return store.read(LOAD_COUNTS_TABLE, schema=T.StructType.fromDDL(schema))


# Feeds of bronze rows: first arrivals

SEEN_SCHEMA = T.StructType([T.StructField("id", T.StringType()),
                            T.StructField("epoch", T.LongType())])


def _first_arrivals(batch: DataFrame, key: str, store: TableStore, seen_table: str,
                    epoch: int) -> DataFrame:
    """Rows of ids never seen before this epoch, one per id (the earliest-loaded)."""
    earliest = current_rows(batch.withColumn("_neg", -F.unix_micros(F.col(LOADED_AT))),
                            key, version="_neg").drop("_neg")
    seen = store.read(seen_table, schema=SEEN_SCHEMA).filter(F.col("epoch") != epoch)
    # The batch's ids are the small side: the seen table is filtered against
    # them (broadcast when their size allows) instead of being shuffled whole.
    batch_ids = batch.select(F.col(key).alias("id")).distinct()
    already = seen.select("id").join(batch_ids, "id", "left_semi").distinct()
    return earliest.join(already.withColumnRenamed("id", key), key, "left_anti")


def stream_medication_dedup(spark: SparkSession, feed: DataFrame, store: TableStore,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the first-arriving row of each prescription id; later copies are dropped."""
    def sink(batch: DataFrame, epoch: int) -> None:
        tag = _epoch_tag(epoch)
        first = _first_arrivals(batch, "medication_id", store, "seen_medication_ids", epoch)
        written = batch.sparkSession.read.parquet(store.append(first, "medications_first", tag=tag))
        store.append(written.select(F.col("medication_id").alias("id"),
                                    F.lit(epoch).cast("long").alias("epoch")),
                     "seen_medication_ids", tag=tag)
    return start_batches(feed, sink, checkpoint, available_now)


def medication_dedup_result(store: TableStore) -> DataFrame:
    return store.read("medications_first", schema=bronze_schema("medications"))


def stream_encounter_daily_counts(spark: SparkSession, feed: DataFrame, store: TableStore,
                                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running visit counts per wall-clock day and class; each encounter id counts once.

    Each batch adds the counts of its first arrivals as an increment; late
    rows land in their own (earlier) day.
    """
    def sink(batch: DataFrame, epoch: int) -> None:
        tag = _epoch_tag(epoch)
        typed = batch.filter(F.col("encounter_id").isNotNull()).withColumn(
            "_start", parse_wall_clock("start")).filter(F.col("_start").isNotNull())
        first = _first_arrivals(typed, "encounter_id", store, "seen_encounter_ids", epoch)
        seen = store.append(first.select(F.col("encounter_id").alias("id"),
                                         F.lit(epoch).cast("long").alias("epoch"),
                                         F.to_date("_start").alias("day"),
                                         F.col("class").alias("encounter_class")),
                            "seen_encounter_ids", tag=tag)
        inc = batch.sparkSession.read.parquet(seen).groupBy("day", "encounter_class").agg(
            F.count(F.lit(1)).cast("long").alias("encounters"))
        store.append(inc, "encounter_daily_increments", tag=tag)
    return start_batches(feed, sink, checkpoint, available_now)


def encounter_daily_counts_result(store: TableStore) -> DataFrame:
    schema = "day date, encounter_class string, encounters long"
    inc = store.read("encounter_daily_increments", schema=T.StructType.fromDDL(schema))
    return inc.groupBy("day", "encounter_class").agg(
        F.sum("encounters").cast("long").alias("encounters"))


# Readmission alerts

ALERT_COLUMNS = ["encounter_id", "patient_id", "encounter_end", "next_admission",
                 "days_to_readmission"]


ALERT_BUCKETS = 64

_OWNER_SCHEMA = T.StructType([T.StructField("encounter_id", T.StringType()),
                             T.StructField("_bucket", T.IntegerType())])


def _patient_bucket(patient_id) -> F.Column:
    return F.pmod(F.xxhash64(patient_id), F.lit(ALERT_BUCKETS)).cast("int")


def stream_readmission_alerts(spark: SparkSession, feed: DataFrame, store: TableStore,
                              checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Alerts for stays followed by a readmission within 30 days, kept current as rows arrive.

    The feed is kept in the store, sorted by a hash bucket of the patient,
    with a narrow index of the buckets each encounter id was seen in. Each
    batch reads only the buckets of the patients it touches (including
    patients an earlier version of a batch encounter belonged to) and of all
    versions of their encounters, recomputes those patients' windows, and
    records their new alert set and the alerts raised or withdrawn against
    the previous one.
    """
    def sink(batch: DataFrame, epoch: int) -> None:
        tag = _epoch_tag(epoch)
        rows = batch.withColumn("_bucket", _patient_bucket(F.col("patient_id")))
        owners = store.read("encounter_owners", schema=_OWNER_SCHEMA)
        earlier_buckets = owners.join(batch.select("encounter_id"), "encounter_id",
                                      "left_semi").select("_bucket")
        buckets = sorted(r["_bucket"] for r in rows.select("_bucket").unionByName(
            earlier_buckets).distinct().collect())
        # Sorted by bucket, so the bucket filter below skips row groups by their statistics.
        store.append(rows.sortWithinPartitions("_bucket"), "encounter_feed", tag=tag)
        store.append(rows.select("encounter_id", "_bucket").filter(
            F.col("encounter_id").isNotNull()).distinct(), "encounter_owners", tag=tag)
        feed_part = (store.read("encounter_feed").filter(F.col("_bucket").isin(buckets))
                     .drop("_bucket"))
        # Patients of the batch rows and of earlier versions of the same
        # encounters: a corrected row can move a stay between patients.
        earlier = feed_part.join(batch.select("encounter_id"), "encounter_id", "left_semi")
        patients = (batch.select("patient_id").unionByName(earlier.select("patient_id"))
                    .filter(F.col("patient_id").isNotNull()).distinct())
        number, read = F.lit(epoch).cast("long").alias("epoch"), batch.sparkSession.read.parquet
        # Each step is written once and read back by the later ones; readers see all of them together.
        with store.batch() as out:
            touched = read(out.append(patients.select("patient_id", number), "alert_touches", tag=tag)).select("patient_id")
            their_ids = cut_lineage(feed_part.join(touched, "patient_id", "left_semi").select("encounter_id").distinct())
            # The current version of one of these encounters may belong to a
            # patient of yet another bucket.
            homes = [r["_bucket"] for r in out.read("encounter_owners", schema=_OWNER_SCHEMA).join(
                their_ids, "encounter_id", "left_semi").select("_bucket").distinct().collect()]
            mine = (out.read("encounter_feed").filter(F.col("_bucket").isin(homes)).drop("_bucket")
                    .join(their_ids, "encounter_id", "left_semi"))
            current = staging.stg_encounters(current_rows(mine, "encounter_id")).join(
                touched, "patient_id", "left_semi")
            windows = marts.int_readmission_windows(current)
            alerts = read(out.append(windows.filter("is_readmitted").select(*ALERT_COLUMNS, number), "alert_sets", tag=tag))
            before = _alerts_before(out, epoch).join(touched, "patient_id", "left_semi")
            raised = alerts.drop("epoch").join(before.select("encounter_id"), "encounter_id",
                                               "left_anti").withColumn("event", F.lit("raised"))
            withdrawn = before.join(alerts.select("encounter_id"), "encounter_id",
                                    "left_anti").withColumn("event", F.lit("withdrawn"))
            out.append(raised.unionByName(withdrawn).select("*", number), "alert_events", tag=tag)
    return start_batches(feed, sink, checkpoint, available_now)


def _alerts_before(store: TableStore, epoch: int | None) -> DataFrame:
    touches = store.read("alert_touches", schema=T.StructType.fromDDL(
        "patient_id string, epoch long"))
    sets = store.read("alert_sets", schema=T.StructType.fromDDL(
        "encounter_id string, patient_id string, encounter_end timestamp_ntz, "
        "next_admission timestamp_ntz, days_to_readmission long, epoch long"))
    if epoch is not None:
        touches = touches.filter(F.col("epoch") < epoch)
        sets = sets.filter(F.col("epoch") < epoch)
    last = touches.groupBy("patient_id").agg(F.max("epoch").alias("epoch"))
    return sets.join(last, ["patient_id", "epoch"], "inner").select(*ALERT_COLUMNS)


def readmission_alerts_result(store: TableStore) -> DataFrame:
    """The alerts standing after the last batch: each patient's most recent alert set."""
    return _alerts_before(store, None)


# Feed lateness

LATE_DAYS = 7

EVENT_COLUMN = {"encounters": "start", "conditions": "recorded_date",
                "medications": "authored_on"}


def feed_lateness_rows(feed: DataFrame, table: str) -> DataFrame:
    """Per feed row: table, UTC load day, whether it is late and whether it has no event time."""
    event_day = F.to_date(parse_wall_clock(EVENT_COLUMN[table]))
    load_day = utc_date(F.col(LOADED_AT))
    return feed.select(F.lit(table).alias("table_name"), load_day.alias("load_day"),
                       F.coalesce(F.datediff(load_day, event_day) > LATE_DAYS, F.lit(False))
                       .alias("late"), event_day.isNull().alias("no_event"))


def stream_feed_lateness(spark: SparkSession, feeds: dict[str, DataFrame], store: TableStore,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Rows per table and load day, late rows and rows without event time, as a running total.

    A native streaming aggregation keeps the counts in the state store;
    each batch publishes the complete table as a new version.
    """
    parts = [feed_lateness_rows(df, t) for t, df in feeds.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    agg = rows.groupBy("table_name", "load_day").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if("late").cast("long").alias("late_rows"),
        F.count_if("no_event").cast("long").alias("no_event_rows"))

    def sink(batch: DataFrame, epoch: int) -> None:
        store.replace(batch, "feed_lateness")
    w = (agg.writeStream.outputMode("complete").foreachBatch(sink)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def feed_lateness_result(store: TableStore) -> DataFrame:
    return store.read("feed_lateness")
