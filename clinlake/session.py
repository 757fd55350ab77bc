"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session setting naming the shared folder where jobs write their tables.
WORK_DIR_CONF = "clinlake.work.dir"


def build_session(master: str | None = None, app_name: str = "clinlake",
                  shuffle_partitions: int | None = None,
                  max_partition_bytes: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    On a cluster leave `master` unset so spark-submit decides; size
    `shuffle_partitions` to the data (about 128-256 MB of shuffle per task)
    and `max_partition_bytes` to the scan split wanted.
    """
    b = (SparkSession.builder.appName(app_name)
         .config("spark.ui.enabled", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if max_partition_bytes:
        b = b.config("spark.sql.files.maxPartitionBytes", str(max_partition_bytes))
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names.

    When none is named and Spark runs in local mode (one machine), a fresh
    temporary folder is set; on a cluster nothing is invented, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        import tempfile
        d = tempfile.mkdtemp(prefix="clinlake-checkpoint-")
    if d:
        sc.setCheckpointDir(d)
    return d or None


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: `clinlake.work.dir`, else under the checkpoint folder.

    Raises when neither is set: a machine-local folder would not survive the
    loss of an executor on a cluster.
    """
    d = spark.conf.get(WORK_DIR_CONF, None)
    if d:
        return d.rstrip("/")
    cp = checkpoint_dir(spark)
    if not cp:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or clinlake.work.dir on the session")
    return cp.rstrip("/") + "/clinlake-work"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run under the shared work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stable_run_dir(spark: SparkSession, label: str, source: str) -> str:
    """A folder under the work root fixed for one source, so a rerun finds its earlier state."""
    import hashlib
    digest = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/{label}-{digest}"


def cut_lineage(df):
    """Materialize a DataFrame in the checkpoint folder so later stages restart from it.

    Reliable checkpoints survive executor loss, unlike local checkpoints.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(steps, workers: int = 4) -> list:
    """Run independent steps (each submitting Spark jobs) side by side; results in order.

    The first error is raised. Small jobs then share the cluster instead of
    queueing one after another.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
