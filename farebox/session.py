"""Session settings and shared working folders.

Trip times are wall-clock values. Every job pins the session time zone to
UTC so that a wall-clock time and its ``timestamp`` form print the same.

Jobs that write tables, lakes or stream checkpoints do so under
``spark.farebox.output.dir`` when the session sets it, else under the shared
folder the cluster names in ``spark.checkpoint.dir``. When a session has
neither (a laptop or a test), a checkpoint folder is set under the session's
warehouse directory, never in a machine-local temporary folder. Each run
gets a fresh folder; old run folders are left for the operator to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_SETTING = "spark.farebox.output.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on; safe to call repeatedly."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    # Store timestamps as INT64 microseconds: unlike the INT96 default they
    # keep min/max statistics, so time filters skip Parquet row groups.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    # Merge session windows inside each input partition before the shuffle,
    # so a busy pickup location reaches the state store as a few sessions.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    # List partition folders with at most one task per core: a day-partitioned
    # table has hundreds of folders, and a task per folder costs more than
    # the listing itself.
    cores = _default_parallelism(spark)
    if cores:
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(cores))
    return spark


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Another session of the same cluster, with the given settings on top of
    this one's. Changed in this session, they would also reach the queries of
    other threads."""
    if hasattr(spark, "cloneSession"):
        other = spark.cloneSession()
    else:
        other = spark.newSession()
        for key, value in spark.conf.getAll.items():
            if spark.conf.isModifiable(key):
                other.conf.set(key, value)
    for key, value in settings.items():
        other.conf.set(key, value)
    return other


def folder_writing_session(spark: SparkSession) -> SparkSession:
    """A session whose tasks keep a file open for each folder of a partitioned
    write (up to 100), instead of sorting all their rows by folder first. The
    memory of a task then doesn't grow with its rows."""
    return session_with(spark, {"spark.sql.maxConcurrentOutputFileWriters": "100"})


def _default_parallelism(spark: SparkSession) -> int | None:
    """The cluster's core count, or None where the session exposes no
    SparkContext (a Spark Connect client)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs."""
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect client: the server owns the checkpoint folder.
        base = spark.conf.get("spark.checkpoint.dir", None)
        return (base or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints").rstrip("/")
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(base)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job."""
    base = spark.conf.get(OUTPUT_DIR_SETTING, None)
    root = base.rstrip("/") if base else f"{shared_dir(spark)}/farebox"
    shared_dir(spark)
    return f"{root}/{job}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"
