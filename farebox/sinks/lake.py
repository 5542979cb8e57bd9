"""Lake and catalog-table writers.

Lake writes do not shuffle: each task writes the partitions its rows fall
in (Spark sorts rows by partition value inside the task), so a month is
written by as many tasks as hold its rows, never funnelled into one.
Files are capped by ``spark.sql.files.maxRecordsPerFile`` when set. Month
replacement uses dynamic partition overwrite: only the partitions present
in the frame are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Of stored tables. Trip keys are hex digests, which the default codec can't shrink.
COMPRESSION = "zstd"


def writer_tasks(df: DataFrame) -> int:
    """Tasks for a partitioned write: the session's shuffle partition count.

    An explicit count keeps adaptive execution from merging a small frame
    into one task that would then write every partition folder alone.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def write_repartitioned(df: DataFrame, path: str, n: int = 4) -> None:
    """Overwrite ``path`` with ``n`` evenly sized Parquet files (round-robin)."""
    df.repartition(n).write.mode("overwrite").parquet(path)


def write_lake(df: DataFrame, root: str, service: str, mode: str = "overwrite") -> str:
    """Land trips under ``<root>/<service>`` partitioned by ``year`` and
    ``month``. Overwriting replaces the months in ``df`` and keeps the others."""
    target = f"{root.rstrip('/')}/{service}"
    if mode == "overwrite":
        replace_period(df, target)
    else:
        df.write.mode(mode).partitionBy("year", "month").parquet(target)
    return target


def replace_period(df: DataFrame, path: str, by: Sequence[str] = ("year", "month")) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def clear_month(spark: SparkSession, path: str, year: int, month: int) -> None:
    """Leave a month of a lake without rows, as a reloaded file without rows
    asks for: replacing partitions touches only those that get some."""
    schema = spark.read.parquet(path).drop("year", "month").schema
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path.rstrip('/')}/year={year}/month={month}")


def append_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Append rows to a catalog table (a rerun appends again)."""
    w = df.write.mode("append").format("parquet")
    if path is not None:
        w = w.option("path", path)
    w.saveAsTable(name)


def replace_table(df: DataFrame, name: str, path: str | None = None,
                  partition_by: Sequence[str] = ()) -> None:
    """Full refresh of a catalog table stored at ``path``.

    Tables this library writes are external (they live at a given path). A
    managed table of the same name is refused rather than overwritten, as
    that would delete files the library did not write.
    """
    spark = df.sparkSession
    name = qualified(spark, name)
    if path is not None and spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind == "MANAGED":
            raise ValueError(f"{name} is a managed table; not replacing it")
    w = df.write.mode("overwrite").format("parquet").option("compression", COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if path is not None:
        w = w.option("path", path)
    w.saveAsTable(name)
    if partition_by:
        spark.catalog.recoverPartitions(name)


def write_partitioned(df: DataFrame, path: str, by: str, name: str | None = None) -> None:
    """Write a small derived table partitioned by a date column, one file per partition.

    Meant for aggregates (a row per day and zone); raw trips use the lake
    writers, which do not gather a partition into one task.
    """
    out = df.repartition(writer_tasks(df), by)
    if name is not None:
        replace_table(out, name, path, partition_by=[by])
    else:
        out.write.mode("overwrite").partitionBy(by).parquet(path)


def write_clustered(df: DataFrame, path: str, day_of: str, cluster_by: Sequence[str],
                    day_col: str = "day", name: str | None = None,
                    tie_break: Sequence[str] = ()) -> None:
    """Partition by the calendar day of ``day_of``, clustered by ``cluster_by``.

    Rows are range-partitioned on (day, cluster columns, tie-breaks, a row
    id) and sorted within each task, so a large day spreads over several
    tasks while every file holds one contiguous, sorted range of the cluster
    key. The row id (stable for a given input) lets even a run of identical
    rows split across neighbouring files.
    """
    keys = [day_col, *cluster_by, *tie_break, "_row"]
    out = (df.withColumn(day_col, F.to_date(F.col(day_of)))
           .withColumn("_row", F.monotonically_increasing_id())
           .repartitionByRange(writer_tasks(df), *keys).sortWithinPartitions(*keys)
           .drop("_row"))
    if name is not None:
        replace_table(out, name, path, partition_by=[day_col])
    else:
        out.write.mode("overwrite").partitionBy(day_col).parquet(path)


def qualified(spark: SparkSession, name: str) -> str:
    """A catalog table's name with its database, so a session view of the
    same name cannot shadow it."""
    return f"{spark.catalog.currentDatabase()}.{name}"


def stored_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table, also where a session view has the same name."""
    return spark.table(qualified(spark, name))


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a session view without storing it."""
    df.createOrReplaceTempView(name)
    return df


def read_started(spark: SparkSession, path: str, schema: str, by: Sequence[str] = ()) -> DataFrame:
    """A stored frame, or one without rows if nothing was written there yet.
    Appending no rows makes sure that the folder exists."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*by).parquet(path)
    return spark.read.schema(schema).parquet(path)
