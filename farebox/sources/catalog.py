"""Catalog tables and SQL over named frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farebox.sinks.lake import qualified, stored_table


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop a table that only points at files; a managed table is refused,
    since dropping it would delete data this library did not write."""
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind not in ("EXTERNAL", "TEMPORARY", "VIEW"):
        raise ValueError(f"{name} is a {kind.lower()} table; not replacing it")
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def external_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                   replace: bool = True, partitioned: bool = False, schema=None,
                   partition_by: Sequence[str] = ()) -> DataFrame:
    """Expose files in place as a catalog table; dropping it keeps the files.

    With ``replace`` an existing external table of that name is replaced;
    without it an existing table is kept and returned (create if absent).
    ``partitioned`` finds the partition folders by itself; with a ``schema``
    (DDL text) ``partition_by`` names them, which also works without rows.
    """
    table = qualified(spark, name)
    if replace:
        drop_external_table(spark, table)
    elif spark.catalog.tableExists(table):
        return stored_table(spark, name)
    if partition_by:
        spark.sql(f"CREATE TABLE {table} ({schema}) USING {fmt} PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{location}'")
    else:
        spark.catalog.createTable(table, path=location, source=fmt, schema=schema)
    if partitioned or partition_by:
        spark.catalog.recoverPartitions(table)
    return stored_table(spark, name)


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register frames as temporary views under their keyword names and run SQL."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
