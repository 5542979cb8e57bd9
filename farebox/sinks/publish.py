"""Replacing partitions of a catalog table in one step each.

Overwriting a partition's folder shows readers a half-written state. Here the
new rows are written to a folder of their own first; then the catalog points
the partition at it. A reader finds the old rows or the new ones, a query that
is under way keeps reading the old files, and a load that fails before that
point changes nothing. Old files stay until the operator removes them.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farebox.sinks.lake import COMPRESSION, qualified


def _literal(value) -> str:
    if value is None:
        return "NULL"
    return f"DATE'{value.isoformat()}'" if isinstance(value, datetime.date) else repr(value)


def _partition(by: Sequence[str], values: Sequence) -> str:
    return "PARTITION (" + ", ".join(f"`{c}` = {_literal(v)}" for c, v in zip(by, values)) + ")"


def _folder(by: Sequence[str], values: Sequence) -> str:
    return "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(by, values))


def write_aside(df: DataFrame, folder: str, by: Sequence[str]) -> None:
    """Write a frame's partitions under a new folder. Large partitions are
    dealt to several tasks, small ones share a task."""
    df.hint("rebalance", *by).write.option("compression", COMPRESSION).partitionBy(*by).parquet(folder)


def partition_values(stored: DataFrame, by: Sequence[str]) -> list[tuple]:
    """The partitions that a stored frame has rows for."""
    return [tuple(r) for r in stored.select(*by).distinct().collect()]


def point_partitions(spark: SparkSession, name: str, by: Sequence[str], folder: str, wanted: Iterable[Sequence],
                     emptied: Iterable[Sequence] = ()) -> None:
    """Point partitions of table ``name`` at their folders under ``folder``,
    and take the ``emptied`` ones off the table. Values are dates or numbers."""
    name, wanted = qualified(spark, name), list(wanted)
    known = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    new = [v for v in wanted if _folder(by, v) not in known]
    if new:
        added = " ".join(f"{_partition(by, v)} LOCATION '{folder}/{_folder(by, v)}'" for v in new)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {added}")
    for values in wanted:
        if _folder(by, values) in known:
            spark.sql(f"ALTER TABLE {name} {_partition(by, values)} SET LOCATION '{folder}/{_folder(by, values)}'")
    for values in emptied:
        if _folder(by, values) in known:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {_partition(by, values)}")
    spark.catalog.refreshTable(name)
