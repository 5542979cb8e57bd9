"""Corrected months of a published table.

Each corrected file is checked before any reader sees it: it must be readable,
have the table's columns and hold as many records as its sender announced. A
good one replaces its month in one step, a bad one leaves the month as it was,
and neither keeps the others from being published.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.scalar import nan_to_null
from farebox.operators.relational import union_all
from farebox.schemas import MONEY
from farebox.sinks.lake import stored_table
from farebox.sinks.publish import partition_values, point_partitions, write_aside

log = logging.getLogger("farebox")

MONTH = ["year", "month"]
REPLACED, KEPT_OLD, UNCHANGED = "replaced", "kept_old", "unchanged"


@dataclass(frozen=True)
class Delivery:
    """A month's corrected Parquet file and the number of records its sender announced."""

    year: int
    month: int
    path: str
    records: int


def publish_delivery(spark: SparkSession, name: str, delivery: Delivery, folder: str) -> str:
    """Replace a month of table ``name`` by a delivery if it is sound; return
    the month's status. The new rows go to ``folder``."""
    month, columns = (delivery.year, delivery.month), [c for c in stored_table(spark, name).columns if c not in MONTH]
    try:
        rows = spark.read.parquet(delivery.path).select(*columns, *[F.lit(v).alias(c) for c, v in zip(MONTH, month)])
        write_aside(rows, folder, MONTH)
        written = spark.read.schema(rows.schema).parquet(folder)
        filled, stored = partition_values(written, MONTH), written.count()
    except PySparkException as error:
        log.warning("%s %s: %s can't be read: %s", name, month, delivery.path, error)
        return KEPT_OLD
    if stored != delivery.records:
        log.warning("%s %s: %s has %d of %d records", name, month, delivery.path, stored, delivery.records)
        return KEPT_OLD
    point_partitions(spark, name, MONTH, folder, filled, [] if filled else [month])
    return REPLACED


def publish_deliveries(spark: SparkSession, name: str, deliveries: list[Delivery], folder: str) -> dict[tuple[int, int], str]:
    """The status of each delivered month. Months are loaded side by side."""
    def publish(delivery: Delivery) -> str:
        return publish_delivery(spark, name, delivery, f"{folder}/{delivery.year}-{delivery.month:02d}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip([(d.year, d.month) for d in deliveries], pool.map(publish, deliveries)))


def month_report(table: DataFrame, months_before: DataFrame, status: dict[tuple[int, int], str]) -> DataFrame:
    """Per month of the table: what became of it, its rows and their exact total."""
    spark = table.sparkSession
    known = spark.createDataFrame([(*month, s) for month, s in status.items()], "year int, month int, status string")
    now = (nan_to_null(table.select(*MONTH, "total_amount")).groupBy(*MONTH)
           .agg(F.count("*").alias("row_count"), F.sum(F.col("total_amount").try_cast(MONEY)).cast(MONEY).alias("total_amount")))
    months = union_all(months_before, now.select(*MONTH)).distinct()
    return months.join(known, MONTH, "left").join(now, MONTH, "left").select(
        *MONTH, F.coalesce("status", F.lit(UNCHANGED)).alias("status"), F.coalesce("row_count", F.lit(0)).alias("row_count"), "total_amount")
