"""Daily revenue per zone that is current before the month's file arrives.

Stored files give each day's totals; trips that so far are known from the topic
alone are added from the message archive. Whenever messages come in, the days
that they fall on are worked out anew from both, so a repeated micro-batch or a
message that comes very late can't count twice or be lost. Once the month's
file is there, it takes the place of the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.scalar import nan_to_null
from farebox.operators.relational import sized_broadcast
from farebox.plans.summaries import store_summary
from farebox.plans.warehouse import with_file_month
from farebox.schemas import MONEY
from farebox.sinks.lake import replace_table, stored_table, writer_tasks
from farebox.sinks.publish import partition_values, point_partitions, write_aside
from farebox.session import new_run_dir

DAY = "pickup_date"
MEASURES = ["trip_count", "live_trips", "daily_revenue", "total_distance"]


def _totals(trips: DataFrame, keys: list[str], live: bool) -> DataFrame:
    """Exact totals of trips with a pickup date and zone id."""
    exact = [F.sum(F.col(source).try_cast(MONEY)).cast(MONEY).alias(name)
             for source, name in (("total_amount", "daily_revenue"), ("trip_distance", "total_distance"))]
    trips = nan_to_null(trips.select(*keys, "total_amount", "trip_distance"))
    return trips.groupBy(*keys).agg(F.count("*").alias("trip_count"), F.count_if(F.lit(live)).alias("live_trips"), *exact)


def store_file_totals(trips: DataFrame, path: str, pickup: str = "lpep_pickup_datetime") -> None:
    """Store monthly files' totals per day and zone id, each file's on its own."""
    dated = with_file_month(trips).withColumn(DAY, F.to_date(pickup)).withColumn("PULocationID", F.col("PULocationID").cast("long"))
    store_summary(_totals(dated, ["year", "month", DAY, "PULocationID"], live=False), path)


def zone_days(files: DataFrame, messages: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue per day, borough and zone from stored file totals and archived messages."""
    live = _totals(messages.withColumn("PULocationID", F.col("PULocationID").cast("long")), [DAY, "PULocationID"], live=True)
    both = files.select(DAY, "PULocationID", *MEASURES).unionByName(live)
    named = both.join(sized_broadcast(zones.select("LocationID", "Borough", "Zone")), F.col("PULocationID") == F.col("LocationID"))
    return named.groupBy(DAY, "Borough", "Zone").agg(*[F.sum(m).cast(MONEY if m in MEASURES[2:] else "long").alias(m) for m in MEASURES])


def create_live_revenue(name: str, path: str, files: DataFrame, messages: DataFrame, zones: DataFrame) -> None:
    """Store the table, one part per pickup date."""
    rows = zone_days(files, messages, zones)
    replace_table(rows.repartition(writer_tasks(rows), DAY), name, path, partition_by=[DAY])


def refresh_days(spark: SparkSession, name: str, days: list, files: DataFrame, messages: DataFrame, zones: DataFrame) -> None:
    """Work out some days anew and put each in its place in one step."""
    if not days:
        return
    folder, table = new_run_dir(spark, name), stored_table(spark, name)
    write_aside(zone_days(files.where(F.col(DAY).isin(days)), messages.where(F.col(DAY).isin(days)), zones), folder, [DAY])
    filled = {day for day, in partition_values(spark.read.schema(table.schema).parquet(folder), [DAY])}
    point_partitions(spark, name, [DAY], folder, [(day,) for day in filled], [(day,) for day in days if day not in filled])


def settle_month(spark: SparkSession, name: str, file_rows: DataFrame, totals_path: str, messages: DataFrame, zones: DataFrame) -> None:
    """Load the month's file: it replaces what the messages had added."""
    store_file_totals(file_rows, totals_path)
    days = file_rows.select(F.to_date("lpep_pickup_datetime").alias(DAY)).union(messages.select(DAY)).distinct()
    refresh_days(spark, name, [r[0] for r in days.collect()], spark.read.parquet(totals_path), messages.limit(0), zones)
