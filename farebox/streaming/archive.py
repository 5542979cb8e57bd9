"""An archive of the trip topic that holds each message once.

A topic may deliver a message again at any later time. Instead of remembering
every message in the stream's state, each micro-batch is compared with the
archive's own rows of the same pickup dates. That also makes a repeated
micro-batch harmless: what it stored before it broke off is found again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.relational import sized_broadcast
from farebox.sinks.lake import read_started
from farebox.streaming.topic import classify_messages

ARCHIVED = """value string, msg_offset long, event_timestamp timestamp, PULocationID int, DOLocationID int, passenger_count double,
trip_distance double, tip_amount double, total_amount double, pickup_date date"""
QUARANTINED = "msg_offset long, reason string, value string"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived messages; none if nothing was archived yet."""
    return read_started(spark, path, ARCHIVED, ["pickup_date"])


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Messages that can't be placed in time, with the reason."""
    return read_started(spark, path, QUARANTINED)


def pickup_dates(messages: DataFrame) -> list:
    """The dates of some messages: as many as there are calendar days at most."""
    return [r[0] for r in messages.select("pickup_date").distinct().collect()]


def archive_messages(messages: DataFrame, archive: str, quarantine: str) -> list:
    """Add messages to the archive unless it holds their text already, and
    those that can't be placed in time to the quarantine, once per delivery.
    Returns the pickup dates of all valid messages.

    ``msg_offset`` is the first of a text's deliveries within the messages.
    """
    spark = messages.sparkSession
    classified = classify_messages(messages).persist()
    try:
        _quarantine(spark, classified.where(F.col("reason").isNotNull()), quarantine)
        valid = classified.where(F.col("reason").isNull()).withColumn("pickup_date", F.to_date("event_timestamp"))
        columns = [f.name for f in spark.createDataFrame([], ARCHIVED).schema if f.name != "value"]
        texts = valid.groupBy("value").agg(F.min_by(F.struct(*columns), "msg_offset").alias("m")).select("value", "m.*")
        dates = pickup_dates(valid)
        # Only texts that occur in both are kept from the archive, so a small batch doesn't make Spark shuffle the archive.
        stored = read_archive(spark, archive).where(F.col("pickup_date").isin(dates) if dates else F.lit(False))
        known = stored.select("value").join(sized_broadcast(texts.select("value")), "value", "left_semi")
        (texts.join(known, "value", "left_anti").hint("rebalance", "pickup_date")
         .write.mode("append").partitionBy("pickup_date").parquet(archive))
        return dates
    finally:
        classified.unpersist()


def _quarantine(spark: SparkSession, rejected: DataFrame, path: str) -> None:
    span = rejected.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    if span[0] is not None:
        stored = read_quarantine(spark, path).where(F.col("msg_offset").between(*span)).select("msg_offset", "value")
        rejected.select("msg_offset", "reason", "value").join(stored, ["msg_offset", "value"], "left_anti").write.mode("append").parquet(path)


def archive_writer(archive: str, quarantine: str, then: Callable[[SparkSession, list], None] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that archives each micro-batch; ``then`` is
    called afterwards with the dates that the batch's messages fall on."""
    def write(batch: DataFrame, batch_id: int) -> None:
        dates = archive_messages(batch, archive, quarantine)
        if then and dates:
            then(batch.sparkSession, dates)
    return write
