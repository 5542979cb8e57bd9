"""The trip topic: publish trips as JSON messages, read and decode them.

A topic is either a Kafka topic (where the connector is on the class path)
or a folder of message files that a file stream reads in arrival order.
Messages carry ``msg_offset``, ``published_at`` and a JSON ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.scalar import (
    decode_json, format_timestamp, nan_to_null, parse_objects, parse_timestamp, single_object)
from farebox.schemas import MESSAGES, TRIP_MESSAGE_FIELDS

# The eight trip fields a message carries, in wire order.
PUBLISHED_FIELDS = [f.name for f in TRIP_MESSAGE_FIELDS.fields]

# Reasons a message cannot be placed in an event-time window.
NOT_JSON = "not_json"
BAD_PICKUP_TIME = "bad_pickup_time"

# Event time of the end-of-stream marker: closes every open window.
END_OF_STREAM_TIME = "9999-12-31 23:59:59"


def trip_message_values(trips: DataFrame, pickup: str = "lpep_pickup_datetime",
                        dropoff: str = "lpep_dropoff_datetime") -> DataFrame:
    """One JSON text per trip with the eight wire fields; NULL and NaN written as null."""
    t = nan_to_null(trips.select(pickup, dropoff, "PULocationID", "DOLocationID",
                                 "passenger_count", "trip_distance", "tip_amount", "total_amount"))
    wire = t.select(
        format_timestamp(pickup).alias("lpep_pickup_datetime"),
        format_timestamp(dropoff).alias("lpep_dropoff_datetime"),
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("DOLocationID").cast("int").alias("DOLocationID"),
        F.col("passenger_count").cast("double"),
        F.col("trip_distance").cast("double"),
        F.col("tip_amount").cast("double"),
        F.col("total_amount").cast("double"),
    )
    return wire.select(F.to_json(F.struct(*PUBLISHED_FIELDS),
                                 {"ignoreNullFields": "false"}).alias("value"))


def publish_trips(trips: DataFrame, topic: str, kafka_servers: str | None = None) -> None:
    """Publish trips as keyless JSON messages, one per row, without sorting.

    With ``kafka_servers`` the messages go to a Kafka topic; otherwise
    ``topic`` is a folder that receives JSON lines (UTF-8, one per message).
    """
    values = trip_message_values(trips)
    if kafka_servers is not None:
        (values.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", topic).save())
    else:
        values.write.mode("append").text(topic)


def read_published(spark: SparkSession, topic: str) -> DataFrame:
    """Read a JSON-lines topic folder back as decoded wire fields."""
    raw = spark.read.text(topic)
    return raw.select(decode_json("value", TRIP_MESSAGE_FIELDS).alias("m")).select("m.*")


def read_message_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream message files (``msg_offset, published_at, value``) from the earliest one."""
    reader = spark.readStream.schema(MESSAGES).option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def topic_source(spark: SparkSession, path: str) -> tuple[str, str]:
    """The (folder, file-name glob) a file stream reads for a message table.

    A table stored as one file is read from its parent folder, filtered to
    that name; a table stored as a folder of part files (the usual layout)
    is read from the folder itself. Only the file listing is consulted.
    """
    path = path.rstrip("/")
    name = path.rsplit("/", 1)[-1]
    files = spark.read.schema(MESSAGES).parquet(path).inputFiles()
    if any(f"/{name}/" in f for f in files):
        return path, "*.parquet"
    return path.rsplit("/", 1)[0], name


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a Kafka topic from the earliest offset as message rows.

    ``max_offsets_per_trigger`` bounds each micro-batch, so a large backlog
    is read in batches of a known size rather than all at once.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(F.col("offset").alias("msg_offset"),
                                F.col("timestamp").alias("published_at"),
                                F.col("value").cast("string").alias("value"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decode each message and flag it: ``reason`` is NULL for valid messages.

    Adds the eight typed fields and ``event_timestamp``, the pickup time read
    as a UTC wall-clock value. Works on batch and streaming frames alike.

    A message is valid JSON only if it is exactly one object. Each is parsed
    once: the parse sits in a generator, below which Catalyst does not push
    filters on its output, so a later filter on ``reason`` does not parse the
    text again.
    """
    parsed = messages.select("*", F.inline(F.array(F.struct(
        parse_objects("value", TRIP_MESSAGE_FIELDS).alias("_objects")))))
    parsed = parsed.withColumn("_m", single_object(F.col("_objects"), TRIP_MESSAGE_FIELDS)).drop("_objects")
    is_object = F.col("_m").isNotNull()
    event_ts = parse_timestamp(F.col("_m.lpep_pickup_datetime"))
    return parsed.withColumns({
        **{f: F.col(f"_m.{f}") for f in PUBLISHED_FIELDS},
        "event_timestamp": event_ts,
        "reason": F.when(~is_object, F.lit(NOT_JSON)).when(event_ts.isNull(), F.lit(BAD_PICKUP_TIME)),
    }).drop("_m")


DECODED_COLUMNS = ["msg_offset", "event_timestamp", *PUBLISHED_FIELDS]


def decode_trip_messages(messages: DataFrame) -> DataFrame:
    """Valid messages as typed trip rows with their event time."""
    return classify_messages(messages).filter(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be windowed, with the reason and the text unchanged."""
    return classify_messages(messages).filter(F.col("reason").isNotNull()) \
        .select("msg_offset", "reason", "value")


def end_of_stream_marker(spark: SparkSession) -> DataFrame:
    """A one-row message frame whose event time closes every window."""
    value = '{"lpep_pickup_datetime": "%s"}' % END_OF_STREAM_TIME
    return spark.createDataFrame([(-1, value)], "msg_offset long, value string").select(
        "msg_offset", F.current_timestamp().alias("published_at"), "value")


def is_end_of_stream(event_ts: Column, offset: Column) -> Column:
    """True for the marker. It references the event time on purpose: such a
    predicate is not pushed below the watermark, so the marker still moves it."""
    return (event_ts == F.lit(END_OF_STREAM_TIME).cast("timestamp")) & (offset < 0)
