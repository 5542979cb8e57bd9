"""Streaming: restart from a checkpoint, late rows, exactly-once delivery."""

from __future__ import annotations

import datetime
import json
from farebox.jobs.streams import _stream_session
from farebox.schemas import MESSAGES
from tests.helpers import rows_of

T0 = datetime.datetime(2025, 10, 1, 10, 0, 0)


def message(offset: int, minute: float, zone: int | None, tip: float | None = 1.0):
    # Made-up trip messages for the test.
    t = (T0 + datetime.timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M:%S")
    value = json.dumps({"lpep_pickup_datetime": t, "lpep_dropoff_datetime": t,
                        "PULocationID": zone, "DOLocationID": 1, "passenger_count": 1,
                        "trip_distance": 2.5, "tip_amount": tip, "total_amount": 10.0})
    return (offset, datetime.datetime(2026, 1, 5), value)


def publish(spark, folder, msgs):
    spark.createDataFrame(msgs, MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def dt_seconds(s):
    return datetime.timedelta(seconds=s)


def test_stream_jobs_read_a_topic_table_stored_as_a_folder(spark, sf001, scratch_dir):
    from farebox.jobs import streams
    root = f"{scratch_dir}/folder_topic"
    spark.read.parquet(f"{sf001}/trip_messages.parquet").repartition(3) \
        .write.parquet(f"{root}/trip_messages.parquet")
    batch = streams.batch_pickup_window_counts(spark, root)
    assert rows_of(streams.stream_pickup_counts_tumbling(spark, root)) == rows_of(batch)
    assert streams.decode_trip_stream(spark, root).count() == streams._decoded(spark, root).count()


def test_streams_of_small_batches_keep_no_more_state_partitions_than_cores(spark):
    tasks = "spark.sql.shuffle.partitions"
    before = spark.conf.get(tasks)
    spark.conf.set(tasks, "5000")
    try:
        assert int(_stream_session(spark).conf.get(tasks)) == spark.sparkContext.defaultParallelism
        assert spark.conf.get(tasks) == "5000"
    finally:
        spark.conf.set(tasks, before)
