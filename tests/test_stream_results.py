"""Stream results and archives that lose nothing as late. All messages are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from farebox.jobs import streams
from farebox.jobs.common import run_dir
from farebox.streaming import archive
from farebox.streaming.topic import classify_messages, read_message_stream
from tests.conftest import duck
from tests.helpers import rows_of, sql_rows


def message(draw: random.Random) -> str:
    day, minute, place = draw.randint(1, 3), draw.randint(0, 300), draw.choice(["1", "2", "null"])
    return (f'{{"lpep_pickup_datetime":"2025-10-0{day} 0{minute // 60}:{minute % 60:02d}:00","PULocationID":{place},'
            f'"trip_distance":{draw.randint(0, 9)}.0,"tip_amount":{draw.randint(0, 9)}.5}}')


@pytest.fixture(scope="module")
def topic(spark) -> str:
    """Messages in no order of time over seven files, with texts delivered again much later and broken ones."""
    draw, folder = random.Random(9), f"{run_dir(spark, 'test_topic')}/topic"
    texts = [message(draw) for _ in range(300)]
    texts += [draw.choice(texts) for _ in range(60)] + ["{", '{"lpep_pickup_datetime":"soon"}', "{"]
    draw.shuffle(texts)
    for part in range(7):
        rows = [(i, text) for i, text in enumerate(texts) if i % 7 == part]
        spark.createDataFrame(rows, "msg_offset long, value string").select(
            "msg_offset", F.current_timestamp().alias("published_at"), "value").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_archive_holds_each_text_once(spark, topic):
    location = run_dir(spark, "test_archive")
    found = streams.run_archive(spark, read_message_stream(spark, topic, max_files_per_trigger=1), location)
    every = classify_messages(spark.read.parquet(topic))
    texts = {r["value"] for r in every.where("reason is null").collect()}
    assert sorted(r["value"] for r in found.collect()) == sorted(texts)
    assert all(r.pickup_date == r.event_timestamp.date() for r in found.collect())
    rejected = archive.read_quarantine(spark, f"{location}/quarantine")
    assert rows_of(rejected) == rows_of(every.where("reason is not null").select("msg_offset", "reason", "value"))
    # Again from where it stopped, and a batch that had been stored in part.
    assert streams.run_archive(spark, read_message_stream(spark, topic), location).count() == len(texts)
    archive.archive_messages(spark.read.parquet(topic), f"{location}/archive", f"{location}/quarantine")
    assert (archive.read_archive(spark, f"{location}/archive").count(), rejected.count()) == (len(texts), 3)


def test_batch_stored_in_part_is_completed(spark, topic):
    location, messages = run_dir(spark, "test_part"), spark.read.parquet(topic)
    for part in (messages.where("msg_offset < 100"), messages):
        archive.archive_messages(part, f"{location}/archive", f"{location}/quarantine")
    texts = classify_messages(messages).where("reason is null").select("value").distinct().count()
    assert archive.read_archive(spark, f"{location}/archive").count() == texts


@pytest.mark.parametrize("job, sql", [(streams.archive_trip_stream, streams.ARCHIVED_MESSAGES_SQL),
                                      (streams.green_month_stream_report, streams.GREEN_STREAM_REPORT_SQL)])
def test_stream_job_equals_sql(spark, odd, job, sql):
    assert rows_of(job(spark, odd)) == sql_rows(duck(odd), sql)


def test_report_without_messages(spark, odd):
    row = streams.green_month_stream_report(spark, odd, source_file="none.parquet").first()
    assert tuple(row) == (0, 0, [], None, None, None, None)
