"""Trip-topic jobs: publishing, decoding, batch and streaming window counts.

The topic is the ``trip_messages`` table, read as a file stream from its
earliest message. Streaming jobs write checkpointed append-mode sinks and
are closed with an end-of-stream marker so that every window is emitted.
``max_files_per_trigger`` bounds each micro-batch on a topic of many files.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs.common import GREEN_OCTOBER_FILE, month_file, run_dir, table
from farebox.jobs.lake import in_process_database_url
from farebox.operators.sessions import merge_sessions
from farebox.plans import questions as q
from farebox.session import configure, table_path
from farebox.sinks.lake import replace_table, stored_table
from farebox.sources.catalog import external_table
from farebox.sources.jdbc import scan_jdbc
from farebox.streaming import live, runner
from farebox.streaming.archive import ARCHIVED, archive_writer, read_archive, read_quarantine
from farebox.streaming.delivery import ensure_table, idempotent_jdbc_writer
from farebox.streaming.merged import MergedResult
from farebox.streaming.topic import (
    DECODED_COLUMNS,
    classify_messages,
    decode_trip_messages,
    publish_trips,
    read_message_stream,
    read_published,
    topic_source,
)
from farebox.streaming.windows import (
    batch_session_pickup_counts,
    behind_watermark,
    with_prior_max,
    hourly_tip_totals,
    long_trip_counts,
    session_pickup_counts,
    tumbling_pickup_counts,
)


TOPIC = "trip_messages"

_WALL_CLOCK = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
# DuckDB extracts JSON fields eagerly, so invalid text is swapped for '{}' first.
_SAFE_JSON = "CASE WHEN coalesce(json_valid(value), false) THEN value ELSE '{}' END"
_IS_OBJECT = f"(coalesce(json_valid(value), false) AND json_type({_SAFE_JSON}) = 'OBJECT')"
_PICKUP = "j->>'lpep_pickup_datetime'"
_EVENT_TIME = (f"CASE WHEN json_type(j, '$.lpep_pickup_datetime') = 'VARCHAR' "
               f"AND regexp_full_match(coalesce({_PICKUP}, ''), '{_WALL_CLOCK}') "
               f"THEN try_strptime({_PICKUP}, '%Y-%m-%d %H:%M:%S') END")


def _json_int(f: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(j->>'{f}' AS INTEGER) END")


def _json_double(f: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(j->>'{f}' AS DOUBLE) END")


def _json_text(f: str) -> str:
    return f"CASE WHEN json_type(j, '$.{f}') = 'VARCHAR' THEN j->>'{f}' END"


_CLASSIFIED = f"""(SELECT msg_offset, value, j, is_object,
  CASE WHEN is_object THEN {_EVENT_TIME} END AS event_timestamp
  FROM (SELECT msg_offset, value, {_IS_OBJECT} AS is_object,
               CASE WHEN {_IS_OBJECT} THEN value ELSE '{{}}' END AS j FROM trip_messages))"""

# Valid messages decoded into typed trip fields with their event time.
DECODED_MESSAGES_SQL = f"""
SELECT msg_offset, event_timestamp, {_json_text("lpep_pickup_datetime")} AS lpep_pickup_datetime,
       {_json_text("lpep_dropoff_datetime")} AS lpep_dropoff_datetime,
       {_json_int("PULocationID")} AS "PULocationID", {_json_int("DOLocationID")} AS "DOLocationID",
       {_json_double("passenger_count")} AS passenger_count,
       {_json_double("trip_distance")} AS trip_distance,
       {_json_double("tip_amount")} AS tip_amount, {_json_double("total_amount")} AS total_amount
FROM {_CLASSIFIED} WHERE event_timestamp IS NOT NULL
"""

# Messages that cannot be windowed, with the reason.
REJECTED_MESSAGES_SQL = f"""
SELECT msg_offset, CASE WHEN NOT is_object THEN 'not_json' ELSE 'bad_pickup_time' END AS reason,
       value
FROM {_CLASSIFIED} WHERE event_timestamp IS NULL
"""

# Trips per 5-minute window and pickup location over every valid message.
PICKUP_WINDOW_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(event_timestamp) / 300) * 300)::TIMESTAMP AS window_start,
       "PULocationID", CAST(count(*) AS BIGINT) AS num_trips
FROM ({DECODED_MESSAGES_SQL}) GROUP BY 1, 2
"""

# 5-minute-gap sessions per pickup location over every valid message.
PICKUP_SESSIONS_SQL = f"""
WITH v AS ({DECODED_MESSAGES_SQL}),
o AS (SELECT "PULocationID", event_timestamp,
        CASE WHEN event_timestamp - lag(event_timestamp) OVER w <= INTERVAL 5 MINUTE
             THEN 0 ELSE 1 END AS s
      FROM v WINDOW w AS (PARTITION BY "PULocationID" ORDER BY event_timestamp)),
g AS (SELECT *, sum(s) OVER (PARTITION BY "PULocationID" ORDER BY event_timestamp
                             ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT min(event_timestamp) AS window_start,
       max(event_timestamp) + INTERVAL 5 MINUTE AS window_end,
       "PULocationID", CAST(count(*) AS BIGINT) AS num_trips
FROM g GROUP BY "PULocationID", sid
"""

# The three fullest (window, location) pairs.
BUSIEST_PICKUP_WINDOWS_SQL = f"""
SELECT "PULocationID", num_trips FROM ({PICKUP_WINDOW_COUNTS_SQL})
ORDER BY num_trips DESC, window_start ASC, "PULocationID" ASC NULLS FIRST LIMIT 3
"""

# The session with the most trips.
LARGEST_PICKUP_SESSION_SQL = f"""
SELECT "PULocationID", num_trips FROM ({PICKUP_SESSIONS_SQL})
ORDER BY num_trips DESC, window_start ASC, "PULocationID" ASC NULLS FIRST LIMIT 1
"""

# Tips per event-time hour.
HOURLY_TIPS_SQL = f"""
SELECT to_timestamp(floor(epoch(event_timestamp) / 3600) * 3600)::TIMESTAMP AS window_start,
       sum(tip_amount) AS total_tip_amount
FROM ({DECODED_MESSAGES_SQL}) GROUP BY 1
"""

# The hour with the largest tip total.
TOP_TIP_HOUR_SQL = f"""
SELECT window_start, total_tip_amount FROM ({HOURLY_TIPS_SQL})
WHERE total_tip_amount IS NOT NULL ORDER BY total_tip_amount DESC, window_start ASC LIMIT 1
"""

# All messages, JSON objects, and objects with trip_distance over 5.0.
LONG_TRIP_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_messages,
       CAST(count(*) FILTER (WHERE is_object) AS BIGINT) AS parsed_trips,
       CAST(count(*) FILTER (WHERE is_object AND {_json_double("trip_distance")} > 5.0) AS BIGINT)
         AS long_trips
FROM {_CLASSIFIED}
"""

# One month of green trips as published and decoded back.
PUBLISHED_MESSAGES_SQL = """
SELECT strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
       strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
       CAST("PULocationID" AS INTEGER) AS "PULocationID",
       CAST("DOLocationID" AS INTEGER) AS "DOLocationID",
       CASE WHEN CAST(passenger_count AS VARCHAR) ILIKE '%nan' THEN NULL ELSE passenger_count END AS passenger_count,
       CASE WHEN CAST(trip_distance AS VARCHAR) ILIKE '%nan' THEN NULL ELSE trip_distance END AS trip_distance,
       CASE WHEN CAST(tip_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tip_amount END AS tip_amount,
       CASE WHEN CAST(total_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE total_amount END AS total_amount
FROM green_trips WHERE source_file = 'green_tripdata_2025-10.parquet'
"""


# Valid messages more than a day outside the busiest month, and whether they
# raised the largest event time seen so far (in offset order).
EVENT_TIME_OUTLIERS_SQL = f"""
WITH v AS ({DECODED_MESSAGES_SQL}),
p AS (SELECT CAST(date_trunc('month', event_timestamp) AS DATE) AS m FROM v
      GROUP BY 1 ORDER BY count(*) DESC, m ASC LIMIT 1),
o AS (SELECT msg_offset, event_timestamp, CAST(event_timestamp AS DATE) AS d,
             max(event_timestamp) OVER (ORDER BY msg_offset
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM v),
x AS (SELECT o.*, CAST(CASE WHEN d < p.m THEN -datediff('day', d, p.m)
                            WHEN d >= p.m + INTERVAL 1 MONTH
                            THEN datediff('day', CAST(p.m + INTERVAL 1 MONTH AS DATE), d) + 1
                            ELSE 0 END AS INTEGER) AS days_outside
      FROM o, p)
SELECT msg_offset, event_timestamp, days_outside,
       prior IS NULL OR event_timestamp > prior AS advances_watermark
FROM x WHERE abs(days_outside) > 1
"""

# Each valid message text once, with the first of its deliveries.
ARCHIVED_MESSAGES_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL}), m AS (SELECT value, min(msg_offset) AS msg_offset FROM trip_messages GROUP BY value)
SELECT m.value, d.msg_offset, event_timestamp, CAST(event_timestamp AS DATE) AS pickup_date, "PULocationID", "DOLocationID",
       passenger_count, trip_distance, tip_amount, total_amount
FROM d JOIN m ON d.msg_offset = m.msg_offset
"""

_OCTOBER_EVENTS = f"""SELECT CAST(lpep_pickup_datetime AS TIMESTAMP) AS event_timestamp, * FROM ({PUBLISHED_MESSAGES_SQL})"""


def _of_october(sql: str) -> str:
    return sql.replace(DECODED_MESSAGES_SQL, _OCTOBER_EVENTS)


# October 2025 in one row: messages, long trips, and the fullest windows, session and tip hour.
GREEN_STREAM_REPORT_SQL = f"""
WITH e AS ({_OCTOBER_EVENTS}), w AS ({_of_october(BUSIEST_PICKUP_WINDOWS_SQL)}), s AS ({_of_october(LARGEST_PICKUP_SESSION_SQL)}),
h AS ({_of_october(TOP_TIP_HOUR_SQL)})
SELECT (SELECT count(*) FROM e)::BIGINT AS messages, (SELECT count(*) FROM e WHERE trip_distance > 5.0)::BIGINT AS long_trips,
       coalesce((SELECT list("PULocationID") FROM w), []) AS busiest_locations,
       (SELECT "PULocationID" FROM s) AS largest_session_location, (SELECT num_trips FROM s) AS largest_session_trips,
       (SELECT window_start FROM h) AS top_tip_hour, (SELECT total_tip_amount FROM h) AS top_tip_total
"""

# Revenue per pickup day and zone from green files before October 2025 and each distinct message.
LIVE_REVENUE_SQL = f"""
WITH t AS (SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, "PULocationID", total_amount, trip_distance, 0 AS live
           FROM green_trips WHERE source_file < 'green_tripdata_2025-10'
           UNION ALL SELECT pickup_date, "PULocationID", total_amount, trip_distance, 1 FROM ({ARCHIVED_MESSAGES_SQL})),
n AS (SELECT *, CASE WHEN CAST(total_amount AS VARCHAR) NOT ILIKE '%nan' THEN CAST(total_amount AS DECIMAL(38,9)) END AS amount,
             CASE WHEN CAST(trip_distance AS VARCHAR) NOT ILIKE '%nan' THEN CAST(trip_distance AS DECIMAL(38,9)) END AS miles FROM t)
SELECT pickup_date, "Borough", "Zone", CAST(count(*) AS BIGINT) AS trip_count, CAST(sum(live) AS BIGINT) AS live_trips,
       sum(amount) AS daily_revenue, sum(miles) AS total_distance
FROM n JOIN taxi_zones z ON n."PULocationID" = z."LocationID" GROUP BY 1, 2, 3
"""


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return decode_trip_messages(table(spark, root, TOPIC))


def batch_pickup_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """5-minute pickup counts over every valid message (no lateness loss)."""
    return tumbling_pickup_counts(_decoded(spark, root))


def batch_pickup_sessions(spark: SparkSession, root: str) -> DataFrame:
    """5-minute-gap pickup sessions over every valid message."""
    return batch_session_pickup_counts(_decoded(spark, root))


def busiest_pickup_windows(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` fullest (5-minute window, pickup location) pairs."""
    return q.busiest_pickup_windows(batch_pickup_window_counts(spark, root), k)


def largest_pickup_session(spark: SparkSession, root: str) -> DataFrame:
    """The pickup session holding the most trips."""
    return q.largest_session(batch_pickup_sessions(spark, root))


def top_tip_hour(spark: SparkSession, root: str) -> DataFrame:
    """The event-time hour with the largest total tip."""
    return q.top_tip_hour(hourly_tip_totals(_decoded(spark, root)))


def publish_trips_to_topic(spark: SparkSession, root: str,
                           source_file: str = GREEN_OCTOBER_FILE) -> DataFrame:
    """Publish one month of green trips as JSON messages; return them decoded back."""
    topic = f"{run_dir(spark, 'topic')}/green_trips"
    month = table(spark, root, "green_trips").filter(F.col("source_file") == source_file)
    publish_trips(month, topic)
    return read_published(spark, topic)


def _topic(spark: SparkSession, root: str) -> tuple[str, str]:
    return topic_source(spark, table_path(root, TOPIC))


def _topic_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_message_stream(spark, *_topic(spark, root))


def _stream_to_sink(spark: SparkSession, df: DataFrame, job: str, sink_name: str,
                    output_mode: str = "append") -> DataFrame:
    loc = run_dir(spark, job)
    sink = f"{loc}/{sink_name}"
    runner.run_available(df, f"{loc}/_checkpoint", sink, output_mode=output_mode)
    return spark.read.schema(df.schema).parquet(sink)


def counted_messages(messages: DataFrame) -> DataFrame:
    """Classified messages with per-batch counts of all and rejected messages.

    The counts are observed metrics of the streaming query's progress, which
    a query listener gets for every batch, at no extra pass.
    """
    return classify_messages(messages).observe(
        "messages", F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"))


def decode_trip_stream(spark: SparkSession, root: str) -> DataFrame:
    """Decode the topic as a stream from its earliest offset; valid messages only."""
    valid = counted_messages(_topic_stream(spark, root)).filter(F.col("reason").isNull())
    return _stream_to_sink(spark, valid.select(*DECODED_COLUMNS), "decode_stream", "decoded")


def stream_rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be windowed, with the reason, collected while streaming."""
    rejected = counted_messages(_topic_stream(spark, root)).filter(F.col("reason").isNotNull())
    return _stream_to_sink(spark, rejected.select("msg_offset", "reason", "value"),
                           "rejected_stream", "rejected_messages")


def run_windowed(spark: SparkSession, topic_folder: str, topic_glob: str, location: str,
                 aggregate: Callable[[DataFrame], DataFrame], sink_name: str,
                 close: bool = True, foreach_batch=None, max_files_per_trigger: int | None = None):
    """Run a watermarked window aggregation over a topic folder into an append sink.

    Rerunning with the same ``location`` resumes from its checkpoint. With
    ``close`` every remaining window is emitted at the end: the end-of-stream
    marker follows the topic. When micro-batches are unbounded the marker is
    written first and read in the same batch as the rest of the topic, so
    one run suffices (rows are filtered by the watermark of earlier batches,
    as they would be with the marker in a batch of its own). Returns the sink
    path, the result schema and the streaming queries that ran.
    """
    control = f"{location}/control"
    runner.create_control_source(spark, control)
    events = runner.windowed_events(spark, topic_folder, topic_glob, control,
                                    max_files_per_trigger=max_files_per_trigger)
    agg = aggregate(events)
    sink = f"{location}/{sink_name}"
    ck = f"{location}/_checkpoint"
    one_batch = close and max_files_per_trigger is None
    if one_batch:
        runner.close(spark, control)
    runs = [runner.run_available(agg, ck, sink, foreach_batch=foreach_batch)]
    if close and not one_batch:
        runner.close(spark, control)
        runs.append(runner.run_available(agg, ck, sink, foreach_batch=foreach_batch))
    return sink, agg.schema, runs


def _windowed_job(spark: SparkSession, root: str, job: str,
                  aggregate: Callable[[DataFrame], DataFrame], sink_name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    loc = run_dir(spark, job)
    sink, schema, _ = run_windowed(spark, *_topic(spark, root), loc, aggregate, sink_name,
                                   max_files_per_trigger=max_files_per_trigger)
    external_table(spark, sink_name, sink, schema=schema)
    return spark.read.schema(schema).parquet(sink)


def stream_pickup_counts_tumbling(spark: SparkSession, root: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """5-minute pickup counts of the stream, appended to ``pickup_location_counts``."""
    return _windowed_job(spark, root, "tumbling", tumbling_pickup_counts, "pickup_location_counts",
                         max_files_per_trigger)


def stream_pickup_sessions(spark: SparkSession, root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-location 5-minute-gap sessions of the stream, appended to ``session_window_counts``."""
    return _windowed_job(spark, root, "sessions", session_pickup_counts, "session_window_counts",
                         max_files_per_trigger)


def stream_hourly_tips(spark: SparkSession, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly tip totals of the stream, appended to ``hourly_tip_amounts``."""
    return _windowed_job(spark, root, "hourly_tips", hourly_tip_totals, "hourly_tip_amounts",
                         max_files_per_trigger)


def stream_long_trip_count(spark: SparkSession, root: str, over: float = 5.0) -> DataFrame:
    """Read the whole topic, then stop: all messages, parsed ones, and trips over ``over`` miles."""
    loc = run_dir(spark, "long_trips")
    out = f"{loc}/long_trip_counts"
    totals = long_trip_counts(classify_messages(_topic_stream(spark, root)), over)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    runner.run_available(totals, f"{loc}/_checkpoint", output_mode="complete",
                         foreach_batch=replace)
    return spark.read.schema(totals.schema).parquet(out)


def stream_windows_to_database(spark: SparkSession, root: str, url: str | None = None,
                               target: str = "pickup_location_counts") -> DataFrame:
    """Deliver 5-minute pickup counts into a database table, once per window.

    Without ``url`` an embedded in-memory database private to this process
    is used. Restarting from the checkpoint or replaying a batch inserts no
    window twice.
    """
    url = url or in_process_database_url()
    loc = run_dir(spark, "to_database")
    schema_df = tumbling_pickup_counts(decode_trip_messages(table(spark, root, TOPIC))).limit(0)
    ensure_table(spark, schema_df, url, target)
    writer = idempotent_jdbc_writer(url, target, ["window_start", "PULocationID"], "window_start")
    run_windowed(spark, *_topic(spark, root), loc, tumbling_pickup_counts, target,
                 foreach_batch=writer)
    return scan_jdbc(spark, url, target)


def stream_event_time_outliers(spark: SparkSession, root: str,
                               tolerance_days: int = 1) -> DataFrame:
    """Valid messages dated more than ``tolerance_days`` outside the topic's period.

    The period is the calendar month holding the most valid messages (one
    small aggregation). ``days_outside`` is negative before the period and
    positive after it; ``advances_watermark`` is true when the message's
    event time exceeds every earlier message's, the messages that push a
    watermark ahead of the rest of the stream.
    """
    valid = _decoded(spark, root).select("msg_offset", "event_timestamp")
    busiest = (valid.groupBy(F.trunc(F.to_date("event_timestamp"), "month").alias("m"))
               .agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("m").asc()).first())
    flagged = with_prior_max(valid)
    if busiest is None:
        start = end = None
    else:
        start = busiest["m"]
        end = (start.replace(day=28) + datetime.timedelta(days=4)).replace(day=1)
    day = F.to_date("event_timestamp")
    outside = (F.when(day < F.lit(start), -F.datediff(F.lit(start), day))
               .when(day >= F.lit(end), F.datediff(day, F.lit(end)) + 1)
               .otherwise(F.lit(0)))
    return flagged.withColumn("days_outside", outside.cast("int")).filter(
        F.abs("days_outside") > tolerance_days).select(
        "msg_offset", "event_timestamp", "days_outside",
        (F.col("prior_max").isNull() | (F.col("event_timestamp") > F.col("prior_max")))
        .alias("advances_watermark"))


def late_messages(spark: SparkSession, topic_folder: str, topic_glob: str, location: str,
                  aggregate: Callable[[DataFrame], DataFrame], valid: int) -> int:
    """How many of the topic's ``valid`` messages a windowed aggregation with a
    ``num_trips`` column leaves out of its windows, each file arriving alone."""
    sink, schema, _ = run_windowed(spark, topic_folder, topic_glob, location, aggregate, "out", max_files_per_trigger=1)
    return valid - (spark.read.schema(schema).parquet(sink).agg(F.sum("num_trips")).first()[0] or 0)


def stream_late_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Messages each windowed aggregation dropped behind its 5-second watermark.

    ``late_rows`` is what the emitted windows lack of the ``input_rows`` valid
    messages; it depends on how the topic was split into files, as each is a
    micro-batch. ``behind_in_order`` is fixed by the data: valid messages more
    than 5 seconds behind the latest event time of all earlier messages, the
    most a watermark could drop had each message arrived alone.
    """
    counted = behind_watermark(_decoded(spark, root)).agg(
        F.count(F.lit(1)).alias("valid"), F.count_if("behind").alias("behind")).first()
    # Lateness depends on a message's window alone, so hours are counted per location, too.
    aggregations = {"tumbling_5_minutes": tumbling_pickup_counts, "session_5_minutes": session_pickup_counts,
                    "hourly_tips": lambda events: tumbling_pickup_counts(events, "1 hour")}
    topic, places = _topic(spark, root), {name: run_dir(spark, f"late_{name}") for name in aggregations}

    def late(name: str) -> int:
        return late_messages(_stream_session(spark), *topic, places[name], aggregations[name], counted["valid"])

    with ThreadPoolExecutor(max_workers=len(aggregations)) as pool:  # the streams don't depend on each other
        rows = [(name, counted["valid"], n, counted["behind"]) for name, n in zip(aggregations, pool.map(late, aggregations))]
    return spark.createDataFrame(
        rows, "aggregation string, input_rows long, late_rows long, behind_in_order long")


def _stream_session(spark: SparkSession) -> SparkSession:
    """A session for streams of many small micro-batches: each batch opens and
    commits every partition of the state, so there are no more than cores."""
    own, tasks = configure(spark.newSession()), "spark.sql.shuffle.partitions"
    own.conf.set(tasks, str(min(int(spark.conf.get(tasks)), spark.sparkContext.defaultParallelism)))
    return own


def archive_trip_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive the topic by pickup date, each valid message text once however
    far apart its deliveries are; the others go to ``rejected_trip_messages``."""
    loc = run_dir(spark, "archive")
    archived = run_archive(spark, read_message_stream(spark, *_topic(spark, root), max_files_per_trigger), loc)
    external_table(spark, "trip_message_archive", f"{loc}/archive", schema=ARCHIVED, partition_by=["pickup_date"])
    return archived.select("value", "msg_offset", "event_timestamp", "pickup_date", "PULocationID", "DOLocationID",
                           "passenger_count", "trip_distance", "tip_amount", "total_amount")


def run_archive(spark: SparkSession, messages: DataFrame, location: str, then=None) -> DataFrame:
    """Archive a message stream as far as it goes; running it again with the
    same ``location`` goes on from there."""
    archive, quarantine = f"{location}/archive", f"{location}/quarantine"
    runner.run_available(messages, f"{location}/_checkpoint", foreach_batch=archive_writer(archive, quarantine, then))
    external_table(spark, "rejected_trip_messages", quarantine, schema=read_quarantine(spark, quarantine).schema)
    return read_archive(spark, archive)


def stream_results(location: str) -> dict[str, MergedResult]:
    """The results that a trip stream keeps current, without losing late messages."""
    def summed(keys: list[str], measure: str) -> Callable[[DataFrame], DataFrame]:
        return lambda parts: parts.groupBy(*keys).agg(F.sum(measure).alias(measure))

    return {
        "pickup_location_counts": MergedResult(f"{location}/pickup_location_counts", "window_start timestamp, PULocationID int, num_trips long",
                                               tumbling_pickup_counts, summed(["window_start", "PULocationID"], "num_trips")),
        "session_window_counts": MergedResult(f"{location}/session_window_counts",
                                              "window_start timestamp, window_end timestamp, PULocationID int, num_trips long",
                                              batch_session_pickup_counts, lambda parts: merge_sessions(parts, "PULocationID")),
        "hourly_tip_amounts": MergedResult(f"{location}/hourly_tip_amounts", "window_start timestamp, total_tip_amount double",
                                           hourly_tip_totals, summed(["window_start"], "total_tip_amount")),
        "message_totals": MergedResult(f"{location}/message_totals", "messages long, long_trips long", lambda events: events.agg(
            F.count("*").alias("messages"), F.count_if(F.col("trip_distance") > 5.0).alias("long_trips")), lambda parts: parts.agg(
            F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"), F.coalesce(F.sum("long_trips"), F.lit(0)).alias("long_trips"))),
    }


def run_stream_results(spark: SparkSession, messages: DataFrame, location: str) -> dict[str, DataFrame]:
    """Bring the results up to date with a message stream; running it again
    with the same ``location`` goes on where it stopped."""
    results = stream_results(location)

    def add(batch: DataFrame, batch_id: int) -> None:
        events = classify_messages(batch).where(F.col("reason").isNull()).persist()
        try:
            for result in results.values():
                result.add(events, batch_id)
        finally:
            events.unpersist()

    runner.run_available(messages, f"{location}/_checkpoint", foreach_batch=add)
    return {name: result.read(spark) for name, result in results.items()}


def green_month_stream_report(spark: SparkSession, root: str, source_file: str = GREEN_OCTOBER_FILE,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish a month of green trips, aggregate the topic as a stream, and
    rank the three result tables in one report row."""
    loc = run_dir(spark, "stream_report")
    publish_trips(table(spark, root, "green_trips").filter(F.col("source_file") == source_file), f"{loc}/topic")
    reader = spark.readStream
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    found = run_stream_results(spark, reader.text(f"{loc}/topic"), loc)
    for name in ("pickup_location_counts", "session_window_counts", "hourly_tip_amounts"):
        replace_table(found[name], name, f"{loc}/tables/{name}")
        found[name] = stored_table(spark, name)
    totals = found["message_totals"].first()
    busiest = [r["PULocationID"] for r in q.busiest_pickup_windows(found["pickup_location_counts"]).collect()]
    session = q.largest_session(found["session_window_counts"]).first() or (None, None)
    hour = q.top_tip_hour(found["hourly_tip_amounts"]).first() or (None, None)
    return spark.createDataFrame([(*totals, busiest, *session, *hour)], """messages long, long_trips long, busiest_locations array<int>,
        largest_session_location int, largest_session_trips long, top_tip_hour timestamp, top_tip_total double""")


def live_daily_zone_revenue(spark: SparkSession, root: str, year: int = 2025, month: int = 10,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily revenue per zone from the months' files so far and the live topic,
    each trip counted once however late its message comes."""
    loc, zones = run_dir(spark, "live_revenue"), table(spark, root, "taxi_zones")
    earlier = table(spark, root, "green_trips").where(F.col("source_file") < month_file("green", year, month, ""))
    live.store_file_totals(earlier, f"{loc}/file_totals")
    files, archive = spark.read.parquet(f"{loc}/file_totals"), read_archive(spark, f"{loc}/archive")
    live.create_live_revenue("live_daily_revenue", f"{loc}/live_daily_revenue", files, archive, zones)

    def refresh(session: SparkSession, days: list) -> None:
        live.refresh_days(session, "live_daily_revenue", days, files, read_archive(session, f"{loc}/archive"), zones)

    run_archive(spark, read_message_stream(spark, *_topic(spark, root), max_files_per_trigger), loc, then=refresh)
    return stored_table(spark, "live_daily_revenue").select(live.DAY, "Borough", "Zone", *live.MEASURES)
