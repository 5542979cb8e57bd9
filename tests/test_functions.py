"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from farebox.functions.scalar import (
    file_period,
    is_json_object,
    nan_to_null,
    parse_integer_text,
    parse_timestamp,
    round_hours,
    surrogate_key,
)


def test_parse_timestamp_accepts_only_the_exact_form(spark):
    # Made-up times, most deliberately malformed.
    texts = ["2019-01-01 00:00:00", "2019-01-01T00:00:00", "2019-01-01 00:00:00.000",
             "01/01/2019 00:00", "", None, "2019-02-30 10:00:00", "2019-1-01 00:00:00",
             "2025-10-05T09:08:06.250Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got[0] == datetime.datetime(2019, 1, 1, 0, 0, 0)
    assert got[1:] == [None] * (len(texts) - 1)


def test_parse_integer_text(spark):
    # Made-up zone id texts, some deliberately malformed.
    texts = ["132", "132.0", "132.5", "abc", None, "", "-4", "7.00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_integer_text("t")).collect()]
    assert got == [132, 132, None, None, None, None, -4, None]


def test_surrogate_key_separates_null_from_empty_and_is_deterministic(spark):
    df = spark.createDataFrame([(1, None), (1, ""), (1, None), (2, "a")], "a long, b string")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert keys[0] == keys[2]
    assert len({keys[0], keys[1], keys[3]}) == 3


def test_round_hours_is_half_up_on_exact_ties(spark):
    # 18 seconds is exactly 0.005 hours; 17 seconds rounds down.
    df = spark.createDataFrame([(18,), (17,), (90 * 3600 + 2340,), (-18,)], "s long")
    got = [r[0] for r in df.select(round_hours("s")).collect()]
    assert got == [0.01, 0.0, 90.65, -0.01]


def test_nan_to_null_only_touches_floating_columns(spark):
    df = spark.createDataFrame([(float("nan"), 1, "x"), (2.0, None, None)],
                               "d double, i long, s string")
    got = nan_to_null(df).collect()
    assert got[0]["d"] is None and got[0]["i"] == 1
    assert got[1]["d"] == 2.0


def test_is_json_object(spark):
    # Made-up message texts, some deliberately cut off or not objects.
    texts = ['{"a": 1}', '{"a": 1', "[1, 2]", "3", "", '{"lpep_pickup_datetime"']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_json_object(F.col("t"))).collect()]
    assert got == [True, False, False, False, False, False]


def test_file_period(spark):
    df = spark.createDataFrame([("fhv_tripdata_2019-08.csv.gz",), ("yellow_tripdata_2024-03.parquet",),
                                ("nothing",)], "f string")
    year, month = file_period("f")
    got = [tuple(r) for r in df.select(year, month).collect()]
    assert got == [(2019, 8), (2024, 3), (None, None)]


def test_messages_must_be_one_json_object(spark):
    from farebox.schemas import TRIP_MESSAGE_FIELDS
    from farebox.functions.scalar import decode_json
    # Made-up messages, most of them deliberately malformed.
    good = '{"lpep_pickup_datetime": "2025-10-01 00:00:00", "lpep_dropoff_datetime": 5, "tip_amount": "NaN", "trip_distance": 2.5}'
    bad = [good + " tail", good + good, good + "," + good, "{'tip_amount': 1}", '{"tip_amount": NaN}', "5", "null", "", None]
    rows = spark.createDataFrame([(v,) for v in [good, *bad]], "value string").select(
        decode_json("value", TRIP_MESSAGE_FIELDS).alias("m")).collect()
    m = rows[0].m
    assert (m.lpep_pickup_datetime, m.lpep_dropoff_datetime, m.tip_amount, m.trip_distance) == ("2025-10-01 00:00:00", None, None, 2.5)
    assert all(r.m is None for r in rows[1:])
